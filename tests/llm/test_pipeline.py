"""Test the pipeline end to end and every report on empty input. The credential is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playlens.llm import queries
from playlens.llm.queries import BYTE_TOKENIZER
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SCHEMA,
    to_multiset,
    encode_with_reference_tokenizer,
    write_documents,
)
from tests.support import executed_plans, read_input_rows

EXPECTED_COLUMNS = {
    queries.near_copy_components: "n_shingles:bigint,component_id:bigint",
    queries.language_report: "held_out:boolean,lang_pred:string,score:double",
    queries.personal_data_report: "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string",
    queries.stored_token_ids: "start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.exact_copy_groups: "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.bpe_round_trip: "n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.secrets_report: "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.quality_report: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
    corpus_pipeline.run: "piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
}


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_empty_input_returns_no_rows(spark, blank_dir, query):
    result_df = query(spark, blank_dir)
    assert result_df.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{EXPECTED_COLUMNS[query]}"
    )
    assert result_df.collect() == []


def test_each_stage_receives_previous_stage_output(
    spark, tiny_dir, tmp_path, monkeypatch
):
    rows = [
        (row["doc_id"] + 1000, *list(row.values())[1:])
        for row in read_input_rows(tiny_dir, "documents")
    ]
    english_words = " ".join(row[1] for row in rows if row[2] == "en").split()
    base_text = " ".join(english_words[:3000:10])
    distinct_text = " ".join(english_words[5:3000:10])
    injected_docs = {
        500: base_text,
        501: "1234 5678",
        502: base_text.replace(" ", "\n "),
        503: f"{base_text} and a tail",
        504: f"{distinct_text} password = 9fKq2LmZx7",
    }
    data_dir = write_documents(
        tmp_path, [*rows, *injected_docs.items(), *EDGE_CASE_ROWS]
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == SCHEMA.names
            stage_inputs[name] = docs.select("doc_id", "text").collect()
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with executed_plans(spark) as plans:
        chunks = corpus_pipeline.run(spark, data_dir).collect()

    assert [
        sorted(injected_docs.keys() & dict(docs).keys())
        for docs in stage_inputs.values()
    ] == [
        [500, 501, 502, 503, 504],
        [500, 502, 503, 504],
        [500, 503, 504],
        [500, 504],
        [500, 504],
    ]
    assert len(
        dict(stage_inputs["exact_dedup"]).keys() & {row[0] for row in rows}
    ) >= 0.98 * len(rows)
    assert dict(stage_inputs["packing"])[504] == f"{distinct_text} password = [ASSIGN]"
    assert to_multiset(row[:1] for row in chunks if row.piece == 0) == to_multiset(
        row[:1] for row in stage_inputs["packing"]
    )
    assert sum(row.length for row in chunks) == sum(
        len(encode_with_reference_tokenizer(BYTE_TOKENIZER, t)) + 1
        for _, t in stage_inputs["packing"]
    )
    assert not any("Cartesian" in plan or "NestedLoop" in plan for plan in plans)


def test_resumes_failed_run_and_writes_token_ids(spark, tmp_path, monkeypatch):
    texts = {1: "One text.", 2: "word " * 3000, 3: None}
    data_dir = write_documents(tmp_path, [*texts.items()])
    output_dir = str(tmp_path / "prepared")
    calls = []

    def passthrough_stage(spark, docs, sf_dir):
        calls.append(sf_dir)
        return docs

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("on purpose").cast("string"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", passthrough_stage),
            ("second", failing_stage),
            corpus_pipeline.STAGES[-1],
        ],
    )
    with pytest.raises(Exception, match="on purpose"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    corpus_pipeline.STAGES[1] = "second", passthrough_stage
    with pytest.raises(FileExistsError, match="already holds first;"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    corpus_pipeline.main(
        ["--data", data_dir, "--output", output_dir, "--resume", "--token-ids"]
    )

    assert len(calls) == 2
    written_chunks = [
        (doc_id, tuple(row.ids[start:stop]))
        for row in spark.read.parquet(f"{output_dir}/sequences").collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    ]
    short_ids, long_ids, null_text_ids = (
        (*encode_with_reference_tokenizer(BYTE_TOKENIZER, text), 0)
        for text in texts.values()
    )
    assert to_multiset(written_chunks) == to_multiset(
        [
            (1, short_ids),
            (2, long_ids[:-2048]),
            (2, long_ids[-2048:]),
            (3, null_text_ids),
        ]
    )
