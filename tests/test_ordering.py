"""Tests for row numbering, smallest-key selection and running aggregates across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlens.operators.ordering import (
    is_among_smallest,
    number_rows,
    window_boundaries,
    with_running_max,
)
from tests.support import collect_sorted_rows


def test_rows_are_numbered_across_partitions_with_skewed_values(spark, at_scale):
    df = spark.range(3000, numPartitions=7).selectExpr(
        "id", "if(id % 3 = 0, 500, id % 1000) AS value"
    )
    numbered = (
        number_rows(df, [F.desc("value"), "id"], "place")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.place for row in numbered] == list(range(1, 3001))
    assert numbered == sorted(numbered, key=lambda row: (-row.value, row.id))
    assert len({row.task for row in numbered}) > 1


@pytest.mark.parametrize("count", [0, 1, 2, 700, 1501, 1502, 5000])
def test_selects_smallest_keys_regardless_of_distribution(spark, count):
    rng = random.Random(2)
    keys = [
        -(2**63),
        *range(1000),
        *(rng.randrange(2**40, 2**62) for _ in range(500)),
        2**63 - 1,
    ]
    df = spark.createDataFrame(
        [(key,) for key in rng.sample(keys, len(keys))], "key long"
    )
    assert collect_sorted_rows(
        df.filter(is_among_smallest(df, F.col("key"), count))
    ) == [(key,) for key in sorted(keys)[:count]]


def test_running_max_distributes_hot_key_across_all_partitions(spark, at_scale):
    # The sequence numbers are so large that consecutive values are equal when cast to double.
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key",
        f"if(id < 3, NULL, {2**60} + id) AS seq",
        "id + hash(id) % 200 AS value",
    )
    actual_df = with_running_max(
        df, ["key"], "seq", window_boundaries(df, "seq"), "value", "so_far"
    )
    expected_df = df.withColumn(
        "so_far", F.max("value").over(Window.partitionBy("key").orderBy("seq"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert (
        actual_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .select("task")
        .distinct()
        .count()
        == 4
    )
