"""Tables backed by MongoDB collections. Requires the MongoDB Spark connector (10.x) on the classpath."""

from __future__ import annotations

import time
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.schemas import LONG, TEXT, TableSpec, record

URI_SCHEMES = ("mongodb://", "mongodb+srv://")

# Collections are not versioned, so readers that cache their contents reload at this interval.
RELOAD_SECONDS = 60

# MongoDB name overrides for tables and columns. A single-column key maps to the document ID.
COLLECTION_NAMES = {"song_vectors": "results", "request_history": "historyRequests"}
FIELD_NAMES = {"user_id": "user", "play_count": "count", "songs": "vectors"}
ID_FIELD = "_id"


class MongoCollection:
    """A table stored in the MongoDB database at ``uri``, with one document per row.

    Set read preference and other client options in the URI. The URI fragment can map tables to other collections,
    optionally in another database: ``mongodb://host/music#song_vectors=factors&sampled_triplets=dev/triplets``.
    """

    def __init__(self, spark: SparkSession, uri: str, spec: TableSpec) -> None:
        self.spark, self.spec = spark, spec
        uri, _, fragment = uri.partition("#")
        database, _, collection = (
            (COLLECTION_NAMES | dict(parse_qsl(fragment)))
            .get(spec.name, spec.name)
            .rpartition("/")
        )
        self._options = {"connection.uri": uri, "collection": collection} | (
            {"database": database} if database else {}
        )
        self._fields = {
            name: ID_FIELD if spec.key == (name,) else FIELD_NAMES.get(name, name)
            for name in spec.schema.fieldNames()
        }

    def version(self) -> int:
        return int(time.monotonic() // RELOAD_SECONDS)

    def read(self) -> DataFrame:
        documents = self.spark.read.load(
            format="mongodb", schema=self._document_schema(), **self._options
        )
        rows = documents.toDF(*self._fields)
        for column in self.spec.schema:
            if self._fields[column.name] == ID_FIELD and column.dataType == LONG:
                rows = rows.withColumn(
                    column.name, _document_id_to_long(F.col(column.name))
                )
        return rows

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite")

    def upsert(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def _document_schema(self) -> StructType:
        field_types = {
            self._fields[column.name]: column.dataType for column in self.spec.schema
        }
        return record(
            **{
                field: TEXT if field == ID_FIELD else data_type
                for field, data_type in field_types.items()
            }
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write ``rows`` as documents. Keyed tables are upserted, so task retries do not create duplicates."""
        options = {
            **self._options,
            "writeConcern.w": "majority",
            "operationType": "insert",
        }
        if self.spec.key:
            options |= {
                "operationType": "replace",
                "idFieldList": ",".join(map(self._fields.get, self.spec.key)),
            }
        documents = rows.select(*self._fields).toDF(*self._fields.values())
        documents.write.save(format="mongodb", mode=mode, **options)


def _document_id_to_long(document_id: Column) -> Column:
    """Convert a document ID to a ``bigint``.

    Documents written by other loaders have an ObjectId of 24 hex digits. Its timestamp in seconds and its low 31 bits,
    which contain the counter, are combined into a number that preserves insertion order.
    """
    seconds, low_bits = (
        F.conv(F.substring(document_id, start, 8), 16, 10).cast("bigint")
        for start in (1, 17)
    )
    is_object_id = F.length(document_id) == 24
    return F.when(
        is_object_id, F.shiftleft(seconds, 31) + low_bits % 2**31
    ).otherwise(document_id.cast("bigint"))
