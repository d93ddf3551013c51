"""Batch readers for the tick topic dump, the price history and the documents.

Readers only bind the files; Catalyst prunes columns and pushes filters into
the Parquet scans of whatever plan is built on top.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


TICK_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

PRICE_STRUCT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("timeissued", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)
OPERATION_STRUCT = T.StructType(
    [T.StructField("op_type", T.IntegerType()), T.StructField("op_time", T.StringType())]
)
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("priceInfo", PRICE_STRUCT),
        T.StructField("operation", OPERATION_STRUCT),
    ]
)

# Catalog of the wide-column price history: the row key plus three text
# qualifiers of the case-sensitive PRICE_INFO column family.
HISTORY_CATALOG = {
    "table": {"namespace": "default", "name": "price_history"},
    "rowkey": "key",
    "columns": {
        "rowkey": {"cf": "rowkey", "col": "key", "type": "string"},
        "ticker": {"cf": "PRICE_INFO", "col": "ticker", "type": "string"},
        "timeissued": {"cf": "PRICE_INFO", "col": "timeissued", "type": "string"},
        "price": {"cf": "PRICE_INFO", "col": "price", "type": "string"},
    },
}


def read_tick_messages(spark: SparkSession, path: str) -> DataFrame:
    """The landed tick topic: one row per delivered record (copies included)."""
    return spark.read.schema(TICK_MESSAGE_SCHEMA).parquet(path)


def apply_catalog(raw: DataFrame, catalog: dict | str) -> DataFrame:
    """Flat, named, typed columns of a stored wide-column table through its catalog.

    The stored form has the row key in a column named after the catalog's
    ``rowkey`` column and one struct column per column family. A column of the
    ``rowkey`` family maps to that key column; every other column maps to
    ``family.qualifier``. Names are case-sensitive.
    """
    cat = json.loads(catalog) if isinstance(catalog, str) else catalog
    columns = []
    for name, spec in cat["columns"].items():
        if spec["cf"] == "rowkey":
            source = F.col(f"`{name}`")
        else:
            source = F.col(f"`{spec['cf']}`").getField(spec["col"])
        columns.append(source.cast(spec.get("type", "string")).alias(name))
    return raw.select(*columns)


def read_wide_table(spark: SparkSession, path: str, catalog: dict | str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Read a wide-column table through a catalog as flat, named, typed columns.

    The stored form has the row key in a column named after the catalog's
    ``rowkey`` column and one struct column per column family. A column of the
    ``rowkey`` family maps to that key column; every other column maps to
    ``family.qualifier``. Names are case-sensitive.
    """
    raw = spark.read.format(fmt).options(**(options or {})).load(path)
    return apply_catalog(raw, catalog)


def history_scan(spark: SparkSession, path: str) -> DataFrame:
    """Price history as ``rowkey, ticker, timeissued, price``, all text as stored."""
    return read_wide_table(spark, path, HISTORY_CATALOG)


def document_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict | None = None, report: bool = True) -> DataFrame:
    """Load the document collection with its nested schema.

    The declared schema is used, so an empty collection still has the right
    columns, and a reader that infers types (JSON) cannot widen ``op_type``.
    The schema is printed when ``report`` is set.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "mongodb":
        reader = reader.schema(DOCUMENT_SCHEMA)
    docs = reader.load(path).select(*[F.col(f.name).cast(f.dataType) for f in DOCUMENT_SCHEMA.fields])
    if report:
        docs.printSchema()
    return docs


def document_count(documents: DataFrame) -> DataFrame:
    """One row: the number of stored documents, repeats and null fields included."""
    return documents.agg(F.count(F.lit(1)).alias("documents"))
