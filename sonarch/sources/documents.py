"""Landed JSON documents: validity, declared-schema parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonarch.functions import is_valid_json


def split_valid(df: DataFrame, body_col: str = "body") -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid JSON bodies, quarantined rows with a non-null, malformed body)."""
    flagged = df.withColumn("_valid", is_valid_json(body_col))
    valid = flagged.filter("_valid").drop("_valid")
    bad = flagged.filter(~F.col("_valid") & F.col(body_col).isNotNull()).drop("_valid")
    return valid, bad


def parse_body(df: DataFrame, schema: T.StructType, body_col: str = "body", out_col: str = "doc") -> DataFrame:
    """Parse a JSON body with a declared document schema into a struct column."""
    return df.withColumn(out_col, F.from_json(F.col(body_col), schema))


def quarantine_report(df: DataFrame, source: str, id_col: str) -> DataFrame:
    """One row per malformed document: where it came from, its id, time and size."""
    _, bad = split_valid(df.dropDuplicates([id_col]))
    return bad.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("row_id"),
        F.col("fetched_at"),
        F.char_length("body").cast("int").alias("body_chars"),
    )
