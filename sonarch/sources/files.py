"""File sources and sinks: the catalog CSV export, numeric text, CSV and text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonarch.schemas import CATALOG


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType = CATALOG) -> DataFrame:
    """Read a catalog CSV export with a header and a declared schema.

    Doubled quotes inside quoted fields are the export's escape, so commas and
    quotes in names survive; text is read as UTF-8.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV with a header and no index column, quoting as the reader expects."""
    df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"').csv(path)


def read_numeric_rows(spark: SparkSession, path: str, columns: list[str], id_col: str = "id") -> DataFrame:
    """Read headed numeric text rows with a declared schema, failing on a bad field.

    The id column is read as ``long`` and every other column as ``double``.
    """
    schema = T.StructType(
        [T.StructField(c, T.LongType() if c == id_col else T.DoubleType()) for c in columns]
    )
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def write_pair_text(df: DataFrame, path: str, columns: list[str], mode: str = "overwrite") -> None:
    """Write rows as comma-joined text lines in sharded files with no header."""
    df.select(F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("value")).write.mode(mode).text(path)
