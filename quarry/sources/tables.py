"""Table loader: every analysis reads its inputs through here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps the scan columnar, so Catalyst prunes unused columns and
    pushes filters into the reader.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema=None) -> DataFrame:
    """Read header-first delimited text (comma- or semicolon-separated).

    Give ``schema`` (a StructType or DDL string) for production reads: type
    inference costs an extra pass over the files and can change with the
    data.  Without one, types are inferred.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
