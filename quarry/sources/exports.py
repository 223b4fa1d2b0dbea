"""Ingest of comma-separated exports without losing or changing a value.

Spark's reader divides the files into records and fields; every field is read as
text and converted here, so that a value either keeps its exact meaning or the
record is set aside. Quoted fields may hold commas, doubled quotes, backslashes and
line breaks. An empty field is null, a quoted empty one is an empty text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How a value of each type is written; other spellings don't fit the type.
SPELLINGS = {
    T.ByteType: r"[+-]?\d+",
    T.ShortType: r"[+-]?\d+",
    T.IntegerType: r"[+-]?\d+",
    T.LongType: r"[+-]?\d+",
    T.FloatType: r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity",
    T.DoubleType: r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity",
    T.DecimalType: r"[+-]?(\d+\.?\d*|\.\d+)",
    T.BooleanType: r"true|false",
    T.DateType: r"\d{4}-\d\d-\d\d",
    T.TimestampType: r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?",
    T.TimestampNTZType: r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


def _converted(text: Column, kind: T.DataType) -> Column:
    """The value of a field, or null where the text doesn't fit the type."""
    if isinstance(kind, T.StringType):
        return text
    return F.when(text.rlike(f"^({SPELLINGS[type(kind)]})$") & ~text.contains("\n"), text.try_cast(kind))


def parse_exports(spark: SparkSession, folder: str, schema: T.StructType, line_sep: str = "\n") -> DataFrame:
    """Every record of the files in ``folder``: file, record (its text, if it has too
    few or too many fields), fields (as text), misfits (names of the columns that
    their fields don't fit) and value (the typed record).

    Each file starts with a line of column names; they must be those of ``schema``.
    Files are read side by side; a file isn't split, as its line breaks may be quoted.
    """
    # Spark takes an empty text for null; a word that occurs in no file keeps them apart.
    empty, broken = f"empty-{uuid.uuid4()}", f"record-{uuid.uuid4().hex}"
    names = schema.fieldNames()
    as_text = T.StructType([*(T.StructField(n, T.StringType()) for n in names), T.StructField(broken, T.StringType())])
    options = {
        "header": True, "enforceSchema": False, "multiLine": True, "lineSep": line_sep, "quote": '"', "escape": '"', "nullValue": "",
        "emptyValue": empty, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": broken, "columnPruning": False, "maxCharsPerColumn": -1,
    }
    lines = spark.read.schema(as_text).options(**options).csv(folder)
    text = {n: F.when(F.col(f"`{n}`") == empty, "").otherwise(F.col(f"`{n}`")) for n in names}
    value = {f.name: _converted(text[f.name], f.dataType) for f in schema.fields}
    misfits = [F.when(text[n].isNotNull() & value[n].isNull(), F.lit(n)) for n in names]
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col(broken).alias("record"),
        F.array(*text.values()).alias("fields"),
        F.array_compact(F.array(*misfits)).alias("misfits"),
        F.struct(*(v.alias(n) for n, v in value.items())).alias("value"),
    )


def ingest_exports(spark: SparkSession, folder: str, schema: T.StructType, out_dir: str, line_sep: str = "\n") -> tuple[DataFrame, DataFrame]:
    """Write the exports in ``folder`` as a typed table, and set aside the records that
    don't fit. Returns both tables, read back from ``out_dir``.

    The typed table has the columns of ``schema``, one row for each record, repeated
    ones included. The other has file, record, fields and misfits (see
    ``parse_exports``). Both come from one pass over the files.
    """
    parsed = parse_exports(spark, folder, schema, line_sep)
    fits = F.col("record").isNull() & (F.size("misfits") == 0)
    kept = [F.when(~F.col("fits"), F.col(c)).alias(c) for c in ("file", "record", "fields", "misfits")]
    parsed = parsed.withColumn("fits", fits).select("fits", "value", F.struct(*kept).alias("set_aside"))
    parsed.write.partitionBy("fits").parquet(out_dir)
    stored = parsed.schema
    tables = spark.read.schema(stored).parquet(out_dir)
    return tables.where("fits").select("value.*"), tables.where("not fits").select("set_aside.*")
