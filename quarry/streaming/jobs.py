"""Streaming jobs: latest-version upserts and the rollups kept current from them.

Each job reads its raw table as a file stream, merges every micro-batch into
keyed tables (see ``KeyedTable``) from ``foreachBatch``, and keeps its
progress in a checkpoint folder, so stopping and restarting resumes where it
stopped.  Within a batch, rows are reduced to the newest version per key
(partial aggregation); a stored newer version is never replaced by an older
one, and repeated rows change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import days_since, month_start, parse_local_timestamp
from quarry.operators.relational import latest_per_key
from quarry.plans.segmentation import ANCHOR, rfm_from_transactions
from quarry.plans.theft import clean_location
from quarry.session import output_dir
from quarry.streaming.keyed import DEFAULT_COMPACT_EVERY, KeyedTable


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one table: ``<data_dir>/<table>.parquet`` (a file
    or a folder of files), optionally a few files per micro-batch."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isFile()


def run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, timeout: float | None = None) -> None:
    """Process everything available (or keep running), resuming from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination(timeout) if timeout else q.awaitTermination()


def newer_rows(batch: DataFrame, stored: KeyedTable, batch_id: int, order: str) -> DataFrame:
    """Batch rows (newest per key) that are newer than the stored version."""
    spark = batch.sparkSession
    cand = latest_per_key(batch, stored.keys, order)
    prev = stored.read_matching(spark, cand, before=batch_id).select(*stored.keys, F.col(order).alias("_prev"))
    return (cand.join(prev, stored.keys, "left")
            .where(F.col("_prev").isNull() | (F.col(order) > F.col("_prev"))).drop("_prev"))


# ---------------------------------------------------------------- theft reports

REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()), T.StructField("case_number", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()), T.StructField("location", T.StringType()),
    T.StructField("arrest", T.BooleanType()), T.StructField("beat", T.IntegerType()),
    T.StructField("updated_on", T.TimestampNTZType()),
])
CELL_SCHEMA = T.StructType([
    T.StructField("beat", T.IntegerType()), T.StructField("month_start", T.DateType()),
    T.StructField("n", T.LongType()), T.StructField("arrests", T.LongType()),
])


def _report_rows(batch: DataFrame) -> DataFrame:
    return batch.select("report_id", "case_number", parse_local_timestamp(F.col("date")).alias("occurred_at"),
                        clean_location(F.col("location_description")).alias("location"), "arrest", "beat",
                        "updated_on")


def _signed_cells(reports: DataFrame, sign: int) -> DataFrame:
    return reports.select("beat", month_start(F.col("occurred_at")).alias("month_start"),
                          F.lit(sign).cast("long").alias("dn"),
                          (F.col("arrest").cast("long") * sign).alias("da"))


def _apply_cell_deltas(cells: KeyedTable, batch_id: int, added: DataFrame, retracted: DataFrame) -> DataFrame:
    """New counts of the cells a batch touches: stored counts plus the added
    versions minus the retracted ones.  Only the batch's rows and the touched
    cells are read, whatever the size of the report table."""
    keys = ["beat", "month_start"]
    delta = (_signed_cells(added, 1).unionByName(_signed_cells(retracted, -1))
             .groupBy(*keys).agg(F.sum("dn").alias("dn"), F.sum("da").alias("da")))
    old = cells.read_matching(added.sparkSession, delta, before=batch_id)
    return (delta.join(old, keys, "left")
            .select(*keys, (F.coalesce(F.col("n"), F.lit(0)) + F.col("dn")).alias("n"),
                    (F.coalesce(F.col("arrests"), F.lit(0)) + F.col("da")).alias("arrests")))


def theft_reports_upsert(spark: SparkSession, data_dir: str, target: str, max_files: int | None = None,
                         with_beat_months: bool = False, compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    reports = KeyedTable(f"{target}/reports", ["report_id"], REPORT_SCHEMA, compact_every)
    cells = KeyedTable(f"{target}/beat_month", ["beat", "month_start"], CELL_SCHEMA, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        fresh = newer_rows(_report_rows(batch), reports, batch_id, "updated_on").cache()
        if with_beat_months:
            # Versions that ``fresh`` supersedes leave their cells (retraction).
            superseded = reports.read_matching(spark_, fresh, before=batch_id)
            cells.write(_apply_cell_deltas(cells, batch_id, fresh, superseded), batch_id)
        reports.write(fresh, batch_id)
        fresh.unpersist()

    run(table_stream(spark, data_dir, "theft_reports", max_files), handle, f"{target}/_checkpoint")


def theft_reports_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest version of every report, kept by a restartable stream."""
    target = output_dir(spark, "theft_reports_stream_upsert", out_dir)
    theft_reports_upsert(spark, data_dir, target)
    return KeyedTable(f"{target}/reports", ["report_id"], REPORT_SCHEMA).read(spark)


def theft_beat_month_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report and arrest counts per beat and month over the latest versions;
    a later version moves its report between cells."""
    target = output_dir(spark, "theft_beat_month_stream", out_dir)
    theft_reports_upsert(spark, data_dir, target, with_beat_months=True)
    return KeyedTable(f"{target}/beat_month", ["beat", "month_start"], CELL_SCHEMA).read(spark) \
        .where(F.col("n") > 0)


# ---------------------------------------------------------------- weekly claims

WEEK_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("observation_date", T.DateType()),
    T.StructField("value", T.LongType()), T.StructField("released_on", T.DateType()),
])
MONTH_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("month_start", T.DateType()),
    T.StructField("mean_value", T.DoubleType()), T.StructField("n_weeks", T.IntegerType()),
    T.StructField("sum_value", T.LongType()),
])


def _signed_weeks(weeks: DataFrame, sign: int) -> DataFrame:
    return weeks.select("series_id", month_start(F.col("observation_date")).alias("month_start"),
                        (F.col("value") * sign).alias("dv"),
                        (F.col("value").isNotNull().cast("long") * sign).alias("dn"))


def _apply_month_deltas(months: KeyedTable, batch_id: int, added: DataFrame, replaced: DataFrame) -> DataFrame:
    """New sums, counts and means of the months a batch touches: stored
    totals plus added values minus replaced ones (null values count nowhere)."""
    keys = ["series_id", "month_start"]
    delta = (_signed_weeks(added, 1).unionByName(_signed_weeks(replaced, -1))
             .groupBy(*keys).agg(F.sum("dv").alias("dv"), F.sum("dn").alias("dn")))
    old = months.read_matching(added.sparkSession, delta, before=batch_id)
    n = (F.coalesce(F.col("n_weeks").cast("long"), F.lit(0)) + F.col("dn")).cast("int")
    total = F.coalesce(F.col("sum_value"), F.lit(0)) + F.coalesce(F.col("dv"), F.lit(0))
    return (delta.join(old, keys, "left")
            .select(*keys, n.alias("n_weeks"), total.alias("sum_value"))
            .withColumn("mean_value", F.when(F.col("n_weeks") > 0, F.col("sum_value") / F.col("n_weeks"))))


def claims_upsert(spark: SparkSession, data_dir: str, target: str, max_files: int | None = None,
                  with_months: bool = False, compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    weeks = KeyedTable(f"{target}/weekly", ["series_id", "observation_date"], WEEK_SCHEMA, compact_every)
    months = KeyedTable(f"{target}/monthly_mean", ["series_id", "month_start"], MONTH_SCHEMA, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        rows = batch.select("series_id", "observation_date", "value", "released_on")
        fresh = newer_rows(rows, weeks, batch_id, "released_on").cache()
        if with_months:
            # Replaced releases take their values out of their months.
            replaced = weeks.read_matching(spark_, fresh, before=batch_id)
            months.write(_apply_month_deltas(months, batch_id, fresh, replaced), batch_id)
        weeks.write(fresh, batch_id)
        fresh.unpersist()

    run(table_stream(spark, data_dir, "weekly_claims", max_files), handle, f"{target}/_checkpoint")


def claims_revision_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest release of every series and week, kept by a restartable stream."""
    target = output_dir(spark, "claims_revision_stream", out_dir)
    claims_upsert(spark, data_dir, target)
    return KeyedTable(f"{target}/weekly", ["series_id", "observation_date"], WEEK_SCHEMA).read(spark)


def claims_monthly_mean_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly means kept current: a late release replaces the value it revises
    in its month's stored sum and count."""
    target = output_dir(spark, "claims_monthly_mean_stream", out_dir)
    claims_upsert(spark, data_dir, target, with_months=True)
    return KeyedTable(f"{target}/monthly_mean", ["series_id", "month_start"], MONTH_SCHEMA).read(spark) \
        .where(F.col("n_weeks") > 0).select("series_id", "month_start", "mean_value", "n_weeks")


# ---------------------------------------------------------------- grocery RFM

TX_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("transaction_date", T.TimestampNTZType()), T.StructField("number_items", T.LongType()),
    T.StructField("transaction_amount", T.DoubleType()), T.StructField("days", T.DoubleType()),
])
RFM_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("recency", T.DoubleType()),
    T.StructField("frequency", T.DoubleType()), T.StructField("monetary", T.DoubleType()),
    T.StructField("n_transactions", T.LongType()),
])


def rfm_upsert(spark: SparkSession, data_dir: str, target: str, max_files: int | None = None,
               compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    # A transaction is stored by the first batch that brings it, never again.
    tx = KeyedTable(f"{target}/transactions", ["transaction_id"], TX_SCHEMA, compact_every, append_only=True)
    rfm = KeyedTable(f"{target}/rfm", ["customer_id"], RFM_SCHEMA, compact_every)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        rows = batch.dropDuplicates(["transaction_id"]).select(
            "transaction_id", "customer_id", "transaction_date", "number_items", "transaction_amount",
            days_since(F.col("transaction_date"), ANCHOR).alias("days"))
        seen = tx.read_matching(spark_, rows, before=batch_id).select("transaction_id")
        fresh = rows.join(seen, "transaction_id", "left_anti").cache()
        tx.write(fresh, batch_id)
        now = tx.read_matching(spark_, fresh, on=["customer_id"], before=batch_id + 1)
        rfm.write(rfm_from_transactions(now), batch_id)
        fresh.unpersist()

    run(table_stream(spark, data_dir, "grocery_runs", max_files), handle, f"{target}/_checkpoint")


def rfm_metrics_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer RFM values kept current as transactions stream in; repeated
    transactions are counted once across batches."""
    target = output_dir(spark, "rfm_metrics_stream", out_dir)
    rfm_upsert(spark, data_dir, target)
    return KeyedTable(f"{target}/rfm", ["customer_id"], RFM_SCHEMA).read(spark)
