"""Streams fed the table in pieces, stopped and restarted, end where the
batch jobs end."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans import claims, segmentation, theft
from quarry.streaming import jobs
from quarry.streaming.keyed import KeyedTable
from tests.helpers import assert_same


def _pieces(spark, src_dir, table, parts=4, seed=7):
    """Copy a table into a folder of several files in shuffled row order."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{src_dir}/{table}.parquet").orderBy(F.rand(seed))
    pieces = df.randomSplit([1.0] * parts, seed)
    return root, pieces


def _feed(root, table, pieces, upto):
    """Add pieces as single files to the table folder (moved in whole)."""
    os.makedirs(f"{root}/{table}.parquet", exist_ok=True)
    for i, p in enumerate(pieces[:upto]):
        dest = f"{root}/{table}.parquet/part-{i}.parquet"
        if not os.path.exists(dest):
            tmp = f"{root}/_staging{i}"
            p.coalesce(1).write.parquet(tmp)
            f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
            os.rename(f"{tmp}/{f}", dest)


def _stream_twice(spark, src, table, runner, parts=4):
    root, pieces = _pieces(spark, src, table, parts)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _feed(root, table, pieces, parts // 2)
    runner(spark, root, target)          # first run, then a stop
    _feed(root, table, pieces, parts)
    runner(spark, root, target)          # restart resumes from the checkpoint
    return target


def _runner(upsert, **kw):
    def go(spark, root, target):
        upsert(spark, root, target, max_files=1, **kw)
    return go


def test_report_upsert_restart(spark, sf001):
    target = _stream_twice(spark, sf001, "theft_reports", _runner(jobs.theft_reports_upsert, with_beat_months=True, compact_every=3))
    got = KeyedTable(f"{target}/reports", ["report_id"], jobs.REPORT_SCHEMA).read(spark).toPandas()
    want = theft.clean_reports(spark.read.parquet(f"{sf001}/theft_reports.parquet")) \
        .select(*[f.name for f in jobs.REPORT_SCHEMA.fields]).toPandas()
    assert_same(got, want, ["report_id"])
    cells = KeyedTable(f"{target}/beat_month", ["beat", "month_start"], jobs.CELL_SCHEMA).read(spark) \
        .where("n > 0").toPandas()
    want_cells = theft.clean_reports(spark.read.parquet(f"{sf001}/theft_reports.parquet")) \
        .groupBy("beat", F.trunc("occurred_at", "month").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests")).toPandas()
    assert_same(cells, want_cells, ["beat", "month_start"])


def test_claims_restart(spark, sf001):
    target = _stream_twice(spark, sf001, "weekly_claims", _runner(jobs.claims_upsert, with_months=True, compact_every=3))
    got = KeyedTable(f"{target}/weekly", ["series_id", "observation_date"], jobs.WEEK_SCHEMA).read(spark).toPandas()
    want = claims.clean_claims(spark.read.parquet(f"{sf001}/weekly_claims.parquet")).drop("n_releases").toPandas()
    assert_same(got, want, ["series_id", "observation_date"])
    months = KeyedTable(f"{target}/monthly_mean", ["series_id", "month_start"], jobs.MONTH_SCHEMA).read(spark) \
        .where("n_weeks > 0").select("series_id", "month_start", "mean_value", "n_weeks").toPandas()
    want_m = claims.claims_monthly_mean(spark, sf001).toPandas()
    assert_same(months, want_m, ["series_id", "month_start"], rel=1e-9)


def test_rfm_restart(spark, sf001):
    target = _stream_twice(spark, sf001, "grocery_runs", _runner(jobs.rfm_upsert, compact_every=3))
    got = KeyedTable(f"{target}/rfm", ["customer_id"], jobs.RFM_SCHEMA).read(spark).toPandas()
    want = segmentation.rfm_metrics(spark, sf001).toPandas()
    assert_same(got, want, ["customer_id"], rel=1e-9)


def test_keyed_table_snapshots(spark):
    """Reads through snapshots equal a brute-force replay of the writes at
    every batch, also after a batch that wrote a snapshot is replayed."""
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = KeyedTable(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", ["k"], schema, compact_every=2)
    batches = [[(1, "a"), (2, "b")], [(2, "c"), (3, "d")], [(1, "e")], [(4, "f"), (3, None)], [], [(2, "g")]]
    for i, rows in enumerate(batches):
        table.write(spark.createDataFrame(rows, schema), i)
    assert table.snapshots(spark) == [1, 3, 5]

    def state(before):
        return sorted(tuple(r) for r in table.read(spark, before=before).collect())

    def brute(before):
        current = {}
        for rows in batches[:before]:
            current.update(dict(rows))
        return sorted(current.items())

    wanted = spark.createDataFrame([(2, "x"), (3, "y"), (9, "z")], schema)
    for before in range(len(batches) + 1):
        assert state(before) == brute(before)
        matched = sorted(tuple(r) for r in table.read_matching(spark, wanted, before=before).collect())
        assert matched == [kv for kv in brute(before) if kv[0] in (2, 3, 9)]
    with pytest.raises(ValueError):
        table.read_matching(spark, wanted, on=["v"])
    table.write(spark.createDataFrame(batches[3], schema), 3)
    assert table.snapshots(spark) == [1, 3, 5]
    assert state(None) == brute(len(batches))
    assert state(4) == brute(4)


def test_retraction_streams_on_odd_rows(spark, odd):
    """Nulls, copies and repeated keys: the delta-maintained tables end where
    the batch rollups end."""
    got = jobs.theft_beat_month_stream(spark, odd).toPandas()
    want = theft.clean_reports(spark.read.parquet(f"{odd}/theft_reports.parquet")) \
        .groupBy("beat", F.trunc("occurred_at", "month").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests")).toPandas()
    assert_same(got, want, ["beat", "month_start"])
    assert_same(jobs.claims_monthly_mean_stream(spark, odd).toPandas(), claims.claims_monthly_mean(spark, odd).toPandas(),
                ["series_id", "month_start"], rel=1e-9)
