"""Streaming jobs give the batch answer however the feed is split and restarted."""

import math
import os
import shutil
import time
import uuid

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from wearcast.plans.context import fitted, training_state
from wearcast.session import work_path
from wearcast.sources import tables
from wearcast.streaming import jobs
from wearcast.streaming.feed import service_feed, table_feed


@pytest.fixture(scope="module")
def feed(spark, sf0001, tmp_path_factory):
    """The service table cut into six files in arrival order; the first three
    are in the feed folder, the rest wait in ``later``."""
    table = pq.read_table(os.path.join(sf0001, "service_cycles.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    base = tmp_path_factory.mktemp("feed")
    feed_dir, later = base / "feed", base / "later"
    feed_dir.mkdir()
    later.mkdir()
    n = table.num_rows
    cuts = [round(i * n / 6) for i in range(7)]
    for i in range(6):
        target = feed_dir if i < 3 else later
        path = str(target / f"service_cycles_{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        # Files land in arrival order: the stream source orders them by modification time.
        stamp = time.time() - 3600 + 60 * i
        os.utime(path, (stamp, stamp))
    return str(feed_dir), str(later)


def run_in_two_parts(spark, feed, run):
    feed_dir, later = feed
    out = work_path(spark, "stream-tests", uuid.uuid4().hex[:8])
    run(service_feed(spark, feed_dir, max_files_per_trigger=1), out)
    for i, name in enumerate(sorted(os.listdir(later))):
        target = os.path.join(feed_dir, name)
        shutil.copy2(os.path.join(later, name), target)
        stamp = time.time() + 60 * i
        os.utime(target, (stamp, stamp))
    return run(service_feed(spark, feed_dir, max_files_per_trigger=2), out)


def test_dedup_ingest_keeps_each_reading_once_with_first_arrival(spark, sf0001, feed):
    got = run_in_two_parts(spark, feed, lambda f, out: jobs.dedup_ingest(f, out)).toPandas()
    raw = tables.service_cycles(spark, sf0001).toPandas()
    first = raw.sort_values("received_at", kind="mergesort").drop_duplicates(["unit_number", "time_cycles"])
    assert len(got) == len(first) == got[["unit_number", "time_cycles"]].drop_duplicates().shape[0]
    merged = got.merge(first, on=["unit_number", "time_cycles"], suffixes=("", "_e"))
    assert (merged.received_at == merged.received_at_e).all()
    assert ((merged.T50 == merged.T50_e) | (merged.T50.isna() & merged.T50_e.isna())).all()


def test_last_reading_is_the_highest_cycle(spark, sf0001, feed):
    got = run_in_two_parts(spark, feed, lambda f, out: jobs.last_reading(f, out)).toPandas()
    raw = tables.service_cycles(spark, sf0001).toPandas()
    expected = raw.sort_values(["unit_number", "time_cycles", "received_at"], ascending=[True, False, True]).drop_duplicates("unit_number")
    merged = got.merge(expected, on="unit_number", suffixes=("", "_e"))
    assert len(merged) == len(expected) == len(got)
    assert (merged.time_cycles == merged.time_cycles_e).all()
    assert (merged.received_at == merged.received_at_e).all()


def test_folder_of_part_files_streams_like_one_file(spark, sf0001, tmp_path):
    service = spark.read.parquet(os.path.join(sf0001, "service_cycles.parquet"))
    service.repartition(3).write.parquet(str(tmp_path / "service_cycles.parquet"))
    one, many = (
        jobs.last_reading(table_feed(spark, folder), work_path(spark, "stream-tests", uuid.uuid4().hex[:8]))
        for folder in (sf0001, str(tmp_path))
    )
    assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
    with pytest.raises(FileNotFoundError):
        table_feed(spark, str(tmp_path / "service_cycles.parquet" / "nothing"))


def test_weeks_late_readings_count_the_same_in_one_batch_and_in_many(spark, sf0001, tmp_path):
    """Cycle 2 arrives ten days late, and cycle 1 is sent again after ten days."""
    service = spark.read.parquet(os.path.join(sf0001, "service_cycles.parquet"))
    first = service.where("T50 is not null").limit(1).drop("unit_number", "time_cycles", "received_at")
    plan = [(1, 0), (3, 1), (4, 2), (5, 3), (1, 10), (2, 10), (6, 11)]
    for k, (cycle, day) in enumerate(plan):
        row = first.selectExpr("7L as unit_number", f"{cycle}L as time_cycles", "*", f"timestamp_ntz'2026-03-01' + interval {day} days as received_at")
        row = row.withColumn("T50", row["T50"] + cycle).select(service.columns).toPandas()
        path = str(tmp_path / f"service_cycles_{k}.parquet")
        spark.createDataFrame(row, service.schema).coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        written = next(f for f in os.listdir(tmp_path / f"part{k}") if f.endswith(".parquet"))
        shutil.copy(str(tmp_path / f"part{k}" / written), path)
        os.utime(path, (time.time() - 1000 + k, time.time() - 1000 + k))
    state, model = training_state(spark, sf0001), fitted(spark, sf0001, "linear")
    results = []
    for files in (None, 1):
        out = work_path(spark, "stream-tests", uuid.uuid4().hex[:8])
        feed = service_feed(spark, str(tmp_path), max_files_per_trigger=files)
        readings = sorted((r.time_cycles, r.received_at.day) for r in jobs.dedup_ingest(feed, out).collect())
        assert readings == [(1, 1), (2, 11), (3, 2), (4, 3), (5, 4), (6, 12)]
        results.append(sorted(map(tuple, jobs.rolling_points(feed, state, model, out).collect())))
    assert len(results[0]) == 6 and results[0] == results[1]
