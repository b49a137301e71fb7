"""Streaming jobs on small made-up arrivals: late rows, repeats, stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd

from millwright.plans import sensor
from millwright.plans.silver import dedup_sensor
from millwright.sources.storage import scratch_dir
from millwright.sources.tables import RAW_SCHEMAS, with_arrival
from millwright.streaming import jobs
from tests.conftest import assert_rows_match


def _made_up_readings():
    # Made-up readings: two machines, bursts of hot readings, repeats of ids
    # with a corrected temperature, unparseable times and late arrivals.
    rnd = random.Random(5)
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = []
    rid = 1
    for m in ("MA", "MB"):
        for i in range(60):
            t = base + dt.timedelta(minutes=rnd.choice([5, 10, 29, 30, 31, 45, 200]) * i)
            temp = rnd.choice([70.0, 95.0, 95.0, None, float("nan")])
            text = t.strftime(rnd.choice(["%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M:%S", "%d-%m-%Y %H:%M:%S"]))
            rows.append((rid, m, text if i % 17 else "N/A", temp, 1.0, 100.0, 1500))
            rid += 1
    rows += [(3, "MA", rows[2][2], 120.0, 1.0, 100.0, 1500), (4, "MA", rows[3][2], 71.0, 1.0, 100.0, 1500)]
    rnd.shuffle(rows)
    return rows


def _feed(spark, rows, src, parts, which):
    size = (len(rows) + parts - 1) // parts
    for i in which:
        chunk = rows[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, RAW_SCHEMAS["sensor_readings"]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(src, f"arrival={i:03d}")
        )


def test_episode_and_dedup_streams_match_batch_with_restart(spark):
    rows = _made_up_readings()
    base = scratch_dir(spark, "stream-test")
    src, state, ck = (os.path.join(base, x) for x in ("src", "state", "ck"))
    _feed(spark, rows, src, 6, range(0, 3))
    jobs.start_episode_stream(spark, src, state, ck, max_files=1).awaitTermination()
    _feed(spark, rows, src, 6, range(3, 6))
    jobs.start_episode_stream(spark, src, state, ck, max_files=1).awaitTermination()

    batch = with_arrival(spark.read.parquet(src)).select(*jobs.RAW_COLUMNS, "_arrival")
    want = sensor.anomaly_episodes(dedup_sensor(batch))
    assert_rows_match([tuple(r) for r in jobs.episodes(spark, state).collect()], [tuple(r) for r in want.collect()])
    jobs.start_sensor_dedup(spark, src, state, ck + "-ids", max_files=2).awaitTermination()
    assert_rows_match(
        [tuple(r) for r in jobs.deduplicated(spark, state).collect()],
        [tuple(r) for r in dedup_sensor(batch).collect()],
    )


def test_streams_in_small_batches_with_an_empty_first_file(spark):
    base = scratch_dir(spark, "stream-test")
    src, state = os.path.join(base, "src"), os.path.join(base, "state")
    spark.createDataFrame([], RAW_SCHEMAS["sensor_readings"]).write.parquet(os.path.join(src, "arrival=900"))
    _feed(spark, _made_up_readings(), src, 3, range(3))
    jobs_by_name = {
        "hours": jobs.start_hourly_stream, "latest": jobs.start_latest_state_stream, "episodes": jobs.start_episode_stream
    }
    for name, start in jobs_by_name.items():
        start(spark, src, os.path.join(state, name), os.path.join(base, "ck", name), max_files=1).awaitTermination()
    clean = dedup_sensor(with_arrival(spark.read.parquet(src)).select(*jobs.RAW_COLUMNS, "_arrival"))
    got, want = jobs.hourly(spark, os.path.join(state, "hours")), sensor.hourly_rollup(clean)
    assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert jobs.latest_state(spark, os.path.join(state, "latest")).count() == 2
    got, want = jobs.episodes(spark, os.path.join(state, "episodes")), sensor.anomaly_episodes(clean)
    assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_state_of_seen_ids_stays_small_and_exact(spark):
    # Made-up readings: two runs of consecutive ids, ids near both ends of the range, missing ids and measures.
    nan, big = float("nan"), 2**63 - 1
    rows = [(i, "MA", "N/A", 1.5, None, nan, big - 1) for i in [*range(20_000), *range(10_000, 30_000), big, -big, None, None]]
    base = scratch_dir(spark, "stream-test")
    src, state, ck = (os.path.join(base, x) for x in ("src", "state", "ck"))
    for part in range(2):
        _feed(spark, rows[::-1], src, 2, [part])
        jobs.start_sensor_dedup(spark, src, state, ck).awaitTermination()
    got = jobs.deduplicated(spark, state).collect()
    assert sorted((r[0] is not None, r[0] or 0) for r in got) == sorted({(i is not None, i or 0) for i, *_ in rows})
    assert all(r[3:5] == (1.5, None) and r[5] != r[5] and r[6] == big - 1 for r in got)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(os.path.join(ck, "state"))
    assert files.agg({"length": "sum"}).first()[0] < 4 * 30_000


def test_first_arrivals_pass_on_only_the_wanted_columns_and_rows(spark):
    # Made-up readings: the first copies of 1 and 3 are within the limits, and 2 has missing measures.
    nan = float("nan")
    rows = [(1, "MA", "N/A", 70.0, 1.0, 100.0, None), (2, "MB", None, nan, None, 100.0, 2**60 + 1), (3, "MA", "N/A", None, 1.0, 1.0, 5)]
    rows += [(1, "MA", "N/A", 99.0, 1.0, 100.0, 7), (3, "MA", "N/A", 99.0, 1.0, 100.0, 7), (4, "MC", "N/A", -0.5, 9.0, None, None)]
    base = scratch_dir(spark, "stream-test")
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    _feed(spark, rows, src, 2, range(2))
    columns = ["machine_id", "temperature", "vibration", "pressure", "rpm"]
    new = jobs.first_arrivals(jobs.sensor_stream(spark, src, 1), columns, jobs.any_breach())
    jobs._store_batches(new, out, ck, True).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*columns).collect())
    assert [str(r) for r in got] == [str(r) for r in [("MB", nan, None, 100.0, 2**60 + 1), ("MC", -0.5, 9.0, None, None)]]


def test_repeats_are_looked_for_once_in_a_block_of_several_chunks(monkeypatch):
    class State:
        exists = False

        def update(self, value):
            self.value = value

    looks = []
    look = jobs._first_of_each
    monkeypatch.setattr(jobs, "_first_of_each", lambda *given: looks.append(1) or look(*given))
    # Made-up arrivals: id 2 comes in three chunks, first in row 1 of the earlier file.
    chunks = [
        pd.DataFrame({"_id": [2, i], jobs.PATH: path, "_row": [row, 9], "_wanted": True, "temperature": [float(row), 0.5]})
        for i, path, row in ((5, "d/part-00010-x", 0), (6, "d/part-00009-x", 3), (7, "d/part-00009-x", 1))
    ]
    (got,) = jobs._unseen((1,), iter(chunks), State())
    assert sorted(got["temperature"]) == [0.5, 0.5, 0.5, 1.0]
    assert len(looks) == 1
