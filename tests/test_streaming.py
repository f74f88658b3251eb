"""Streaming jobs and the merged rollup table: restarts, replays and re-deliveries."""

import os
import tempfile

from pyspark.sql import functions as F

from headroom.operators import rollup
from headroom.streaming import jobs, silence
from headroom.streaming.rollup_table import RollupTable
from headroom.streaming.source import telemetry_stream
from headroom.streaming.state import start_with_state_on_disk
from headroom.streaming.upsert_log import batch_writer, read_latest
from tests.helpers import KEY, telemetry

OTHER = ("QZ15", "cm30.orvn", "DOM 31")

# telemetry deliveries made up for the test: (sample_id, key, day, hour, capacity, traffic)
BATCH_1 = [(1, KEY, 0, 0, 100.0, 10.0), (2, KEY, 0, 6, 100.0, 130.0), (3, OTHER, 1, 0, None, 5.0)]
BATCH_2 = [(2, KEY, 0, 6, 100.0, 130.0),                        # re-delivered in a later batch
           (4, KEY, 0, 9, 150.0, 120.0), (5, KEY, 3, 0, 100.0, None), (6, OTHER, 1, 2, 50.0, 70.0)]


def deliver(spark, rows, folder, name):
    telemetry(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def run_twice(spark, start, read):
    d = tempfile.mkdtemp(prefix="headroom-stream-")
    inbox = os.path.join(d, "inbox")
    deliver(spark, BATCH_1, inbox, "b1")
    for extra in (None, "b2"):
        if extra:
            deliver(spark, BATCH_2, inbox, extra)
        q = start(telemetry_stream(spark, inbox + "/*"), os.path.join(d, "table"), os.path.join(d, "ckpt"))
        q.processAllAvailable()
        q.stop()
    return read(spark, os.path.join(d, "table"))


def test_ingest_resumes_without_loss_or_duplicates(spark):
    got = run_twice(spark, jobs.start_ingest, jobs.read_ingested)
    assert sorted(r.sample_id for r in got.collect()) == [1, 2, 3, 4, 5, 6]


def test_stream_rollup_equals_the_batch_rollup(spark):
    got = run_twice(spark, jobs.start_daily_rollup, jobs.read_daily_rollup)
    want = rollup.daily_rollup(telemetry(spark, BATCH_1 + BATCH_2))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    row = got.where(F.col("macdomain") == KEY[2]).where(F.dayofmonth("day") == 1).collect()[0]
    assert (row.n_samples, row.peak, row.capacity) == (3, 130.0, 150.0)


def test_growing_state_lies_on_disk(spark):
    before = spark.conf.getAll
    for start in (jobs.start_ingest, jobs.start_daily_rollup, jobs.start_overload_alerts):
        d = tempfile.mkdtemp(prefix="headroom-stream-")
        deliver(spark, BATCH_1, os.path.join(d, "inbox"), "b1")
        q = start(telemetry_stream(spark, os.path.join(d, "inbox") + "/*"), os.path.join(d, "table"), os.path.join(d, "ckpt"))
        q.processAllAvailable()
        q.stop()
        stores = q.lastProgress["stateOperators"]
        assert stores and all("rocksdbPutCount" in s["customMetrics"] for s in stores)
    assert spark.conf.getAll == before


def test_streams_collect_sets_without_sorting(spark):
    d = tempfile.mkdtemp(prefix="headroom-stream-")
    deliver(spark, BATCH_1, os.path.join(d, "inbox"), "b1")
    found = []
    limit = lambda batch, _: found.append(int(batch.sparkSession.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold")))
    q = start_with_state_on_disk(spark, telemetry_stream(spark, os.path.join(d, "inbox") + "/*").writeStream
                                 .option("checkpointLocation", os.path.join(d, "ckpt")).foreachBatch(limit))
    q.processAllAvailable()
    q.stop()
    assert found and min(found) >= 10_000


def test_ingest_looks_up_each_sample_once(spark):
    d = tempfile.mkdtemp(prefix="headroom-stream-")
    deliver(spark, BATCH_1 + BATCH_2, os.path.join(d, "inbox"), "b1")
    q = jobs.start_ingest(telemetry_stream(spark, os.path.join(d, "inbox") + "/*"), os.path.join(d, "table"), os.path.join(d, "ckpt"))
    q.processAllAvailable()
    q.stop()
    batch = next(p for p in q.recentProgress if p["numInputRows"])
    assert batch["stateOperators"][0]["customMetrics"]["rocksdbGetCount"] == len(BATCH_1 + BATCH_2)


def test_overload_alerts_follow_the_final_capacity(spark):
    got = {(r.macdomain, r.day.day): r for r in run_twice(spark, jobs.start_overload_alerts,
                                                            jobs.read_overload_alerts).collect()}
    # day 1 of KEY: capacity rose to 150, so 130 no longer exceeds it; OTHER day 2: 70 > 50
    assert (KEY[2], 1) not in got
    assert got[(OTHER[2], 2)].n_over == 1 and got[(OTHER[2], 2)].capacity == 50.0


def test_late_drop_rollup_runs(spark):
    got = run_twice(spark, jobs.start_late_drop_rollup, jobs.read_late_drop_rollup).collect()
    assert {(r.macdomain, r.day.day) for r in got} >= {(KEY[2], 1), (OTHER[2], 2)}


def test_rollup_table_merges_replays_and_resumes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="headroom-merge-"), "rollup")
    t = RollupTable(spark, path)
    assert t.merge(telemetry(spark, BATCH_1), 0)
    assert not t.merge(telemetry(spark, BATCH_1), 0)
    resumed = RollupTable(spark, path)
    assert resumed.last_committed() == 0
    resumed.merge(telemetry(spark, BATCH_2), 1)
    want = rollup.daily_rollup(telemetry(spark, BATCH_1 + BATCH_2))
    got = resumed.read()
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_late_drop_discards_samples_behind_the_watermark(spark):
    d = tempfile.mkdtemp(prefix="headroom-late-")
    inbox = os.path.join(d, "inbox")
    table, ckpt = os.path.join(d, "table"), os.path.join(d, "ckpt")
    on_time = [(1, KEY, 10, 0, 100.0, 40.0), (2, KEY, 9, 0, 100.0, 30.0)]
    late = [(3, KEY, 1, 0, 100.0, 90.0),      # nine days behind the latest sample: dropped
            (4, KEY, 9, 6, 100.0, 35.0),      # within two days: kept
            (2, KEY, 9, 0, 100.0, 30.0)]      # a re-delivery: counted once
    for name, rows in (("b1", on_time), ("b2", late)):
        deliver(spark, rows, inbox, name)
        q = jobs.start_late_drop_rollup(telemetry_stream(spark, inbox + "/*"), table, ckpt)
        q.processAllAvailable()
        q.stop()
    got = {r.day.day: (r.peak, r.n_samples) for r in jobs.read_late_drop_rollup(spark, table).collect()}
    assert got == {11: (40.0, 1), 10: (35.0, 2)}


def test_rollup_table_redoes_a_batch_interrupted_before_its_commit(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="headroom-crash-"), "rollup")
    t = RollupTable(spark, path)
    t.merge(telemetry(spark, BATCH_1), 0)
    t.merge(telemetry(spark, BATCH_2), 1)
    # simulate a crash after batch 1 wrote its folders but before its commit marker landed
    t._fs.delete(t._commit_path(1), False)
    restarted = RollupTable(spark, path)
    assert restarted.last_committed() == 0
    assert restarted.merge(telemetry(spark, BATCH_2), 1)
    want = rollup.daily_rollup(telemetry(spark, BATCH_1 + BATCH_2))
    got = restarted.read()
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_a_sample_that_arrives_months_late_still_counts(spark):
    d = tempfile.mkdtemp(prefix="headroom-late-")
    inbox = os.path.join(d, "inbox")
    rows = [(1, KEY, 100, 1, 100.0, 5.0), (2, KEY, 1, 1, 100.0, 7.0)]  # the second one's ingest time is 99 days older
    deliver(spark, rows[:1], inbox, "b1")
    for more in ((), rows[1:]):
        if more:
            deliver(spark, list(more), inbox, "b2")
        q = jobs.start_daily_rollup(telemetry_stream(spark, inbox + "/*"), os.path.join(d, "table"), os.path.join(d, "ckpt"))
        q.processAllAvailable()
        q.stop()
    got = jobs.read_daily_rollup(spark, os.path.join(d, "table"))
    assert sorted(r.n_samples for r in got.collect()) == [1, 1]


def test_batches_merge_in_any_order(spark):
    table = RollupTable(spark, tempfile.mkdtemp(prefix="headroom-order-"))
    shared = (1, KEY, 1, 1, 100.0, 5.0)
    for batch_id, rows in ((0, [(3, KEY, 1, 3, 100.0, 6.0)]), (2, [shared]), (1, [shared, (2, KEY, 1, 2, 100.0, 7.0)])):
        if batch_id == 1:
            assert table.last_committed() == 0  # 1 is still missing
        table.merge(telemetry(spark, rows), batch_id)
    assert [r.n_samples for r in table.read().collect()] == [3]
    assert table.last_committed() == 2


def test_merging_keeps_only_ids_that_came_before(spark, monkeypatch):
    table = RollupTable(spark, tempfile.mkdtemp(prefix="headroom-ids-"))
    first = [(1, KEY, 1, 1, 100.0, 5.0), (2, KEY, 1, 2, 100.0, 7.0)]
    second = telemetry(spark, first[1:] + [(3, KEY, 1, 3, 100.0, 9.0)] * 2)
    kept, persist = [], type(second).persist
    table.merge(telemetry(spark, first), 0)
    monkeypatch.setattr(type(second), "persist", lambda df, *level: kept.append([tuple(r) for r in df.collect()]) or persist(df, *level))
    table.merge(second, 1)
    assert kept == [[(2,)]]  # not the rows of the batch
    assert [(r.n_samples, r.average) for r in table.read().collect()] == [(3, 7.0)]


def test_merging_rewrites_only_the_months_of_a_batch(spark):
    path = tempfile.mkdtemp(prefix="headroom-months-")
    table = RollupTable(spark, path)
    early, later = (1, KEY, 1, 1, 100.0, 5.0), (2, KEY, 50, 1, 100.0, 7.0)
    batches = [[early, later], [(3, KEY, 1, 4, 120.0, 9.0), early], [], [(4, OTHER, 50, 2, 100.0, -1.0)]]
    for batch_id, rows in enumerate(batches):
        table.merge(telemetry(spark, rows) if rows else telemetry(spark, [early]).limit(0), batch_id)
    written = [len([m for m in os.listdir(f"{path}/days/merge={i}") if m.startswith("month=")]) for i in range(4)]
    assert written == [2, 1, 0, 1]
    got = {(r.macdomain, r.n_samples, r.peak, r.average, r.capacity) for r in table.read().collect()}
    assert got == {(KEY[2], 2, 9.0, 7.0, 120.0), (KEY[2], 1, 7.0, 7.0, 100.0), (OTHER[2], 1, 0.0, -1.0, 100.0)}


def test_late_drop_days_are_whole_in_other_time_zones(spark):
    d = tempfile.mkdtemp(prefix="headroom-zone-")
    inbox = os.path.join(d, "inbox")
    deliver(spark, [(i, KEY, 5, hour, 100.0, value) for i, hour, value in ((1, 1, 90.0), (2, 12, 40.0), (3, 23, 41.0))], inbox, "b1")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        q = jobs.start_late_drop_rollup(telemetry_stream(spark, inbox + "/*"), os.path.join(d, "table"), os.path.join(d, "ckpt"))
        q.processAllAvailable()
        q.stop()
        assert [(r.peak, r.n_samples) for r in jobs.read_late_drop_rollup(spark, os.path.join(d, "table")).collect()] == [(90.0, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_folded_log_reads_like_the_whole_one(spark):
    path = tempfile.mkdtemp(prefix="headroom-fold-")
    write = batch_writer(path, ["k"], changes_only=True, fold_every=2)
    rows = lambda *values: spark.createDataFrame(values, "k string, v int")
    current = {}
    for batch_id, values in enumerate([[("a", 1), (None, 5)], [("a", 2), ("b", None)], [("a", 2), ("c", 1)], [("b", 3)], [(None, 6)]]):
        for _ in range(2):  # a batch may be replayed
            write(rows(*values), batch_id)
        current |= dict(values)
        assert {r.k: r.v for r in read_latest(spark, path, ["k"]).collect()} == current
    assert sorted(f for f in os.listdir(f"{path}/whole")) == ["batch_id=1", "batch_id=3"]
    assert [r.k for r in spark.read.parquet(f"{path}/updates/batch_id=2").collect()] == ["c"]  # "a" didn't change


def test_silent_series_alert_and_resume(spark):
    d = tempfile.mkdtemp(prefix="headroom-silent-")
    third = ("QZ16", "cm31.orvn", None)
    sent = lambda *rows: telemetry(spark, [(i, key, 0, 0, 100.0, 1.0) for i, (key, _) in enumerate(rows)]).drop("ingest_ts").join(
        spark.createDataFrame([(i, at) for i, (_, at) in enumerate(rows)], "sample_id long, at string"), "sample_id").withColumn(
        "ingest_ts", F.col("at").cast("timestamp_ntz")).drop("at")
    seen = []
    batches = [[(KEY, "2018-01-01 00:00:00"), (OTHER, "2018-01-01 00:00:00"), (third, "2018-01-01 00:00:01"), (OTHER, "2018-01-08 00:00:00")],
               [(OTHER, "2018-01-08 00:00:01")],  # KEY is silent for over a week now, the third series for exactly one
               [(third, "2018-01-08 00:00:01"), (KEY, "2018-01-09 00:00:00"), (KEY, "2018-01-20 00:00:00")]]
    for i, rows in enumerate(batches):
        sent(*rows).coalesce(1).write.parquet(f"{d}/inbox/b{i}")
        q = silence.start_silence_alerts(telemetry_stream(spark, f"{d}/inbox/*"), f"{d}/table", f"{d}/ckpt")
        q.processAllAvailable()
        q.stop()
        seen.append(sorted((r.phub, str(r.silent_since), str(r.resumed_at)) for r in silence.read_silence_alerts(spark, f"{d}/table").collect()))
    first = (KEY[0], "2018-01-01 00:00:00", "None")
    assert seen[:2] == [[], [first]]
    assert seen[2] == sorted([(KEY[0], "2018-01-01 00:00:00", "2018-01-09 00:00:00"), (KEY[0], "2018-01-09 00:00:00", "2018-01-20 00:00:00"),
                              (OTHER[0], "2018-01-08 00:00:01", "None"), (third[0], "2018-01-08 00:00:01", "None")])


def test_silence_is_told_to_the_microsecond_without_python(spark):
    d = tempfile.mkdtemp(prefix="headroom-silent-")
    start = "2018-01-01 00:00:00"
    for i, (key, at) in enumerate([(KEY, start), (OTHER, "2018-01-08 00:00:00"), (OTHER, "2018-01-08 00:00:00.000001")]):
        arrived = telemetry(spark, [(i, key, 0, 0, 100.0, 1.0)]).withColumn("ingest_ts", F.lit(at).cast("timestamp_ntz"))
        arrived.coalesce(1).write.parquet(f"{d}/inbox/{i}")
        q = silence.start_silence_alerts(telemetry_stream(spark, f"{d}/inbox/*"), f"{d}/table", f"{d}/ckpt")
        q.processAllAvailable()
        q.stop()
        alerts = silence.read_silence_alerts(spark, f"{d}/table").collect()
        assert [(r.phub, str(r.silent_since), r.resumed_at) for r in alerts] == [(KEY[0], start, None)] * (i == 2)
    plan = silence.series_arrivals(arrived, None)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
