"""The checkpointed refresh over a hand-made two-run history, and its recovery."""

import os

import pytest

from adpulse.operators.checkpoint import micros_of
from adpulse.plans.incremental import run_incremental
from adpulse.plans.store import ServingStore
from adpulse.session import new_work_dir

from tests.builders import GOLDEN_RUN1, GOLDEN_RUN2, event, frame, ts


def rows(df, n_keys=1):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r[:n_keys]))


def approx(actual, expected):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(y, float):
                assert x == pytest.approx(y, abs=1e-9), (a, e)
            else:
                assert x == y, (a, e)


@pytest.fixture()
def store(spark):
    return ServingStore(spark, new_work_dir(spark, "test-refresh"))


def test_two_runs_then_a_rerun(spark, store):
    r1 = run_incremental(store, frame(spark, GOLDEN_RUN1))
    assert r1.status == "committed"
    assert store.status().checkpoint.ts_micros == micros_of(ts("2024-01-01 10:00:00"))
    approx(
        rows(store.read_table("campaign_summary")),
        [(701, 1500, 60, 5, 0.035, 11.0, 10.0, 0.025), (702, 50, 0, 0, 0.0, 0.0, 0.0, 0.0)],
    )

    r2 = run_incremental(store, frame(spark, GOLDEN_RUN2))
    assert r2.status == "committed"
    assert store.status().checkpoint.ts_micros == micros_of(ts("2024-01-07 23:59:59"))
    approx(
        rows(store.read_table("campaign_summary")),
        [
            (701, 3500, 100, 13, 0.02, 4.0, 20.0, 0.05),
            (702, 50, 0, 0, 0.0, 0.0, 0.0, 0.0),
            (703, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    approx(
        rows(store.read_table("publisher_summary")),
        [
            (1, "Quayside Board", 3000, 90, 13, 40.0, 0.02, 4.0, 20.0, 0.05),
            (2, "Northlight", 500, 10, 0, 85.0, 0.0, 0.0, 0.0, 0.0),
            (3, "Vacancy Herald", 50, 0, 0, 80.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    approx(rows(store.read_table("industry_summary")), [("Ceramics", 0, 0, 80.0), ("Forestry", 100, 13, 40.0), ("Theatre", 0, 0, 85.0)])
    approx(rows(store.read_table("hourly_stats")), [(9, 3500, 100, 13), (10, 50, 0, 0), (23, 0, 0, 0)])
    approx(rows(store.read_table("daily_stats")), [(1, 60, 5), (7, 40, 8)])
    assert sorted(r.event_id for r in store.event_log().collect()) == ["e1", "e2", "e3", "e4", "e5"]

    approx(
        rows(store.read_table("campaign_summary", version=r1.run_id)),
        [(701, 1500, 60, 5, 0.035, 11.0, 10.0, 0.025), (702, 50, 0, 0, 0.0, 0.0, 0.0, 0.0)],
    )

    before = store.status()
    r3 = run_incremental(store, frame(spark, GOLDEN_RUN2))
    assert r3.status == "empty"
    assert store.status() == before


class Boom(RuntimeError):
    pass


@pytest.mark.parametrize("fail_at", ["event_log", "serving_tables", "commit"])
def test_failed_run_then_rerun_equals_clean_run(spark, fail_at):
    clean = ServingStore(spark, new_work_dir(spark, "test-clean"))
    retried = ServingStore(spark, new_work_dir(spark, "test-retried"))
    for s in (clean, retried):
        run_incremental(s, frame(spark, GOLDEN_RUN1))

    def fail(step):
        if step == fail_at:
            raise Boom(step)

    with pytest.raises(Boom):
        run_incremental(retried, frame(spark, GOLDEN_RUN2), on_write=fail)
    run_incremental(retried, frame(spark, GOLDEN_RUN2))
    run_incremental(clean, frame(spark, GOLDEN_RUN2))
    for name in ("campaign_summary", "publisher_summary", "industry_summary", "hourly_stats", "daily_stats"):
        assert rows(retried.read_table(name), 2) == rows(clean.read_table(name), 2), name
    assert sorted(r.event_id for r in retried.event_log().collect()) == ["e1", "e2", "e3", "e4", "e5"]
    assert retried.status().checkpoint == clean.status().checkpoint


def test_null_time_is_taken_only_without_a_checkpoint(spark, store):
    first = [dict(GOLDEN_RUN1[0]), dict(GOLDEN_RUN1[1], event_id="n1", ts=None, hour=None, day_of_week=None)]
    run_incremental(store, frame(spark, first))
    assert sorted(r.event_id for r in store.event_log().collect()) == ["e1", "n1"]
    second = first + [dict(GOLDEN_RUN1[1], event_id="n2", ts=None, hour=None, day_of_week=None), GOLDEN_RUN2[3]]
    run_incremental(store, frame(spark, second))
    assert sorted(r.event_id for r in store.event_log().collect()) == ["e1", "e4", "n1"]


def test_one_microsecond_after_checkpoint_on_a_non_utc_session(spark, store):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        run_incremental(store, frame(spark, GOLDEN_RUN1))
        late = dict(GOLDEN_RUN1[2], event_id="m1", ts=ts("2024-01-01 10:00:00.000001"))
        run_incremental(store, frame(spark, GOLDEN_RUN1 + [late]))
        run_incremental(store, frame(spark, GOLDEN_RUN1 + [late]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r.event_id for r in store.event_log().collect()) == ["e1", "e2", "e3", "m1"]


def test_row_landing_during_a_run_waits_for_the_next_run(spark, store):
    source = new_work_dir(spark, "test-landing")
    frame(spark, GOLDEN_RUN1).write.parquet(source)
    late_arrival = event("x1", "2024-01-02 12:00:00", 1, 1, 700, 7, 1, 2, 50)

    def land_mid_run(step):
        if step == "event_log":
            frame(spark, [late_arrival]).write.mode("append").parquet(source)

    from adpulse.sources.tables import scan_tracking

    run_incremental(store, scan_tracking(spark, source), on_write=land_mid_run)
    assert sorted(r.event_id for r in store.event_log().collect()) == ["e1", "e2", "e3"]
    assert store.status().checkpoint.ts_micros == micros_of(ts("2024-01-01 10:00:00"))
    hourly = {r.hour: r.impressions for r in store.read_table("hourly_stats").collect()}
    assert hourly == {9: 1500, 10: 50}
    run_incremental(store, scan_tracking(spark, source))
    assert sorted(r.event_id for r in store.event_log().collect()) == ["e1", "e2", "e3", "x1"]
    assert {r.hour: r.impressions for r in store.read_table("hourly_stats").collect()} == {9: 1500, 10: 50, 12: 700}


def test_a_run_writes_only_the_keys_of_its_batch(spark, store):
    run_incremental(store, frame(spark, GOLDEN_RUN1))
    report = run_incremental(store, frame(spark, GOLDEN_RUN2))
    written = spark.read.parquet(store.run_path("deltas", report.run_id))
    assert {r.campaign_id for r in written.where("summary = 'campaign_summary'").collect()} == {701, 703}
    assert {r.campaign_id for r in store.read_table("campaign_summary").collect()} == {701, 702, 703}
    assert not os.path.exists(os.path.join(store.root, "tables"))


def test_reads_before_and_after_full_copies_agree(spark):
    plain = ServingStore(spark, new_work_dir(spark, "test-plain"), full_copy_every=100)
    copied = ServingStore(spark, new_work_dir(spark, "test-copied"), full_copy_every=2)

    def state(store, version):
        return sorted(map(str, store.read_wide(version).collect()))

    events = []
    for day in range(1, 4):
        same_id = dict(event(f"a{day}", f"2024-01-0{day} 09:00:00", 1, 1, 128 * day, 16, day, 2, 30), publisher_name=f"name {day % 3}")
        events += [same_id, event(f"b{day}", f"2024-01-0{day} 10:00:00", day % 3 or None, day % 3 + 1, None, day, 0, 1, None)]
        for store in (plain, copied):
            run_incremental(store, frame(spark, events))
    assert copied._parts(3) == (2, [3]) and plain._parts(3) == (None, [1, 2, 3])
    before = state(plain, 2), state(plain, 3)
    assert (state(copied, 2), state(copied, 3)) == before
    plain.write_full_copy()
    assert plain._parts(3) == (3, [])
    assert (state(plain, 2), state(plain, 3)) == before
