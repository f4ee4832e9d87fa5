"""A refresh with corrections keeps the totals right, whatever was counted before."""

import pytest
from pyspark.sql import functions as F

from adpulse.jobs.streams import corrected_totals
from adpulse.plans.corrections import refresh_with_corrections, versions_to_compare
from adpulse.plans.incremental import run_incremental
from adpulse.plans.store import ServingStore
from adpulse.session import new_work_dir
from adpulse.streaming.refresh import RefreshBatch, read_tracking_stream, run_stream_to_end

from tests.builders import event, frame


def _totals(store):
    return {r.campaign_id: (r.total_impressions, r.total_clicks, r.total_applies) for r in store.read_table("campaign_summary").collect()}


# Made-up events: b is sent again with other counts and for another job, c arrives late.
FIRST = [event("a", "2024-01-02 09:00:00", 1, 1, 100, 10, 1, 2, 30), event("b", "2024-01-03 09:00:00", 2, 1, 200, 20, 2, 2, 30)]
SECOND = [event("b", "2024-01-03 09:00:00", 2, 2, 150, 15, 1, 2, 30), event("c", "2024-01-01 09:00:00", 3, 1, 10, 1, 0, 2, 30)]


def test_replaced_versions_are_withdrawn_and_late_events_added(spark):
    store = ServingStore(spark, new_work_dir(spark, "test-corrections"))
    first, second = frame(spark, FIRST), frame(spark, SECOND)
    assert refresh_with_corrections(store, [first]).status == "committed"
    assert _totals(store) == {701: (300, 30, 3)}
    checkpoint = store.status().checkpoint.ts_micros

    report = refresh_with_corrections(store, [first, second])
    assert report.status == "committed"
    assert _totals(store) == {701: (110, 11, 1), 702: (150, 15, 1)}
    assert store.status().checkpoint.ts_micros == checkpoint

    again = refresh_with_corrections(store, [first, second])
    assert again.status == "empty"
    assert store.status().state_version == report.run_id


def test_a_late_event_does_not_move_the_checkpoint_back(spark):
    store = ServingStore(spark, new_work_dir(spark, "test-corrections"))
    refresh_with_corrections(store, [frame(spark, FIRST)])
    before = store.status().checkpoint.ts_micros
    refresh_with_corrections(store, [frame(spark, FIRST), frame(spark, SECOND[1:])])
    assert store.status().checkpoint.ts_micros == before


def test_a_run_that_died_before_its_commit_leaves_no_trace(spark, monkeypatch):
    store = ServingStore(spark, new_work_dir(spark, "test-corrections"))
    first, second = frame(spark, FIRST), frame(spark, SECOND)
    refresh_with_corrections(store, [first])

    def lost(*args, **kwargs):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", lost)
        with pytest.raises(RuntimeError, match="lost"):
            refresh_with_corrections(store, [first, second])
    assert _totals(store) == {701: (300, 30, 3)}
    refresh_with_corrections(store, [first, second])
    assert _totals(store) == {701: (110, 11, 1), 702: (150, 15, 1)}


def test_totals_counted_without_versions_are_not_corrected(spark):
    store = ServingStore(spark, new_work_dir(spark, "test-corrections"))
    run_incremental(store, frame(spark, FIRST))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh_with_corrections(store, [frame(spark, SECOND)])


def test_only_versions_of_changed_events_are_compared_whole(spark):
    old = frame(spark, [event(f"e{i}", "2024-01-02 09:00:00", 1, 1, i, 1, 1, 2, 30) for i in range(3000)])
    new = frame(spark, [event(f"e{i}", "2024-01-02 09:00:00", 1, 1, i if i % 100 else -i, 1, 1, 2, 30) for i in range(2000)])
    counted, loads = versions_to_compare(old.withColumn("run_id", F.lit(1)), [new])
    assert {f"e{i}" for i in range(100, 2000, 100)} <= {r.event_id for r in counted.collect()}
    assert counted.count() < 30 and loads[0].count() < 30


def test_versions_that_tie_in_time_are_compared_whole(spark):
    # Made up: the counted row is the lesser of two tied ones, and its hash may be the greater.
    for low, high in ((1, 2), (3, 4), (5, 6), (7, 8)):
        store = ServingStore(spark, new_work_dir(spark, "test-corrections"))
        tied = [event("a", "2024-01-02 09:00:00", 1, 1, n, 1, 1, 2, 30) for n in (low, high)]
        refresh_with_corrections(store, [frame(spark, tied[:1])])
        refresh_with_corrections(store, [frame(spark, tied)])
        assert _totals(store) == {701: (high, 1, 1)}


def test_a_campaign_that_only_lost_events_keeps_its_averages(spark):
    store = ServingStore(spark, new_work_dir(spark, "test-corrections"))
    refresh_with_corrections(store, [frame(spark, FIRST)])
    before = {r.campaign_id: r.avg_ctr for r in store.read_table("campaign_summary").collect()}
    refresh_with_corrections(store, [frame(spark, [dict(FIRST[1], campaign_id=702)])])
    assert _totals(store) == {701: (100, 10, 1), 702: (200, 20, 2)}
    assert {r.campaign_id: r.avg_ctr for r in store.read_table("campaign_summary").collect()} == {701: before[701], 702: 0.1}


def test_streamed_events_count_once_in_any_order_and_after_a_restart(spark):
    root = new_work_dir(spark, "test-corrected-stream")
    store = ServingStore(spark, f"{root}/store", full_copy_every=3)
    # Made-up events: a is sent three times, its newest version first; b moves to another campaign; n has no time.
    newest = event("a", "2024-01-09 09:00:00", 1, 1, 100, 10, 1, 2, 30)
    older = [event("a", f"2024-01-0{d} 09:00:00", 2, 2, 7, 7, 7, 2, 30) for d in (1, 2)]
    b, moved = event("b", "2024-01-03 09:00:00", 2, 3, 200, 20, 2, 2, 30), event("b", "2024-01-04 09:00:00", 2, 1, 150, None, 1, 2, 30)
    untimed = event("n", None, 2, 2, 5, 1, 0, 2, 30)
    for part in ([newest, b], [older[0], b, untimed], [moved, older[1], untimed]):
        frame(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = read_tracking_stream(spark, f"{root}/landing", max_files_per_trigger=1)
        run_stream_to_end(stream, store, f"{root}/progress", corrections=True)
    expected = {(701, 2, 250, 10, 2), (702, 1, 5, 1, 0)}
    assert {tuple(r) for r in corrected_totals(store).collect()} == expected
    RefreshBatch(store, f"{root}/progress", corrections=True)(frame(spark, [b]), 2)  # replayed
    assert {tuple(r) for r in corrected_totals(store).collect()} == expected
