"""Operator semantics on small hand-made rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from adpulse.functions.ratios import guarded_ratio
from adpulse.operators.merge import fold_batches, merge_publisher_summary, merge_summary
from adpulse.operators.summaries import campaign_summary, industry_summary, publisher_summary, hourly_stats
from adpulse.operators.enrich import enrich_events
from adpulse.schemas import CAMPAIGN_SUMMARY

from tests.builders import GOLDEN_RUN2, event, frame, ts


def test_guarded_ratio_cases(spark):
    df = spark.createDataFrame(
        [(1, 0), (1, None), (1, -4), (None, 0), (None, 4), (3, 4)], "n int, d int"
    ).select(guarded_ratio("n", "d").alias("r"))
    assert [r.r for r in df.collect()] == [0.0, 0.0, 0.0, 0.0, None, 0.75]


def test_means_are_of_row_ratios_not_ratio_of_sums(spark):
    out = campaign_summary(enrich_events(frame(spark, GOLDEN_RUN2[:2]))).collect()
    assert out[0].avg_ctr == pytest.approx(0.035)


def test_null_key_is_one_group_and_case_matters(spark):
    rows = [
        event("a", "2024-01-01 00:00:00", 1, 1, 10, 1, 0, 1, 5),
        event("b", "2024-01-01 00:00:00", 1, 1, 10, 1, 0, 1, 5, campaign_id=None),
        event("c", "2024-01-01 00:00:00", 1, 1, 10, 1, 0, 1, 5, campaign_id=None),
        event("d", "2024-01-01 00:00:00", 1, 1, 10, 1, 0, 1, 5, industry="forestry"),
        event("e", "2024-01-01 00:00:00", 1, 1, 10, 1, 0, 1, 5, industry=" Forestry"),
    ]
    df = frame(spark, rows)
    camp = {r.campaign_id: r.total_impressions for r in campaign_summary(enrich_events(df)).collect()}
    assert camp == {701: 30, None: 20}
    assert sorted(r.industry for r in industry_summary(df).collect()) == [" Forestry", "Forestry", "forestry"]


def test_totals_beyond_32_bits(spark):
    big = 2_000_000_000
    rows = [event(f"x{i}", "2024-01-01 00:00:00", 1, 1, big, 0, 0, 1, 5) for i in range(3)]
    out = campaign_summary(enrich_events(frame(spark, rows))).collect()
    assert out[0].total_impressions == 3 * big
    state = spark.createDataFrame([(701, 2**40, 1, 1, 0.1, 0.1, 0.1, 0.1)], CAMPAIGN_SUMMARY.schema())
    merged = merge_summary(state, campaign_summary(enrich_events(frame(spark, rows))), ["campaign_id"], CAMPAIGN_SUMMARY.additive)
    assert merged.collect()[0].total_impressions == 2**40 + 3 * big


def test_merge_null_sides(spark):
    schema = CAMPAIGN_SUMMARY.schema()
    state = spark.createDataFrame(
        [(1, 10, None, 5, 0.5, 0.5, 0.5, 0.5), (2, 7, 7, 7, 0.7, 0.7, 0.7, 0.7), (None, 1, 1, 1, 0.1, 0.1, 0.1, 0.1)], schema
    )
    delta = spark.createDataFrame(
        [(1, None, 3, 5, None, 0.9, 0.9, 0.9), (3, 1, 1, 1, 0.3, 0.3, 0.3, 0.3), (None, 2, 2, 2, 0.2, 0.2, 0.2, 0.2)], schema
    )
    out = {r.campaign_id: tuple(r)[1:] for r in merge_summary(state, delta, ["campaign_id"], CAMPAIGN_SUMMARY.additive).collect()}
    assert out[1] == (10, 3, 10, None, 0.9, 0.9, 0.9)
    assert out[2] == (7, 7, 7, 0.7, 0.7, 0.7, 0.7)
    assert out[3] == (1, 1, 1, 0.3, 0.3, 0.3, 0.3)
    assert out[None] == (3, 3, 3, 0.2, 0.2, 0.2, 0.2)


def test_publisher_with_two_names_in_one_batch(spark):
    rows = [
        event("a", "2024-01-01 00:00:00", 1, 1, 100, 10, 1, 1, 10, publisher_name="A"),
        event("b", "2024-01-01 00:00:00", 1, 1, 200, 10, 1, 1, 90, publisher_name="B"),
    ]
    batch = publisher_summary(enrich_events(frame(spark, rows)))
    assert batch.count() == 2
    empty = spark.createDataFrame([], batch.schema)
    merged = merge_publisher_summary(empty, batch).collect()
    assert len(merged) == 1
    assert merged[0].publisher_name == "B"
    assert merged[0].total_impressions == 300
    assert merged[0].avg_quality_score == 90.0


def test_stored_hour_is_used(spark):
    rows = [event("a", "2024-01-01 09:00:00", 1, 1, 100, 10, 1, 1, 10, hour=3)]
    assert [r.hour for r in hourly_stats(frame(spark, rows)).collect()] == [3]


def test_two_jobs_in_one_campaign(spark):
    rows = [
        event("a", "2024-01-01 00:00:00", 1, 1, 100, 10, 1, 1, 10),
        event("b", "2024-01-01 00:00:00", 1, 2, 50, 10, 1, 1, 10, campaign_id=701),
    ]
    out = campaign_summary(enrich_events(frame(spark, rows))).collect()
    assert [(r.campaign_id, r.total_impressions) for r in out] == [(701, 150)]


def test_fold_equals_one_shot_totals_for_any_split(spark):
    df = enrich_events(frame(spark, GOLDEN_RUN2)).withColumn("batch", F.pmod(F.xxhash64("event_id"), F.lit(3)))
    folded = {r.campaign_id: (r.total_impressions, r.total_clicks, r.total_applies) for r in fold_batches(df, "batch", CAMPAIGN_SUMMARY).collect()}
    once = {r.campaign_id: (r.total_impressions, r.total_clicks, r.total_applies) for r in campaign_summary(df).collect()}
    assert folded == once


def test_lookup_reports_null_and_unknown_ids(spark):
    from adpulse.operators.dimensions import attach_publisher

    rows = [
        event("a", "2024-01-01 00:00:00", 1, 1, 1, 0, 0, 1, 5, publisher_name="copied"),
        event("b", "2024-01-01 00:00:00", 99, 1, 1, 0, 0, 1, 5),
        event("c", "2024-01-01 00:00:00", None, 1, 1, 0, 0, 1, 5),
    ]
    dims = spark.createDataFrame([(1, "Dimension name", "HIGH", None, 1, 2)], "publisher_id long, publisher_name string, traffic_tier string, quality_tier string, bid_lo int, bid_hi int")
    lookup = attach_publisher(frame(spark, rows), dims)
    matched = lookup.matched.collect()
    assert [(r.event_id, r.publisher_name, r.publisher_traffic, r.publisher_quality) for r in matched] == [("a", "Dimension name", "HIGH", None)]
    assert sorted(r.event_id for r in lookup.unmatched.collect()) == ["b", "c"]


def test_keyed_event_table_versions(spark):
    from adpulse.session import new_work_dir
    from adpulse.sources.sinks import KeyedEventTable

    table = KeyedEventTable(spark, new_work_dir(spark, "test-keyed"))
    first = frame(spark, [event("a", "2024-01-05 00:00:00", 1, 1, 100, 10, 1, 1, 10), event("a", "2024-01-04 00:00:00", 1, 1, 5, 1, 0, 1, 10)])
    second = frame(spark, [event("a", "2024-01-01 00:00:00", 1, 1, 7, 1, 0, 1, 10), event("b", "2024-01-01 00:00:00", 1, 1, 1, 0, 0, 1, 10)])
    assert table.load(first) == 1
    assert {r.event_id: r.impressions for r in table.read().collect()} == {"a": 100}
    assert table.load(second) == 2
    assert {r.event_id: r.impressions for r in table.read().collect()} == {"a": 7, "b": 1}
    assert {r.event_id: r.impressions for r in table.read(1).collect()} == {"a": 100}
    third = frame(spark, [event("b", "2024-01-09 00:00:00", 1, 1, 9, 0, 0, 1, 10)])
    assert table.load(third) == 3
    assert {r.event_id: r.impressions for r in table.read().collect()} == {"a": 7, "b": 9}
    assert {r.event_id: r.impressions for r in table.read(2).collect()} == {"a": 7, "b": 1}


def test_a_load_rewrites_only_the_buckets_it_touches(spark):
    from adpulse.session import new_work_dir
    from adpulse.sources.sinks import KeyedEventTable

    table = KeyedEventTable(spark, new_work_dir(spark, "test-buckets"), n_buckets=8)
    table.load(frame(spark, [event(f"e{i}", "2024-01-05 00:00:00", 1, 1, i, 1, 1, 1, 10) for i in range(100)]))
    before = {f for f in table.read().inputFiles()}
    table.load(frame(spark, [event("e7", None, 1, 1, -7, 1, 1, 1, 10)] * 50))
    after = {f for f in table.read().inputFiles()}
    assert len(before - after) == len(after - before) == 1
    assert {r.event_id: r.impressions for r in table.read().collect()} == {f"e{i}": i if i != 7 else -7 for i in range(100)}
    assert "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError, match="8 buckets"):
        KeyedEventTable(spark, table.root, n_buckets=4).read()


def test_a_load_that_died_before_its_manifest_entry_leaves_no_trace(spark, monkeypatch):
    from adpulse.session import new_work_dir
    from adpulse.sources.sinks import KeyedEventTable

    table = KeyedEventTable(spark, new_work_dir(spark, "test-buckets"), n_buckets=4)
    table.load(frame(spark, [event("a", "2024-01-05 00:00:00", 1, 1, 1, 1, 1, 1, 10)]))
    second = frame(spark, [event(i, "2024-01-05 00:00:00", 1, 1, 2, 1, 1, 1, 10) for i in "abc"])
    create = spark.createDataFrame

    def lost(rows, schema=None, **kwargs):
        if schema is KeyedEventTable.MANIFEST and rows:
            raise RuntimeError("lost")
        return create(rows, schema, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lost)
        with pytest.raises(RuntimeError, match="lost"):
            table.load(second)
    assert {r.event_id: r.impressions for r in table.read().collect()} == {"a": 1}
    assert table.load(second) == 2
    assert {r.event_id: r.impressions for r in table.read().collect()} == {"a": 2, "b": 2, "c": 2}


def test_ledger_segments_are_found_by_binary_search(spark):
    import bisect

    from adpulse.operators.ledger import segment

    for cuts in ([], [5], [-3, 0, 4], list(range(0, 100, 7))):
        rows = spark.range(-5, 110).select("id", segment(F.col("id"), cuts).alias("at")).collect()
        assert [r["at"] for r in rows] == [bisect.bisect_left(cuts, r["id"]) for r in rows]
    assert spark.range(1).select(segment(F.lit(None).cast("long"), [1, 2]).alias("at")).first()["at"] == 0


def test_runs_whose_checkpoint_moved_back_share_rows(spark):
    from adpulse.operators.ledger import run_ledger

    runs = [(1, "committed", "2024-01-03"), (2, "failed", None), (3, "committed", "2024-01-01"), (4, "committed", "2024-01-04"), (5, "committed", "2024-01-04")]
    runs = spark.createDataFrame([(i, ts("2024-01-09"), None, s, ts(d) if d else None) for i, s, d in runs], "run_id long, started_at timestamp, finished_at timestamp, status string, last_ts timestamp")
    events = [event(str(i), d, 1, 1, 10**i, 1, 1, 1, 10) for i, d in enumerate([None, "2024-01-01", "2024-01-02", "2024-01-04", "2024-01-05"])]
    found = {r.run_id: (r.n_rows, r.total_impressions) for r in run_ledger(runs, frame(spark, events)).collect()}
    assert found == {1: (3, 111), 2: (0, 0), 3: (0, 0), 4: (2, 1100), 5: (0, 0)}
    assert {r.n_rows for r in run_ledger(runs.where("status = 'failed'"), frame(spark, events)).collect()} == {0}


def test_salted_lookup_equals_broadcast_lookup(spark):
    from adpulse.operators.dimensions import lookup_join

    facts = spark.range(5000).select(
        F.concat(F.lit("e"), F.col("id").cast("string")).alias("event_id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") < 3000, F.lit(7)).otherwise(F.col("id") % 50).cast("long").alias("job_id"),
    )
    dim = spark.range(40).select(F.col("id").alias("job_id"), (F.col("id") * 10).alias("campaign_id"))
    plain = lookup_join(facts, dim, "job_id")
    salted = lookup_join(facts, dim, "job_id", max_rows=10, hot_min_rows=500)
    assert "BroadcastHashJoin" in salted._jdf.queryExecution().executedPlan().toString()
    key = lambda r: r.event_id
    assert sorted(plain.collect(), key=key) == sorted(salted.select(*plain.columns).collect(), key=key)
    assert salted.count() == 5000
    cold = lookup_join(facts, dim, "job_id", max_rows=10, hot_min_rows=100_000)
    assert sorted(cold.select(*plain.columns).collect(), key=key) == sorted(plain.collect(), key=key)


def test_append_and_conform_sinks(spark):
    from adpulse.session import new_work_dir
    from adpulse.sources.sinks import append_enriched_events, conform_serving_table

    path = new_work_dir(spark, "test-append")
    enriched = enrich_events(frame(spark, GOLDEN_RUN2[:2]))
    append_enriched_events(enriched, path)
    append_enriched_events(enriched, path)
    assert spark.read.parquet(path).count() == 4
    narrow = campaign_summary(enriched).withColumn("total_clicks", F.col("total_clicks").cast("int"))
    assert dict(conform_serving_table(narrow, "campaign_summary").dtypes)["total_clicks"] == "bigint"
    with pytest.raises(ValueError):
        conform_serving_table(narrow.drop("avg_roi"), "campaign_summary")


def test_label_normalisation_trims_unicode_white_space(spark):
    from adpulse.functions.labels import normalise_label

    df = spark.createDataFrame([("  IT\t",), (" it　",), ("I T",), (None,)], "x string")
    assert [r.n for r in df.select(normalise_label("x").alias("n")).collect()] == ["it", "it", "i t", None]


def test_spec_columns_are_unique_and_match_schemas():
    from adpulse.plans.dashboard import DASHBOARD_SPECS
    from adpulse.schemas import SUMMARY_SPECS

    for spec in DASHBOARD_SPECS:
        assert len(spec.columns) == len(set(spec.columns)), spec.name
    for spec in SUMMARY_SPECS:
        assert [f.name for f in spec.schema().fields] == list(spec.columns), spec.name


def test_a_load_leaves_most_stored_rows_unshuffled(spark):
    from adpulse.session import new_work_dir
    from adpulse.sources.sinks import KeyedEventTable

    table = KeyedEventTable(spark, new_work_dir(spark, "test-copied"))
    stored = frame(spark, [event(i, None, 1, 1, 1, 1, 1, 1, 10) for i in ("a", "b", "c", None)])
    copied, others = table._without(stored, frame(spark, [event(i, None, 1, 1, 2, 1, 1, 1, 10) for i in ("b", "b", None, "d")]))
    assert sorted(r.event_id for r in copied.union(others).collect()) == ["a", "c"]
    plan = copied._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "hashpartitioning" not in copied._jdf.queryExecution().executedPlan().toString()
