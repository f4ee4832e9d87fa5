"""Properties of the merge and the stream sink, on generated small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.operators.enrich import enrich_events
from adpulse.operators.merge import fold_batches
from adpulse.operators.summaries import campaign_summary, split_sets, summarize_sets
from adpulse.plans.store import ServingStore
from adpulse.schemas import CAMPAIGN_SUMMARY, SUMMARY_SPECS
from adpulse.session import new_work_dir
from adpulse.streaming.refresh import RefreshBatch

from tests.builders import event, frame

# Made-up events: (publisher, job, impressions, clicks, applications, bid, batch).
ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3]),
        st.sampled_from([1, 2, 3]),
        st.one_of(st.none(), st.integers(-5, 5000)),
        st.integers(0, 200),
        st.integers(0, 30),
        st.integers(1, 40),
        st.integers(1, 4),
    ),
    min_size=1,
    max_size=25,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def build(spark, rows):
    events = [
        dict(event(f"e{i}", "2024-01-01 00:00:00", p, j, imp, clk, app, bid, 50), batch=b)
        for i, (p, j, imp, clk, app, bid, b) in enumerate(rows)
    ]
    df = frame(spark, [{k: v for k, v in e.items() if k != "batch"} for e in events])
    batches = spark.createDataFrame([(e["event_id"], e["batch"]) for e in events], "event_id string, batch int")
    return enrich_events(df).join(batches, on="event_id")


@SETTINGS
@given(rows=ROWS)
def test_folded_totals_equal_one_shot_and_averages_come_from_last_batch(spark, rows):
    df = build(spark, rows)
    folded = {r.campaign_id: r for r in fold_batches(df, "batch", CAMPAIGN_SUMMARY).collect()}
    once = {r.campaign_id: r for r in campaign_summary(df).collect()}
    assert folded.keys() == once.keys()
    for k in once:
        assert (folded[k].total_impressions, folded[k].total_clicks, folded[k].total_applies) == (
            once[k].total_impressions,
            once[k].total_clicks,
            once[k].total_applies,
        )
    last = df.groupBy("campaign_id").agg(F.max("batch").alias("b"))
    last_rows = df.join(last, on="campaign_id").where(F.col("batch") == F.col("b"))
    expected = {r.campaign_id: r.avg_ctr for r in campaign_summary(last_rows).collect()}
    for k, v in expected.items():
        got = folded[k].avg_ctr
        assert (got is None and v is None) or abs(got - v) < 1e-12


@SETTINGS
@given(rows=ROWS)
def test_clicks_agree_across_all_five_summaries(spark, rows):
    wide = summarize_sets(build(spark, rows))
    totals = set()
    for spec in SUMMARY_SPECS:
        col = "total_clicks" if "total_clicks" in spec.columns else "clicks"
        totals.add(split_sets(wide, spec).agg(F.sum(col)).first()[0])
    assert len(totals) == 1


def test_replayed_stream_epoch_is_applied_once(spark):
    store = ServingStore(spark, new_work_dir(spark, "test-epochs"))
    sink = RefreshBatch(store, "progress-1")
    batch = frame(spark, [event("a", "2024-01-01 00:00:00", 1, 1, 100, 10, 1, 2, 50)])
    sink(batch, 0)
    sink(batch, 0)
    sink(frame(spark, [event("b", "2024-01-02 00:00:00", 1, 1, 50, 5, 1, 2, 50)]), 1)
    sink(batch, 1)
    state = store.read_table("campaign_summary").collect()
    assert [(r.campaign_id, r.total_impressions) for r in state] == [(701, 150)]
    assert sorted(r.event_id for r in store.event_log().collect()) == ["a", "b"]
    other = RefreshBatch(store, "progress-2")
    other(frame(spark, [event("c", "2024-01-03 00:00:00", 1, 1, 1, 0, 0, 2, 50)]), 0)
    assert sorted(r.event_id for r in store.event_log().collect()) == ["a", "b", "c"]


# Made-up summary rows: (campaign key, a total, an average); nulls included.
SUMMARY_ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.integers(0, 10**12)), st.one_of(st.none(), st.floats(0, 1))),
    max_size=8,
)


def _unique_keys(rows):
    seen, out = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def _python_merge(state, delta):
    out = {k: [t, a] for k, t, a in state}
    for k, t, a in delta:
        if k in out:
            old = out[k][0]
            out[k] = [old if t is None else (t if old is None else old + t), a]
        else:
            out[k] = [t, a]
    return {k: tuple(v) for k, v in out.items()}


@SETTINGS
@given(state=SUMMARY_ROWS, delta=SUMMARY_ROWS)
def test_merge_matches_a_brute_force_merge(spark, state, delta):
    from adpulse.operators.merge import merge_summary

    state, delta = _unique_keys(state), _unique_keys(delta)
    schema = "k long, total long, avg double"
    merged = merge_summary(spark.createDataFrame(state, schema), spark.createDataFrame(delta, schema), ["k"], ["total"])
    got = {r.k: (r.total, r.avg) for r in merged.collect()}
    assert got == _python_merge(state, delta)


@SETTINGS
@given(rows=ROWS)
def test_one_pass_fold_equals_batch_by_batch_merges(spark, rows):
    from adpulse.operators.merge import merge_campaign_summary

    df = build(spark, rows)
    folded = {r.campaign_id: tuple(r) for r in fold_batches(df, "batch", CAMPAIGN_SUMMARY).collect()}
    state = spark.createDataFrame([], CAMPAIGN_SUMMARY.schema())
    for b in sorted({r[-1] for r in rows}):
        state = merge_campaign_summary(state, campaign_summary(df.where(F.col("batch") == b)))
    stepwise = {r.campaign_id: tuple(r) for r in state.collect()}
    assert folded.keys() == stepwise.keys()
    for k in folded:
        for x, y in zip(folded[k], stepwise[k]):
            assert (x is None and y is None) or x == y or abs(x - y) < 1e-12
