"""The generator: funnel shares, invariants, and independence from partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators.generate import dense_index, generate_tracking
from adpulse.sources.tables import read_named

N = 200_000


@pytest.fixture(scope="module")
def dims(spark, sf001):
    return read_named(spark, sf001, "publishers"), read_named(spark, sf001, "job_posts")


@pytest.fixture(scope="module")
def generated(spark, dims):
    pubs, jobs = dims
    return generate_tracking(spark, pubs, jobs, N, seed=7, start_micros=1_756_684_800_000_000).cache()


def test_shares_and_invariants(generated, dims):
    pubs, jobs = dims
    n_pub, n_job = pubs.count(), jobs.count()
    stats = generated.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("event_id").alias("ids"),
        F.avg((F.col("device") == "mobile").cast("double")).alias("mobile"),
        F.max(F.col("publisher_id")).alias("pmax"),
        F.sum((F.col("cost") != F.col("clicks") * F.col("bid")).cast("int")).alias("bad_cost"),
        F.sum((F.col("clicks") > F.col("impressions") * 0.08).cast("int")).alias("bad_clicks"),
        F.sum((F.col("apply_count") > F.col("clicks") * 0.25).cast("int")).alias("bad_applies"),
        F.min("quality_score").alias("qmin"),
        F.max("quality_score").alias("qmax"),
    ).first()
    assert stats.n == N and stats.ids == N
    assert abs(stats.mobile - 0.75) < 0.01
    assert stats.bad_cost == 0 and stats.bad_clicks == 0 and stats.bad_applies == 0
    assert 0 <= stats.qmin and stats.qmax <= 100
    shares = generated.groupBy("publisher_id").count().collect()
    assert len(shares) == n_pub
    assert max(abs(r["count"] / N - 1 / n_pub) for r in shares) < 0.01
    jobs_seen = generated.select("job_id").distinct().count()
    assert jobs_seen == n_job


def test_ranges_follow_tiers(generated):
    bad = generated.where(
        ((F.col("publisher_traffic") == "HIGH") & ~F.col("impressions").between(500, 4000))
        | ((F.col("publisher_traffic") == "MED") & ~F.col("impressions").between(200, 1200))
        | (~F.col("publisher_traffic").isin("HIGH", "MED") & ~F.col("impressions").between(50, 400))
    ).count()
    assert bad == 0
    means = {r.publisher_quality: r.m for r in generated.groupBy("publisher_quality").agg(F.avg("quality_score").alias("m")).collect()}
    # Flooring a normal draw lowers the mean by about one half.
    assert means["HIGH"] == pytest.approx(84.5, abs=1.0)
    assert means["LOW"] == pytest.approx(29.5, abs=1.0)


def test_same_seed_same_rows_whatever_the_partitioning(spark, dims):
    pubs, jobs = dims
    def digest(parts):
        df = generate_tracking(spark, pubs, jobs, 20_000, seed=3, start_micros=0, num_partitions=parts)
        return df.select(F.sum(F.xxhash64(*df.columns) % 1000003).alias("h")).first().h
    assert digest(1) == digest(7)


def test_dense_index_is_a_rank(spark):
    df = spark.range(0, 1000, 1, 9).select((F.col("id") * 7 % 1000).alias("k"))
    idx = dense_index(df, "k")
    assert [r.k for r in idx.orderBy("idx").collect()] == sorted(r.k for r in df.collect())
    assert [r.idx for r in idx.orderBy("idx").collect()] == list(range(1000))


def test_job_fixture_exists(sf001):
    assert os.path.exists(os.path.join(sf001, "job_posts.parquet"))


def test_dense_index_ignores_repeats_and_nulls(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (None,), (2,)], "k long")
    assert [(r.k, r.idx) for r in dense_index(df, "k").orderBy("idx").collect()] == [(1, 0), (2, 1), (3, 2)]


def test_generating_needs_both_dimensions(spark, dims):
    pubs, jobs = dims
    with pytest.raises(ValueError):
        generate_tracking(spark, pubs, jobs.limit(0), 10, seed=1, start_micros=0)
