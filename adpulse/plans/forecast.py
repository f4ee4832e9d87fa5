"""Forecast of the clicks that an advert placement brings, learnt from past traffic."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import hour_utc, iso_weekday_utc
from adpulse.functions.labels import normalise_label

#: Ids and labels are hashed into this many features, so the model's size doesn't grow with the number of jobs.
FEATURES = 1 << 16

#: An id needs about this many past events before its own clicks outweigh the average.
PRIOR_EVENTS = 20

_IDS = ("publisher_id", "job_id", "campaign_id")
_LABELS = ("publisher_traffic", "publisher_quality", "industry", "location", "device")


def _known_beforehand(events: DataFrame) -> DataFrame:
    """event_id, clicks and what is known of a placement before it runs; a null counts for nothing in the model."""
    ids = [F.col(c).cast("string").alias(f"at_{c}") for c in _IDS]
    labels = [normalise_label(c).alias(f"at_{c}") for c in _LABELS]
    times = [hour_utc("ts").cast("string").alias("at_hour"), iso_weekday_utc("ts").cast("string").alias("at_weekday")]
    return events.select("event_id", "clicks", *ids, *labels, *times, F.col("bid").cast("string").alias("at_bid"))


def train_click_forecast(past: DataFrame, path: str) -> bool:
    """Fit a model to past events with known clicks and save it under `path`; false, and nothing saved, if there are none."""
    rows = _known_beforehand(past.where("clicks IS NOT NULL")).checkpoint()
    n = rows.count()
    if not n:
        return False
    hasher = FeatureHasher(inputCols=[c for c in rows.columns if c.startswith("at_")], outputCol="features", numFeatures=FEATURES)
    model = LinearRegression(labelCol="clicks", predictionCol="forecast", solver="l-bfgs", maxIter=50, regParam=PRIOR_EVENTS / n, standardization=False)
    Pipeline(stages=[hasher, model]).fit(rows).write().save(path)
    return True


def forecast_clicks(placements: DataFrame, path: str) -> DataFrame:
    """event_id, clicks as stored and predicted_clicks, by the model saved under `path`; never null or negative.

    Publishers, jobs and labels that the model has not seen count as average ones. The clicks, impressions,
    applications and cost of the placements themselves are not used.
    """
    found = PipelineModel.load(path).transform(_known_beforehand(placements))
    return found.select("event_id", "clicks", F.greatest("forecast", F.lit(0.0)).alias("predicted_clicks"))
