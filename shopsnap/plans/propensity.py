"""A 7-day purchase propensity model trained on past snapshots.

Training rows are the snapshots of several past run dates, each labelled 1
when the customer placed an order in the ``horizon_days`` after that date.
Only dates whose label window closes by the scoring date are used, so the
model never sees an outcome that was unknown when scoring.  A logistic
regression from Spark MLlib (distributed L-BFGS over standardized features)
then scores every customer of the scoring date's snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.contract import FEATURE_COLUMNS
from shopsnap.functions import cutoff, parse_run_date
from shopsnap.plans import snapshot as snap
from shopsnap.session import materialize
from shopsnap.sources.tables import Sources

MODEL_FEATURES = list(FEATURE_COLUMNS)


def training_dates(score_date: str, weeks: int = 8, horizon_days: int = 7) -> list[str]:
    """Weekly run dates before ``score_date`` whose label window has closed."""
    last = parse_run_date(score_date).date() - dt.timedelta(days=horizon_days)
    return [(last - dt.timedelta(weeks=i)).isoformat() for i in range(weeks)][::-1]


def purchase_labels(orders: DataFrame, run_dates: Sequence[str], horizon_days: int = 7) -> DataFrame:
    """``(customer_id, run_date)`` pairs with an order in ``[T, T + horizon)``.

    Each order is matched to the few run dates whose window holds it with an
    array filter, so the orders are never joined against the date list.
    """
    dates = F.array(*[F.struct(F.lit(d).alias("d"), cutoff(d).alias("t")) for d in run_dates])
    horizon = F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    t = F.col("order_time")
    hit = F.filter(dates, lambda x: (t >= x["t"]) & (t < x["t"] + horizon))
    return (
        orders.select("customer_id", F.explode(hit).alias("w"))
        .select("customer_id", F.col("w.d").alias("run_date"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def training_set(prep: snap.Prepared, run_dates: Sequence[str], horizon_days: int = 7) -> DataFrame:
    """Stacked snapshots of ``run_dates`` with their 0/1 purchase label."""
    parts = [snap.build_snapshot(prep, d) for d in run_dates]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    labels = purchase_labels(prep.orders, run_dates, horizon_days)
    return stacked.join(labels, ["customer_id", "run_date"], "left").fillna({"label": 0.0})


def fit(training: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Standardize the features and fit a logistic regression."""
    stages = [
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, snapshot: DataFrame) -> DataFrame:
    """Purchase probability of every row of a snapshot."""
    scored = model.transform(snapshot)
    return scored.select(
        "customer_id", "run_date", vector_to_array("probability")[1].alias("score")
    )


def purchase_propensity_scores(
    raw: Sources, score_date: str, weeks: int = 8, horizon_days: int = 7
) -> DataFrame:
    """Train on past snapshots and score every customer of ``score_date``."""
    prep = snap.prepare_once(raw)
    dates = training_dates(score_date, weeks, horizon_days)
    model = fit(materialize(training_set(prep, dates, horizon_days)))
    return score(model, snap.checked_snapshot(prep, score_date))
