"""The purchase model ranks held-out customers better than chance."""

from __future__ import annotations

from support import data_dir
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from shopsnap.plans import jobs, propensity
from shopsnap.plans import snapshot as snap


def test_labels_use_only_the_horizon(spark):
    orders = spark.createDataFrame(
        [(1, "2025-09-01 00:00:00"), (2, "2025-09-07 23:59:59"), (3, "2025-09-08 00:00:00")],
        "customer_id bigint, order_time string",
    ).selectExpr("customer_id", "cast(order_time as timestamp) as order_time")
    got = {(r["customer_id"], r["run_date"]) for r in propensity.purchase_labels(orders, ["2025-09-01"]).collect()}
    assert got == {(1, "2025-09-01"), (2, "2025-09-01")}


def test_training_dates_close_before_scoring():
    dates = propensity.training_dates("2025-10-01", weeks=3)
    assert dates == ["2025-09-10", "2025-09-17", "2025-09-24"]


def test_held_out_auc_beats_chance(spark):
    prep = snap.prepare_once(jobs.sources(spark, data_dir("sf0.01")))
    train = propensity.training_set(prep, propensity.training_dates("2025-09-17", weeks=6))
    held_out = propensity.training_set(prep, ["2025-09-24"])
    model = propensity.fit(train)
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.6


def test_every_customer_is_scored(spark):
    root = data_dir("sf0.001")
    scores = jobs.purchase_propensity_scores(spark, root, weeks=3)
    spine = jobs.customer_spine(spark, root)
    assert scores.count() == spine.count()
    assert scores.where("score < 0 or score > 1 or score is null").count() == 0
