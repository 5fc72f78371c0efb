"""Snapshots of many dates at once, and what is built on them.

The training set, the predictive power of its features and the compact history
all need the features of dozens of run dates.  They come from one pass over the
events (:mod:`shopsnap.operators.timeline`), with the leakage guard and the
snapshot checks applied to every date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsnap.contract import FEATURE_COLUMNS, SNAPSHOT_SCHEMA
from shopsnap.functions import parse_run_date
from shopsnap.operators import compare, timeline
from shopsnap.operators.checks import SnapshotCheckError, raise_on_failed_dates
from shopsnap.operators.rows import deal_by_customer
from shopsnap.plans import publish
from shopsnap.plans import snapshot as snap
from shopsnap.session import materialize
from shopsnap.sources import snapshots as pub
from shopsnap.sources.tables import Sources

REFRESH_SCHEMA = "run_date string, added_customers bigint, removed_customers bigint, changed_customers bigint, rows bigint, status string"
HISTORY_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("valid_from", T.StringType()), T.StructField("valid_to", T.StringType())]
    + [SNAPSHOT_SCHEMA[c] for c in FEATURE_COLUMNS]
)
#: An extension holds rows that ended in it (closed), rows that go on (open) and the dates it added (date).
_STEP_SCHEMA = T.StructType([*HISTORY_SCHEMA, T.StructField("part", T.StringType())])


def _sorted_dates(run_dates: Sequence[str]) -> list[str]:
    dates = sorted(set(run_dates))
    if not dates:
        raise ValueError("at least one run date is needed")
    for date in dates:
        parse_run_date(date)
    return dates


def checked_snapshots(prep: snap.Prepared, run_dates: Sequence[str]) -> DataFrame:
    """The snapshots of all ``run_dates`` from one pass over the events, guarded and validated."""
    dates = _sorted_dates(run_dates)
    changed = materialize(timeline.sums_by_change(prep.spine, prep.attributed, prep.sessions, prep.orders, dates))
    features = timeline.sums_by_date(changed)
    late = {dates[r[timeline.DATE_INDEX]]: r["violations"] for r in timeline.late_facts(features, dates).collect()}
    if late:
        raise SnapshotCheckError(f"leakage guard failed for {late}")
    snapshots = timeline.snapshots_from_features(features, dates)
    raise_on_failed_dates(snapshots, prep.spine, dates)
    return snapshots


def purchase_training_set(prep: snap.Prepared, run_dates: Sequence[str], days: int = 7) -> DataFrame:
    """Every customer's features on every run date, and whether an order follows within ``days``.

    ``bought_<days>d`` is 1 for an order of any amount from the date's midnight on.
    """
    dates = _sorted_dates(run_dates)
    label = f"bought_{days}d"
    orders = materialize(prep.orders)
    prep = snap.Prepared(prep.spine, prep.sessions, prep.events, prep.attributed, orders, prep.spine_ids)
    date = F.get(F.array(*map(F.lit, dates)), F.col(timeline.DATE_INDEX))
    buyers = timeline.later_buyers(orders, dates, days).select("customer_id", date.alias("run_date"), F.lit(1).alias(label))
    rows = checked_snapshots(prep, dates)
    return rows.join(buyers, ["customer_id", "run_date"], "left").select(*rows.columns, F.coalesce(label, F.lit(0)).alias(label))


# ------------------------------------------------------- stale published dates


def refresh_published(raw: Sources, root: str, prep: snap.Prepared | None = None) -> DataFrame:
    """Compare every published date with its snapshot from the sources, and publish those that differ again.

    Returns per date how many customers were added, removed or changed, its
    ``rows`` afterwards and ``status``.  All dates are computed and compared in
    one pass.  Dates that agree keep their files; a rewritten one keeps its
    format and replaces the old rows only when it is stored and counted.
    ``prep`` holds the cleaned sources, if the caller has them already.
    """
    spark = raw.customers.sparkSession
    dates = pub.complete_dates(spark, root)
    if not dates:
        return spark.createDataFrame([], REFRESH_SCHEMA)
    formats = {d: pub.published_format(spark, root, d) for d in dates}
    current = checked_snapshots(prep or snap.prepare(raw), dates)
    published = reduce(DataFrame.unionByName, [pub.read_published_snapshot(spark, root, d, formats[d]) for d in dates])
    report = []
    for r in compare.customers_changed_by_date(published, current).collect():
        date = r["run_date"]
        stale = r["added_customers"] + r["removed_customers"] + r["changed_customers"] > 0
        if stale:
            rows = pub.write_snapshot(current.where(F.col("run_date") == date), root, date, formats[date]).rows
            pub.verify_published(spark, root, date, rows, formats[date])
            publish.record_published(spark, root, date, rows)
        report.append((*r, "rewritten" if stale else "unchanged"))
    return spark.createDataFrame(report, REFRESH_SCHEMA)


# ------------------------------------------------------------ compact history


def _runs(rows: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Each customer's longest stretches of successive ``dates`` with the same features.

    ``rows`` holds ``customer_id``, ``valid_from`` (NULL for the date itself),
    ``_at`` (the date's place in ``dates``) and the features.
    """
    in_order = Window.partitionBy("customer_id").orderBy("_at")
    same = F.lag("_at").over(in_order) == F.col("_at") - 1
    for c in FEATURE_COLUMNS:
        same = same & compare.same_value(F.lag(c).over(in_order), F.col(c), SNAPSHOT_SCHEMA[c].dataType)
    begins = F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)
    numbered = rows.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order))
    first = F.struct(F.col("_at"), "valid_from", *FEATURE_COLUMNS)
    runs = numbered.groupBy("customer_id", "_run").agg(F.min_by(first, "_at").alias("first"), F.max("_at").alias("last"))
    listed = F.array(*map(F.lit, dates))
    return runs.select(
        "customer_id",
        F.coalesce("first.valid_from", F.get(listed, F.col("first._at"))).alias("valid_from"),
        F.when(F.col("last") < len(dates) - 1, F.get(listed, F.col("last"))).alias("valid_to"),
        *[F.col(f"first.{c}").alias(c) for c in FEATURE_COLUMNS],
    )


def _stored_steps(spark: SparkSession, path: str) -> list[str]:
    """Folders of the finished extensions, oldest first; of two with one number the first counts."""
    steps: dict[str, str] = {}
    for folder in pub.finished_folders(spark, f"{path.rstrip('/')}/step=*"):
        steps.setdefault(folder.rsplit("/step=", 1)[1].split("-")[0], folder)
    return [steps[n] for n in sorted(steps)]


def read_change_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: customer, first and last date, and the features that held between them."""
    steps = _stored_steps(spark, path)
    if not steps:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    closed = [spark.read.schema(_STEP_SCHEMA).parquet(s).where("part = 'closed'") for s in steps]
    newest = spark.read.schema(_STEP_SCHEMA).parquet(steps[-1]).where("part = 'open'")
    return reduce(DataFrame.unionByName, [*closed, newest]).select(*HISTORY_SCHEMA.names)


def extend_change_history(raw: Sources, path: str, run_dates: Sequence[str]) -> DataFrame:
    """Add later run dates to the history stored at ``path``; returns the whole history.

    A customer has a new row only when a feature changes.  Rows that have ended
    are never read or written again: only the open rows meet the new dates.
    Dates that are stored already change nothing, and others before the latest
    stored one are refused.  Each extension is one folder that counts once it
    is finished, so a stop leaves the history as it was.
    """
    spark = raw.customers.sparkSession
    steps = _stored_steps(spark, path)
    frames = [spark.read.schema(_STEP_SCHEMA).parquet(s) for s in steps]
    stored = sorted(r[0] for f in frames for r in f.where("part = 'date'").select("valid_from").collect())
    new = [d for d in _sorted_dates(run_dates) if d not in stored]
    if stored and new and new[0] < stored[-1]:
        raise ValueError(f"the history reaches {stored[-1]}; {new[0]} can no longer be added")
    if not new:
        return read_change_history(spark, path)
    dates = [*stored[-1:], *new]
    place = F.array_position(F.array(*map(F.lit, dates)), F.col("run_date")) - 1
    prep = snap.prepare(raw)
    rows = checked_snapshots(prep, new).select("customer_id", F.lit(None).cast("string").alias("valid_from"), place.alias("_at"), *FEATURE_COLUMNS)
    if frames:
        still_open = frames[-1].where("part = 'open'").select("customer_id", "valid_from", F.lit(0).cast("long").alias("_at"), *FEATURE_COLUMNS)
        rows = rows.unionByName(still_open)
    runs = _runs(deal_by_customer(rows, prep.spine.count() * len(dates)), dates).withColumn("part", F.when(F.col("valid_to").isNull(), "open").otherwise("closed"))
    added = spark.createDataFrame([(d, "date") for d in new], "valid_from string, part string")
    folder = f"{path.rstrip('/')}/step={len(steps):06d}-{uuid4().hex}"
    runs.unionByName(added, allowMissingColumns=True).write.partitionBy("part").parquet(folder)
    return read_change_history(spark, path)


# ------------------------------------------------------------ predictive power


def predictive_power(rows: DataFrame, label: str) -> DataFrame:
    """How well each feature alone ranks buyers above others.

    ``auc`` is exact: the share of all pairs of a buyer and another row in
    which the buyer's value is higher, equal values counting half.  Rows are
    first counted per value.  The values are then dealt out in ranges, each
    summed on its own, so a feature with very many values is not ranked in one task.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS])
    bought = F.col(label) == 1
    values = (
        rows.select(F.inline(cells), bought.alias("bought"))
        .groupBy("feature", "value")
        .agg(F.count_if("bought").alias("b"), F.count_if(~F.col("bought")).alias("o"))
    )
    dealt = materialize(values.repartitionByRange("feature", "value").withColumn("_range", F.spark_partition_id()))
    totals = dealt.groupBy("feature", "_range").agg(F.sum("o").alias("_others"))
    ranges = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lower = totals.select("feature", "_range", F.coalesce(F.sum("_others").over(ranges), F.lit(0)).alias("_lower"))
    within = Window.partitionBy("feature", "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = dealt.join(F.broadcast(lower), ["feature", "_range"]).withColumn("_below", F.col("_lower") + F.coalesce(F.sum("o").over(within), F.lit(0)))
    wins = F.col("b").cast("decimal(20,0)") * (2 * F.col("_below") + F.col("o")).cast("decimal(18,0)")
    sums = below.groupBy("feature").agg(
        F.sum("b").alias("buyers"),
        F.sum("o").alias("others"),
        F.sum(F.col("value") * F.col("b")).alias("_sum_b"),
        F.sum(F.col("value") * F.col("o")).alias("_sum_o"),
        F.sum(wins).cast("double").alias("_wins"),
    )
    return sums.select(
        "feature",
        "buyers",
        "others",
        F.try_divide("_sum_b", "buyers").alias("mean_buyers"),
        F.try_divide("_sum_o", "others").alias("mean_others"),
        F.try_divide(F.col("_wins") / 2, F.col("buyers").cast("double") * F.col("others")).alias("auc"),
    )
