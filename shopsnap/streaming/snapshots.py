"""Keep tables per customer current while the four sources stream in.

These are one run date's feature snapshot and the daily activity roll-up.  The
sources are ingested as in :mod:`shopsnap.streaming.pipelines`.  After each
run of the ingests, a table is computed again only for customers whom new
or corrected rows touch; the snapshot with the leakage guard and the snapshot
checks of the batch job.  A row touches the customer it belongs to now and those it belonged
to before; an event touches the owners of its sessions, so it counts whenever
its session arrives.  When most rows are new, nearly everybody is touched, and the
whole table is computed again without looking for them.

An update is one folder with the new rows and the micro-batches they include.
It counts once it is finished, so a stop anywhere repeats at most one update.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsnap.contract import DEFAULT_RUN_DATE, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, SOURCES
from shopsnap.functions import to_amount
from shopsnap.operators import activity, cleaning
from shopsnap.plans import snapshot as snap
from shopsnap.session import materialize
from shopsnap.sources.snapshots import finished_folders, path_exists
from shopsnap.streaming import pipelines as sp

_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        *[T.StructField(c, T.LongType()) for c in activity.ACTIVITY_COLUMNS[2:-1]],
        T.StructField("order_value_usd", T.DoubleType()),
    ]
)
_MARKS = "source string, upto_batch long, part string"
#: In the name of an update that computed every customer.
_WHOLE = "-whole-"


def _updates(spark: SparkSession, path: str, schema: T.StructType, in_force: bool = False) -> list[DataFrame]:
    """The finished updates of a table, oldest first; ``in_force`` leaves out those before the last whole one."""
    folders = finished_folders(spark, f"{path}/update=*")
    if in_force:
        folders = folders[max((i for i, f in enumerate(folders) if _WHOLE in f.rsplit("/", 1)[-1]), default=0) :]
    full = T.StructType([*schema, T.StructField("source", T.StringType()), T.StructField("upto_batch", T.LongType()), T.StructField("part", T.StringType())])
    return [spark.read.schema(full).parquet(f) for f in folders]


def _snapshot_path(run: sp.Run, run_date: str) -> str:
    return f"{run.sink('snapshot')}/run_date={run_date}"


def _log(spark: SparkSession, run: sp.Run, raw_schema: T.StructType, name: str) -> DataFrame:
    """Every version of every row that an ingest has kept, with its ``batch_id``."""
    schema = T.StructType([*sp.clean_schema(raw_schema, SOURCES[name]).fields, T.StructField("batch_id", T.LongType())])
    path = run.sink(SOURCES[name].name)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def touched_customers(logs: dict[str, DataFrame], applied: dict[str, int]) -> DataFrame:
    """Customers whose features can differ since the batches in ``applied``."""

    def versions(name: str) -> DataFrame:
        """All versions of the rows that changed."""
        key = SOURCES[name].key
        changed = logs[name].where(F.col("batch_id") > applied.get(name, -1)).select(key).distinct()
        return logs[name].join(changed, key, "left_semi")

    sessions = versions("sessions").select("session_id").unionByName(versions("events").select("session_id")).distinct()
    owners = logs["sessions"].join(sessions, "session_id", "left_semi")
    parts = [versions("customers"), owners, versions("orders")]
    return reduce(DataFrame.unionByName, [p.select("customer_id") for p in parts]).where("customer_id is not null").distinct()


def _update(
    spark: SparkSession,
    run: sp.Run,
    raw_schemas: dict[str, T.StructType],
    path: str,
    schema: T.StructType,
    compute: Callable[[snap.Prepared, DataFrame | None], DataFrame],
) -> None:
    """Bring the table at ``path`` up to date with everything the ingests have kept.

    ``compute`` gets the cleaned inputs of the touched customers and their ids,
    or all inputs and ``None`` when the table is new or most rows are.
    """
    logs = {name: _log(spark, run, raw_schemas[name], name) for name in SOURCES}
    updates = _updates(spark, path, schema)
    applied: dict[str, int] = {}
    for update in updates:
        for r in update.where("part = 'applied'").select("source", "upto_batch").collect():
            applied[r["source"]] = max(r["upto_batch"], applied.get(r["source"], -1))
    is_new = {name: F.col("batch_id") > applied.get(name, -1) for name in logs}
    sizes = {name: log.agg(F.max("batch_id"), F.count_if(is_new[name]), F.count(F.lit(1))).first() for name, log in logs.items()}
    newest = {name: size[0] for name, size in sizes.items() if size[0] is not None}
    if newest == applied:
        return
    mostly_new = 2 * sum(size[1] for size in sizes.values()) > sum(size[2] for size in sizes.values())
    touched = None if mostly_new else materialize(touched_customers(logs, applied))

    def current(name: str, columns: list[str]) -> DataFrame:
        table = sp.current_table(spark, run, raw_schemas[name], SOURCES[name], columns)
        return table if touched is None or name == "events" else table.join(touched, "customer_id", "left_semi")

    sessions = materialize(current("sessions", snap.SESSION_COLUMNS))
    events = current("events", snap.EVENT_COLUMNS)
    prep = snap.Prepared(
        spine=materialize(current("customers", ["customer_id"])),
        sessions=sessions,
        events=events,
        attributed=cleaning.attribute_events(events, sessions, carry=["start_time"]),
        orders=current("orders", snap.ORDER_COLUMNS).withColumn("total_usd", to_amount("total_usd")),
    )
    rows = compute(prep, touched).withColumn("part", F.lit("rows"))
    marks = spark.createDataFrame([(name, batch, "applied") for name, batch in newest.items()], _MARKS)
    folder = f"{path}/update={len(updates):08d}{_WHOLE if touched is None else '-'}{uuid4().hex}"
    rows.unionByName(marks, allowMissingColumns=True).write.partitionBy("part").parquet(folder)


def _numbered(updates: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [u.where("part = 'rows'").withColumn("_turn", F.lit(i)) for i, u in enumerate(updates)])


def update_snapshot(spark: SparkSession, run: sp.Run, raw_schemas: dict[str, T.StructType], run_date: str) -> None:
    """Bring the snapshot up to date with everything the ingests have kept."""
    _update(spark, run, raw_schemas, _snapshot_path(run, run_date), SNAPSHOT_SCHEMA, lambda prep, _: snap.checked_snapshot(prep, run_date))


def current_snapshot(spark: SparkSession, run: sp.Run, run_date: str) -> DataFrame:
    """Every customer's row from the latest update that computed it."""
    updates = _updates(spark, _snapshot_path(run, run_date), SNAPSHOT_SCHEMA, in_force=True)
    if not updates:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    if len(updates) == 1:
        return _numbered(updates).select(*SNAPSHOT_COLUMNS)
    latest = _numbered(updates).groupBy("customer_id").agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), "_turn").alias("row"))
    return latest.select("row.*")


def feature_snapshot_pipeline(
    spark: SparkSession, landings: dict[str, str], raw_schemas: dict[str, T.StructType], run: sp.Run, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Ingest what has landed and return the snapshot that includes it; call again as more files land."""
    for name, spec in SOURCES.items():
        sp.ingest(spark, landings[name], raw_schemas[name], spec, run, reduce=False)
    update_snapshot(spark, run, raw_schemas, run_date)
    return current_snapshot(spark, run, run_date)


def activity_pipeline(spark: SparkSession, landings: dict[str, str], raw_schemas: dict[str, T.StructType], run: sp.Run) -> DataFrame:
    """Ingest what has landed and return the daily activity per customer that includes it."""
    for name, spec in SOURCES.items():
        sp.ingest(spark, landings[name], raw_schemas[name], spec, run, reduce=False)

    def compute(prep: snap.Prepared, touched: DataFrame | None) -> DataFrame:
        days = activity.daily_customer_activity(prep.spine, prep.attributed, prep.sessions, prep.orders)
        # A row without a date replaces the earlier days of a customer who has none left.
        return days if touched is None else days.unionByName(touched.select("customer_id"), allowMissingColumns=True)

    path = run.sink("activity")
    _update(spark, run, raw_schemas, path, _ACTIVITY_SCHEMA, compute)
    updates = _updates(spark, path, _ACTIVITY_SCHEMA, in_force=True)
    if not updates:
        return spark.createDataFrame([], _ACTIVITY_SCHEMA)
    newest = F.max("_turn").over(Window.partitionBy("customer_id"))
    rows = _numbered(updates)
    rows = rows.withColumn("_newest", newest).where("_turn = _newest") if len(updates) > 1 else rows
    return rows.where("activity_date is not null").select(*activity.ACTIVITY_COLUMNS)
