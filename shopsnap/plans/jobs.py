"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

Every job reads ``<source_root>/shop_{customers,sessions,events,orders}.parquet``
(or another format), pins the session to UTC and returns a DataFrame.  Jobs
that write take an output root; when none is given they write under the
cluster's shared storage (see :func:`shopsnap.session.shared_root`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.contract import DEFAULT_RUN_DATE, DEFAULT_WINDOWS, FUNNEL, SOURCES
from shopsnap.functions import before, instant_literal, parse_run_date
from shopsnap.operators import activity, audience, cleaning, compare, moments, profiling, reports, visits
from shopsnap.operators import features as fx
from shopsnap.operators.checks import leakage_report, raise_on_failure, snapshot_checks
from shopsnap.operators.rows import side_by_side
from shopsnap.plans import history, publish
from shopsnap.plans import snapshot as snap
from shopsnap.session import materialize, shared_root, use_utc
from shopsnap.sources.tables import Sources, read_sources, restrict_to_known_at


def sources(spark: SparkSession, source_root: str, fmt: str = "parquet") -> Sources:
    """The raw tables of one extract, read in a UTC session."""
    use_utc(spark)
    return read_sources(spark, source_root, fmt)


# ------------------------------------------------------------------ cleaning


def clean_customers(spark: SparkSession, source_root: str) -> DataFrame:
    """Valid, deduplicated customers with their sign-up instant."""
    return cleaning.clean_customers(sources(spark, source_root).customers)


def clean_sessions(spark: SparkSession, source_root: str) -> DataFrame:
    """Sessions with a start time, first arrival per session id."""
    return cleaning.clean_sessions(sources(spark, source_root).sessions)


def clean_events(spark: SparkSession, source_root: str) -> DataFrame:
    """Events with a time, first arrival per event id."""
    return cleaning.clean_events(sources(spark, source_root).events)


def clean_orders(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders with a time, first arrival per order id, numeric amounts."""
    return cleaning.clean_orders(sources(spark, source_root).orders)


def customer_spine(spark: SparkSession, source_root: str) -> DataFrame:
    """All valid customer ids, whatever their sign-up date."""
    return cleaning.customer_spine(sources(spark, source_root).customers)


def attribute_events_to_customers(spark: SparkSession, source_root: str) -> DataFrame:
    """Clean events with their session's customer; no time cut."""
    src = sources(spark, source_root)
    sessions = cleaning.clean_sessions(src.sessions, needed=snap.SESSION_COLUMNS)
    events = cleaning.clean_events(src.events, needed=snap.EVENT_COLUMNS)
    return cleaning.attribute_events(events, sessions)


def session_durations(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every clean session's event count and duration before the cut-off."""
    src = sources(spark, source_root)
    sessions = cleaning.clean_sessions(src.sessions, needed=snap.SESSION_COLUMNS)
    events = cleaning.clean_events(src.events, needed=["event_id", "session_id", "timestamp"])
    return fx.session_durations(sessions, events, run_date)


# ------------------------------------------------------------------ features


def _prepared(spark: SparkSession, source_root: str) -> snap.Prepared:
    return snap.prepare(sources(spark, source_root))


def features_events(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Funnel event counts and distinct products over 7 and 30 days."""
    agg = snap.feature_aggregate(_prepared(spark, source_root), run_date, blocks=("events",))
    kept = fx.keep_spine(agg)
    cols = ["customer_id"] + [f"{s}_cnt_{w}d" for s in FUNNEL for w in DEFAULT_WINDOWS]
    cols += [f"unique_products_{w}d" for w in DEFAULT_WINDOWS]
    return kept.select("customer_id", *fx.finish_events(kept, DEFAULT_WINDOWS)).select(*cols)


def features_sessions(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Sessions started over 7 and 30 days and the mean 30-day duration."""
    agg = snap.feature_aggregate(_prepared(spark, source_root), run_date, blocks=("sessions",))
    kept = fx.keep_spine(agg)
    return kept.select("customer_id", *fx.finish_sessions(DEFAULT_WINDOWS, mean_windows=[30]))


def features_orders(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Orders and order value over 30 days, whole days since the last order."""
    agg = snap.feature_aggregate(_prepared(spark, source_root), run_date, blocks=("orders",))
    kept = fx.keep_spine(agg)
    return kept.select("customer_id", *fx.finish_orders(run_date, [30]))


def features_conversions(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """View-to-cart and cart-to-purchase ratios over 7 and 30 days."""
    agg = snap.feature_aggregate(_prepared(spark, source_root), run_date, blocks=("events",))
    kept = fx.keep_spine(agg)
    staged = kept.select("customer_id", *fx.finish_events(kept, DEFAULT_WINDOWS))
    ratios = [f"{r}_{w}d" for r in ("view_to_cart_conv", "cart_to_purchase_conv") for w in DEFAULT_WINDOWS]
    return staged.select("customer_id", *fx.conversion_columns(DEFAULT_WINDOWS)).select("customer_id", *ratios)


def feature_snapshot(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The validated point-in-time snapshot of ``run_date``."""
    return snap.feature_snapshot(sources(spark, source_root), run_date)


def feature_snapshots_by_date(
    spark: SparkSession, source_root: str, run_dates: tuple[str, ...] = ("2025-09-01", "2025-10-01")
) -> DataFrame:
    """Stacked snapshots of several run dates from one cleaning."""
    return snap.feature_snapshots_by_date(sources(spark, source_root), run_dates)


def check_no_leakage(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Latest kept time and at-or-after-cut-off rows of each fact table.

    Raises when any table fails; otherwise returns the report.
    """
    prep = _prepared(spark, source_root)
    frames = {
        "sessions": (prep.sessions.where(before("start_time", run_date)), "start_time"),
        "events": (prep.attributed.where(before("timestamp", run_date)), "timestamp"),
        "orders": (prep.orders.where(before("order_time", run_date)), "order_time"),
    }
    report = leakage_report(frames, run_date)
    rows = report.collect()
    raise_on_failure(rows, f"leakage guard for {run_date}")
    return report.sparkSession.createDataFrame(rows, report.schema)


# ------------------------------------------------------------ output roots


def _run_id() -> str:
    """A new, sortable name for one run's output folder."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _output_root(spark: SparkSession, kind: str, source_root: str) -> str:
    """A per-source folder for a job's output under the shared storage."""
    digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return shared_root(spark, f"{kind}/{digest}")


# ------------------------------------------------------------- staging


def load_source_tables(spark: SparkSession, source_root: str, staging_root: str | None = None) -> DataFrame:
    """Stage the four raw tables unchanged and report rows and columns of each.

    Required columns are checked before anything is written; extra columns
    are carried along.  Each run writes a new ``load_id=<time>-<id>`` folder
    under the staging root, so earlier loads stay as they were.  Row counts come from the staged copies, whose
    Parquet footers hold them, so the sources are read once.
    """
    src = sources(spark, source_root)
    root = f"{(staging_root or _output_root(spark, 'staging', source_root)).rstrip('/')}/load_id={_run_id()}"
    parts = []
    for name, df in src.items():
        spec = SOURCES[name]
        path = f"{root}/{spec.name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        staged = spark.read.parquet(path)
        parts.append(
            staged.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(spec.name).alias("table_name"), "rows", F.lit(len(staged.columns)).alias("columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_source_rows(spark: SparkSession, source_root: str, quarantine_root: str | None = None) -> DataFrame:
    """Every source row cleaning drops, with table and reason, written to quarantine.

    Each run writes a new ``run_id=<time>-<id>`` folder under the quarantine root.
    """
    src = sources(spark, source_root)
    parts = [cleaning.rejected_rows(df, SOURCES[name].name) for name, df in src.items()]
    rejected = parts[0]
    for p in parts[1:]:
        rejected = rejected.unionByName(p)
    root = quarantine_root or _output_root(spark, "quarantine", source_root)
    path = f"{root.rstrip('/')}/run_id={_run_id()}"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- profiling


def orphan_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw child rows whose foreign key matches no raw parent row."""
    return profiling.orphan_rows(sources(spark, source_root))


def profile_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows, distinct keys, duplicate-key rows and exact repeats per raw table."""
    return profiling.profile_keys(sources(spark, source_root))


def profile_time_bounds(spark: SparkSession, source_root: str) -> DataFrame:
    """Valid range and invalid count of each raw time column."""
    return profiling.profile_time_bounds(sources(spark, source_root))


def profile_nulls(spark: SparkSession, source_root: str) -> DataFrame:
    """Missing values per column of every raw table."""
    return profiling.profile_nulls(sources(spark, source_root))


def profile_referential_integrity(spark: SparkSession, source_root: str) -> DataFrame:
    """Orphan rows and keys for each foreign key of the raw tables."""
    return profiling.profile_referential_integrity(sources(spark, source_root))


def profile_table_shapes(spark: SparkSession, source_root: str) -> DataFrame:
    """Row count, column count and schema of every raw table."""
    return profiling.profile_table_shapes(sources(spark, source_root))


def profile_attrition(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Rows per table before cleaning, after cleaning and after the cut-off."""
    src = sources(spark, source_root)
    sessions = cleaning.clean_sessions(src.sessions, needed=snap.SESSION_COLUMNS)
    events = cleaning.clean_events(src.events, needed=snap.EVENT_COLUMNS)
    orders = cleaning.clean_orders(src.orders, needed=["order_id", "order_time"])
    customers = cleaning.clean_customers(src.customers)
    stages = [
        ("shop_customers", src.customers, customers, cleaning.customer_spine(src.customers)),
        ("shop_sessions", src.sessions, sessions, sessions.where(before("start_time", run_date))),
        (
            "shop_events",
            src.events,
            events,
            cleaning.attribute_events(events, sessions).where(before("timestamp", run_date)),
        ),
        ("shop_orders", src.orders, orders, orders.where(before("order_time", run_date))),
    ]
    parts = []
    for name, raw_df, clean_df, asof_df in stages:
        counts = side_by_side(
            raw_df.agg(F.count(F.lit(1)).alias("raw_rows")),
            clean_df.agg(F.count(F.lit(1)).alias("clean_rows")),
            asof_df.agg(F.count(F.lit(1)).alias("asof_rows")),
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("raw_rows").cast("bigint"),
                F.col("clean_rows").cast("bigint"),
                F.col("asof_rows").cast("bigint"),
                (F.col("raw_rows") - F.col("asof_rows")).cast("bigint").alias("dropped"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_type_frequencies(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw event type values by frequency, NULL included."""
    return profiling.event_type_frequencies(sources(spark, source_root).events)


def funnel_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Four-stage funnel over all raw events with stage conversion."""
    return profiling.funnel_report(sources(spark, source_root).events)


def approx_funnel_report(spark: SparkSession, source_root: str) -> DataFrame:
    """The funnel with sketched distinct session counts."""
    return profiling.funnel_report(sources(spark, source_root).events, approximate=True)


def daily_funnel_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Funnel per UTC day from clean events, with day-level conversion."""
    needed = ["event_id", "session_id", "timestamp", "event_type"]
    events = cleaning.clean_events(sources(spark, source_root).events, needed=needed)
    return profiling.daily_funnel_counts(events)


def session_funnel_progress(spark: SparkSession, source_root: str, limit_minutes: float = 30) -> DataFrame:
    """How far each session got through the funnel in the right order, and when."""
    events = cleaning.clean_events(sources(spark, source_root).events, needed=["event_id", "session_id", "timestamp", "event_type"])
    return visits.funnel_progress(events, limit_minutes)


def visits_from_clicks(spark: SparkSession, source_root: str, gap_minutes: float = 30) -> DataFrame:
    """Visits rebuilt from the click stream, events of unknown sessions included."""
    src = sources(spark, source_root)
    events = cleaning.clean_events(src.events, needed=["event_id", "session_id", "timestamp"])
    return visits.visits_from_clicks(events, cleaning.clean_sessions(src.sessions, needed=snap.SESSION_COLUMNS), gap_minutes)


def features_at_session_start(spark: SparkSession, source_root: str) -> DataFrame:
    """Every visit with its customer's snapshot features as they stood when it began."""
    prep = _prepared(spark, source_root)
    return moments.features_at_session_start(prep.spine, prep.attributed, prep.sessions, prep.orders)


def campaign_attribution(spark: SparkSession, source_root: str, days: int = 30) -> DataFrame:
    """Orders and their value per campaign through which the customer last came."""
    src = sources(spark, source_root)
    events = cleaning.clean_events(src.events, needed=["event_id", "session_id", "timestamp", "page_url"])
    orders = cleaning.clean_orders(src.orders, needed=snap.ORDER_COLUMNS)
    return moments.campaign_attribution(events, cleaning.clean_sessions(src.sessions, needed=snap.SESSION_COLUMNS), orders, days)


def rolling_audience(
    spark: SparkSession, source_root: str, windows: tuple[int, ...] = (1, 7, 30, 90), summary_root: str | None = None
) -> DataFrame:
    """Active customers, products and order values over trailing windows.

    Stores one summary per day in a new folder under ``summary_root`` and
    answers every window from there; :func:`audience.rolling_audience` answers
    other windows from the same folder.
    """
    prep = _prepared(spark, source_root)
    path = f"{summary_root or _output_root(spark, 'audience', source_root)}/{_run_id()}"
    audience.daily_summaries(prep.attributed, prep.orders).write.parquet(path)
    return audience.rolling_audience(spark.read.parquet(path), windows)


def late_arrivals_report(
    spark: SparkSession,
    source_root: str,
    run_dates: tuple[str, ...] = ("2025-09-01", "2025-10-01"),
    grace_hours: float = 0,
) -> DataFrame:
    """Rows before each cut-off that arrived after it, per date and fact table."""
    src = sources(spark, source_root)
    clean = {
        "sessions": (cleaning.clean_sessions(src.sessions, needed=["session_id", "start_time", "ingested_at"]), "start_time"),
        "events": (cleaning.clean_events(src.events, needed=["event_id", "timestamp", "ingested_at"]), "timestamp"),
        "orders": (cleaning.clean_orders(src.orders, needed=["order_id", "order_time", "ingested_at"]), "order_time"),
    }
    return profiling.late_arrivals(clean, run_dates, grace_hours)


def daily_customer_activity(spark: SparkSession, source_root: str) -> DataFrame:
    """Per customer and UTC day: funnel events, sessions, orders and order value."""
    prep = _prepared(spark, source_root)
    return activity.daily_customer_activity(prep.spine_ids, prep.attributed, prep.sessions, prep.orders)


def snapshot_from_daily_activity(
    spark: SparkSession, source_root: str, run_dates: tuple[str, ...] | None = None
) -> DataFrame:
    """Count, conversion and order-value features of many run dates from one pass over the events.

    By default every day from 2025-09-01 to 2025-10-01.
    """
    if run_dates is None:
        run_dates = tuple((dt.date(2025, 9, 1) + dt.timedelta(days=i)).isoformat() for i in range(31))
    prep = _prepared(spark, source_root)
    daily = activity.daily_totals(prep.attributed, prep.sessions, prep.orders)
    return activity.snapshots_from_daily(prep.spine, daily, run_dates)


def _every(step_days: int, first: str, last: str) -> tuple[str, ...]:
    return tuple(publish.date_range(first, last, step_days))


def purchase_training_set(spark: SparkSession, source_root: str, run_dates: tuple[str, ...] | None = None) -> DataFrame:
    """Snapshots of many dates, labelled by whether each customer orders in the following week.

    By default the 26 dates a week apart from 2025-04-02 to 2025-09-24.
    """
    return history.purchase_training_set(_prepared(spark, source_root), run_dates or _every(7, "2025-04-02", "2025-09-24"))


def feature_predictive_power(spark: SparkSession, source_root: str, run_dates: tuple[str, ...] | None = None) -> DataFrame:
    """How well each feature ranks the buyers of the following week above other customers."""
    return history.predictive_power(purchase_training_set(spark, source_root, run_dates), "bought_7d")


def feature_snapshot_scd(
    spark: SparkSession, source_root: str, run_dates: tuple[str, ...] | None = None, history_path: str | None = None
) -> DataFrame:
    """Snapshot history with a row per change; extends the history at ``history_path`` by later dates.

    By default every day from 2025-09-01 to 2025-10-01, in a new history.
    """
    path = history_path or f"{_output_root(spark, 'changes', source_root)}/{_run_id()}"
    return history.extend_change_history(sources(spark, source_root), path, run_dates or _every(1, "2025-09-01", "2025-10-01"))


# ------------------------------------------------------ snapshot reports


def _unchecked_snapshot(spark: SparkSession, source_root: str, run_date: str) -> tuple[DataFrame, snap.Prepared]:
    prep = _prepared(spark, source_root)
    return materialize(snap.build_snapshot(prep, run_date)), prep


def validate_snapshot(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The seven snapshot checks; raises naming every failed check."""
    snapshot, prep = _unchecked_snapshot(spark, source_root, run_date)
    report = snapshot_checks(snapshot, prep.spine)
    rows = report.collect()
    raise_on_failure(rows, f"snapshot {run_date}")
    return spark.createDataFrame(rows, report.schema)


def activity_cohorts(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Recent buyers and customers without recent sessions."""
    return reports.activity_cohorts(feature_snapshot(spark, source_root, run_date))


def sample_rows(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE, n: int = 5) -> DataFrame:
    """The first ``n`` snapshot rows by customer id."""
    return reports.sample_rows(feature_snapshot(spark, source_root, run_date), ["customer_id"], n)


def describe_snapshot(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Exact summary statistics of each numeric snapshot column, rounded."""
    return reports.describe(feature_snapshot(spark, source_root, run_date))


def approx_describe_snapshot(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Summary statistics with sketched quartiles."""
    return reports.describe(feature_snapshot(spark, source_root, run_date), approximate=True)


def approx_unique_products(spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Sketched distinct products per customer over 7 and 30 days."""
    prep = _prepared(spark, source_root)
    return fx.approx_unique_products(prep.spine_ids, prep.attributed, run_date, DEFAULT_WINDOWS)


def feature_snapshot_custom_windows(
    spark: SparkSession,
    source_root: str,
    run_date: str = DEFAULT_RUN_DATE,
    windows: tuple[int, ...] = (1, 7, 14, 30, 90),
) -> DataFrame:
    """Snapshot features for caller-given windows, one row per customer, window and feature."""
    prep = _prepared(spark, source_root)
    agg = snap.feature_aggregate(prep, run_date, windows)
    return fx.long_features(agg, run_date, windows)


def feature_snapshot_as_known_at(
    spark: SparkSession,
    source_root: str,
    run_date: str = DEFAULT_RUN_DATE,
    known_at: str | None = None,
    prep: snap.Prepared | None = None,
) -> DataFrame:
    """The snapshot as it could have been computed at ``known_at``.

    Only rows the loader had received by then are used (default: the run
    date's midnight plus six hours, a typical nightly schedule).  Several dates
    can share one cleaning, ``prep``, made by ``prepare_with_load_times``.
    """
    moment = parse_run_date(run_date) + dt.timedelta(hours=6)
    if known_at is not None:
        moment = dt.datetime.fromisoformat(known_at.replace("Z", "+00:00"))
        if moment.tzinfo is None:
            moment = moment.replace(tzinfo=dt.timezone.utc)
    if prep is not None:
        return snap.checked_snapshot(snap.as_known_at(prep, instant_literal(moment)), run_date)
    src = restrict_to_known_at(sources(spark, source_root), instant_literal(moment))
    return snap.feature_snapshot(src, run_date)


# ------------------------------------------------------------ publishing


def publish_snapshot_csv(
    spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE, output_root: str | None = None
) -> DataFrame:
    """Nightly job: build, validate, write as CSV under its date, verify; the manifest."""
    root = output_root or _output_root(spark, "published/csv", source_root)
    return publish.publish_snapshot(sources(spark, source_root), run_date, root, "csv")


def publish_snapshot_parquet(
    spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE, output_root: str | None = None
) -> DataFrame:
    """As the CSV job, written as Parquet partitioned by run date."""
    root = output_root or _output_root(spark, "published/parquet", source_root)
    return publish.publish_snapshot(sources(spark, source_root), run_date, root, "parquet")


def backfill_snapshots(
    spark: SparkSession,
    source_root: str,
    start: str = "2025-09-25",
    end: str = "2025-10-01",
    step_days: int = 1,
    output_root: str | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Publish every date of a range, skipping dates finished by an earlier run."""
    root = output_root or _output_root(spark, f"backfill/{fmt}", source_root)
    return publish.backfill_snapshots(sources(spark, source_root), start, end, root, fmt, step_days)


def refresh_published_snapshots(spark: SparkSession, source_root: str, output_root: str) -> DataFrame:
    """Publish those dates under ``output_root`` again that late or corrected rows have made stale."""
    return history.refresh_published(sources(spark, source_root), output_root)


def merge_snapshot_history(
    spark: SparkSession, source_root: str, run_date: str = DEFAULT_RUN_DATE, history_path: str | None = None
) -> DataFrame:
    """Upsert one date's snapshot into the history table; the whole history after."""
    path = history_path or _output_root(spark, "history", source_root)
    return publish.merge_snapshot_history(sources(spark, source_root), run_date, path)


# ----------------------------------------------------------- comparisons


def _two_snapshots(spark, source_root, date_a, date_b):
    prep = snap.prepare_once(sources(spark, source_root))
    return snap.checked_snapshot(prep, date_a), snap.checked_snapshot(prep, date_b)


def snapshot_customer_difference(
    spark: SparkSession, source_root: str, date_a: str = "2025-09-01", date_b: str = "2025-10-01"
) -> DataFrame:
    """Customers in one of two dates' snapshots but not the other."""
    a, b = _two_snapshots(spark, source_root, date_a, date_b)
    return compare.snapshot_customer_difference(a, b)


def snapshot_drift_report(
    spark: SparkSession, source_root: str, date_a: str = "2025-09-01", date_b: str = "2025-10-01"
) -> DataFrame:
    """How each feature's distribution moved between two run dates."""
    a, b = _two_snapshots(spark, source_root, date_a, date_b)
    return compare.drift_report(a, b)


# -------------------------------------------------------------- modelling


def purchase_propensity_scores(
    spark: SparkSession, source_root: str, score_date: str = DEFAULT_RUN_DATE, weeks: int = 8
) -> DataFrame:
    """7-day purchase probability of every customer, from a model trained on past snapshots."""
    from shopsnap.plans import propensity

    return propensity.purchase_propensity_scores(sources(spark, source_root), score_date, weeks)
