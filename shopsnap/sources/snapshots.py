"""Published snapshots: writing by date, reading back, listing and verifying.

Layout: one folder per run date, ``<root>/run_date=<YYYY-MM-DD>/``, holding
part files.  CSV files carry a header and all 19 contract columns, run date
included.  Parquet is written partitioned by ``run_date`` (the column lives
in the folder name) and read back with the contract schema, so ``run_date``
stays text and the columns keep contract order.

A date is written to a hidden folder beside the published ones, read back and
counted there, and only then moved into place.  Readers see the old rows or the
new ones, never a part.  The folder that a rerun replaces is moved aside under a
hidden name and kept: it returns if the new one cannot be moved, and readers
fall back to it if a stop between the two moves left the date without a folder.
Readers only accept folders with the ``_SUCCESS`` marker that a finished write
leaves.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsnap.contract import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from shopsnap.functions import parse_run_date

FORMATS = ("csv", "parquet")


class PublishError(ValueError):
    """A snapshot could not be published, or a published date is unusable."""


class SnapshotNotFound(FileNotFoundError):
    """No published folder exists for the requested date."""


def date_folder(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}"


# ------------------------------------------------------------ file system


def _hadoop_fs(spark: SparkSession, path: str):
    """Hadoop file system and path, or None where the JVM is not reachable."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def _listing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (metadata only; no data is read)."""
    fs = _hadoop_fs(spark, path)
    if fs is not None:
        return bool(fs[0].exists(fs[1]))
    try:
        _listing(spark, path).limit(1).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise


def is_complete(spark: SparkSession, root: str, run_date: str, fmt: str) -> bool:
    """Whether a date's write finished, in either format."""
    return path_exists(spark, f"{date_folder(root, run_date)}/_SUCCESS")


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; both paths are on one file system."""
    fs = _hadoop_fs(spark, source)
    if fs is None:
        raise PublishError("publishing moves finished folders into place and needs a session with JVM access")
    system, path = fs
    if not system.rename(path, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise PublishError(f"could not move {source} to {target}")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders matching ``pattern`` whose write finished, in order."""
    fs = _hadoop_fs(spark, f"{pattern}/_SUCCESS")
    if fs is None:
        raise PublishError("listing folders needs a session with JVM access")
    return sorted(s.getPath().getParent().toString() for s in fs[0].globStatus(fs[1]) or [])


def _replaced_folder(root: str, run_date: str, unique: str) -> str:
    return f"{root.rstrip('/')}/_replaced_{run_date}_{unique}"


def _stored_folder(spark: SparkSession, root: str, run_date: str) -> str | None:
    """Where a date's finished rows are: its folder or, while that is being replaced, the one before."""
    folder = date_folder(root, run_date)
    if path_exists(spark, folder) or _hadoop_fs(spark, folder) is None:
        return folder if path_exists(spark, f"{folder}/_SUCCESS") else None
    fs, pattern = _hadoop_fs(spark, _replaced_folder(root, run_date, "*"))
    aside = [s for s in fs.globStatus(pattern) or [] if path_exists(spark, f"{s.getPath()}/_SUCCESS")]
    return max(aside, key=lambda s: s.getModificationTime()).getPath().toString() if aside else None


def published_format(spark: SparkSession, root: str, run_date: str) -> str:
    """The format in which a date was published, by its files."""
    files = data_files(spark, _stored_folder(spark, root, run_date) or date_folder(root, run_date))
    return "csv" if any(".csv" in path.rsplit("/", 1)[-1] for path, _ in files) else "parquet"


def complete_dates(spark: SparkSession, root: str) -> list[str]:
    """The dates under ``root`` whose write finished, in order."""
    fs = _hadoop_fs(spark, f"{root.rstrip('/')}/run_date=*/_SUCCESS")
    if fs is None:
        raise PublishError("listing published dates needs a session with JVM access")
    found = fs[0].globStatus(fs[1])
    return sorted(s.getPath().getParent().getName().removeprefix("run_date=") for s in found or [])


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """``(path, bytes)`` of the data files under ``folder`` (markers excluded).

    Without JVM access the listing comes from Spark's ``binaryFile`` source,
    which leaves zero-byte files out; they hold no rows either way.
    """
    fs = _hadoop_fs(spark, folder)
    if fs is None:
        if not path_exists(spark, folder):
            return []
        return [(r["path"], int(r["length"])) for r in _listing(spark, folder).collect()]
    fsys, p = fs
    if not fsys.exists(p):
        return []
    out = []
    it = fsys.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


# ---------------------------------------------------------------- writing


@dataclass(frozen=True)
class Manifest:
    run_date: str
    rows: int
    location: str
    format: str


MANIFEST_SCHEMA = "run_date string, rows bigint, location string, format string"


def write_snapshot(snapshot: DataFrame, root: str, run_date: str, fmt: str) -> Manifest:
    """Write one date's rows under ``root``; empty snapshots are refused.

    The caller passes a validated, already computed snapshot (see
    :func:`shopsnap.plans.snapshot.checked_snapshot`), so counting its rows
    reads the stored result rather than recomputing it.
    """
    parse_run_date(run_date)
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")
    ordered = snapshot.select(*SNAPSHOT_COLUMNS)
    counts = ordered.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("run_date") != F.lit(run_date), 1).otherwise(0)).alias("mislabelled"),
    ).first()
    rows = int(counts["rows"])
    if rows == 0:
        raise PublishError(f"snapshot {run_date} has no rows; nothing was written")
    if counts["mislabelled"]:
        raise PublishError(f"snapshot rows are labelled with another date than {run_date}")
    final = date_folder(root, run_date)
    spark, unique = snapshot.sparkSession, uuid4().hex
    can_move = _hadoop_fs(spark, final) is not None
    # Without JVM access folders cannot be moved: a date is then written in place, and only once.
    staged = f"{root.rstrip('/')}/_staged_{unique}" if can_move else final
    if fmt == "csv":
        ordered.write.option("header", True).csv(staged)
    else:
        ordered.drop("run_date").write.parquet(staged)
    stored = _read_folder(spark, staged, run_date, fmt).count()
    if stored != rows:
        raise PublishError(f"snapshot {run_date} has {rows} rows but {stored} were stored; the published date stays as it was")
    if can_move:
        aside = _replaced_folder(root, run_date, unique) if path_exists(spark, final) else None
        if aside:
            _move(spark, final, aside)
        try:
            _move(spark, staged, final)
        except Exception:
            if aside:
                _move(spark, aside, final)
            raise
    return Manifest(run_date, rows, final, fmt)


def manifest_frame(spark: SparkSession, manifests: list[Manifest]) -> DataFrame:
    return spark.createDataFrame([(m.run_date, m.rows, m.location, m.format) for m in manifests], MANIFEST_SCHEMA)


# ---------------------------------------------------------------- reading


def _read_folder(spark: SparkSession, folder: str, run_date: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.schema(SNAPSHOT_SCHEMA).option("header", True).option("mode", "FAILFAST")
        # The stored header must name the contract's columns in order.
        return reader.option("enforceSchema", False).csv(folder).select(*SNAPSHOT_COLUMNS)
    if fmt == "parquet":
        stored = T.StructType([f for f in SNAPSHOT_SCHEMA if f.name != "run_date"])
        return spark.read.schema(stored).parquet(folder).withColumn("run_date", F.lit(run_date)).select(*SNAPSHOT_COLUMNS)
    raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")


def _finished(spark: SparkSession, root: str, run_date: str) -> str:
    parse_run_date(run_date)
    folder = _stored_folder(spark, root, run_date)
    if folder is None:
        raise SnapshotNotFound(f"no finished snapshot published for {run_date} under {root}")
    return folder


def read_published_snapshot(spark: SparkSession, root: str, run_date: str, fmt: str) -> DataFrame:
    """One published date with the contract's columns, order and types."""
    return _read_folder(spark, _finished(spark, root, run_date), run_date, fmt)


def read_as_stored(spark: SparkSession, root: str, run_date: str, fmt: str) -> DataFrame:
    """One published date with whatever columns it was stored with, in their order.

    Columns of the contract have its types, others are text (CSV) or as stored.
    """
    folder = _finished(spark, root, run_date)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(folder)
        return header.select(*[F.col(f"`{c}`").cast(SNAPSHOT_SCHEMA[c].dataType).alias(c) if c in SNAPSHOT_COLUMNS else F.col(f"`{c}`") for c in header.columns])
    stored = spark.read.parquet(folder)
    at = min(1, len(stored.columns))
    return stored.select(*stored.columns[:at], F.lit(run_date).alias("run_date"), *stored.columns[at:])


def read_all_published(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """Every row of the finished dates under ``root`` with the folder's date as ``_folder_date``."""
    folders = [date_folder(root, d) for d in complete_dates(spark, root)]
    if not folders:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA).withColumn("_folder_date", F.col("run_date"))
    if fmt == "csv":
        df = (
            spark.read.schema(SNAPSHOT_SCHEMA)
            .option("header", True)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .csv(folders)
        )
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
        return df.withColumn("_folder_date", folder)
    df = spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", root).parquet(*folders)
    return df.withColumn("_folder_date", F.col("run_date"))


def snapshot_catalog(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """Published dates under ``root`` with their row counts (empty dates left out)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "run_date string, rows bigint")
    rows = read_all_published(spark, root, fmt)
    return (
        rows.where(F.col("_folder_date") != "")
        .groupBy(F.col("_folder_date").alias("run_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


VERIFY_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.StringType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("reason", T.StringType()),
    ]
)


def verify_published(
    spark: SparkSession, root: str, run_date: str, expected_rows: int, fmt: str, raise_error: bool = True
) -> DataFrame:
    """Check that a date's folder exists, is not empty and holds the expected rows."""
    folder = date_folder(root, run_date)
    found = path_exists(spark, folder)
    files = data_files(spark, folder) if found else []
    size = sum(n for _, n in files)
    rows = 0
    if found and size > 0 and is_complete(spark, root, run_date, fmt):
        rows = read_published_snapshot(spark, root, run_date, fmt).count()
    if not found:
        reason = "missing"
    elif size == 0 or rows == 0:
        reason = "empty"
    elif rows != expected_rows:
        reason = "count_mismatch"
    else:
        reason = None
    passed = reason is None
    if raise_error and not passed:
        message = f"published snapshot {run_date} under {root} failed verification: {reason}"
        raise SnapshotNotFound(message) if reason == "missing" else PublishError(message)
    return spark.createDataFrame([(run_date, found, size, rows, passed, reason)], VERIFY_SCHEMA)
