"""Reading the four raw source tables.

Sources are read as they are delivered (``SELECT *``): every row, repeats
included, with extra columns carried along.  Required columns and their types
are checked up front, so a broken extract fails with the table and column named.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.contract import COLUMN_KINDS, KIND_TYPES, SOURCES, SourceSpec


class MissingColumnError(ValueError):
    """A source table lacks a column the library needs."""


class WrongTypeError(ValueError):
    """A source column has a type the library cannot read it from."""


@dataclass
class Sources:
    """The four raw (or cleaned) tables of one extract."""

    customers: DataFrame
    sessions: DataFrame
    events: DataFrame
    orders: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in SOURCES]

    def map(self, fn) -> "Sources":
        return Sources(**{name: fn(name, df) for name, df in self.items()})


def check_required_columns(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return ``df`` unchanged, or fail naming the first column that is missing or of a wrong type."""
    present = set(df.columns)
    for column in spec.required:
        if column not in present:
            raise MissingColumnError(
                f"source table {spec.name} is missing required column {column}"
            )
        kind, dtype = COLUMN_KINDS[column], df.schema[column].dataType
        if not isinstance(dtype, KIND_TYPES[kind]):
            raise WrongTypeError(f"column {column} of source table {spec.name} is {dtype.simpleString()}, which cannot hold its {kind}")
    return df


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table stored as ``<root>/<name>.<fmt>`` (a file or a folder)."""
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    return spark.read.format(fmt).load(path)


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet") -> Sources:
    """The four raw tables under ``root``, required columns checked."""
    frames = {}
    for name, spec in SOURCES.items():
        frames[name] = check_required_columns(read_table(spark, root, spec.name, fmt), spec)
    return Sources(**frames)


def read_jdbc_sources(
    spark: SparkSession,
    url: str,
    schema: str = "public",
    properties: dict | None = None,
    partitions: dict | None = None,
) -> Sources:
    """The four raw tables from a database through Spark's JDBC source.

    ``partitions`` maps a table to ``(column, lower, upper, num_partitions)``
    for a parallel read split on a numeric column; other tables are read
    through one connection.  Times without a zone stay zone-less.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    frames = {}
    for name, spec in SOURCES.items():
        reader = spark.read.format("jdbc").option("url", url)
        reader = reader.option("dbtable", f"{schema}.{spec.name}" if schema else spec.name)
        for k, v in props.items():
            reader = reader.option(k, v)
        split = (partitions or {}).get(name)
        if split:
            column, lower, upper, n = split
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", str(lower))
                .option("upperBound", str(upper))
                .option("numPartitions", str(n))
            )
        frames[name] = check_required_columns(reader.load(), spec)
    return Sources(**frames)


def restrict_to_known_at(sources: Sources, known_at) -> Sources:
    """Only rows the loader had received by ``known_at`` (an instant column)."""
    return sources.map(lambda _, df: df.where(F.col("ingested_at") <= known_at))
