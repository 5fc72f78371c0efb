"""Build a training corpus from raw documents, stage by stage.

``run`` applies :data:`STAGES` to ``documents.parquet`` of a folder.  Each stage
gets what the stage before it kept, written as Parquet in between, so a lost
executor or a restart never repeats more than one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm import line_dedup, mixing, packing, simhash, toxicity
from shopsnap.llm.queries import read_vocabulary
from shopsnap.session import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose text is toxic with a probability of 0.7 or more."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.keep_ordinary(docs, model, threshold=0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occurred before; all documents stay."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row, that with the smallest ``doc_id``, of each near-duplicate group.

    Rows without a ``doc_id`` are grouped like any other and come after those
    with one.  Of rows that share a ``doc_id``, only near duplicates go.  For
    that every row gets a number, which is written with it so that it never changes.
    """
    path = f"{shared_root(spark, 'corpus')}/numbered={uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=4, distance=4)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min(place)["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents to the sources' target weights; a document taken twice is there twice."""
    return mixing.shuffle_shards(mixing.mix_documents(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024 tokens."""
    return packing.pack_documents(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus made from the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = f"{shared_root(spark, 'corpus')}/run={uuid4().hex}"
    for i, (name, stage) in enumerate(STAGES):
        path = f"{root}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
