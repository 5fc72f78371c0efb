"""Remove passages that repeat across or within documents, line by line.

Lines are hashed in overlapping windows of three.  Where a window has occurred
before, in an earlier document or further up in the same one, its three lines
are removed; overlapping windows merge, so a passage of any length goes as a
whole and its first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsnap.session import materialize

#: Lines per window.
WINDOW_LINES = 3
#: One document in so many shows which windows are frequent, and how often one must occur there.
_SAMPLED, _FREQUENT = 64, 20
#: Windows that are treated as frequent, at most.
_MOST_FREQUENT = 2_000

#: A line ends at a line break, at the end of a sentence, and between two words whose
#: lengths are both multiples of three, in any script about every ninth word.  Words alone
#: decide, so copies are cut alike whatever precedes them; only where no such end comes is a
#: line cut after 64 words.  The pieces keep their white space: joined together they are the
#: text again.
LINE_PATTERN = (
    r"(?:(?!(?:\S{3})++\s(?:\S{3})++(?!\S))\S++(?<![.!?])[^\S\n]){1,63}+(?:\S++\s?|\s)?"
    r"|\S++\s?|\s"
)


def _lines(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINE_PATTERN), F.lit(0))


def line_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``windows``: the hash of every window of lines, in order.

    White space around a line does not count.  A text of fewer lines than a
    window is one window, and one without lines has no row.
    """
    lines = docs.select("doc_id", _lines(F.col("text")).alias("lines"))
    hashed = lines.where(F.size("lines") > 0).select(
        "doc_id",
        F.transform("lines", lambda line: F.xxhash64(F.trim(line, F.lit(" \t\n\x0b\f\r")))).alias("hashes"),
    )
    last = F.greatest(F.size("hashes") - WINDOW_LINES, F.lit(0))

    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW_LINES)])

    return hashed.select("doc_id", F.transform(F.sequence(F.lit(0), last), window).alias("windows"))


def _later_places(hashed: DataFrame) -> DataFrame:
    """``doc_id`` and ``at`` of every window that occurred before.

    Windows are shuffled once and numbered in the order of their places.  A
    window that very many documents share would fill one task, so frequent
    ones are found in a sample first.  All their places but the first are later
    ones, which needs no shuffle: the first places are few and go into the filter.
    """

    def places(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", F.posexplode("windows").alias("at", "window"))

    sample = places(hashed.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLED)) == 0)).groupBy("window").agg(F.count("*").alias("n"))
    found = sample.where(F.col("n") >= _FREQUENT).orderBy(F.desc("n"), "window").limit(_MOST_FREQUENT).collect()
    frequent = F.col("window").isin([r["window"] for r in found])
    every = places(hashed)
    in_order = Window.partitionBy("window").orderBy("doc_id", "at")
    later = every.where(~frequent).withColumn("turn", F.rank().over(in_order)).where("turn > 1").select("doc_id", "at")
    if not found:
        return later
    firsts = every.where(frequent).groupBy("window").agg(F.min(F.struct("doc_id", "at")).alias("first")).collect()
    name = F.concat_ws(" ", *[F.col(c).cast("string") for c in ("window", "doc_id", "at")])
    is_first = name.isin([f"{r['window']} {r['first']['doc_id']} {r['first']['at']}" for r in firsts])
    return later.unionByName(every.where(frequent & ~is_first).select("doc_id", "at"))


def remove_repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """``docs`` with every later occurrence of a repeated window of lines removed.

    All rows and columns stay; ``text`` loses the repeated lines, and
    ``lines_removed`` is added (a column of that name is replaced).  Earlier means a
    smaller ``doc_id``, then further up.  Texts without repeats stay as they are, byte for byte; null texts stay null; a
    text that only repeats earlier ones becomes empty.  Rows without a
    ``doc_id`` stay as they are.  Rows that share a ``doc_id`` are taken for copies of one
    document and lose the same lines.  With ``min_chars``, repeated passages of fewer characters in all stay.

    Texts are cut and hashed once; the hashes are kept, at some 8 bytes a window.
    """
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    later = _later_places(materialize(line_windows(texts)))
    covered = later.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("_repeats")).withColumnRenamed("doc_id", "_doc")
    kept = [c for c in docs.columns if c not in ("lines_removed", "_repeats", "_lines", "_starts", "_ends", "_cuts")]
    joined = docs.select(*kept).join(covered, F.col("doc_id") == F.col("_doc"), "left")
    # Only texts with repeats are cut into lines again.  Windows that touch or overlap merge into one stretch.
    at = F.col("_repeats")
    begins = F.filter(at, lambda x, i: (i == 0) | (x - F.get(at, i - 1) > WINDOW_LINES))
    ends = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) - x > WINDOW_LINES))
    cut = joined.select(
        *kept,
        F.when(at.isNotNull(), _lines(F.col("text"))).alias("_lines"),
        begins.alias("_starts"),
        F.transform(ends, lambda x: x + WINDOW_LINES).alias("_ends"),
    )

    def long_enough(c: Column) -> Column:
        passage = F.slice("_lines", c["_starts"] + 1, c["_ends"] - c["_starts"])
        return F.length(F.array_join(passage, "")) >= min_chars

    if min_chars:
        cut = cut.select(*kept, "_lines", F.filter(F.arrays_zip("_starts", "_ends"), long_enough).alias("_cuts"))
        cut = cut.select(*kept, "_lines", F.col("_cuts._starts").alias("_starts"), F.col("_cuts._ends").alias("_ends"))

    def between(j: Column) -> Column:
        """The lines after one removed stretch and before the next."""
        begin = F.coalesce(F.when(j > 0, F.get("_ends", j - 1)), F.lit(0))
        end = F.coalesce(F.get("_starts", j), F.size("_lines"))
        return F.slice("_lines", begin + 1, F.greatest(end - begin, F.lit(0)))

    remaining = F.flatten(F.transform(F.sequence(F.lit(0), F.size("_starts")), between))
    left = cut.select(*kept, "_lines", F.when(F.col("_lines").isNotNull(), remaining).alias("_left"))
    text = F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join("_left", ""))
    removed = F.coalesce(F.when(F.col("_left").isNotNull(), F.size("_lines") - F.size("_left")), F.lit(0))
    return left.select(*[text.alias(c) if c == "text" else F.col(c) for c in kept], removed.alias("lines_removed"))
