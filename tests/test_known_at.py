"""Snapshots as known at a moment, several from one cleaning."""

from support import assert_same_rows, spark_rows
from golden import golden_sources
from pyspark.sql import functions as F

from shopsnap.plans import snapshot as snap
from shopsnap.sources.tables import restrict_to_known_at


def test_one_cleaning_gives_what_cleaning_the_known_rows_gives(spark):
    src = golden_sources(spark)
    prep = snap.prepare_with_load_times(src)
    for moment in ("2025-11-01 00:06:00", "2025-11-01 00:14:00"):
        known_at = F.lit(moment).cast("timestamp")
        expected = snap.build_snapshot(snap.prepare(restrict_to_known_at(src, known_at)), "2025-10-01")
        assert expected.count() > 0
        assert_same_rows(spark_rows(snap.build_snapshot(snap.as_known_at(prep, known_at), "2025-10-01")), spark_rows(expected), [0])
