"""Point-in-time customer features for an online shop, on Apache Spark.

Given the shop's raw customer, session, event and order tables and a run
date, the library cleans and deduplicates the sources and computes one row
per customer with funnel, session and order features over the days before
that date, using only activity strictly before it.  The same code builds
training sets (many past dates) and inference snapshots (today).  It also
profiles the sources, validates snapshots, publishes them by date and
reconciles published dates.
"""

__version__ = "0.1.0"
