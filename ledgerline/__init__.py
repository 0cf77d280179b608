"""Commission analytics on Spark.

Loads correctable CSV deliveries with file-level lineage, cleans and merges
earnings, click and counter feeds, prices every day with formulas stored in a
deals table, and combines both pricing methods into daily per-source and
monthly per-operator reports.

Layout:

* ``functions``  column expressions (feed dates, strict measures, guards)
* ``operators``  reusable DataFrame steps (versions, cleaning, rules, series)
* ``plans``      composed reports, audits and restatements
* ``sources``    raw tables, CSV ingest with lineage, retraction
* ``streaming``  incremental ingest and streaming feed views
* ``jobs``       one ``(spark, folder)`` entry point per report
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
