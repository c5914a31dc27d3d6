"""Water-quality sample analytics on Spark.

Technicians collect water samples at campus sites, type the readings into a
relational database and attach photo links.  This package turns the three
exported tables (``coletas`` samples, ``locais`` sites, ``fotos`` photo links)
into the joined sample view, filters and drills into it, and produces the
summaries, distributions, classifications, reports, data-quality checks,
snapshots and streaming jobs built on top of it.

Every function takes and returns Spark DataFrames, so the work runs on the
cluster and only bounded results (a chosen category, a few parameters) ever
reach the driver.
"""

__all__ = ["session", "schemas"]
