"""carelens: equipment-order fulfillment, scheduling and data-quality analytics on Spark.

Every job is a function from DataFrames to a lazy DataFrame built from Spark's own
operators, so Catalyst prunes columns, pushes filters into the Parquet scans and
chooses join strategies. Jobs that must persist results write Parquet snapshots
under a work folder taken from the session (``spark.checkpoint.dir``).
"""

from carelens.config import DEFAULT_AS_OF, DEFAULT_REPORT_DATE

__all__ = ["DEFAULT_AS_OF", "DEFAULT_REPORT_DATE"]
