"""tilldesk: point-of-sale data jobs on Apache Spark.

Every job is a function of DataFrames that returns DataFrames, so one run
serves all shops (tenants) at once: reports, request-log audits, catalog
upkeep, voids and restocking, settings, account changes and the merge of
device change uploads.
"""

__all__ = ["session"]
