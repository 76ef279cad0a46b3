"""Consolidation of accounts-payable invoices from several ERP feeds on Spark.

Bronze feeds (one table per ERP system) are mapped to a common Silver schema,
statuses are normalized, resent invoices are reduced to their latest copy, and
the result is enriched at Gold with currency, account and cost-center lookups.
Data-quality checks, incremental refreshes and reports run on the same
DataFrame building blocks.
"""

from ledgerline.tables import Lakehouse, TableStore

__all__ = ["Lakehouse", "TableStore"]
