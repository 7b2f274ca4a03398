"""Ledger settlement, reporting, table maintenance and data-quality jobs on PySpark."""

__version__ = "0.1.0"
