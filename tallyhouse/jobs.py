"""Job registry. A job is a function that takes a SparkSession and an input directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse import access, bank, quality, shop, staff, streaming

JOB_PACKAGES = (bank, staff, shop, access, quality, streaming)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: getattr(package, name)
        for package in JOB_PACKAGES
        for name in package.__all__
    }


def plain_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query over the input tables for each job that can be expressed in SQL."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in JOB_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }
