"""Data-quality reports across the bank and staff tables."""

from tallyhouse.quality.checks import (
    duplicate_keys,
    orphan_references,
    profile_keys,
    rule_violations,
)

__all__ = [
    "duplicate_keys",
    "orphan_references",
    "profile_keys",
    "rule_violations",
]
