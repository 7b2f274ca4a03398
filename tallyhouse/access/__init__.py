"""Entitlement reports built from a log of objects, grants and role memberships. They do not enforce access control."""

from tallyhouse.access.entitlements import (
    effective_privileges,
    reassign_owned,
    role_closure,
)

__all__ = [
    "effective_privileges",
    "reassign_owned",
    "role_closure",
]
