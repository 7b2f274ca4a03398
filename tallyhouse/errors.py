"""Exceptions that abort a job before it commits any output."""


class SchemaMismatch(ValueError):
    """Files or rows do not match the declared schema."""


class IntegrityError(RuntimeError):
    """Rows violate a constraint that must hold before they are committed."""


class NotConverged(RuntimeError):
    """An iterative job reached its iteration limit without converging, so its result is incomplete."""


class NotPopulated(RuntimeError):
    """A materialized view was read before its first refresh."""


class ConcurrentWrite(RuntimeError):
    """Another writer committed a version of the store first."""


class OutOfOrder(RuntimeError):
    """A request arrived after later ones had been settled."""


class InputChanged(RuntimeError):
    """A completed step received different input and cannot be rerun."""
