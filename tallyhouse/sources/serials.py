"""Track a table's ID high-water mark to avoid repeated scans."""

from __future__ import annotations

from tallyhouse.operators.changes import highest_id
from tallyhouse.sources import files
from tallyhouse.sources.store import Store


class IdSequence:
    """Track a table's ``last`` ID, persisted on commit and reused until the table is modified elsewhere."""

    def __init__(self, store: Store, table: str):
        self._store = store
        self._table = table
        self._note = f"last_id_of_{table}"
        self._input_files = files.fingerprint_files(
            store.spark, store.input_locations(table)
        )
        cached = store.notes.get(self._note, {})
        self.last: int = (
            cached["id"]
            if cached.get("state") == self._state()
            else highest_id(store.read(table))
        )

    def save(self, max_new_id: int | None) -> None:
        """Record the highest ID just appended, or keep ``last`` if ``max_new_id`` is None."""
        last_id = self.last if max_new_id is None else max_new_id
        self._store.notes[self._note] = {"id": last_id, "state": self._state()}

    def _state(self) -> list[str | None]:
        return [self._input_files, self._store.stamp(self._table)]
