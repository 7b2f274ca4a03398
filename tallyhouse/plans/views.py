"""Named views, which follow their tables, and materialized views, which change only when refreshed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import NotPopulated
from tallyhouse.operators.constraints import require_unique
from tallyhouse.sources import files
from tallyhouse.sources.store import COMMIT_LISTENERS, Store, read_table, table_names

# A view is defined by a function of a session and a folder, which builds a plan and starts no job.
ViewQuery = Callable[..., DataFrame]

LIBRARY_VIEWS: dict[str, ViewQuery] = {}

_registered_views: WeakKeyDictionary[SparkSession, dict[str, tuple[str, ViewQuery]]] = (
    WeakKeyDictionary()
)


def named_view(query: ViewQuery) -> ViewQuery:
    """Make a job that publishes the function as a view under its name and returns the view's rows."""
    LIBRARY_VIEWS[query.__name__] = query

    @wraps(query)
    def job(
        spark: SparkSession, data_dir: str, *arguments: object, **options: object
    ) -> DataFrame:
        return register_view(
            spark,
            query.__name__,
            data_dir,
            lambda *source: query(*source, *arguments, **options),
        )

    return job


def register_view(
    spark: SparkSession, name: str, data_dir: str, query: ViewQuery
) -> DataFrame:
    """Create or replace a view that the session's SQL can query by name, and return its rows.

    A plan is bound to the files of one moment, so ``read_view`` and each commit to the folder build it anew.
    """
    query(spark, data_dir).createOrReplaceTempView(name)
    _registered_views.setdefault(spark, {})[name] = (
        files.qualify_path(spark, data_dir),
        query,
    )
    return spark.table(name)


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Make every table of an input or output folder available to the session's SQL under its name."""
    for name in table_names(spark, data_dir):
        register_view(spark, name, data_dir, partial(read_table, name=name))


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """A view's rows over what its tables hold now, new input files and the commits of other programs included."""
    return register_view(spark, name, *_registered_views[spark][name])


def rename_view(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a view of the session if it exists."""
    if name in _registered_views.get(spark, ()):
        spark.sql(
            "ALTER VIEW IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
            {"old": name, "new": new_name},
        )
        _registered_views[spark][new_name] = _registered_views[spark].pop(name)


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view of the session if it exists."""
    spark.catalog.dropTempView(name)
    _registered_views.get(spark, {}).pop(name, None)


def _follow_commit(store: Store) -> None:
    """Rebuild the views over a store. One whose table or column has gone is dropped, so that it shows nothing stale."""
    folder = files.qualify_path(store.spark, store.root)
    for session, views in list(_registered_views.items()):
        if session.sparkContext is store.spark.sparkContext:
            for name in [
                name for name, (source, _) in list(views.items()) if source == folder
            ]:
                try:
                    read_view(session, name)
                except (AnalysisException, KeyError):
                    drop_view(session, name)


COMMIT_LISTENERS.append(_follow_commit)


@dataclass(frozen=True)
class MaterializedView:
    """The stored result of ``query``, a function of the ``sources`` tables, checked to be unique in any ``key``."""

    name: str
    query: Callable[..., DataFrame]
    sources: tuple[str, ...]
    key: tuple[str, ...] = ()

    def define(self, store: Store) -> None:
        """Publish the definition without computing any rows. Defining it again changes nothing."""
        if self.name not in store.definitions:
            self._describe(store)
            store.commit()

    def stage(self, store: Store, **parameters: object) -> None:
        """Write and check a new result, which replaces the old one with the store's next commit."""
        tables = [store.read(source) for source in self.sources]
        result = store.replace(self.name, self.query(*tables, **parameters))
        if self.key:
            require_unique(result, self.key, self.name)
        self._describe(store)

    def refresh(self, store: Store, **parameters: object) -> DataFrame:
        """Recompute and publish the result. The old one stays current until the new one is complete."""
        self.stage(store, **parameters)
        store.commit()
        return self.read(store)

    def read(self, store: Store) -> DataFrame:
        """The rows of the latest refresh."""
        if self.name not in store.tables:
            raise NotPopulated(
                f"the materialized view {self.name} has not been refreshed yet"
            )
        return store.read(self.name)

    def _describe(self, store: Store) -> None:
        store.definitions[self.name] = {
            "query": f"{self.query.__module__}.{self.query.__qualname__}",
            "sources": self.sources,
            "key": self.key,
        }
