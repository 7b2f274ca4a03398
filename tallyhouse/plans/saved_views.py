"""Views that are saved in an output folder as definitions, so that every later session can query them."""

from __future__ import annotations

import re
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tallyhouse.plans.views import LIBRARY_VIEWS, register_tables, register_view
from tallyhouse.sources.store import Store, table_names


def save_view(
    spark: SparkSession,
    data_dir: str,
    name: str,
    query: str | None = None,
    **options: object,
) -> DataFrame:
    """Save or replace a view in an output folder, and list the folder's views.

    ``query`` is SQL over the folder's tables and views. Without it, ``name`` is one of the library's views,
    which takes the ``options``.
    """
    store = _open_existing_store(spark, data_dir)
    if query is None and name not in LIBRARY_VIEWS:
        raise ValueError(
            f"give the SQL of {name}, or choose one of {sorted(LIBRARY_VIEWS)}"
        )
    timestamps = {
        option: value.isoformat()
        for option, value in options.items()
        if isinstance(value, datetime)
    }
    library_definition = {
        "library": name,
        "options": options | timestamps,
        "times": list(timestamps),
    }
    store.views[name] = library_definition if query is None else {"sql": query}
    return _validate_and_commit(store)


def rename_saved_view(
    spark: SparkSession, data_dir: str, name: str, new_name: str
) -> DataFrame:
    """Rename a saved view if it exists, and return all saved view names."""
    store = _open_existing_store(spark, data_dir)
    if name in store.views:
        if new_name in store.views:
            raise ValueError(f"there already is a view {new_name}")
        store.views[new_name] = store.views.pop(name)
    return _validate_and_commit(store)


def drop_saved_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Drop a saved view if it exists, and return the remaining view names."""
    store = _open_existing_store(spark, data_dir)
    store.views.pop(name, None)
    return _validate_and_commit(store)


def register_tables_and_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a directory's tables and saved views as temp views, and return the saved view names."""
    register_tables(spark, data_dir)
    view_names = sorted(Store(spark, data_dir).views)
    for name in view_names:
        register_view(spark, name, data_dir, partial(_read_saved_view, name=name))
    return view_names


def _read_saved_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _resolve_view(Store(spark, data_dir), name)


def _resolve_view(
    store: Store, name: str, visited: frozenset[str] = frozenset()
) -> DataFrame:
    """Build a saved view's DataFrame. In its SQL, the store's views and tables shadow those of the session."""
    definition = store.views[name]
    if "library" in definition:
        timestamps = {
            option: datetime.fromisoformat(definition["options"][option])
            for option in definition["times"]
        }
        return LIBRARY_VIEWS[definition["library"]](
            store.spark, store.root, **definition["options"] | timestamps
        )
    tokens, visited = set(re.findall(r"\w+", definition["sql"].lower())), visited | {
        name
    }
    sources = {
        table: store.read(table)
        for table in table_names(store.spark, store.root)
        if table.lower() in tokens
    }
    sources |= {
        view: _resolve_view(store, view, visited)
        for view in store.views.keys() - visited
        if view.lower() in tokens
    }
    query = definition["sql"].rstrip("; \n")
    if not sources:
        return store.spark.sql(query)
    ctes = ", ".join(
        f"`{source}` AS (SELECT * FROM {{_{source}}})" for source in sources
    )
    query = query.replace("{", "{{").replace("}", "}}")
    sql_kwargs = {f"_{source}": df for source, df in sources.items()}
    return store.spark.sql(f"WITH {ctes} SELECT * FROM ({query}\n)", **sql_kwargs)


def _open_existing_store(spark: SparkSession, data_dir: str) -> Store:
    store = Store(spark, data_dir)
    if not store.version:
        raise ValueError(
            f"views are saved in the output folder of a job, which {data_dir} is not"
        )
    return store


def _validate_and_commit(store: Store) -> DataFrame:
    """Check that every view resolves in a fresh session with no temp views, then commit the definitions."""
    validation_store = Store(
        store.spark.newSession(), store.root, version=store.version
    )
    validation_store.views = store.views
    for name in validation_store.views:
        _resolve_view(validation_store, name)
    store.commit()
    return store.spark.range(1).select(
        explode(lit(sorted(store.views)).cast("array<string>")).alias("view_name")
    )
