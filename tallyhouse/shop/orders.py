"""Load and delete shop data while preserving referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.operators.changes import mark_cascade_deletes
from tallyhouse.operators.constraints import Check, ForeignKey, one_of, required
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.actions import run_concurrently
from tallyhouse.plans.lineage import new_temp_path
from tallyhouse.sources import files
from tallyhouse.sources.loading import MODES, validate_and_load, quarantine_table_name
from tallyhouse.sources.store import (
    Store,
    open_store,
    read_verified_tables,
    table_locations,
)

ORDER_CUSTOMER = ForeignKey("customer_exists", "o_custkey", "customer")
LINE_ORDER = ForeignKey("order_exists", "l_orderkey", "orders")

# Spark treats NaN as greater than any number, so NaN passes these lower-bound checks.
RULES = {
    "customer": [required("name_required", "c_name")],
    "part": [
        required("name_required", "p_name"),
        Check("price_not_negative", "p_retailprice >= 0"),
        Check("size_positive", "p_size > 0"),
    ],
    "orders": [
        required("date_required", "o_orderdate"),
        Check("total_not_negative", "o_totalprice >= 0"),
        one_of("status_known", "o_orderstatus", ("O", "F")),
        ORDER_CUSTOMER,
    ],
    "lineitem": [
        Check("quantity_positive", "l_quantity > 0"),
        Check("price_positive", "l_extendedprice > 0"),
        LINE_ORDER,
        ForeignKey("part_exists", "l_partkey", "part"),
    ],
}

CASCADES = {"orders": [ORDER_CUSTOMER], "lineitem": [LINE_ORDER]}


def shop_validated_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load the shop tables once per mode, and return input, invalid and loaded row counts.

    Two stores are written to the output directory: ``reject``, where one invalid row rejects its whole table,
    and ``quarantine``, where the valid rows are still loaded.
    """
    root = output_dir or new_temp_path(spark, "output")
    metrics = ("offered_rows", "bad_rows", "loaded_rows")

    def load_and_count(mode: str) -> DataFrame:
        store = Store(spark, files.join(root, mode))
        needs_load = store.begin("shop_load", table_locations(spark, data_dir, *RULES))
        inputs = read_verified_tables(spark, data_dir, list(RULES))
        if needs_load:
            validate_and_load(store, inputs, RULES, mode)
            store.commit("shop_load")
        return union_all(
            df.agg(
                lit(mode).alias("mode"),
                lit(table).alias("table_name"),
                count("*").alias(metric),
            )
            for table in RULES
            for metric, df in zip(
                metrics,
                (
                    inputs[table],
                    store.read(quarantine_table_name(table)),
                    store.read(table),
                ),
            )
        )

    counts_df = union_all(
        run_concurrently(spark, [partial(load_and_count, mode) for mode in MODES])
    )
    return counts_df.groupBy("mode", "table_name").agg(
        *[F.max(metric).alias(metric) for metric in metrics]
    )


def delete_cascade_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade-delete customers with a negative balance, and count the orders and order lines deleted for each.

    The three tables are committed atomically, each with a ``deleted_`` table holding its removed rows.
    """
    store = open_store(spark, data_dir, output_dir)
    table_names = ("customer", *CASCADES)
    if store.begin("delete_cascade_customers", store.input_locations(*table_names)):
        tables = {name: store.read(name) for name in table_names}
        marked_tables = mark_cascade_deletes(
            tables, CASCADES, "customer", col("c_acctbal") < 0
        )

        def apply_deletes(name: str) -> None:
            destination = when(col("deleted_by").isNull(), name).otherwise(
                f"deleted_{name}"
            )
            store.truncate(name)
            store.route(
                marked_tables[name].withColumn("destination", destination),
                "destination",
                {
                    name: tables[name].columns,
                    f"deleted_{name}": marked_tables[name].columns,
                },
            )

        run_concurrently(spark, [partial(apply_deletes, name) for name in table_names])
        store.commit("delete_cascade_customers")
    deleted_df = union_all(
        store.read(f"deleted_{name}").select("deleted_by", lit(name).alias("table"))
        for name in table_names
    )
    return deleted_df.groupBy(col("deleted_by").alias("c_custkey")).agg(
        count_if(col("table") == "orders").alias("orders_deleted"),
        count_if(col("table") == "lineitem").alias("lines_deleted"),
    )
