"""Reachability algorithms for graphs and hierarchies.

Each algorithm doubles the path length covered or contracts the graph in every iteration, so a path of a million
hops takes about twenty iterations. Lineage is truncated after each iteration, and only the last iteration's table
is retained. ``NotConverged`` is raised if the iteration limit is reached.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.errors import NotConverged
from tallyhouse.functions import or_zero
from tallyhouse.operators.joins import tiled_join, lookup
from tallyhouse.operators.union_find import contract_links
from tallyhouse.plans.lineage import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

MAX_ITERATIONS = 100
LINKS_PER_CONTRACTION = 1_000_000


def transitive_closure(edges: DataFrame, max_passes: int = MAX_ITERATIONS) -> DataFrame:
    """Return each ``source`` with every other reachable ``target`` and the shortest path length in ``hops``."""
    not_self_loop = col("source") != col("target")
    edges = materialize(
        edges.filter(not_self_loop).select("source", "target", lit(1).alias("hops"))
    )

    def extend_paths(
        known_paths: DataFrame, prefixes: DataFrame, suffixes: DataFrame
    ) -> DataFrame:
        extended = tiled_join(
            prefixes.toDF("source", "via", "head"),
            suffixes.toDF("via", "target", "tail"),
            "via",
        )
        extended = extended.select(
            "source", "target", (col("head") + col("tail")).alias("hops")
        )
        return (
            known_paths.union(extended.filter(not_self_loop))
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )

    # Most nodes are leaves with no incoming edges. Exclude them from the loop and join them back at the end.
    paths = lookup(
        edges, edges.select("target").distinct(), {"source": "target"}, "left_semi"
    )
    with scratch_scope(edges.sparkSession, keep_last=True):
        paths = materialize(paths)
        for iteration in range(max_passes):
            max_hops = 2**iteration
            next_paths = extend_paths(
                paths, paths.filter(col("hops") == max_hops), paths
            )
            paths, metrics = materialize_with_metrics(
                next_paths, longest=count_if(col("hops") == 2 * max_hops)
            )
            if not metrics["longest"]:
                return extend_paths(edges, edges, paths)
    raise NotConverged(f"paths are still growing after {max_passes} passes")


def connected_groups(edges: DataFrame, max_passes: int = MAX_ITERATIONS) -> DataFrame:
    """Return each non-isolated ``node`` with its ``group``, the minimum id in its connected component.

    In each iteration, every task first contracts its local ``source``-``target`` edges into stars. While any node
    belongs to several stars, they are merged with the large-star and small-star operations of Kiveris et al.,
    "Connected Components in MapReduce and Beyond". Each operation is a per-node minimum followed by a lookup, so
    no task has to hold all neighbours of a node.
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")
    links = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    schema = links.schema.toNullable()

    def get_min_neighbours(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("high").agg(F.min(low).alias("lowest"))

    with scratch_scope(edges.sparkSession, keep_last=True):
        for _ in range(max_passes):
            # Sort so that a retried task contracts the same batches of edges.
            sorted_links = links.hint("rebalance", "low").sortWithinPartitions(
                "low", "high"
            )
            stars = sorted_links.mapInArrow(
                partial(contract_links, LINKS_PER_CONTRACTION), schema
            )
            nodes, metrics = materialize_with_metrics(
                stars.groupBy("high").agg(collect_set(low).alias("centres")),
                torn=count_if(size("centres") > 1),
            )
            if not metrics["torn"]:
                return nodes.select(
                    high.alias("node"), get("centres", 0).alias("group")
                )
            links = nodes.select(high, explode("centres").alias("low")).filter(
                high != low
            )
            links = lookup(links, get_min_neighbours(links), {"low": "high"})
            links = links.select(high, coalesce(lowest, low).alias("low"))
            links = lookup(links, get_min_neighbours(links), "high")
            links = links.select(
                when(low == lowest, high).otherwise(low).alias("high"),
                lowest.alias("low"),
            )
    raise NotConverged(f"groups are still merging after {max_passes} passes")


def follow_parents(nodes: DataFrame, max_passes: int = MAX_ITERATIONS) -> DataFrame:
    """Traverse the ``parent`` chain of each ``node`` until the parent is null or unknown.

    Returns ``node``, ``root``, ``depth``, ``endless`` and ``descendants``. If the chain enters a cycle, ``endless``
    is true and ``root`` and ``depth`` are null. ``descendants`` counts the other nodes whose chain reaches the node.
    """
    node = col("node")
    ancestor = col("ahead")
    is_unresolved = col("endless")
    flagged_nodes = lookup(
        nodes, nodes.select("node"), {"parent": "node"}, found="endless"
    )
    chains = flagged_nodes.select(
        node,
        when(is_unresolved, col("parent")).otherwise(node).alias("ahead"),
        is_unresolved,
        is_unresolved.cast("bigint").alias("depth"),
        node.alias("lowest"),
        lit(1).cast("bigint").alias("behind"),
    )
    with scratch_scope(nodes.sparkSession, keep_last=True):
        chains, prev_reached = materialize(chains), None
        for _ in range(max_passes):
            chains, metrics = materialize_with_metrics(
                _pointer_jump(chains),
                endless=count_if(is_unresolved),
                reached=count_if("is_reached"),
                lowered=count_if("was_lowered"),
            )
            # Once the set of jump targets stops shrinking, it contains exactly the nodes on cycles.
            if not metrics["endless"] or (
                metrics["reached"] == prev_reached and not metrics["lowered"]
            ):
                return _summarize_chains(chains)
            prev_reached = metrics["reached"]
    raise NotConverged(f"chains are still growing after {max_passes} passes")


def _pointer_jump(chains: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the jump distance from n hops to 2n.

    ``ahead`` is the ancestor n hops up, or the root if the chain ends sooner. ``lowest`` is the minimum id
    along that path, and ``behind`` counts the nodes fewer than n hops below, including the node itself.
    """
    is_unresolved = col("endless")
    next_jumps = chains.select(
        "node", struct("ahead", "endless", "depth", "lowest").alias("next")
    )
    incoming = (
        chains.filter(is_unresolved)
        .groupBy(col("ahead").alias("node"))
        .agg(F.sum("behind").alias("arriving"))
    )
    return lookup(
        chains.join(incoming, "node", "left"), next_jumps, {"ahead": "node"}
    ).select(
        "node",
        "next.ahead",
        "next.endless",
        (col("depth") + col("next.depth")).alias("depth"),
        least("lowest", "next.lowest").alias("lowest"),
        (col("behind") + or_zero("arriving")).alias("behind"),
        col("arriving").isNotNull().alias("is_reached"),
        (is_unresolved & (col("next.lowest") < col("lowest"))).alias("was_lowered"),
    )


def _summarize_chains(chains: DataFrame) -> DataFrame:
    enters_cycle = col("endless")
    on_cycle = enters_cycle & col("is_reached")
    # A chain that enters a cycle reaches every node on it. Each cycle is identified by its minimum node id.
    incoming_counts = (
        chains.filter(enters_cycle).groupBy(col("ahead").alias("node")).count()
    )
    cycles = (
        chains.filter(on_cycle)
        .join(incoming_counts, "node")
        .groupBy("lowest")
        .agg(F.sum("count").alias("drained"))
    )
    return lookup(chains, cycles, "lowest").select(
        "node",
        when(~enters_cycle, col("ahead")).alias("root"),
        when(~enters_cycle, col("depth")).alias("depth"),
        enters_cycle,
        (when(on_cycle, col("drained")).otherwise(col("behind")) - 1).alias(
            "descendants"
        ),
    )
