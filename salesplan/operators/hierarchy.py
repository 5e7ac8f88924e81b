"""Product hierarchy: bounded ancestors, the nearest planned group, full paths and subtrees.

The hierarchy is an adjacency list (``group_id``, ``parent_id``).  Bounded
climbs are a fixed number of self-joins; unbounded climbs double their reach
each round (pointer jumping) until every climb has ended at a root or a
missing parent, or has repeated a node (a cycle), so nothing loops forever.
The tree is a dimension (thousands of rows), while every per-sale use goes
through the small ``(plan_id, leaf_id)`` mapping joined to already
aggregated sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesplan.session import checkpoint_root
from salesplan.sources.dims import bounded_broadcast, is_small


def _edges(product_groups: DataFrame) -> DataFrame:
    return (product_groups.filter(F.col("parent_id").isNotNull())
            .select(F.col("group_id").alias("_child"), F.col("parent_id").alias("_parent")))


def group_ancestors(product_groups: DataFrame, max_hops: int = 5) -> DataFrame:
    """Each group with itself (hops 0) and its ancestors up to ``max_hops`` hops.

    The ancestor at ``h + 1`` is the parent of the ancestor at ``h`` when that
    ancestor is a known group with a parent.  A parent id that is not a group
    still appears once, as a value, and ends the climb there.  Written as a
    chain of left joins against the (broadcast) parent edges, giving one wide
    row per group that is then exploded by position.
    """
    edges = bounded_broadcast(_edges(product_groups))
    wide = product_groups.select("group_id", F.col("group_id").alias("_a0"))
    for hop in range(1, max_hops + 1):
        # The same edges every hop (renamed after the join), so one broadcast is reused by all hops.
        wide = (wide.join(edges, F.col(f"_a{hop - 1}") == F.col("_child"), "left")
                .drop("_child").withColumnRenamed("_parent", f"_a{hop}"))
    chain = F.array(*[F.col(f"_a{h}") for h in range(max_hops + 1)])
    return (wide.select("group_id", F.posexplode(chain).alias("hops", "ancestor_id"))
            .filter(F.col("ancestor_id").isNotNull())
            .select("group_id", "ancestor_id", F.col("hops").cast("int").alias("hops")))


def nearest_plan_group(ancestors: DataFrame, plan_groups: DataFrame) -> DataFrame:
    """Per plan, each group (``leaf_id``) mapped to its closest listed self-or-ancestor.

    When a parent and its child are both listed, leaves under the child map to
    the child only, so a sale counts in exactly one plan group.  Leaves with no
    listed ancestor within reach have no row; a group listed twice maps once.
    """
    listed = plan_groups.select("plan_id", F.col("group_id").alias("_listed")).distinct()
    candidates = ancestors.join(listed, F.col("ancestor_id") == F.col("_listed"), "inner")
    # min_by keeps two fixed-width buffers, so this stays a partial hash aggregate.
    return (candidates.groupBy("plan_id", F.col("group_id").alias("leaf_id"))
            .agg(F.min_by("ancestor_id", "hops").alias("group_id"), F.min("hops").alias("hops")))


def related_plan_groups(ancestors: DataFrame, plan_groups: DataFrame) -> DataFrame:
    """Pairs of distinct groups listed in one plan where one is an ancestor (1+ hops) of the other."""
    listed = plan_groups.select("plan_id", "group_id").distinct()
    other = listed.select("plan_id", F.col("group_id").alias("ancestor_id"))
    return (listed.join(ancestors.filter(F.col("hops") > 0), "group_id", "inner")
            .join(other, ["plan_id", "ancestor_id"], "inner")
            .filter(F.col("group_id") != F.col("ancestor_id"))
            .groupBy("plan_id", "group_id", "ancestor_id").agg(F.min("hops").alias("hops")))


def chains(product_groups: DataFrame) -> DataFrame:
    """The whole climb of every group, by pointer doubling.

    One row per group: ``nodes`` (the group, then each parent in turn, ending
    at a root or at a parent id that is not a group), ``tip_is_group`` (false
    when the climb stopped at such a missing parent) and ``cyclic`` (the
    climb came back to a node it had passed, so it never ends; ``nodes`` then
    holds every node it reaches).

    Each round joins a group's chain so far with the chain of its current tip,
    doubling how far it reaches, so a hierarchy of depth ``d`` takes about
    ``log2(d)`` rounds instead of ``d``.  The state has one row per group, so
    once the table is known to be small it is broadcast every round.  Each
    round is written as a reliable checkpoint, which cuts the lineage (a round
    reads the previous one twice) and answers whether any climb is still open.
    """
    groups = product_groups.select("group_id", "parent_id").dropDuplicates(["group_id"])
    small = is_small(groups)
    parents = groups.select(F.col("group_id").alias("_node"), F.col("parent_id").alias("_node_parent"))
    first = groups.select(
        "group_id",
        F.when(F.col("parent_id").isNull(), F.array("group_id"))
        .otherwise(F.array("group_id", "parent_id")).alias("nodes"),
        F.coalesce(F.col("parent_id"), F.col("group_id")).alias("tip"))
    first = first.join(F.broadcast(parents) if small else parents, F.col("tip") == F.col("_node"), "left")
    state = _settle(first.select(
        "group_id", "nodes", "tip",
        F.col("_node").isNotNull().alias("tip_is_group"),
        # Still open: the tip is a group above the start with a parent of its own.
        (F.col("_node").isNotNull() & F.col("_node_parent").isNotNull()
         & (F.col("tip") != F.col("group_id"))).alias("open")))
    while not state.filter("open").isEmpty():
        tips = state.select(F.col("group_id").alias("_t"), F.col("nodes").alias("_t_nodes"),
                            F.col("tip").alias("_t_tip"), F.col("tip_is_group").alias("_t_is_group"),
                            F.col("open").alias("_t_open"))
        stepped = (state.filter("open")
                   .join(F.broadcast(tips) if small else tips, F.col("tip") == F.col("_t"), "inner")
                   .select("group_id",
                           F.concat("nodes", F.slice("_t_nodes", 2, F.size("_t_nodes") - 1)).alias("nodes"),
                           F.col("_t_tip").alias("tip"), F.col("_t_is_group").alias("tip_is_group"),
                           F.col("_t_open").alias("open")))
        state = _settle(state.filter(~F.col("open")).drop("cyclic").unionByName(stepped))
    return state.select("group_id", "nodes", "tip_is_group", "cyclic")


def _settle(state: DataFrame) -> DataFrame:
    """Mark chains that repeat a node as cyclic (and closed), then checkpoint the round."""
    cyclic = F.size(F.array_distinct("nodes")) < F.size("nodes")
    checkpoint_root(state.sparkSession)
    return (state.withColumn("cyclic", cyclic)
            .withColumn("open", F.col("open") & ~F.col("cyclic"))
            .checkpoint(eager=True))


def _group_nodes() -> Column:
    """The groups of a finished chain: all nodes, less a final missing parent."""
    return F.when(F.col("tip_is_group"), F.col("nodes")).otherwise(F.slice("nodes", 1, F.size("nodes") - 1))


def group_hierarchy_paths(product_groups: DataFrame) -> DataFrame:
    """Root, depth and '/'-joined path (root first) of every group, with no depth limit.

    ``missing_parent`` is true when the climb stopped at a parent id that is
    not a group.  Groups whose climb runs into a cycle get NULL root, depth
    and path.
    """
    climbed = chains(product_groups).withColumn("_groups", _group_nodes())
    ok = ~F.col("cyclic")
    return climbed.select(
        "group_id",
        F.when(ok, F.element_at("_groups", -1)).cast("bigint").alias("root_id"),
        F.when(ok, F.size("_groups") - 1).cast("int").alias("depth"),
        F.when(ok, F.array_join(F.reverse(F.col("_groups").cast("array<string>")), "/")).alias("path"),
        (ok & ~F.col("tip_is_group")).alias("missing_parent"),
    )


def subtree_closure(product_groups: DataFrame) -> DataFrame:
    """Pairs ``(leaf_id, group_id)``: every group reached from ``leaf_id`` by
    following parents without a hop limit, itself included."""
    climbed = chains(product_groups)
    reached = F.when(F.col("cyclic"), F.array_distinct("nodes")).otherwise(_group_nodes())
    return climbed.select(F.col("group_id").alias("leaf_id"), F.explode(reached).alias("group_id"))
