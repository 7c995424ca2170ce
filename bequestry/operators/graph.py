"""Iterative graph algorithms that checkpoint their state to limit recomputation on executor loss."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bequestry.operators.frames import explode_records, union_all
from bequestry.operators.joins import SaltedRecords
from bequestry.storage import files
from bequestry.storage.scratch import (
    Workspace,
    materialize,
    materialize_with_count,
    new_scratch_folder,
)

# Iterations within one query plan reuse the edge shuffles, but longer plans are slow to optimise.
_ITERATIONS_PER_CHECKPOINT = 4
# At this many memberships or more, shuffling them costs more than one extra small write.
_LARGE_GRAPH_THRESHOLD = 1_000_000
# BFS prunes the graph once it has visited more than one member per this many remaining memberships.
_MEMBERSHIPS_PER_MESSAGE = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` and ``component_size`` of each ``node`` in an ``a``-``b`` edge list.

    A component's id is its lowest node. In each iteration, every node picks the lowest-hashed of
    itself and its neighbours as leader, and the graph is contracted to these leaders (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The graph shrinks by a
    constant factor each time, so the number of iterations is logarithmic in the length of a chain
    and the total work is linear.
    """
    with Workspace(links.sparkSession) as workspace:
        edges, edge_count = _materialize_simple_graph(workspace, links)
        # Each iteration's node-to-leader mapping, with an upper bound on its row count.
        levels: list[tuple[DataFrame, int]] = []
        while edge_count or not levels:
            leaders, previous_edges = (
                workspace.store(_elect_leaders(edges, step=len(levels))),
                edges,
            )
            levels.append((leaders, 2 * edge_count))
            for endpoint in ("a", "b"):
                salted = SaltedRecords(edges, endpoint, row_count=edge_count)
                joined = salted.join(leaders.withColumnRenamed("node", endpoint))
                edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
            edges, edge_count = _materialize_simple_graph(workspace, edges)
            workspace.release(previous_edges)

        roots, max_nodes = levels.pop()
        for leaders, max_nodes in reversed(levels):
            salted = SaltedRecords(leaders, "leader", row_count=max_nodes)
            with_roots = salted.join(roots.toDF("leader", "root"), "left")
            roots = with_roots.select(
                "node", F.coalesce("root", "leader").alias("leader")
            )
        roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        SaltedRecords(roots, "leader", row_count=max_nodes)
        .join(components)
        .drop("leader")
    )


def _materialize_simple_graph(
    workspace: Workspace, links: DataFrame
) -> tuple[DataFrame, int]:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    edges = workspace.store(
        links.where(F.col("a") != F.col("b")).select(endpoints).distinct()
    )
    return edges, edges.count()


def _elect_leaders(edges: DataFrame, step: int) -> DataFrame:
    def hash_priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(step), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )

    min_priority = F.least(hash_priority("a"), hash_priority("b"))
    candidates = edges.select(
        explode_records(
            {"node": F.col(endpoint), "offer": min_priority} for endpoint in ("a", "b")
        )
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


class GroupGraph:
    """A bipartite graph built from distinct ``member``-``group`` rows.

    Members are neighbours if they share a group. Values propagate from members to groups and back
    without generating member pairs, so an iteration's cost is linear in the number of memberships,
    regardless of the size of the largest group.
    """

    def __init__(self, memberships: DataFrame):
        self.memberships, self._size = materialize_with_count(memberships)

    def nearest_sources(self, sources: DataFrame) -> DataFrame:
        """Return each reachable ``member``'s minimum ``hops`` and nearest ``source``.

        Runs a multi-source breadth-first search (BFS), breaking ties by the lowest source. Visited
        members and their memberships are pruned as the search proceeds, so following a long, narrow
        chain does not scan the whole graph on every hop.
        """
        spark = sources.sparkSession
        levels_dir = new_scratch_folder(spark, "levels")
        next_frontier = sources.selectExpr("member", "member AS source")
        schema = next_frontier.schema
        min_source = F.min("source").alias("source")
        recent_levels: list[DataFrame] = []

        def read_all_levels() -> DataFrame:
            return spark.read.schema(schema).parquet(levels_dir)

        remaining = self.memberships
        remaining_count = self._size
        visited_since_prune = 0
        by_member, by_group = _salt_memberships(remaining, remaining_count)
        with Workspace(spark) as workspace:
            for hops in count():
                next_frontier.write.parquet(
                    level_path := files.join(levels_dir, f"hops={hops}")
                )
                frontier = spark.read.schema(schema).parquet(level_path)
                if not (frontier_size := frontier.count()):
                    return read_all_levels()
                if visited_since_prune * _MEMBERSHIPS_PER_MESSAGE > remaining_count:
                    visited, previous = (
                        read_all_levels().where(F.col("hops") < hops),
                        remaining,
                    )
                    remaining = workspace.store(
                        by_member.join(visited.select("member"), "left_anti")
                    )
                    workspace.release(previous)
                    remaining_count, visited_since_prune = remaining.count(), 0
                    by_member, by_group = _salt_memberships(remaining, remaining_count)
                visited_since_prune += frontier_size

                groups = by_member.join(frontier).groupBy("group").agg(min_source)
                if remaining_count >= _LARGE_GRAPH_THRESHOLD:
                    # Materializing gives Spark the size, so it can broadcast a small set of groups.
                    groups = workspace.store(groups)
                neighbors = by_group.join(groups).groupBy("member").agg(min_source)
                # A neighbour is at most one hop closer, so only the last two levels need checking.
                recent_levels = [*recent_levels[-1:], frontier]
                next_frontier = neighbors.join(
                    union_all(recent_levels), "member", "left_anti"
                )

    def diffuse(self, start_col: str, damping: float, steps: int) -> DataFrame:
        """Return each member's ``weight`` after ``steps`` iterations of a random walk with restart.

        ``start_col`` is the memberships column holding each member's initial weight. In each
        iteration, members split their weight evenly among their groups, and groups among their
        members. A member's new weight is ``damping`` times what it receives, plus ``1 - damping``
        times its initial weight.
        """

        def aggregate_by_member(df: DataFrame, weight: Column) -> DataFrame:
            return df.groupBy("member").agg(
                F.max(start_col).alias(start_col),
                weight.alias("weight"),
                F.count("*").alias("groups"),
            )

        weights = aggregate_by_member(self.memberships, F.max(start_col))
        updated_weight = damping * F.sum("share") + (1 - damping) * F.max(start_col)
        by_member, by_group = _salt_memberships(self.memberships, self._size)
        last_checkpoint = weights
        with Workspace(weights.sparkSession) as workspace:
            for step in range(1, steps + 1):
                messages = weights.select(
                    "member", (F.col("weight") / F.col("groups")).alias("sent")
                )
                # Without the hints, Spark may collect and broadcast a side of each join every iteration.
                group_messages = by_member.join(messages.hint("merge"))
                shares = group_messages.groupBy("group").agg(
                    F.avg("sent").alias("share")
                )
                weights = aggregate_by_member(
                    by_group.join(shares.hint("merge")), updated_weight
                )
                if step % _ITERATIONS_PER_CHECKPOINT == 0 and step < steps:
                    weights = workspace.store(weights)
                    workspace.release(last_checkpoint)
                    last_checkpoint = weights
            return materialize(weights.drop("groups"))


def _salt_memberships(memberships: DataFrame, row_count: int) -> list[SaltedRecords]:
    return [
        SaltedRecords(memberships, key, row_count=row_count)
        for key in ("member", "group")
    ]
