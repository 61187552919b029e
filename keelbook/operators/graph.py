"""Graph algorithms on an edge table with the columns `src` and `dst`.

Every pass is checkpointed to shared storage, so query plans stay short and a lost executor costs at
most one pass. Messages to a high-degree node are aggregated before the shuffle, and adaptive query
execution splits its edges like any skewed join key.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelbook.operators.joins import per_key
from keelbook.sources.workspace import IterationCheckpointer, stage

_HOPS_PER_PASS = 5
_RANK_STEPS_PER_PASS = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge to another, with its `component` (a member node's id).

    The graph is contracted until no edges remain. Each node merges into the highest-degree node in
    its neighbourhood, so a hub absorbs its neighbours in one pass. Ties are broken by a hash, so a
    path graph shrinks by a constant factor per pass regardless of its node ids.
    """
    leader_mappings = []
    checkpointer = IterationCheckpointer()
    remaining_edges = checkpointer.stage(_to_undirected(edges))
    while not remaining_edges.isEmpty():
        leaders = stage(_select_leaders(remaining_edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted_edges = (
            remaining_edges.join(leaders.toDF("src", "src_leader"), "src")
            .join(leaders.toDF("dst", "dst_leader"), "dst")
            .selectExpr("src_leader AS src", "dst_leader AS dst")
        )
        remaining_edges = checkpointer.stage(_to_undirected(contracted_edges))

    components = (leader_mappings.pop() if leader_mappings else remaining_edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "later"), "leader", "left"
        ).selectExpr("node", "coalesce(later, leader) AS component")
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of the node in `node_col`; an isolated node is its own component."""
    labelled_df = df.join(
        connected_components(edges).toDF(node_col, "component"), node_col, "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", node_col))


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return edges.filter("src != dst").selectExpr(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the highest-degree node among itself and its neighbours."""
    symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    degrees = per_key(symmetric_edges, ["src"], F.count("*").alias("degree"))
    candidates = symmetric_edges.join(degrees, "src").selectExpr(
        "explode(array(src, dst)) AS node",
        f"struct(degree, xxhash64(src, {seed}), src) AS bid",
    )
    return candidates.groupBy("node").agg(F.expr("max(bid).src AS leader"))


def hop_counts(nodes: DataFrame, edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with `hops`, its shortest directed distance from any source.

    Runs a breadth-first search with several hops per pass. `nodes` and `sources` have a `node`
    column, and `nodes` must contain both endpoints of every edge.
    """
    transitions = stage(
        edges.selectExpr("src AS node", "dst", "1 AS length").union(
            nodes.selectExpr("node", "node AS dst", "0 AS length")
        )
    )
    visited = frontier = sources.selectExpr("node", "0 AS hops")
    depth, checkpointer = 0, IterationCheckpointer()
    while True:
        for _ in range(_HOPS_PER_PASS):
            frontier = _propagate_state(
                frontier, transitions, ["min(hops + length) AS hops"]
            )
        min_hops = (
            visited.union(frontier).groupBy("node").agg(F.min("hops").alias("hops"))
        )
        visited = checkpointer.stage(min_hops)
        depth += _HOPS_PER_PASS
        frontier = visited.filter(f"hops = {depth}")
        if frontier.isEmpty():
            return visited


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Return each `node` with its PageRank `score`, using edge `weight`, to a relative `tolerance`.

    Teleportation is uniform over all nodes, including from dangling nodes. The scores are therefore
    proportional to the solution of `x = 1 + damping * inflow(x)`, which needs no global sum per
    step. The state holds the estimate `total` and its residual `r0`; once no residual exceeds half
    the tolerance, every score is within the tolerance.
    """
    out_weights = per_key(edges, ["src"], F.sum("weight").alias("outflow"))
    normalised_edges = edges.join(out_weights, "src").selectExpr(
        "src AS node",
        "dst",
        f"{damping}D * weight / outflow AS share",
        "false AS stays",
    )
    transitions = stage(
        normalised_edges.union(nodes.selectExpr("node", "node AS dst", "0D", "true"))
    )

    state = transitions.filter("stays").selectExpr("node", "0D AS total", "1D AS r0")
    max_residual = 0.0 if state.isEmpty() else 1.0
    checkpointer = IterationCheckpointer()
    while max_residual > tolerance / 2:
        for step in range(_RANK_STEPS_PER_PASS):
            carry_forward = [
                f"sum(if(stays, {name}, 0)) AS {name}" for name in state.columns[1:]
            ]
            state = _propagate_state(
                state,
                transitions,
                [*carry_forward, f"sum(r{step} * share) AS r{step + 1}"],
            )
        state, max_residual = _extrapolate(checkpointer.stage(state))
    total_mass = state.agg(F.sum("total")).scalar()
    return state.select("node", (F.col("total") / total_mass).alias("score"))


def _propagate_state(
    state: DataFrame, transitions: DataFrame, aggregates: Sequence[str]
) -> DataFrame:
    """Send each node's state along its transitions, including self-loops, and aggregate by `dst`."""
    aggregated = per_key(
        state.join(transitions, "node"), ["dst"], *map(F.expr, aggregates)
    )
    return aggregated.withColumnRenamed("dst", "node")


def _extrapolate(state: DataFrame) -> tuple[DataFrame, float]:
    """Combine a pass's iterates to minimise the residual; return the state and its max residual.

    This is reduced rank extrapolation. It saves most of the iterations on graphs made of loosely
    connected clusters. When it does not help, the last iterate is used unchanged, so convergence is
    never slower than plain iteration. Only a small Gram matrix is collected to the driver.
    """
    residuals = state.columns[2:]
    dot_products = ", ".join(
        f"sum({min(a, b)} * {max(a, b)})" for a in residuals for b in residuals
    )
    gram = np.reshape(
        state.selectExpr(f"array({dot_products})").first()[0], (len(residuals), -1)
    )
    ridge = 1e-14 * gram.trace() * np.eye(len(residuals))
    coefficients = np.linalg.solve(gram + ridge, np.ones(len(residuals)))
    candidates = [coefficients / coefficients.sum(), np.eye(len(residuals))[-1]]

    def weighted_sum_sql(weights: np.ndarray) -> str:
        return " + ".join(
            f"{float(w)!r}D * {name}" for w, name in zip(weights, residuals)
        )

    norm_exprs = [
        f"array(sum(abs({weighted_sum_sql(c)})), max(abs({weighted_sum_sql(c)})))"
        for c in candidates
    ]
    (_, max_residual), best_weights = min(
        zip(state.selectExpr(*norm_exprs).first(), candidates), key=lambda c: c[0]
    )
    total_sql = f"total + {weighted_sum_sql(1 - best_weights.cumsum())} AS total"
    return (
        state.selectExpr("node", total_sql, f"{weighted_sum_sql(best_weights)} AS r0"),
        max_residual,
    )
