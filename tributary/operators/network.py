"""River-network operators: path resolution and upstream closure.

The network is an edge table (reach_id, downstream_id). Paths are resolved
by pointer doubling: every reach points at a node downstream and each round
replaces the pointer by its pointer's pointer, so a path of length L is
resolved in about log2(L) rounds of one equi-join each, whatever the depth.
Each round's state is checkpointed to the shared checkpoint folder, so the
plan does not grow with the number of rounds and a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import cut_lineage


def _jump(state: DataFrame) -> DataFrame:
    """Move every unresolved pointer to its pointer's pointer."""
    todo = state.where(F.col("kind").isNull())
    done = state.where(F.col("kind").isNotNull())
    nxt = state.select(
        F.col("reach_id").alias("ptr"),
        F.col("ptr").alias("_ptr2"),
        F.col("dist").alias("_dist2"),
        F.col("kind").alias("_kind2"),
    )
    jumped = todo.drop("kind").join(nxt, "ptr").select(
        "reach_id",
        F.col("_ptr2").alias("ptr"),
        (F.col("dist") + F.col("_dist2")).alias("dist"),
        F.col("_kind2").alias("kind"),
    )
    return done.unionByName(jumped)


def resolve_paths(
    edges: DataFrame, stops: DataFrame | None = None, jumps_per_round: int = 2
) -> DataFrame:
    """Follow each reach downstream to its first terminal node.

    Terminals are the ``stops`` (a one-column DataFrame of reach ids), then
    outlets (``downstream_id`` NULL), then reaches whose ``downstream_id``
    matches no reach ('dangling'). Output: (reach_id, target, dist, kind)
    where ``target`` is the terminal reached after ``dist`` downstream moves
    and ``kind`` is 'stop', 'outlet' or 'dangling'; reaches whose path loops
    get kind 'cycle' and NULL target.

    Each round applies ``jumps_per_round`` doublings before checkpointing,
    so a path of length L needs about log2(L) / jumps_per_round rounds.
    Jumping past a terminal is harmless: terminals point at themselves.
    """
    e = edges.select("reach_id", "downstream_id")
    ids = e.select(F.col("reach_id").alias("downstream_id"), F.lit(True).alias("_ds_exists"))
    n = e.join(ids, "downstream_id", "left")
    if stops is not None:
        n = n.join(stops.select("reach_id").distinct().withColumn("_stop", F.lit(True)), "reach_id", "left")
    else:
        n = n.withColumn("_stop", F.lit(None).cast("boolean"))
    own_kind = (
        F.when(F.col("_stop"), "stop")
        .when(F.col("downstream_id").isNull(), "outlet")
        .when(F.col("_ds_exists").isNull(), "dangling")
    )
    n = n.select("reach_id", "downstream_id", own_kind.alias("_own"))
    # State: (reach_id, ptr, dist, kind) where kind is the terminal kind of
    # the node at ptr when that node is terminal, else NULL (unresolved).
    term = n.where(F.col("_own").isNotNull()).select(
        "reach_id", F.col("reach_id").alias("ptr"), F.lit(0).alias("dist"), F.col("_own").alias("kind")
    )
    nonterm = n.where(F.col("_own").isNull())
    kinds = n.select(F.col("reach_id").alias("downstream_id"), F.col("_own").alias("kind"))
    first = nonterm.join(kinds, "downstream_id").select(
        "reach_id", F.col("downstream_id").alias("ptr"), F.lit(1).alias("dist"), "kind"
    )
    state = cut_lineage(term.unionByName(first))
    pending = state.where(F.col("kind").isNull()).count()
    while pending > 0:
        for _ in range(jumps_per_round):
            state = _jump(state)
        state = cut_lineage(state)
        still = state.where(F.col("kind").isNull()).count()
        if still == pending:
            break
        pending = still
    cyc = F.col("kind").isNull()
    return state.select(
        "reach_id",
        F.when(cyc, F.lit(None).cast("long")).otherwise(F.col("ptr")).alias("target"),
        F.when(cyc, F.lit(None).cast("int")).otherwise(F.col("dist")).cast("int").alias("dist"),
        F.coalesce(F.col("kind"), F.lit("cycle")).alias("kind"),
    )


def invalid_reaches(edges: DataFrame) -> DataFrame:
    """Reaches whose downstream path never reaches an outlet: (reach_id, reason).

    'cycle' when the path loops, 'dangling' when it reaches a downstream id
    that matches no reach.
    """
    paths = resolve_paths(edges)
    return paths.where(F.col("kind").isin("cycle", "dangling")).select(
        "reach_id", F.col("kind").alias("reason")
    )


def stop_tree(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """For each stop reach, the nearest stop strictly downstream: (reach_id, parent, steps).

    ``labels`` is :func:`resolve_paths` with the stops as terminals.
    """
    stops = labels.where((F.col("kind") == "stop") & (F.col("dist") == 0)).select("reach_id")
    down = edges.join(stops, "reach_id", "left_semi").where(F.col("downstream_id").isNotNull())
    lab = labels.where(F.col("kind") == "stop").select(
        F.col("reach_id").alias("downstream_id"), F.col("target").alias("parent"), F.col("dist").alias("_d")
    )
    return down.join(lab, "downstream_id").select("reach_id", "parent", (F.col("_d") + 1).cast("int").alias("steps"))


def ancestor_closure(tree: DataFrame) -> DataFrame:
    """All (reach_id, ancestor, steps) pairs of a forest, self pairs included.

    After round k every node has its ancestors fewer than 2^k steps away and points at the one 2^k steps away, whose
    ancestors the next round adds. Each pair is thus made once, and a forest of depth D closes in about log2(D) rounds.
    """
    nodes = tree.select("reach_id").unionByName(tree.select(F.col("parent").alias("reach_id"))).distinct()
    pairs = nodes.select("reach_id", F.col("reach_id").alias("ancestor"), F.lit(0).alias("steps"))
    ahead = cut_lineage(tree.select("reach_id", F.col("parent").alias("ptr"), F.col("steps").alias("far")))
    while not ahead.isEmpty():
        above = pairs.select(F.col("reach_id").alias("ptr"), "ancestor", "steps")
        longer = ahead.join(above, "ptr").select("reach_id", "ancestor", (F.col("far") + F.col("steps")).alias("steps"))
        jump = ahead.select(F.col("reach_id").alias("ptr"), F.col("ptr").alias("next"), F.col("far").alias("more"))
        pairs = cut_lineage(pairs.unionByName(longer))
        ahead = cut_lineage(ahead.join(jump, "ptr").select("reach_id", F.col("next").alias("ptr"), (F.col("far") + F.col("more")).alias("far")))
    return pairs.select("reach_id", "ancestor", F.col("steps").cast("int").alias("steps"))


def upstream_closure(edges: DataFrame, stop_reaches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every reach draining through each stop reach.

    Reaches are first labelled with their nearest stop downstream (pointer
    doubling over all reaches); the much smaller tree of stops is then
    closed, and each reach inherits every ancestor of its label. Returns
    (closure, labels, tree): closure is (stop, reach_id, depth).
    """
    labels = resolve_paths(edges, stop_reaches)
    tree = stop_tree(edges, labels)
    anc = ancestor_closure(tree)
    stops = stop_reaches.select(F.col("reach_id").alias("ancestor")).distinct()
    selfs = stops.select(F.col("ancestor").alias("reach_id"), "ancestor", F.lit(0).alias("steps"))
    anc = anc.unionByName(selfs).distinct()
    lab = labels.where(F.col("kind") == "stop").select("reach_id", F.col("target").alias("_t"), F.col("dist"))
    closure = lab.join(anc.select(F.col("reach_id").alias("_t"), "ancestor", "steps"), "_t").select(
        F.col("ancestor").alias("stop"), "reach_id", (F.col("dist") + F.col("steps")).cast("int").alias("depth")
    )
    return closure, labels, tree


def accumulate_downstream(edges: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """Sum ``columns`` of ``values`` over each reach and every reach that drains into it: (reach_id, *columns).

    ``edges`` must be free of loops, and each ``downstream_id`` one of its reaches or NULL. Reaches without values, and NULL
    values, count 0. After round k a reach has the sums of all reaches fewer than 2^k moves above it and points 2^k moves
    down, so the next round adds the sums of the reaches that point at it. No list of upstream pairs is ever made: each
    round handles every reach once, and log2 of the longest path gives the number of rounds.
    """
    known = values.groupBy("reach_id").agg(*[F.sum(c).alias(c) for c in columns])
    state = edges.select("reach_id", F.col("downstream_id").alias("ptr")).join(known, "reach_id", "left")
    state = cut_lineage(state.na.fill(0, columns))
    reaches, span = state.count(), 1
    while state.where("ptr IS NOT NULL").limit(1).count():
        if span > reaches:
            raise ValueError("the network has a loop")
        above = state.where("ptr IS NOT NULL").groupBy(F.col("ptr").alias("reach_id"))
        above = above.agg(*[F.sum(c).alias(f"_{c}") for c in columns])
        further = state.select(F.col("reach_id").alias("ptr"), F.col("ptr").alias("_ptr"))
        moved = state.join(above, "reach_id", "left").join(further, "ptr", "left")
        sums = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in columns]
        state, span = cut_lineage(moved.select("reach_id", F.col("_ptr").alias("ptr"), *sums)), 2 * span
    return state.select("reach_id", *columns)
