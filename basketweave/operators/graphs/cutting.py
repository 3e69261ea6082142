"""Edge removal for divisive clustering: repeatedly cut the highest-betweenness edges until none remain.

A naive implementation needs one Spark job per cut. However, the cuts within a connected component (a piece)
never depend on other pieces, which only affect their position in the global order. Each piece is therefore
divided independently, and each cut gets a sort key, ``turn``, that reproduces the order of a single global run.

A piece whose maximum scores so far were b1 ... bt is cut only after the global maximum has dropped to the
lowest of them, then to the lowest of the later ones, and so on. Its turn is this list of suffix minima,
negated so that ascending array order matches removal order. Cuts with equal turns are simultaneous.

All state is stored in a single table with one row per edge:

- ``network, n_edges, src, dst, src_degree, dst_degree`` describe the original graph, as does
  ``betweenness``, which is populated by the first cut.
- ``piece, n_vertices, n_live`` describe the piece containing both endpoints. Once a cut has disconnected the
  endpoints, they are null, 0 and 0.
- A removed edge (``is_alive`` is false) stores the ``turn`` of its cut, and possibly that cut's effect. At least
  one remaining edge in every piece stores the turn of the piece's latest cut.

The driver collects only five aggregates of this table per cut, regardless of the number of pieces.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.numbers import EXACT_INTEGER, significant
from basketweave.operators.graphs.betweenness import (
    edge_betweenness,
    partial_edge_betweenness,
)
from basketweave.operators.graphs.components import Networks, connected_components
from basketweave.operators.graphs.model import filter_edges_keep_vertices
from basketweave.operators.graphs.pieces import CUT_COLUMNS, cut_once, divide
from basketweave.operators.graphs.roots import MAX_TASK_COST
from basketweave.plans.joins import (
    no_hot_keys,
    lookup_join,
    union_all,
    with_group_totals,
)
from basketweave.plans.limits import (
    DIVISION_SAVE_SECONDS,
    DIVISION_TASK_EDGES,
    TASK_EDGES,
)
from basketweave.plans.lineage import IterationCheckpointer, stage
from basketweave.plans.tasks import portable, task_count
from basketweave.sinks.versioned import VersionedTable

# Initial turn, which sorts before every cut.
UNCUT = "CAST(array() AS array<double>)"

EFFECTS = ("n_new", "n_parted", "square_drop")

# Approximate time and memory cost of dividing a network, relative to one BFS from each of its vertices.
DIVISION_TIME, DIVISION_MEMORY = 10, 4

# Number of largest pieces per task to assign by size. The rest are small enough for hash partitioning to balance.
DEALT_PER_TASK = 8

# Takes the remaining edges of some pieces as networks, plus all their rows, and returns the rows after one cut each.
CutFunction = Callable[[Networks, DataFrame], DataFrame]


def all_cuts(networks: Networks, state_path: str | None = None) -> DataFrame:
    """Return ``network, n_edges, src, dst``, the initial ``betweenness`` and the removal ``turn`` of each edge.

    One edge of each cut also stores the cut's effect: the number of pieces added (``n_new``), the
    number of original edges whose endpoints were disconnected (``n_parted``), and the decrease in
    the sum of the pieces' squared degree sums (``square_drop``).

    A piece goes through up to three execution strategies as it shrinks. While it is too large for a task,
    it is scored and split with joins. Next, the scoring of each cut is distributed over several tasks. Once
    it is small, a single task computes all its remaining cuts.

    The first two strategies launch Spark jobs for every cut and may run for hours. If ``state_path`` is set,
    their state is committed there periodically, and a later run on the same large networks resumes from it.
    """
    memory_limit = TASK_EDGES.of(networks.links)
    max_edges = min(DIVISION_TASK_EDGES.of(networks.links), memory_limit)
    initial_rows = networks.links.selectExpr(
        "*",
        "network AS piece",
        "n_edges AS n_live",
        "true AS is_alive",
        "CAST(NULL AS DOUBLE) AS betweenness",
        f"{UNCUT} AS turn",
        "0L AS n_new",
        "0L AS n_parted",
        f"CAST(0 AS {EXACT_INTEGER}) AS square_drop",
    )
    # A task receives all edges of a small network, so it can compute the degrees locally.
    small_rows = initial_rows.filter(f"n_live <= {max_edges}").selectExpr(
        "*", "0L AS src_degree", "0L AS dst_degree"
    )
    if networks.largest <= max_edges:
        return _finish(networks, small_rows, max_edges)

    large_rows = initial_rows.filter(f"n_live > {max_edges}")
    progress_table = (
        _open_progress_table(large_rows, state_path) if state_path else None
    )
    rows = (
        progress_table.read()
        if progress_table and progress_table.version >= 0
        else networks.graph.with_ends(large_rows, networks.graph.degrees())
    )
    if networks.largest > memory_limit:
        join_cut_fn = partial(
            _cut_by_joins,
            scoring=IterationCheckpointer(),
            parting=IterationCheckpointer(),
            labelling=IterationCheckpointer(),
        )
        rows = _split_oversized_pieces(
            networks, rows, memory_limit, join_cut_fn, progress_table
        )
    rows = _split_oversized_pieces(
        networks, rows, max_edges, _cut_in_slices, progress_table
    )
    remaining_cuts = _finish(
        networks, small_rows.unionByName(rows.filter("n_live > 0")), max_edges
    )
    return remaining_cuts.unionByName(rows.filter("NOT is_alive").select(*CUT_COLUMNS))


def _open_progress_table(links: DataFrame, state_path: str) -> VersionedTable:
    """Open the state table keyed by a fingerprint of ``links``. A different edge set starts from scratch."""
    n_links, fingerprint = links.selectExpr(
        "count(*)", "bit_xor(xxhash64(src, dst))"
    ).first()
    return VersionedTable(
        links.sparkSession, f"{state_path}/pieces-{n_links}-{fingerprint % 2**64:016x}"
    )


def _split_oversized_pieces(
    networks: Networks,
    rows: DataFrame,
    max_edges: int,
    cut_fn: CutFunction,
    progress_table: VersionedTable | None,
) -> DataFrame:
    """Cut oversized pieces in parallel until none has more than ``max_edges`` remaining edges; return all ``rows``.

    The other rows stay in the working set until they are the majority, and are then staged separately.
    """
    is_large = f"(n_live > {max_edges})"
    checkpointer = IterationCheckpointer()
    finished_dfs = []
    last_saved_at = time.monotonic()
    while True:
        rows, n_rows, n_large_rows, n_links, search_cost, max_piece_edges = (
            checkpointer.stage_measured(
                rows,
                "count(*)",
                f"sum(IF({is_large}, 1, 0))",
                f"sum(IF({is_large} AND is_alive, 1, 0))",
                f"sum(IF({is_large} AND is_alive AND n_live <= {TASK_EDGES.of(rows)}, n_vertices, 0D))",
                "max(n_live)",
            )
        )
        if (
            progress_table
            and time.monotonic() - last_saved_at >= DIVISION_SAVE_SECONDS.of(rows)
        ):
            progress_table.replace(union_all([rows, *finished_dfs]))
            last_saved_at = time.monotonic()
        if not n_large_rows:
            return union_all([rows, *finished_dfs])
        large_rows = rows.filter(is_large)
        finished_rows = rows.filter(f"NOT {is_large}")
        links = large_rows.filter("is_alive").selectExpr(
            "piece AS network", "n_vertices", "n_live AS n_edges", "src", "dst"
        )
        rows = cut_fn(
            replace(
                networks,
                links=links,
                n_links=n_links,
                largest=max_piece_edges,
                search_cost=search_cost,
            ),
            large_rows,
        )
        if 2 * n_large_rows < n_rows:
            finished_dfs.append(stage(finished_rows))
        elif n_large_rows < n_rows:
            rows = rows.unionByName(finished_rows)


def _cut_in_slices(pieces: Networks, rows: DataFrame) -> DataFrame:
    """Compute partial betweenness from slices of each piece's vertices in parallel, then sum and cut in one task."""
    edge_key = ["piece", "src", "dst"]
    partial_scores, max_slices = partial_edge_betweenness(pieces)
    partial_scores = partial_scores.toDF(*edge_key, "score")
    if max_slices * pieces.largest > TASK_EDGES.of(rows):
        # Pre-aggregate across the cluster; this many partial scores would bottleneck the task that cuts the piece.
        partial_scores = partial_scores.groupBy(*edge_key).agg(
            F.expr("sum(score) AS score")
        )
    edge_state = rows.select(
        *edge_key,
        F.struct(*(name for name in rows.columns if name not in edge_key)).alias(
            "state"
        ),
    )
    n_tasks = task_count(rows, DIVISION_MEMORY * pieces.n_links / TASK_EDGES.of(rows))
    scored = (
        edge_state.unionByName(partial_scores, allowMissingColumns=True)
        .repartition(n_tasks, "piece")
        .groupBy(*edge_key)
        .agg(F.expr("any_value(state, true) AS state"), F.expr("sum(score) AS score"))
        .select(*edge_key, "state.*", "score")
        .sortWithinPartitions("piece", F.desc("is_alive"), "src", "dst")
    )
    return scored.mapInArrow(
        portable(cut_once), scored.drop("score").schema.toNullable()
    )


def _cut_by_joins(
    pieces: Networks,
    rows: DataFrame,
    scoring: IterationCheckpointer,
    parting: IterationCheckpointer,
    labelling: IterationCheckpointer,
) -> DataFrame:
    """Score, cut and relabel pieces too large for one task. The three checkpointers store intermediate results."""
    scores = edge_betweenness(pieces).withColumnRenamed("betweenness", "score")
    scored = scoring.stage(
        rows.join(scores, ["src", "dst"], "left").withColumn(
            "rounded", significant("score")
        )
    )
    agg_exprs = ("max(rounded) AS top", "max(IF(is_alive, turn, NULL)) AS history")
    flagged = with_group_totals(
        scored,
        "piece",
        *agg_exprs,
        n_groups=pieces.n_links // max(TASK_EDGES.of(rows), 1),
    )
    flagged = flagged.withColumn("is_cut", F.expr("rounded <=> top"))
    components = parting.stage(
        connected_components(
            filter_edges_keep_vertices(flagged.filter("is_alive"), "NOT is_cut")
        )
    )

    # A component is labelled with its smallest vertex id, which is the src of at least one of its remaining edges.
    turn_expr = "IF(is_cut OR src = src_component, array_append(filter(history, earlier -> earlier >= -top), -top), NULL)"
    with_turns = pieces.graph.with_ends(flagged, components).withColumn(
        "turn", F.expr(f"IF(is_alive, {turn_expr}, turn)")
    )
    labelled = labelling.stage(with_turns.drop("history"))
    column_updates = {
        "piece": "IF(src_component = dst_component, src_component, NULL)",
        "n_vertices": "IF(src_component = dst_component, src_n_vertices, 0)",
        "n_live": "IF(src_component = dst_component, src_n_edges, 0)",
        "is_alive": "is_alive AND NOT is_cut",
        "betweenness": "coalesce(betweenness, score)",
        **{name: f"coalesce(effect.{name}, {name})" for name in EFFECTS},
    }
    with_effects = labelled.join(_compute_cut_effects(labelled), ["src", "dst"], "left")
    return with_effects.withColumns(
        {name: F.expr(expr) for name, expr in column_updates.items()}
    ).select(*rows.columns)


def _compute_cut_effects(after: DataFrame) -> DataFrame:
    """Return ``src, dst, effect`` for one cut edge per piece, given rows labelled with their new components."""
    endpoints = after.selectExpr(
        "piece",
        "stack(2, src, src_component, src_degree, dst, dst_component, dst_degree) AS (id, part, degree)",
    )
    volumes = (
        endpoints.distinct()
        .groupBy("piece", "part")
        .agg(F.expr(f"CAST(sum(degree) AS {EXACT_INTEGER}) AS volume"))
    )
    split_stats = volumes.groupBy("piece").agg(
        F.expr("count(*) - 1 AS n_new"),
        F.expr("sum(volume) * sum(volume) - sum(volume * volume) AS square_drop"),
    )
    representative_edges = after.groupBy("piece").agg(
        F.expr("min(IF(is_cut, struct(src, dst), NULL)) AS link"),
        F.expr("count_if(src_component != dst_component) AS n_parted"),
    )
    return representative_edges.join(split_stats, "piece").select(
        "link.*", F.struct(*EFFECTS).alias("effect")
    )


def _finish(networks: Networks, rows: DataFrame, max_edges: int) -> DataFrame:
    """Compute the cuts of all remaining edges, for pieces with at most ``max_edges`` edges left."""
    tasks_for_memory = DIVISION_MEMORY * networks.n_links / TASK_EDGES.of(rows)
    search_cost = (
        networks.search_cost
        if networks.largest <= max_edges
        else networks.n_links * max_edges
    )
    n_tasks = task_count(
        rows, tasks_for_memory, DIVISION_TIME * search_cost / MAX_TASK_COST
    )
    assigned = assign_pieces_to_tasks(rows, n_tasks, size="max(n_live)").drop(
        "piece", "n_vertices", "n_live", *EFFECTS
    )
    partitioned = assigned.repartitionById(n_tasks, "task").sortWithinPartitions(
        F.desc("is_alive")
    )
    return partitioned.mapInArrow(
        portable(divide), rows.select(*CUT_COLUMNS).schema.toNullable()
    )


def assign_pieces_to_tasks(
    edges: DataFrame, n_tasks: int, size: str = "count(*)"
) -> DataFrame:
    """Add a ``task`` column based on each edge's ``piece``. ``size`` is a SQL aggregate giving the piece size.

    Dividing a piece takes roughly cubic time in its size, so a task with two large pieces would become a
    straggler. The largest pieces are therefore assigned by descending size, in snake order across the tasks.
    """
    n_largest = DEALT_PER_TASK * n_tasks
    largest_pieces = (
        edges.groupBy("piece")
        .agg(F.expr(f"{size} AS size"))
        .orderBy(F.desc("size"), "piece")
        .limit(n_largest)
    )
    slots = largest_pieces.selectExpr(
        "piece",
        f"(row_number() OVER (ORDER BY size DESC, piece) - 1) % {2 * n_tasks} AS seat",
    )
    with_slots = lookup_join(
        edges, slots, ["piece"], "left", lookup_rows=n_largest, hot=no_hot_keys(edges)
    )
    task_expr = f"IF(seat IS NULL, pmod(hash(piece), {n_tasks}), least(seat, {2 * n_tasks - 1} - seat))"
    return with_slots.withColumn("task", F.expr(task_expr)).drop("seat")
