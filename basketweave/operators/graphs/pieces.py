"""Task-local edge removal for divisive clustering. See ``cutting`` for the row schema and row count bounds.

A task keeps only the active links of its components (the ``piece`` column) in memory. Removed links
are streamed afterwards, one batch at a time, so there is no limit on their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.functions.numbers import SIGNIFICANT_DIGITS, ROUNDING_TIE_FACTOR
from basketweave.operators.graphs.arrays import number_ends, label_components, sweeps
from basketweave.plans.tasks import group_sorted_batches

CUT_COLUMNS = (
    "network",
    "n_edges",
    "src",
    "dst",
    "betweenness",
    "turn",
    "n_new",
    "n_parted",
    "square_drop",
)


def cut_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply one cut to each component and yield its updated rows.

    The input must be grouped by ``piece``, with the active links first and their ``score`` populated.
    """
    for _, component_batches in group_sorted_batches(batches, "piece"):
        status_groups = group_sorted_batches(component_batches, "is_alive")
        component = LocalComponents(pa.Table.from_batches(next(status_groups)[1]))
        component.cut(component.links["score"].to_numpy())
        for _, removed_batches in status_groups:
            for batch in removed_batches:
                yield _replace_columns(batch, component.follow(batch)).drop_columns(
                    "score"
                )
        assignments = component.follow(component.links)
        yield from _replace_columns(
            component.links, assignments | component.outcome()
        ).drop_columns("score").to_batches()


def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut all components in lockstep until no links remain; yield ``CUT_COLUMNS`` for the initially active links."""
    components = None
    for (is_alive,), group in group_sorted_batches(batches, "is_alive"):
        if is_alive:
            components = LocalComponents(pa.Table.from_batches(group))
            while components.alive.any():
                components.cut(components.scores())
        else:
            for batch in group:
                components.follow(batch)
    if components:
        components.follow(components.links)
        yield from _replace_columns(components.links, components.outcome()).select(
            CUT_COLUMNS
        ).to_batches()


class LocalComponents:
    """The active ``links`` of one or more complete components, and the state of the cuts applied in this task.

    A component is identified by its minimum vertex index. When it splits, one part keeps that id. Every
    other part records its ``parent``, the cut that created it (``born``), and the link on which that cut's
    metrics are reported (``carrier``). This split tree determines which cut separated any two vertices.
    """

    def __init__(self, links: pa.Table):
        self.links = links
        self.ids, self.src, self.dst = number_ends(links)
        self.degree = np.bincount(np.concatenate([self.src, self.dst]))
        np.maximum.at(self.degree, self.src, links["src_degree"].to_numpy())
        np.maximum.at(self.degree, self.dst, links["dst_degree"].to_numpy())

        self.alive = np.ones(len(links), bool)
        self.piece = label_components(len(self.ids), self.src, self.dst)
        initial_turns = zip(self.piece[self.src].tolist(), links["turn"].to_pylist())
        self.history = {
            component: turn for component, turn in initial_turns if turn is not None
        }

        self.n_cuts = 0
        self.first_scores = np.empty(0)
        self.turn: list[list[float] | None] = [None] * len(links)
        self.n_parted = np.zeros(len(links), np.int64)
        self.parent, self.born, self.carrier, self.volume, self.counterweight = (
            np.zeros((5, len(self.ids)), np.int64)
        )

    def scores(self) -> np.ndarray:
        """Compute the edge betweenness of the active links."""
        src = self.src[self.alive]
        dst = self.dst[self.alive]
        credit = np.zeros(len(src))
        for bfs in sweeps(src, dst, self.piece, np.union1d(src, dst)):
            np.add.at(credit, *bfs.accumulate()[:2])
        return credit / 2

    def cut(self, scores: np.ndarray) -> None:
        """Remove the active links tied for the highest score in each component."""
        n = len(self.ids)
        active = np.flatnonzero(self.alive)
        old_labels = self.piece
        if not self.n_cuts:
            self.first_scores = scores
        self.n_cuts += 1
        rounded = _round_significant(scores)
        max_scores = np.zeros(n)
        np.maximum.at(max_scores, old_labels[self.src[active]], rounded)
        cut_links = active[rounded == max_scores[old_labels[self.src[active]]]]

        components, first_idx = np.unique(
            old_labels[self.src[cut_links]], return_index=True
        )
        for component, neg_score in zip(
            components.tolist(), (-max_scores[components]).tolist()
        ):
            self.history[component] = [
                previous
                for previous in self.history[component]
                if previous >= neg_score
            ] + [neg_score]
        for link, component in zip(
            cut_links.tolist(), old_labels[self.src[cut_links]].tolist()
        ):
            self.turn[link] = self.history[component]

        self.alive[cut_links] = False
        self.piece = new_labels = label_components(
            n, self.src[self.alive], self.dst[self.alive]
        )
        children = np.flatnonzero(
            (new_labels == np.arange(n)) & (new_labels != old_labels)
        )
        parents = old_labels[children]
        self.history.update(
            (child, self.history[parent])
            for child, parent in zip(children.tolist(), parents.tolist())
        )
        self.parent[children], self.born[children], self.carrier[children] = (
            parents,
            self.n_cuts,
            cut_links[first_idx[np.searchsorted(components, parents)]],
        )
        # The decrease in the sum of squared volumes equals the sum of volume * counterweight over the new components.
        old_volume, new_volume = (
            np.bincount(labels, self.degree, n).astype(np.int64)
            for labels in (old_labels, new_labels)
        )
        self.volume[children], self.counterweight[children] = (
            new_volume[children],
            old_volume[parents] + new_volume[parents] - new_volume[children],
        )

    def follow(self, links: pa.Table | pa.RecordBatch) -> dict:
        """Count each link toward the cut that separated its endpoints, if any; return the others' component columns."""
        a, b = (
            self.piece[pc.index_in(links[endpoint], self.ids).to_numpy()]
            for endpoint in ("src", "dst")
        )
        n, is_internal = len(self.ids), a == b
        assignments = {
            "piece": self.ids.take(pa.array(a, mask=~is_internal)),
            "n_vertices": np.bincount(self.piece, minlength=n)[a] * is_internal,
            "n_live": np.bincount(self.piece[self.src[self.alive]], minlength=n)[a]
            * is_internal,
        }
        while len(unresolved := np.flatnonzero(a != b)):
            a, b = a[unresolved], b[unresolved]
            newer = np.where(self.born[a] >= self.born[b], a, b)
            a, b = self.parent[newer], a + b - newer
            np.add.at(self.n_parted, self.carrier[newer[a == b]], 1)
        return assignments

    def outcome(self) -> dict:
        """Return the updated columns for ``self.links``. Call only after passing every link to ``follow``."""
        turn = list(self.turn)
        active = np.flatnonzero(self.alive)
        for component, first_idx in zip(
            *np.unique(self.piece[self.src[active]], return_index=True)
        ):
            turn[active[first_idx]] = self.history[component]
        children = np.flatnonzero(self.born)
        exact_dtype = np.int64 if self.degree.sum() < 1 << 31 else object
        square_drop = np.zeros(len(turn), exact_dtype)
        np.add.at(
            square_drop,
            self.carrier[children],
            self.volume[children].astype(exact_dtype) * self.counterweight[children],
        )
        return {
            "is_alive": self.alive,
            "betweenness": pc.coalesce(
                self.links["betweenness"], pa.array(self.first_scores)
            ),
            "turn": pa.array(turn, pa.list_(pa.float64())),
            "n_new": np.bincount(self.carrier[children], minlength=len(turn)),
            "n_parted": self.n_parted,
            "square_drop": pa.array(square_drop.tolist(), pa.decimal128(38, 0)),
        }


def _round_significant(scores: np.ndarray) -> np.ndarray:
    """Round positive scores to ``SIGNIFICANT_DIGITS``, matching the column rounding in ``functions.numbers``."""
    adjusted = scores * ROUNDING_TIE_FACTOR
    scale = 10.0 ** (SIGNIFICANT_DIGITS - 1 - np.floor(np.log10(adjusted)))
    return np.rint(adjusted * scale) / scale


def _replace_columns(
    table: pa.Table | pa.RecordBatch, columns: dict
) -> pa.Table | pa.RecordBatch:
    return table.from_pydict(dict(zip(table.column_names, table.columns)) | columns)
