"""Agreement metrics between detected communities and ground-truth labels, computed from their contingency table."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.numbers import EXACT_INTEGER
from basketweave.plans.lineage import checkpoint_and_coalesce


class GroupTotals(NamedTuple):
    """Aggregates over group sizes ``n``: group count, member count, ordered within-group pairs, and ``sum(n * ln(n))``."""

    n_groups: int
    n_members: int
    n_pairs: int
    concentration: float

    @property
    def entropy(self) -> float:
        return (
            math.log(self.n_members) - self.concentration / self.n_members
            if self.n_groups > 1
            else 0.0
        )


def compare_clusterings(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return ``community, n_scored, top_label, purity, nmi, adjusted_rand`` for each community with a labelled vertex.

    ``predicted`` has ``id, community`` and ``ground_truth`` has ``id, label``; only vertices with a non-null label
    are scored. ``top_label`` is a community's most common label (the smallest on ties), and ``purity`` is its share.

    The last two columns are global metrics repeated on every row: mutual information normalised by the mean
    of the entropies, and the adjusted Rand index (Hubert and Arabie, 1985). Each is 1 when its denominator
    is 0. Pair counts are derived from group sizes using exact arithmetic.
    """
    labelled = predicted.join(ground_truth.filter("label IS NOT NULL"), "id")
    contingency, joint_totals = _compute_group_totals(
        labelled.groupBy("community", "label").agg(F.expr("count(*) AS n"))
    )
    _, label_totals = _compute_group_totals(
        contingency.groupBy("label").agg(F.expr("sum(n) AS n"))
    )
    communities, community_totals = _compute_group_totals(
        contingency.groupBy("community").agg(
            F.expr("min(struct(-n AS fewer, label)) AS top"), F.expr("sum(n) AS n")
        )
    )
    return communities.selectExpr(
        "community",
        "n AS n_scored",
        "top.label AS top_label",
        "-top.fewer / n AS purity",
        f"{_normalized_mutual_information(joint_totals, community_totals, label_totals)}D AS nmi",
        f"{_adjusted_rand_index(joint_totals, community_totals, label_totals)}D AS adjusted_rand",
    )


def _compute_group_totals(groups: DataFrame) -> tuple[DataFrame, GroupTotals]:
    checkpointed, n_groups, n_members, n_pairs, sum_n_log_n = checkpoint_and_coalesce(
        groups, "sum(n)", f"sum(CAST(n AS {EXACT_INTEGER}) * (n - 1))", "sum(n * ln(n))"
    )
    return checkpointed, GroupTotals(n_groups, n_members, int(n_pairs), sum_n_log_n)


def _normalized_mutual_information(
    joint: GroupTotals, a: GroupTotals, b: GroupTotals
) -> float:
    if joint.n_groups == a.n_groups == b.n_groups:
        return 1.0
    return max(0.0, 2 - 2 * joint.entropy / (a.entropy + b.entropy))


def _adjusted_rand_index(joint: GroupTotals, a: GroupTotals, b: GroupTotals) -> float:
    expected = Fraction(
        a.n_pairs * b.n_pairs, max(joint.n_members * (joint.n_members - 1), 1)
    )
    denominator = Fraction(a.n_pairs + b.n_pairs, 2) - expected
    return float((joint.n_pairs - expected) / denominator) if denominator else 1.0
