"""Two-pass mining after Savasere, Omiecinski and Navathe (1995).

Baskets are dealt into chunks by key. A set that is frequent overall must be frequent in some chunk
at a proportionally lower threshold, so the chunks' frequent sets are candidates and one more pass
counts them exactly. A chunk is a scope of the distributed miner, not a task: the number of chunks
shapes the candidate list and has no bearing on parallelism or memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.hashing import string_bucket
from basketweave.operators.baskets.containment import count_itemsets
from basketweave.operators.baskets.mining import mine_scopes
from basketweave.operators.baskets.model import Baskets, Support
from basketweave.plans.lineage import checkpoint

# The share of its proportional threshold at which a chunk raises a candidate.
LOCAL_SUPPORT_FACTOR = 0.8


@dataclass(frozen=True)
class SonSearch:
    """Baskets scoped by chunk, with the overall threshold and that of one chunk."""

    baskets: Baskets
    min_support: int
    min_local_support: int

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        basket: str,
        item: str,
        support: Support | int,
        n_chunks: int,
        *,
        slack: float = LOCAL_SUPPORT_FACTOR,
        more_than: int = 0,
    ) -> SonSearch:
        """Deal the baskets of ``more_than`` pairs into ``n_chunks`` by the hash of their text key."""
        if not 0 < slack <= 1:
            raise ValueError(f"slack must be above 0 and at most 1, not {slack}")
        baskets = Baskets.of(
            pairs,
            basket,
            item,
            more_than=more_than,
            scope_of_key=string_bucket("basket", n_chunks),
        )
        min_support = baskets.threshold(support)
        return cls(
            baskets,
            min_support,
            math.ceil(Fraction(str(slack)) * min_support / n_chunks),
        )

    def local_itemsets(self) -> DataFrame:
        """``chunk, itemset, size, local_support, rarest``: the first pass."""
        found = mine_scopes(self.baskets, self.min_local_support)
        return found.withColumnsRenamed({"scope": "chunk", "support": "local_support"})

    def candidates(self) -> DataFrame:
        """``itemset, size`` of the sets that any chunk raises."""
        return self.local_itemsets().select("itemset", "size").distinct()

    def counted_candidates(self) -> DataFrame:
        """``itemset, size, support, is_frequent`` of every candidate: both passes."""
        return count_itemsets(self.baskets, self.local_itemsets()).selectExpr(
            "itemset",
            "size(itemset) AS size",
            "support",
            f"support >= {self.min_support} AS is_frequent",
        )

    def chunk_profile(self) -> DataFrame:
        """Per chunk and size: the sets raised, those confirmed overall, and those raised nowhere else."""
        local = checkpoint(self.local_itemsets())
        verdicts = local.join(
            count_itemsets(self.baskets, local), "itemset"
        ).selectExpr(
            "chunk",
            "size",
            "support",
            "count(*) OVER (PARTITION BY itemset) AS n_chunks",
        )
        return verdicts.groupBy("chunk", "size").agg(
            F.expr("count(*) AS n_local"),
            F.expr(f"count_if(support >= {self.min_support}) AS n_confirmed"),
            F.expr("count_if(n_chunks = 1) AS n_only_here"),
        )
