"""Disambiguate different texts that share a ``doc_id`` without adding overhead to the other records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.lookup import look_up
from basketweave.plans.lineage import checkpoint_and_coalesce


@dataclass(frozen=True)
class TextVersions:
    """The document IDs that map to more than one text (``shared``) and their count (``n_shared``)."""

    shared: DataFrame
    n_shared: int

    @classmethod
    def of(cls, df: DataFrame) -> TextVersions:
        """Find the shared IDs in a DataFrame whose ``key`` column holds each document's ``document_key``."""
        grouped_by_id = (
            df.select("key.*").filter("doc_id IS NOT NULL").groupBy("doc_id")
        )
        flagged_ids = grouped_by_id.agg(
            F.expr("min(text_hash) < max(text_hash) AS is_shared")
        )
        return cls(
            *checkpoint_and_coalesce(
                flagged_ids.filter("is_shared").selectExpr("struct(doc_id) AS key")
            )
        )

    def with_text_ids(self, df: DataFrame, key: Column) -> tuple[DataFrame, str]:
        """Add a numeric ID for each distinct ``key`` and return the DataFrame and the new column's name.

        The ID is the ``doc_id`` itself, or a hash of ``key`` if several texts share that ``doc_id``.
        """
        joined_df, id_col = look_up(
            df, F.struct(key["doc_id"].alias("doc_id")), self.shared, self.n_shared
        )
        text_id = F.when(
            F.col(id_col).isNull(), key["doc_id"].cast("bigint")
        ).otherwise(F.xxhash64(key))
        return joined_df.withColumn(id_col, text_id), id_col
