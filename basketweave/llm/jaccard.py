"""Exact Jaccard similarity self-join on word shingles, and clustering of the resulting near-duplicate documents.

Identical shingle sets are deduplicated first. PartEnum signatures then generate candidates without materializing
pairs: documents that share a signature are shuffled to the same cell, where a task computes their exact similarities.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.columns import document_key
from basketweave.llm.comparison import (
    N_RINGS,
    Batches,
    all_links,
    count_links,
    pivot_rings,
    spanning_links,
)
from basketweave.llm.lookup import look_up
from basketweave.llm.signatures import PartEnum
from basketweave.llm.text import apply_blockwise
from basketweave.llm.versions import TextVersions
from basketweave.operators.graphs.components import connected_components
from basketweave.plans.joins import HotKeys, no_hot_keys, lookup_join, with_group_totals
from basketweave.plans.limits import ConfigLimit
from basketweave.plans.lineage import checkpoint_and_coalesce, checkpoint_with_metrics
from basketweave.plans.tasks import portable

# Cells with more text than this are split into blocks of about this size. A task holds two blocks at a time.
CELL_BYTES = ConfigLimit("similarityCellBytes", 2 << 20)

# Fixed overhead added to each text's size in bytes, which also bounds the number of texts per block.
TEXT_OVERHEAD = 500

# Approximate number of blocks of candidate text that each task replicates to tiles.
BLOCKS_PER_PARTITION = 4

TILE_KEY_EXPR = "xxhash64(cell, least(own, other), greatest(own, other))"
LINK_SCHEMA = "src bigint, dst bigint, similarity double"
RING_SCHEMA = "cell bigint, doc_id bigint, weight bigint, component bigint, ring bigint"


@dataclass(frozen=True)
class Candidates:
    """Candidate documents: their cell assignments (``members``) and their ``texts``, keyed by ``doc_id``."""

    scheme: PartEnum
    members: DataFrame
    texts: DataFrame

    def compare(
        self,
        step: Callable[[PartEnum, Batches], Batches],
        schema: str,
        tiles: DataFrame,
        n_tile_rows: int,
        *sort_cols: Column,
    ) -> DataFrame:
        """Join ``tiles`` (at most ``n_tile_rows`` rows) to their texts and apply ``step`` to each tile."""
        joined_df = lookup_join(
            self.texts,
            tiles,
            ["doc_id"],
            lookup_rows=n_tile_rows,
            hot=no_hot_keys(self.texts),
        )
        sorted_df = joined_df.repartition("tile").sortWithinPartitions(
            "tile", *sort_cols, "doc_id"
        )
        return sorted_df.mapInArrow(portable(partial(step, self.scheme)), schema)

    def span(self, tiles: DataFrame, n_tile_rows: int) -> tuple[DataFrame, int]:
        """Return edges that span the connected components within each tile, and the edge count."""
        large_components_first = F.desc("is_mass"), F.col("component")
        return checkpoint_and_coalesce(
            self.compare(
                spanning_links, LINK_SCHEMA, tiles, n_tile_rows, *large_components_first
            )
        )

    def contested(self, components: DataFrame, n_members: int) -> tuple[DataFrame, int]:
        """Return the members of large cells that could still connect two ``components``, and their count.

        Jaccard distance obeys the triangle inequality, so two similar sets are about equally far from any third. Each
        member is bucketed by distance to its cell's pivot, and pruned if no other component has a ring close enough.
        """
        tiles, n_tile_rows = checkpoint_and_coalesce(
            _build_pivot_tiles(
                self.members.filter("n_blocks > 1"), components, n_members
            )
        )
        if not n_tile_rows:
            return tiles, 0
        bucketed_df, n_bucketed = checkpoint_and_coalesce(
            self.compare(
                pivot_rings, RING_SCHEMA, tiles, n_tile_rows, F.desc("is_pivot")
            )
        )
        radius = math.ceil(N_RINGS * (1 - self.scheme.threshold))
        window_spec = f"OVER (PARTITION BY cell ORDER BY ring RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING)"
        rings = bucketed_df.groupBy("cell", "ring").agg(
            F.expr("min(component) AS low"), F.expr("max(component) AS high")
        )
        ring_flags = rings.selectExpr(
            "cell",
            "ring",
            f"min(low) {window_spec} < max(high) {window_spec} AS is_shared",
        )
        return checkpoint_and_coalesce(
            lookup_join(
                bucketed_df,
                ring_flags.filter("is_shared"),
                ["cell", "ring"],
                "left_semi",
                lookup_rows=n_bucketed,
            )
        )


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate clusters of ``docs``: the connected components of the similarity graph.

    Clusters are built from a sparse set of spanning edges, so the cost of a large cluster is linear in its size.
    ``pairs`` and ``link_counts`` compute the full join, which requires a tiled all-pairs comparison of such clusters.
    """

    docs: DataFrame
    rows: DataFrame
    candidates: Candidates
    spanning: DataFrame

    @classmethod
    def find(
        cls, docs: DataFrame, width: int = 5, threshold: float = 0.8
    ) -> NearDuplicates:
        """Cluster documents whose sets of ``width``-word shingles have a similarity of at least ``threshold``.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is one shingle.
        Texts without words and rows with a null id match nothing. Different texts with the same ``doc_id`` are
        separate documents, so distinct clusters can share an id. The threshold is treated as an exact decimal
        of up to six places.
        """
        scheme = PartEnum(width, Fraction(f"{threshold:.6f}"))
        if width < 1 or not 0 < scheme.threshold <= 1:
            raise ValueError(
                f"width must be positive and threshold in (0, 1], not {width} and {threshold}"
            )
        shingle_summary = apply_blockwise(
            partial(_summarize_shingles, scheme),
            "n_shingles bigint, digest array<bigint>",
            "text",
        )
        summary_df = docs.select(
            document_key(), F.octet_length("text"), shingle_summary
        ).toDF("key", "n_bytes", "set")
        rows, n_rows, n_shingles = checkpoint_and_coalesce(
            summary_df.select("key", "n_bytes", "set.*"), "sum(n_shingles)"
        )
        versions = TextVersions.of(rows)
        texts_df = _with_unique_text_ids(
            versions, docs.select("doc_id", "text"), document_key()
        )
        rows, _ = checkpoint_and_coalesce(
            _with_canonical_ids(
                _with_unique_text_ids(versions, rows, F.col("key")), n_rows
            )
        )
        canonical_df = rows.filter("original = doc_id").select("doc_id", "n_bytes")
        members, n_members, max_blocks = checkpoint_and_coalesce(
            _assign_cells(
                scheme.rare_signatures(texts_df, n_shingles), canonical_df, n_rows
            ),
            "max(n_blocks)",
        )

        member_ids = members.selectExpr("struct(doc_id) AS key").distinct()
        joined_df, lookup_col = look_up(
            texts_df, F.struct("doc_id"), member_ids, n_members
        )
        candidates = Candidates(
            scheme,
            members,
            _checkpoint_distinct_texts(
                joined_df.filter(F.col(lookup_col).isNotNull()).drop(lookup_col)
            ),
        )
        edges, n_edges = candidates.span(_build_initial_tiles(members), 2 * n_members)
        components = connected_components(edges, n_edges)
        unresolved_df, n_unresolved = (
            candidates.contested(components, n_members) if max_blocks > 1 else (None, 0)
        )
        if n_unresolved:
            new_edges, n_new_edges = candidates.span(
                *checkpoint_and_coalesce(
                    _build_cross_component_tiles(unresolved_df, n_unresolved)
                )
            )
            edges = edges.unionByName(new_edges)
            n_edges = n_edges + n_new_edges
            components = (
                connected_components(edges, n_edges) if n_new_edges else components
            )

        labels = components.selectExpr("id AS original", "component")
        hot_keys = HotKeys(rows, ["original"], n_rows)
        labelled_df = lookup_join(
            rows, labels, ["original"], "left", lookup_rows=2 * n_edges, hot=hot_keys
        )
        clustered_df = labelled_df.withColumn(
            "component_id", F.coalesce("component", "original")
        )
        if versions.n_shared:
            return cls(
                docs,
                _restore_source_ids(*checkpoint_and_coalesce(clustered_df)),
                candidates,
                edges,
            )
        return cls(
            docs,
            clustered_df.withColumn("is_first", F.expr("doc_id = component_id")),
            candidates,
            edges,
        )

    @property
    def links(self) -> DataFrame:
        """``src, dst, similarity`` edges between distinct shingle sets, sufficient to span every cluster."""
        return self._with_given_ids(self.spanning, "src", "dst").distinct()

    def groups(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` for every row; ``component_id`` is the cluster's smallest id."""
        return self.rows.select(_source_doc_id(), "n_shingles", "component_id")

    def originals(self) -> DataFrame:
        """Map every row's ``doc_id`` to ``original``, the canonical id of its shingle set in ``pairs`` and ``links``."""
        return self._with_given_ids(
            self.rows.select(_source_doc_id(), "original"), "original"
        )

    def pairs(self) -> DataFrame:
        """Return one ``src, dst, similarity`` row for each similar pair of canonical documents (see ``originals``)."""
        tiles = checkpoint_and_coalesce(_build_all_pairs_tiles(self.candidates.members))
        return self._with_given_ids(
            self.candidates.compare(all_links, LINK_SCHEMA, *tiles), "src", "dst"
        )

    def link_counts(self) -> DataFrame:
        """Return ``groups`` with ``n_links``, the number of other similar rows. Pairs are counted without shuffling them."""
        eligible_df = self.rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        copy_counts, n_sets = checkpoint_and_coalesce(
            eligible_df.groupBy("original").count().toDF("doc_id", "n_copies")
        )
        tiles = _build_all_pairs_tiles(self.candidates.members)
        weighted_tiles = checkpoint_and_coalesce(
            lookup_join(
                tiles,
                copy_counts,
                ["doc_id"],
                lookup_rows=n_sets,
                hot=no_hot_keys(tiles),
            )
        )
        partial_counts = self.candidates.compare(
            count_links, "doc_id bigint, n_similar bigint", *weighted_tiles
        )
        totals = (
            partial_counts.union(copy_counts.selectExpr("doc_id", "n_copies - 1"))
            .groupBy("doc_id")
            .sum("n_similar")
        )
        joined_df = lookup_join(
            self.rows,
            totals.toDF("original", "n_links"),
            ["original"],
            "left",
            lookup_rows=n_sets,
        )
        return joined_df.select(
            _source_doc_id(),
            "n_shingles",
            "component_id",
            F.expr("coalesce(n_links, 0) AS n_links"),
        )

    def deduplicated(self) -> DataFrame:
        """Keep one row per cluster (smallest id, then smallest text hash), plus all rows with a null id."""
        keep_flags = (
            self.rows.filter("doc_id IS NOT NULL")
            .groupBy("key")
            .agg(F.expr("any(is_first) AS stays"), F.expr("count(*) AS n_rows"))
        )
        duplicate_keys, n_duplicate_keys, n_retained_keys = checkpoint_and_coalesce(
            keep_flags.filter("NOT stays OR n_rows > 1"), "sum(int(stays))"
        )
        joined_df, lookup_col = look_up(
            self.docs, document_key(), duplicate_keys, n_duplicate_keys
        )
        deduplicated_df = joined_df.filter(F.col(lookup_col).isNull())
        if n_retained_keys:
            deduplicated_df = deduplicated_df.union(
                joined_df.filter(F.col(lookup_col)["stays"]).dropDuplicates(
                    [lookup_col]
                )
            )
        return deduplicated_df.drop(lookup_col)

    def _with_given_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map the internal text ids in ``columns`` back to their source document ids."""
        remapped_df = self.rows.filter("doc_id != key.doc_id").select(
            F.col("doc_id").alias("text_id"), _source_doc_id()
        )
        id_mapping, n_mappings = checkpoint_and_coalesce(remapped_df.distinct())
        for col_name in columns if n_mappings else ():
            joined_df = lookup_join(
                df,
                id_mapping.toDF(col_name, "given"),
                [col_name],
                "left",
                lookup_rows=n_mappings,
            )
            df = joined_df.withColumn(col_name, F.coalesce("given", col_name)).select(
                *df.columns
            )
        return df


def _source_doc_id() -> Column:
    return F.col("key.doc_id").cast("bigint").alias("doc_id")


def _summarize_shingles(scheme: PartEnum, texts: pa.Array) -> dict:
    shingles = scheme.shingles(texts)
    digest_halves = np.column_stack(shingles.digests()).view(np.int64).ravel()
    offsets = np.arange(0, len(digest_halves) + 1, 2, dtype=np.int32)
    return {
        "n_shingles": shingles.sizes,
        "digest": pa.ListArray.from_arrays(offsets, digest_halves),
    }


def _with_unique_text_ids(
    versions: TextVersions, df: DataFrame, key: Column
) -> DataFrame:
    """Replace ``doc_id`` with an id that identifies exactly one text."""
    with_ids_df, text_id_col = versions.with_text_ids(df, key)
    return with_ids_df.withColumn("doc_id", F.col(text_id_col)).drop(text_id_col)


def _restore_source_ids(rows: DataFrame, n_rows: int) -> DataFrame:
    """Set ``component_id`` to each cluster's smallest source id, and add the ``is_first`` flag."""
    min_keys = rows.groupBy("component_id").agg(F.min("key").alias("first"))
    joined_df = lookup_join(
        rows, min_keys, ["component_id"], "left", lookup_rows=n_rows
    )
    return joined_df.withColumns(
        {
            "component_id": F.col("first.doc_id").cast("bigint"),
            "is_first": F.expr("key = first"),
        }
    )


def _with_canonical_ids(rows: DataFrame, n_rows: int) -> DataFrame:
    """Replace ``digest`` with ``original``, the smallest id that has the same non-empty shingle set."""
    digest_groups = (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    hot_keys = HotKeys(rows, ["digest"], n_rows)
    joined_df = lookup_join(
        rows,
        digest_groups.filter("n > 1"),
        ["digest"],
        "left",
        lookup_rows=n_rows // 2,
        hot=hot_keys,
    )
    canonical_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    return joined_df.withColumn("original", canonical_id).drop("digest", "first", "n")


def _assign_cells(
    signatures: DataFrame, canonical_df: DataFrame, n_rows: int
) -> DataFrame:
    """Return ``cell, doc_id, weight, n_blocks`` such that canonical documents sharing a signature share a cell.

    A signature's owner is its smallest ``doc_id``, and its cell is the smallest owner among that document's signatures.
    A cluster of near-duplicates that shares hundreds of signatures therefore ends up in only one or two cells.
    """
    canonical_signatures = lookup_join(
        signatures,
        canonical_df.distinct(),
        ["doc_id"],
        lookup_rows=n_rows,
        hot=no_hot_keys(signatures),
    )
    postings, n_postings = checkpoint_and_coalesce(canonical_signatures)
    # Rare signatures have few rows and use a window. Common ones are aggregated and stay distributed to avoid skew.
    common_owners, n_common = checkpoint_and_coalesce(
        postings.filter("is_common")
        .groupBy("signature")
        .agg(F.expr("min(doc_id) first"))
    )
    hot_keys = HotKeys(postings, ["signature"], n_postings)
    window_spec = "OVER (PARTITION BY signature, IF(is_common, doc_id, NULL))"
    with_owner_df = (
        lookup_join(
            postings,
            common_owners,
            ["signature"],
            "left",
            lookup_rows=n_common,
            hot=hot_keys,
        )
        .selectExpr(
            "*",
            f"coalesce(first, min(doc_id) {window_spec}) AS owner",
            f"count(*) {window_spec} AS n",
        )
        .filter("is_common OR n > 1")
    )
    doc_owners, n_doc_owners = checkpoint_and_coalesce(
        with_owner_df.select("doc_id", "n_bytes", "owner").distinct()
    )
    cells = doc_owners.groupBy("doc_id").agg(F.min("owner")).toDF("owner", "cell")
    assigned_df = lookup_join(
        doc_owners,
        cells,
        ["owner"],
        lookup_rows=n_doc_owners,
        hot=HotKeys(doc_owners, ["owner"], n_doc_owners),
    )
    members, _ = checkpoint_and_coalesce(
        assigned_df.selectExpr(
            "cell", "doc_id", f"n_bytes + {TEXT_OVERHEAD}L AS weight"
        ).distinct()
    )
    n_blocks_expr = (
        f"least(count(*), ceil(sum(weight) / {CELL_BYTES.of(members)})) AS n_blocks"
    )
    return (
        with_group_totals(
            members, "cell", n_blocks_expr, "count(*) AS n", n_groups=n_doc_owners
        )
        .filter("n > 1")
        .drop("n")
    )


def _checkpoint_distinct_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint ``texts``, then coalesce to a partition count based on their total size."""
    checkpointed_df, n_bytes = checkpoint_with_metrics(
        texts.distinct(), f"sum(octet_length(text) + {TEXT_OVERHEAD}L)"
    )
    return checkpointed_df.coalesce(
        max(1, math.ceil(n_bytes / (BLOCKS_PER_PARTITION * CELL_BYTES.of(texts))))
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Return ``doc_id, tile, component, is_mass``, with one tile per small cell and each text in its own component.

    Large cells are hash-partitioned into blocks twice, independently. This costs at most two copies of each text,
    and the overlapping blocks connect large clusters of near-duplicates.
    """
    splits = members.withColumn(
        "split", F.expr("explode(IF(n_blocks > 1, array(0, 1), array(0)))")
    )
    tile_expr = "xxhash64(cell, split, pmod(xxhash64(cell, split, doc_id), n_blocks))"
    return splits.selectExpr(
        "doc_id", f"{tile_expr} AS tile", "doc_id AS component", "false AS is_mass"
    )


def _build_pivot_tiles(
    members: DataFrame, components: DataFrame, n_members: int
) -> DataFrame:
    """Build one tile per block of each multi-component cell, with a pivot text from the cell's largest component by weight."""
    labels = components.selectExpr("id AS doc_id", "component")
    joined_df = lookup_join(
        members,
        labels,
        ["doc_id"],
        "left",
        lookup_rows=n_members,
        hot=no_hot_keys(members),
    )
    labelled_df, n_labelled = checkpoint_and_coalesce(
        joined_df.withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_stats = labelled_df.groupBy("cell", "component").agg(
        F.expr("sum(weight) AS weight"), F.expr("min(doc_id) AS first")
    )
    cell_pivots = component_stats.groupBy("cell").agg(
        F.expr("max(struct(weight, first)).first AS pivot_id"), F.count("*").alias("n")
    )
    multi_component_df = lookup_join(
        labelled_df, cell_pivots.filter("n > 1"), ["cell"], lookup_rows=n_labelled
    )
    blocked_df = multi_component_df.selectExpr(
        "*", "doc_id = pivot_id AS is_pivot", "pmod(xxhash64(doc_id), n_blocks) AS own"
    )
    replicated_df = blocked_df.withColumn(
        "block", F.expr("explode(IF(is_pivot, sequence(0L, n_blocks - 1), array(own)))")
    )
    return replicated_df.selectExpr(
        "cell",
        "doc_id",
        "weight",
        "component",
        "xxhash64(cell, block) AS tile",
        "is_pivot",
        "block = own AS is_own",
    )


def _build_cross_component_tiles(members: DataFrame, n_members: int) -> DataFrame:
    """Build tiles covering every cross-component pair of members in a cell. Single-component tiles are dropped.

    A component larger than one block (``is_mass``) gets dedicated blocks, which are never paired with each other.
    The remaining components of a cell are pooled.
    """
    block_bytes = CELL_BYTES.of(members)
    keyed_df = members.withColumn("part", F.struct("cell", "component"))
    flagged_df = with_group_totals(
        keyed_df, "part", f"sum(weight) > {block_bytes} AS is_mass", n_groups=n_members
    )
    pooled_df = flagged_df.withColumn("mass", F.expr("IF(is_mass, component, 0L)"))
    pool_keys = ["cell", "is_mass", "mass"]
    block_counts = pooled_df.groupBy(*pool_keys).agg(
        F.expr(f"least(count(*), ceil(sum(weight) / {block_bytes})) AS n_own")
    )
    block_offsets = block_counts.selectExpr(
        "*",
        "sum(n_own) OVER (PARTITION BY cell ORDER BY is_mass, mass) - n_own AS first",
        "sum(n_own) OVER (PARTITION BY cell) AS n_blocks",
    )
    blocked_df = lookup_join(
        pooled_df, block_offsets, pool_keys, lookup_rows=n_members
    ).selectExpr(
        "*",
        "first + pmod(xxhash64(doc_id), n_own) AS own",
        "IF(is_mass, n_own, least(n_blocks - 1, 1)) AS n_skipped",
    )
    replicated_df = blocked_df.withColumn(
        "nth", F.expr("explode(sequence(0L, n_blocks - n_skipped - 1))")
    )
    paired_df = replicated_df.withColumn(
        "other", F.expr("IF(nth < IF(is_mass, first, own), nth, nth + n_skipped)")
    )
    tiles = paired_df.selectExpr(
        "doc_id", f"{TILE_KEY_EXPR} AS tile", "component", "is_mass"
    )
    is_mixed = F.expr(
        "min(component) OVER (PARTITION BY tile) < max(component) OVER (PARTITION BY tile)"
    )
    return tiles.withColumn("is_mixed", is_mixed).filter("is_mixed").drop("is_mixed")


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Return ``doc_id, tile, own, other, earlier_cells``, with one tile per pair of blocks in a cell, including self-pairs."""
    window_spec = "PARTITION BY doc_id ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    blocked_df = members.selectExpr(
        "*",
        f"collect_list(cell) OVER ({window_spec}) AS earlier_cells",
        "pmod(xxhash64(doc_id), n_blocks) AS own",
    )
    replicated_df = blocked_df.withColumn(
        "other", F.expr("explode(sequence(0L, n_blocks - 1))")
    )
    return replicated_df.selectExpr(
        "doc_id", f"{TILE_KEY_EXPR} AS tile", "own", "other", "earlier_cells"
    )
