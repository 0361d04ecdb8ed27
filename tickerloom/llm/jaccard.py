"""Exact Jaccard similarity self-join on word shingles, with documents grouped into connected components.

Documents are bucketed into *tiles*, so that every similar pair shares at least one. A tile contains the documents in
one size band that share partition keys with the same neighbourhood (see `shingles`). Within a tile, a bitmap filter
gives an upper bound on each pair's overlap, and exact intersections are computed only for pairs that pass. To find
components, a task emits one edge per merge of two components and skips pairs that are already connected.

Large tiles are processed in two passes over bounded-size *cells*. The first hashes documents into small cells using
two independent seeds, which connects any large group of near-duplicates at linear cost. The second compares, block by
block, only the documents outside the tile's largest component with all others. The cost is therefore quadratic only
among documents that overlap heavily but are not connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import iter_rows
from tickerloom.llm.columns import (
    WORD_PATTERN,
    document_key,
    unique_column_name,
    text_or_empty,
    with_lookup,
)
from tickerloom.llm.recurring import Occurrences, find_duplicate_keys
from tickerloom.llm.shingles import (
    BAND_MASK,
    JaccardThreshold,
    intersection_size,
    intersection_upper_bounds,
    shingle_set,
)
from tickerloom.operators.components import connected_components
from tickerloom.operators.joins import clear_output_partitioning, join_skewed
from tickerloom.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

TILE_KEY = ["tile", "band"]
# A document's load is 1 plus 1 per BYTES_PER_LOAD bytes, so a cell's load bounds both its row count and its byte size.
BYTES_PER_LOAD = 8192
# Target number of blocks per tile in the second pass, and the (min, max) block size in multiples of the cell load.
BLOCKS_PER_TILE = 16
CELL_LOADS_PER_BLOCK = (1, 32)


def assign_jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, cell_load: int = 64
) -> DataFrame:
    """Group documents into connected components, where an edge is a Jaccard similarity of at least `threshold`.

    Adds `n_shingles`, the number of distinct shingles (see `shingle_set`), and `component_id`, the smallest id in the
    document's component. `cell_load` is the approximate number of documents a task compares at once in the first
    pass; it does not affect the result.

    Texts that are null or contain no words have no edges. Rows with the same id form one node with the edges of all
    their texts. Rows with a null id use a surrogate id (see `document_key`).
    """

    @F.arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(shingle_set(text.as_py(), shingle_words)) for text in texts],
            pa.int64(),
        )

    roots = _find_component_roots(
        docs, shingle_words, JaccardThreshold(threshold), cell_load
    )
    docs_with_counts = docs.withColumn(
        "n_shingles", count_shingles(text_or_empty().cast("binary"))
    )
    singletons = docs_with_counts.withColumn("component_id", document_key())
    doc_key = F.col("component_id")
    return with_lookup(
        singletons,
        roots,
        {"node": doc_key},
        lambda match: {"component_id": F.coalesce(match.root, doc_key)},
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, cell_load: int = 64
) -> DataFrame:
    """Keep the row with the smallest id in each component (see `assign_jaccard_groups`), breaking ties by smallest text."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    duplicate_ids = _find_component_roots(
        docs, shingle_words, JaccardThreshold(threshold), cell_load
    ).select(F.col("node").alias(key_col))
    return (
        docs.withColumn(key_col, document_key())
        .join(duplicate_ids, key_col, "left_anti")
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(key_col).orderBy(F.asc_nulls_last("text"))
            ),
        )
        .where(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def jaccard_similarity_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, cell_load: int = 64
) -> DataFrame:
    """Return each similar pair once, as `doc_id`, the smaller `other_id` and their `jaccard` similarity.

    Exact duplicates are represented by their smallest id, and the rest are paired only with that id. All similar pairs
    of distinct texts are returned, so the output is quadratic in the size of a near-duplicate group. If only the groups
    are needed, use `assign_jaccard_groups`, which handles nulls, empty texts and duplicate ids the same way.
    """
    similarity = JaccardThreshold(threshold)
    members, duplicate_edges = _build_tiles(docs, shingle_words, similarity)
    cells = _build_remaining_cells(members, duplicate_edges.limit(0), cell_load)
    return (
        _compare_within_cells(cells, shingle_words, similarity, every_link=True)
        .unionByName(duplicate_edges.withColumn("jaccard", F.lit(1.0)))
        .groupBy(
            F.greatest("doc", "other").alias("doc_id"),
            F.least("doc", "other").alias("other_id"),
        )
        .agg(F.max("jaccard").alias("jaccard"))
    )


def _find_component_roots(
    docs: DataFrame, shingle_words: int, similarity: JaccardThreshold, cell_load: int
) -> DataFrame:
    """Map each non-root document (`node`) to the smallest id in its component (`root`)."""

    def find_spanning_edges(cells: DataFrame) -> DataFrame:
        return _compare_within_cells(
            cells, shingle_words, similarity, every_link=False
        ).drop("jaccard")

    members, duplicate_edges = _build_tiles(docs, shingle_words, similarity)
    edges = find_spanning_edges(_build_initial_cells(members, cell_load))
    large_tile_members = members.where(F.col("tile_load") > cell_load)
    if not large_tile_members.isEmpty():
        roots = connected_components(edges)
        edges = roots.union(
            find_spanning_edges(
                _build_remaining_cells(large_tile_members, roots, cell_load)
            )
        )
    return connected_components(edges.union(duplicate_edges))


def _build_tiles(
    docs: DataFrame, shingle_words: int, similarity: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return all tile members with their texts, and the edges from exact duplicates to their canonical document."""
    texts = docs.where(F.col("text").rlike(WORD_PATTERN)).select(
        document_key().alias("doc"), F.col("text").cast("binary").alias("data")
    )
    canonical_docs, duplicate_edges = _deduplicate_texts(texts)
    shared_keys = find_duplicate_keys(
        texts, lambda rows: _generate_partition_keys(rows, shingle_words, similarity)
    )
    tile_assignments = _assign_tiles(shared_keys, canonical_docs, similarity)
    return materialize(tile_assignments.join(texts, "doc").distinct()), duplicate_edges


def _compare_within_cells(
    cells: DataFrame, shingle_words: int, similarity: JaccardThreshold, every_link: bool
) -> DataFrame:
    """Return the (`doc`, `other`, `jaccard`) edges in each cell: all if `every_link`, otherwise a spanning forest."""
    cell_key = [*TILE_KEY, "row", "column"]

    def iter_edge_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for (_, band, row, column), members in groupby(
                iter_rows(batches), key=lambda member: member[: len(cell_key)]
            )
            for edge in _find_similar_pairs_in_cell(
                list(members),
                band,
                row != column,
                shingle_words,
                similarity,
                every_link,
            )
        )
        for chunk in batched(edges, 10_000):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), names=["doc", "other", "jaccard"]
            )

    partitioned = (
        cells.select(*cell_key, "block", "doc", "component", "data")
        .repartition(*cell_key)
        .sortWithinPartitions(*cell_key)
    )
    return partitioned.mapInArrow(
        iter_edge_batches, "doc bigint, other bigint, jaccard double"
    )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the canonical (smallest) `doc` of each distinct text with its `load`, and the edges from its duplicates."""
    load = 1 + F.floor(F.length("data") / BYTES_PER_LOAD)
    digests = materialize(
        texts.select(
            "doc", F.unhex(F.sha2("data", 256)).alias("digest"), load.alias("load")
        )
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc").alias("other"),
        F.max("load").alias("load"),
        F.count("*").alias("copies"),
    )
    canonical_docs = digest_groups.groupBy(F.col("other").alias("doc")).agg(
        F.sum("load").alias("load")
    )
    duplicates = join_skewed(
        digests, digest_groups.where("copies > 1").select("digest", "other"), "digest"
    )
    return canonical_docs, duplicates.where("doc <> other").select("doc", "other")


def _assign_tiles(
    shared_keys: DataFrame, canonical_docs: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return one row per `doc` and tile, with its `load` and the `tile_load`, excluding single-member tiles.

    Near-duplicates share many keys, so using one tile per key would compare them repeatedly. Instead, each key is mapped
    to its first document, and then to the tile of the first document that shares a key with that one.
    """
    num_spare_keys = F.lit(
        [similarity.spare_keys(band) for band in range(BAND_MASK + 1)]
    )[F.col("band")]
    frequency_window = Window.partitionBy("doc", "band").orderBy(
        F.desc("total"), F.desc("key")
    )
    candidates = materialize(
        shared_keys.withColumn("band", F.col("key").bitwiseAND(BAND_MASK).cast("int"))
        .join(canonical_docs, "doc")
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") > num_spare_keys)
        .select("doc", "load", "band", "first")
        .distinct()
    )
    min_neighbours = candidates.groupBy("doc").agg(F.min("first")).toDF("first", "home")
    tile_assignments = materialize(
        join_skewed(candidates, min_neighbours, "first", "left")
        .select(F.coalesce("home", "first").alias("tile"), "band", "doc", "load")
        .distinct()
    )
    tile_stats = tile_assignments.groupBy(*TILE_KEY).agg(
        F.sum("load").alias("tile_load"), F.count("*").alias("members")
    )
    return join_skewed(
        tile_assignments, tile_stats.where("members > 1").drop("members"), TILE_KEY
    )


def _assign_block(total_load: Column, block_load: Column | int, seed: int) -> Column:
    """Return the document's block index when `total_load` is hash-partitioned into blocks of about `block_load`."""
    return F.pmod(F.xxhash64("doc", F.lit(seed)), F.ceil(total_load / block_load))


def _build_initial_cells(members: DataFrame, cell_load: int) -> DataFrame:
    """Build the first-pass cells. A small tile is a single cell; each member of a large tile is hashed into two cells."""
    hashed_blocks = F.array(
        *(
            2 * _assign_block(F.col("tile_load"), cell_load, seed) + seed
            for seed in (0, 1)
        )
    )
    blocks = F.when(F.col("tile_load") > cell_load, hashed_blocks).otherwise(
        F.array(F.lit(0))
    )
    exploded = members.withColumn("block", F.explode(blocks))
    return exploded.withColumns(
        {"row": F.col("block"), "column": F.col("block"), "component": F.col("doc")}
    )


def _build_remaining_cells(
    members: DataFrame, roots: DataFrame, cell_load: int
) -> DataFrame:
    """Build cells that pair each block outside a tile's largest component with every block of the tile."""
    labelled_members = members.join(
        roots.toDF("doc", "root"), "doc", "left"
    ).withColumn("component", F.coalesce("root", "doc"))
    largest_components = (
        labelled_members.groupBy(*TILE_KEY, "component")
        .agg(F.sum("load").alias("load"))
        .groupBy(*TILE_KEY)
        .agg(F.max(F.struct("load", "component")).alias("largest"))
    )
    min_block_load, max_block_load = (
        F.lit(num_cells * cell_load) for num_cells in CELL_LOADS_PER_BLOCK
    )
    block_load = F.least(
        F.greatest(F.col("tile_load") / BLOCKS_PER_TILE, min_block_load), max_block_load
    )
    inside_load = F.col("largest.load")
    outside_load = F.col("tile_load") - inside_load
    is_outside = F.col("component") != F.col("largest.component")
    num_outside_blocks = F.ceil(outside_load / block_load)
    inside_block = num_outside_blocks + _assign_block(inside_load, block_load, 2)
    num_partner_blocks = num_outside_blocks + F.when(
        is_outside, F.ceil(inside_load / block_load)
    ).otherwise(0)
    return (
        clear_output_partitioning(
            join_skewed(labelled_members, largest_components, TILE_KEY).where(
                outside_load > 0
            )
        )
        .withColumn(
            "block",
            F.when(is_outside, _assign_block(outside_load, block_load, 2)).otherwise(
                inside_block
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1)))
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
    )


def _generate_partition_keys(
    rows: Iterable[tuple], shingle_words: int, similarity: JaccardThreshold
) -> Iterator[Occurrences]:
    for doc_id, text_bytes in rows:
        keys = similarity.part_keys(shingle_set(text_bytes, shingle_words))
        yield keys, np.full(len(keys), doc_id)


def _find_similar_pairs_in_cell(
    members: list[tuple],
    band: int,
    cross_block_only: bool,
    shingle_words: int,
    similarity: JaccardThreshold,
    every_link: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield (doc, other, jaccard) edges among a cell's members. Each row must end with block, doc, component and text."""
    *_, blocks, doc_ids, components, texts = zip(*members)
    blocks = np.array(blocks)
    components = np.array(components)
    shingle_sets = [shingle_set(text, shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = np.stack([similarity.bitmap(shingles, band) for shingles in shingle_sets])
    for i in range(1, len(members)):
        size = sizes[i]
        passes_size_filter = similarity.is_reached(
            np.minimum(size, sizes[:i]), size, sizes[:i]
        )
        is_candidate = passes_size_filter & (components[:i] != components[i])
        candidates = np.flatnonzero(
            is_candidate & (blocks[:i] != blocks[i])
            if cross_block_only
            else is_candidate
        )
        upper_bounds = intersection_upper_bounds(
            bitmaps[i], size, bitmaps[candidates], sizes[candidates]
        )
        for j in candidates[
            similarity.is_reached(upper_bounds, size, sizes[candidates])
        ]:
            if components[j] == components[i]:
                continue
            overlap = intersection_size(shingle_sets[i], shingle_sets[j])
            if similarity.is_reached(overlap, size, sizes[j]):
                yield doc_ids[i], doc_ids[j], overlap / (size + sizes[j] - overlap)
                if not every_link:
                    components[components == components[j]] = components[i]
