"""Group near-duplicate texts as the exact connected components of an n-gram Jaccard similarity join.

The join runs per size band on the parity sketches from :mod:`yieldmart.llm.parity` and has no false negatives:

1. Count block keys across the corpus. A text with more singleton keys than its maximum allowed difference
   cannot have a match, which prunes most texts.
2. Apply prefix filtering: each remaining distinct set keeps its ``max_difference + 1`` rarest keys. Matching
   sets share at least one, so connecting sets by key gives clusters that contain every edge. Boilerplate is
   rarely among these keys.
3. Split clusters into chunks of bounded size. A task self-joins a chunk on its keys, filters by Hamming
   distance, verifies the candidates, and emits a spanning forest instead of all pairs. Chunks of the same
   cluster are joined with each other only for the sets that are still outside its largest component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from yieldmart.llm.corpus import (
    join_results,
    digest,
    deduplicate_by_key,
    temp_column_name,
    text_or_empty,
)
from yieldmart.llm.parity import Similarity, find_spanning_edges
from yieldmart.llm.tasks import (
    Batches,
    Columns,
    iter_rows,
    to_column_batches,
    map_batches,
    staged,
)
from yieldmart.operators.components import connected_components
from yieldmart.operators.joins import join_lookup
from yieldmart.sinks.scratch import ScratchSpace, materialize

CHUNK_SHINGLES = 2**20

# Minimum weight of a set when sizing chunks, which bounds a chunk's set count as well as its size in bytes.
_MIN_WEIGHT = 512


def _row_key() -> Column:
    """Return a hash key shared by rows with the same id and text."""
    return digest(
        concat(text_or_empty(col("doc_id").cast("string")), lit(" "), text_or_empty())
    )


def _count_singleton_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """For each row ``tag``, count the keys that occur only once in the corpus, separately for its even and odd band."""

    def extract_keys(batches: Batches) -> Iterator[Columns]:
        sets = ((tag, similarity.shingles(data)) for data, tag in iter_rows(batches))
        rows = (
            (tag + band % 2, similarity.sketch(shingles, band).keys)
            for tag, shingles in sets
            for band in similarity.bands(len(shingles))
        )
        return to_column_batches(rows, size_of=lambda row: row[1].nbytes)

    keys = map_batches(
        texts.select("data", "tag"), extract_keys, "holder long, keys array<long>"
    )
    by_block = keys.select("holder", explode("keys").alias("block")).groupBy("block")
    singletons = by_block.agg(
        count("*").alias("holders"), F.min("holder").alias("holder")
    ).filter(col("holders") == 1)
    parity = col("holder").bitwiseAND(1)
    band_counts = array(count_if(parity == 0), count_if(parity == 1))
    return singletons.groupBy((col("holder") - parity).alias("tag")).agg(
        band_counts.alias("own_keys")
    )


def _prefilter_candidates(
    texts: DataFrame, singleton_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each row's shingle count and, if it may have a match, its shingle set and the bands to search."""

    def prefilter_row(row: tuple) -> tuple:
        data, key, doc_id, singletons = row
        shingles = similarity.shingles(data)
        max_diff = similarity.max_difference(len(shingles))
        bands = [
            band
            for band in similarity.bands(len(shingles))
            if singletons is None or singletons[band % 2] <= max_diff
        ]
        shingle_bytes = shingles.tobytes() if bands else None
        return (
            key,
            doc_id,
            len(shingles),
            shingle_bytes and xxh3_128_digest(shingle_bytes),
            bands,
            shingle_bytes,
        )

    def prefilter_batches(batches: Batches) -> Iterator[Columns]:
        return to_column_batches(
            map(prefilter_row, iter_rows(batches)),
            size_of=lambda row: len(row[-1] or b""),
        )

    # A tag collision would sum the counts of different rows, so only use counts for unique tags.
    unique_tags = texts.groupBy("tag").count().filter(col("count") == 1)
    with_counts = join_lookup(
        texts, singleton_counts.join(unique_tags, "tag", "semi"), "tag", "left"
    )
    schema = "key binary, doc_id long, n_shingles long, set_key binary, bands array<int>, shingles binary"
    return map_batches(
        with_counts.select("data", "key", "doc_id", "own_keys"),
        prefilter_batches,
        schema,
    )


def _build_band_entries(prefiltered: DataFrame) -> DataFrame:
    """Return one row per distinct set and band. The ``entry`` ids are only stable once the result is materialized."""
    sets = prefiltered.select(
        "set_key", "n_shingles", "shingles", explode("bands").alias("band")
    )
    distinct = deduplicate_by_key(
        sets.withColumn("identity", struct("set_key", "band")), "identity"
    ).drop("identity")
    return distinct.withColumn("entry", monotonically_increasing_id())


def _rarest_keys(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """For each ``entry``, return the shared ``keys`` among its rarest, and their minimum entry ids as ``leaders``."""

    def extract_keys(batches: Batches) -> Iterator[Columns]:
        sets = (
            (entry, np.frombuffer(data, np.uint64), band)
            for data, entry, band in iter_rows(batches)
        )
        rows = (
            (
                entry,
                similarity.max_difference(len(shingles)) + 1,
                similarity.sketch(shingles, band).keys,
            )
            for entry, shingles, band in sets
        )
        return to_column_batches(rows, size_of=lambda row: row[2].nbytes)

    schema = "entry long, needed int, keys array<long>"
    entry_keys = map_batches(
        entries.select("shingles", "entry", "band"), extract_keys, schema
    )
    keys = entry_keys.select(
        "entry", "needed", size("keys").alias("total"), explode("keys").alias("block")
    )
    key_counts = keys.groupBy("block").agg(
        count("*").alias("holders"), F.min("entry").alias("leader")
    )
    shared = join_lookup(keys, key_counts.filter(col("holders") > 1), "block")
    by_rarity = sort_array(collect_list(struct("holders", "block", "leader")))
    # An entry's singleton keys are its rarest, so they count towards its prefix length.
    n_remaining = greatest(col("needed") - (col("total") - count("*")), lit(0)).cast(
        "int"
    )
    rarest = shared.groupBy("entry", "needed", "total").agg(
        F.slice(by_rarity, 1, n_remaining).alias("rarest")
    )
    return rarest.filter(size("rarest") > 0).select(
        "entry",
        col("rarest.block").alias("keys"),
        array_distinct("rarest.leader").alias("leaders"),
    )


def _with_component_root(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the smallest node of each row's connected component in ``edges`` as ``output_col``."""
    roots = connected_components(edges, *edges.columns).toDF(node_col, output_col)
    return join_lookup(df, roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _chunk_count(condition: Column, chunk_shingles: int) -> Column:
    weight = when(condition, greatest("n_shingles", lit(_MIN_WEIGHT))).otherwise(0)
    return ceil(F.sum(weight) / chunk_shingles)


def _compute_tile_edges(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Run the similarity join within each ``tile`` and return edges as pairs of ``set_key`` values."""

    def iter_edges(batches: Batches) -> Iterator[tuple]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            _, is_probe, bands, set_keys, shingles, keys, labels = zip(
                *rows, strict=True
            )
            sets = [np.frombuffer(data, np.uint64) for data in shingles]
            rarest = [np.array(entry_keys) for entry_keys in keys]
            edges = find_spanning_edges(
                similarity, bands[0], sets, rarest, np.array(labels), sum(is_probe)
            )
            yield from ((set_keys[src], set_keys[dst]) for src, dst in edges)

    ordered = tiles.repartition("tile").sortWithinPartitions(
        "tile", desc("is_probe"), "entry"
    )
    projected = ordered.select(
        "tile", "is_probe", "band", "set_key", "shingles", "keys", "label"
    )
    return map_batches(
        projected,
        lambda batches: to_column_batches(iter_edges(batches)),
        "one binary, other binary",
    )


def _intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk. A cluster's first entry is replicated to all its chunks to connect its matches."""
    hashed_chunk = array(pmod(xxhash64("entry"), col("chunks")))
    chunks = when(
        col("entry") == col("cluster"), sequence(lit(0), col("chunks") - 1)
    ).otherwise(hashed_chunk)
    tiled = members.withColumn("chunk", explode(chunks))
    return tiled.withColumns(
        {
            "tile": array("cluster", "chunk"),
            "is_probe": lit(True),
            "label": col("entry"),
        }
    )


def _cross_chunk_tiles(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Build tiles that compare each set outside its cluster's largest component with all other sets in the cluster.

    These residual sets fill the cluster's first chunks. A tile is a pair of chunks whose first is a residual chunk.
    """
    sizes = members.groupBy("cluster", "component").agg(
        count("*").alias("size"), F.min("entry").alias("label")
    )
    largest = sizes.groupBy("cluster").agg(
        F.max(struct("size", "label")).label.alias("main")
    )
    labelled = join_lookup(
        join_lookup(members, sizes, ["cluster", "component"]), largest, "cluster"
    )
    is_residual = col("label") != col("main")
    chunk_counts = labelled.groupBy("cluster").agg(
        _chunk_count(is_residual, chunk_shingles).alias("stray_chunks"),
        _chunk_count(~is_residual, chunk_shingles).alias("main_chunks"),
    )
    n_residual = col("stray_chunks")
    n_main = col("main_chunks")
    entry_hash = xxhash64("entry")
    chunk = when(is_residual, pmod(entry_hash, n_residual)).otherwise(
        n_residual + pmod(entry_hash, n_main)
    )
    partner_chunks = sequence(
        lit(0), when(is_residual, n_residual + n_main).otherwise(n_residual) - 1
    )
    paired = join_lookup(
        labelled, chunk_counts.filter(n_residual > 0), "cluster"
    ).withColumn("partner", explode(partner_chunks))
    tile = array(
        "cluster", least(chunk, col("partner")), greatest(chunk, col("partner"))
    )
    return paired.withColumns({"tile": tile, "is_probe": chunk <= col("partner")})


def _compute_set_edges(
    entries: DataFrame,
    similarity: Similarity,
    chunk_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return enough verified edges between distinct sets to span every connected component."""
    prefix_keys = scratch.keep(_rarest_keys(entries, similarity))
    candidate_edges = prefix_keys.select("entry", explode("leaders"))
    clustered = _with_component_root(
        prefix_keys.drop("leaders"), "entry", candidate_edges, "cluster"
    ).join(entries, "entry")
    chunk_counts = clustered.groupBy("cluster").agg(
        _chunk_count(lit(True), chunk_shingles).alias("chunks")
    )
    is_split = col("chunks") > 1
    members, metrics = scratch.keep_measured(
        join_lookup(clustered, chunk_counts, "cluster"), split=count_if(is_split)
    )
    edges = scratch.keep(_compute_tile_edges(_intra_chunk_tiles(members), similarity))
    if not metrics["split"]:
        return edges
    split_members = _with_component_root(
        members.filter(is_split), "set_key", edges, "component"
    )
    return edges.union(
        scratch.keep(
            _compute_tile_edges(
                _cross_chunk_tiles(split_members, chunk_shingles), similarity
            )
        )
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity | None, chunk_shingles: int
) -> DataFrame:
    """Return each distinct row's ``key``, ``n_shingles``, ``component_id``, and whether it ``is_first`` in its group."""
    similarity = similarity or Similarity()
    texts = docs.select(
        text_or_empty().cast("binary").alias("data"),
        _row_key().alias("key"),
        col("doc_id").cast("long"),
        xxhash64("doc_id", "text").bitwiseAND(-2).alias("tag"),
    )
    with staged(docs.sparkSession, "near-duplicates") as scratch:
        prefiltered = scratch.keep(
            _prefilter_candidates(
                texts,
                scratch.keep(_count_singleton_keys(texts, similarity)),
                similarity,
            )
        )
        edges = _compute_set_edges(
            scratch.keep(_build_band_entries(prefiltered)),
            similarity,
            chunk_shingles,
            scratch,
        )
        nodes = prefiltered.select(
            "key", "doc_id", "n_shingles", coalesce("set_key", "key").alias("node")
        ).distinct()
        with_roots = _with_component_root(nodes, "node", edges, "root")
        sort_key = struct(col("doc_id").isNull(), "doc_id", "key")
        grouped = join_lookup(
            with_roots,
            with_roots.groupBy("root").agg(F.min(sort_key).alias("first")),
            "root",
        )
        component_cols = [
            col("first.doc_id").alias("component_id"),
            (col("first.key") == col("key")).alias("is_first"),
        ]
        return materialize(
            grouped.select("key", "n_shingles", *component_cols),
            "near-duplicate-groups",
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity | None = None,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component, to ``docs``.

    Texts are split on ASCII whitespace with A-Z lower-cased, and shingles are compared by 64-bit hashes. The
    similarity threshold is inclusive. ``chunk_shingles`` bounds per-task memory and does not affect the result.

    A text that is null or has no words has no shingles and matches nothing. Long texts are not truncated.
    Duplicate rows are preserved, and rows that share an id are each matched on their own text. ``component_id``
    is null only if every id in the component is null. Empty input returns no rows. Other columns pass through
    unless an output column has the same name.
    """
    return join_results(
        docs,
        _row_key(),
        _assign_components(docs, similarity, chunk_shingles).drop("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity | None = None,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Keep exactly one unmodified row with the smallest id from each group of :func:`near_duplicate_groups`."""
    key = temp_column_name("key")
    canonical_keys = (
        _assign_components(docs, similarity, chunk_shingles)
        .filter("is_first")
        .select(col("key").alias(key))
    )
    return (
        deduplicate_by_key(docs.withColumn(key, _row_key()), key)
        .join(canonical_keys, key, "semi")
        .drop(key)
    )
