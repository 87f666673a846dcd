"""Cluster near-duplicate texts using MinHash LSH, Bayesian pruning and exact verification.

Texts with identical shingle sets are deduplicated first. The rest are compared within their LSH
buckets in two passes. The first compares each member only with its bucket's leader, which clusters
even a very large group of near duplicates in linear time. The second compares members that share
a bucket but are still in different components. It prunes and verifies within tiles of bounded size
and emits only verified edges. No edge that could merge two components is skipped, and a bucket's
full set of pairs is never materialized.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from panelforge.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    enumerate_lists,
    slice_batches,
    pack_binary,
    chunk_ranges,
    unpack_binary,
)
from panelforge.llm.graph import find_connected_components, with_components
from panelforge.llm.minhash import SIGNATURE_TYPE, MinHash
from panelforge.llm.words import shingle_sets, split_words
from panelforge.operators.joins import broadcast_if_small, join_skewed_groups
from panelforge.sources.scratch import materialize, working_tables

# A large bucket is compared in tiles of two blocks with about this many members each. A long
# text is weighted as one member per SHINGLES_PER_MEMBER shingles.
BLOCK_SIZE = 256
SHINGLES_PER_MEMBER = 4096

_SALT_BUCKETS = 256
_PAIR_BATCH_SIZE = 50_000
_PAIR_SCHEMA = "source long, target long"

Materializer = Callable[[DataFrame], DataFrame]
Batches = Iterator[pa.RecordBatch]


def cluster_near_duplicates(
    documents: DataFrame, scheme: MinHash | None = None, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each text is split on ASCII whitespace, ASCII-lowercased, and represented as a set of 64-bit
    shingle hashes. Two texts match if the Jaccard similarity of their full sets is at least the
    threshold. Each cluster is labeled with its minimum id, and that document is kept.

    A text shorter than one shingle becomes a single shingle. A null or blank text matches nothing.
    A row without an id also matches nothing; it is kept and has no cluster. Rows that share an id
    are treated as one document, which matches whatever any of its texts matches. Empty input yields
    empty output, and other columns are ignored. ``documents`` is scanned three times.
    """
    scheme = scheme or MinHash()
    texts = documents.selectExpr("bigint(doc_id) AS id", "binary(text) AS text")
    with working_tables(documents.sparkSession, "minhash") as store:
        schema = "id long, n_shingles long, digest binary, signature binary"
        signatures = store(
            texts.mapInArrow(partial(_compute_signatures, scheme), schema)
        )
        deduped, duplicate_edges = _deduplicate_shingle_sets(signatures, store)
        members = _find_bucket_collisions(deduped, scheme, store)

        candidates = store(_find_leader_candidates(members, deduped, scheme))
        components = find_connected_components(
            _verify_candidates(candidates, texts, scheme, store)
        )
        assignments = _assign_cross_component_tiles(
            members, components, deduped, block_size, store
        )
        tile_edges = _find_tile_links(assignments, texts, scheme, store)

        components = find_connected_components(
            duplicate_edges.union(components).union(tile_edges)
        )
        sizes = materialize(signatures.select("id", "n_shingles"), "set-sizes")
    return with_components(sizes, components).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHash | None = None
) -> DataFrame:
    """Keep one document per cluster from ``cluster_near_duplicates``, with all its columns.

    If several rows share a kept id, the one whose text sorts first is retained. Blank texts and
    rows without an id are never treated as near duplicates, so they are all retained.
    """
    clusters = cluster_near_duplicates(documents, scheme).filter("doc_id IS NOT NULL")
    id_counts = clusters.groupBy(col("doc_id").alias("id"), "kept").count()
    affected = materialize(
        id_counts.filter("NOT kept OR count > 1").drop("count"), "duplicates"
    )
    n_affected = affected.count()

    df = documents.select(
        col("doc_id").cast("long").alias("id"), struct("*").alias("row")
    )
    unaffected = df.join(broadcast_if_small(affected, n_affected), "id", "left_anti")
    duplicates = df.join(
        broadcast_if_small(affected.filter("kept"), n_affected), "id", "left_semi"
    )
    sort_key = struct(isnull("row.text"), "row.text", to_json("row"))
    return unaffected.union(
        duplicates.groupBy("id").agg(min_by("row", sort_key))
    ).select("row.*")


def _deduplicate_shingle_sets(
    signatures: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return one ``id``, ``signature`` and ``weight`` per set, plus edges to its duplicates."""
    eligible = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    weight = ceil(col("n_shingles") / SHINGLES_PER_MEMBER).alias("weight")
    by_set = eligible.groupBy("digest", "signature", weight)
    sets = store(by_set.agg(F.min("id").alias("source"), count("*").alias("n_copies")))
    duplicates = sets.filter("n_copies > 1").drop("signature", "weight")
    edges = join_skewed_groups(
        eligible.select("digest", "id"), duplicates, ["digest"], "n_copies"
    )
    return sets.selectExpr("source AS id", "signature", "weight"), edges.select(
        "source", "id"
    )


def _find_bucket_collisions(
    deduped: DataFrame, scheme: MinHash, store: Materializer
) -> DataFrame:
    """Return the members of each LSH ``bucket``, excluding its ``leader`` (the minimum id)."""
    width = scheme.band_size * np.dtype(SIGNATURE_TYPE).itemsize
    bands = deduped.withColumn(
        "band", explode(sequence(lit(0), lit(scheme.n_bands - 1)))
    )
    bucket = xxhash64("band", substring("signature", col("band") * width + 1, width))
    bands = bands.select(bucket.alias("bucket"), "band", "id", "weight")
    buckets = bands.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    members = join_skewed_groups(
        bands, store(buckets.filter("size > 1")), ["bucket"], "size"
    )
    return store(members.filter("id <> leader").drop("size"))


def _find_leader_candidates(
    members: DataFrame, deduped: DataFrame, scheme: MinHash
) -> DataFrame:
    pairs = members.selectExpr("leader AS source", "id AS target").distinct()
    with_signatures = _join_pair_values(pairs, deduped.select("id", "signature"))
    return with_signatures.mapInArrow(partial(_prune_pairs, scheme), _PAIR_SCHEMA)


def _assign_cross_component_tiles(
    members: DataFrame,
    components: DataFrame,
    deduped: DataFrame,
    block_size: int,
    store: Materializer,
) -> DataFrame:
    """Assign members to bounded tiles so each cross-component pair in a bucket is compared once.

    Blocks of a bucket's largest component are never paired with each other.
    """
    labeled = store(with_components(members, components).drop("leader", "kept"))
    buckets = (
        labeled.groupBy("bucket", "component_id")
        .agg(F.sum("weight").alias("count"))
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component_id")).alias("main"),
        )
    )
    candidates = join_skewed_groups(
        labeled, store(buckets.filter("size > main.count")), ["bucket"], "size"
    )

    in_main = col("component_id") == col("main.component_id")
    n_main = ceil(col("main.count") / block_size)
    n_other = ceil((col("size") - col("main.count")) / block_size)
    id_hash = xxhash64("id")
    block = when(in_main, n_other + pmod(id_hash, n_main)).otherwise(
        pmod(id_hash, n_other)
    )
    n_partners = when(in_main, n_other).otherwise(n_other + n_main)
    replicated = candidates.join(deduped.drop("weight"), "id").select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    tile = struct("bucket", "band", low.alias("low"), high.alias("high"))
    return replicated.select(
        tile.alias("tile"), "block", "id", "component_id", "signature"
    )


def _find_tile_links(
    assignments: DataFrame, texts: DataFrame, scheme: MinHash, store: Materializer
) -> DataFrame:
    """Prune each tile by signature, then verify the remaining candidates on full shingle sets."""

    def group_by_tile(df: DataFrame) -> DataFrame:
        member = struct(*df.drop("tile").columns)
        return df.groupBy("tile").agg(sort_array(collect_list(member)).alias("members"))

    candidates = store(
        group_by_tile(assignments).mapInArrow(
            partial(_prune_tiles, scheme), assignments.schema.toNullable()
        )
    )
    with_shingles = candidates.join(
        _build_shingle_sets(candidates.select("id"), texts, scheme, store), "id"
    )
    tiles = group_by_tile(with_shingles.select(*assignments.columns, "shingles"))
    return tiles.mapInArrow(partial(_verify_tiles, scheme), _PAIR_SCHEMA)


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, scheme: MinHash, store: Materializer
) -> DataFrame:
    ids = pairs.select(explode(array("source", "target")).alias("id"))
    with_shingles = _join_pair_values(
        pairs, _build_shingle_sets(ids, texts, scheme, store)
    )
    return with_shingles.mapInArrow(partial(_verify_pairs, scheme), _PAIR_SCHEMA)


def _build_shingle_sets(
    ids: DataFrame, texts: DataFrame, scheme: MinHash, store: Materializer
) -> DataFrame:
    """Recompute full shingle sets for the given ids only."""
    selected = texts.join(broadcast_if_small(store(ids.distinct())), "id", "left_semi")
    return store(
        selected.mapInArrow(
            partial(_shingle_batches, scheme), "id long, shingles binary"
        )
    )


def _join_pair_values(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join both ids of each pair to an (id, value) table, salting the source key against skew."""
    pairs = pairs.withColumn("salt", pmod(xxhash64("target"), lit(_SALT_BUCKETS)))
    salted_keys = pairs.select("source", "salt").distinct()
    sources = salted_keys.join(lookup.toDF("source", "source_value"), "source")
    targets = pairs.join(lookup.toDF("target", "target_value"), "target")
    return targets.join(sources, ["source", "salt"])


def _shingle_texts(texts: pa.Array, scheme: MinHash) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    return shingle_sets(words.hashes(), words.counts, scheme.shingle_words)


def _split(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def _unpack_shingles(column: pa.Array) -> list[np.ndarray]:
    return _split(*unpack_binary(column, np.uint64))


def _unpack_signatures(column: pa.Array, scheme: MinHash) -> np.ndarray:
    return unpack_binary(column, SIGNATURE_TYPE)[0].reshape(-1, scheme.n_hashes)


def _compute_signatures(scheme: MinHash, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", SLICE_BYTES // 2):
        shingles, offsets = _shingle_texts(batch["text"], scheme)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": np.diff(offsets),
                "digest": list(map(xxh3_128_digest, _split(shingles, offsets))),
                "signature": pack_binary(
                    scheme.signatures(shingles, offsets), np.arange(len(offsets))
                ),
            }
        )


def _shingle_batches(scheme: MinHash, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {
                "id": batch["id"],
                "shingles": pack_binary(*_shingle_texts(batch["text"], scheme)),
            }
        )


def _prune_pairs(scheme: MinHash, batches: Batches) -> Batches:
    bounds = scheme.pruning_bounds()
    for batch in batches:
        packed = pa.concat_arrays([batch["source_value"], batch["target_value"]])
        indices = np.arange(batch.num_rows)
        indices, _ = scheme.survivors(
            _unpack_signatures(packed, scheme), indices, indices + len(indices), bounds
        )
        yield batch.select(["source", "target"]).take(indices)


def _verify_pairs(scheme: MinHash, batches: Batches) -> Batches:
    for batch in batches:
        left, right = (
            _unpack_shingles(batch[name]) for name in ("source_value", "target_value")
        )
        yield batch.select(["source", "target"]).filter(scheme.are_linked(left, right))


def _prune_tiles(scheme: MinHash, batches: Batches) -> Batches:
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        is_candidate = np.zeros(members.num_rows, bool)
        for left, right in _iter_candidate_pairs(scheme, batch):
            is_candidate[left] = is_candidate[right] = True
        tile_idx, _ = enumerate_lists(batch["members"].value_lengths().to_numpy())
        yield members.add_column(0, "tile", batch["tile"].take(tile_idx)).filter(
            is_candidate
        )


def _verify_tiles(scheme: MinHash, batches: Batches) -> Batches:
    """Yield an edge for each pair of components connected by a verified match."""
    for batch in batches:
        members = batch["members"].flatten()
        components = members.field("component_id").to_numpy()
        sets = _unpack_shingles(members.field("shingles"))
        for left, right in _iter_candidate_pairs(scheme, batch):
            is_match = scheme.are_linked(
                [sets[i] for i in left], [sets[i] for i in right]
            )
            edges = np.unique(
                [components[left[is_match]], components[right[is_match]]], axis=1
            )
            yield pa.record_batch(list(edges), ["source", "target"])


def _iter_candidate_pairs(
    scheme: MinHash, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index pairs into the flattened members, each only for its first shared band."""
    members = tiles["members"].flatten()
    sizes = tiles["members"].value_lengths().to_numpy()
    block, components = (
        members.field(name).to_numpy() for name in ("block", "component_id")
    )
    signatures = _unpack_signatures(members.field("signature"), scheme)
    bounds = scheme.pruning_bounds()
    tile_idx, _ = enumerate_lists(sizes)
    _, band, low, high = (
        field.to_numpy()[tile_idx] for field in tiles["tile"].flatten()
    )

    # Members are sorted by block, so each is paired with a contiguous range at the end of its tile.
    tile_end = counts_to_offsets(sizes)[1:][tile_idx]
    n_high = np.bincount(tile_idx[block == high], minlength=len(sizes))[tile_idx]
    n_partners = np.minimum(n_high, tile_end - np.arange(len(tile_idx)) - 1) * (
        block == low
    )
    for start, stop in chunk_ranges(n_partners, _PAIR_BATCH_SIZE):
        left, offset = enumerate_lists(n_partners[start:stop])
        left += start
        right = tile_end[left] - 1 - offset
        is_cross_component = components[left] != components[right]
        left, right = scheme.survivors(
            signatures, left[is_cross_component], right[is_cross_component], bounds
        )
        is_first_band = (
            scheme.first_shared_band(signatures[left], signatures[right]) == band[left]
        )
        yield left[is_first_band], right[is_first_band]
