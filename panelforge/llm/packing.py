"""Best-fit bin packing of documents into variable-length training sequences.

Only documents longer than the maximum sequence length are split. Chunks are hash-partitioned into
pools that each fit in one task, then packed with best-fit decreasing. When no open sequence has
enough space, a new one is opened at the capacity with the lowest expected cost per token. Finally,
each sequence is shrunk to the smallest capacity that fits (based on Friesen and Langston, 1986).
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from panelforge.llm.arrays import (
    counts_to_offsets,
    enumerate_lists,
    slice_batches,
    pack_binary,
    chunk_ranges,
    run_start_mask,
    unpack_binary,
)
from panelforge.llm.bpe import MAX_BATCH_BYTES, Codec, Tokenizer
from panelforge.operators.joins import broadcast_if_small
from panelforge.sources.scratch import materialize

# Each pool leaves about one sequence partially filled, which is negligible at this pool size.
CHUNKS_PER_POOL = 10_000

_PLACEMENT_SCHEMA = (
    "doc_id long, copy long, piece long, token_start long, n_tokens long, "
    "sequence_id long, offset long, capacity long"
)
_ENCODED_SCHEMA = (
    "doc_id long, version long, doc_tokens long, piece long, token_start long, n_tokens long, "
    "ids binary"
)
_CHUNK_FIELDS = ("doc_id", "copy", "piece", "token_start", "n_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity long, n_tokens long, input_ids array<int>, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _CHUNK_FIELDS)}>>"
)
_TOKENS_PER_BATCH = 1 << 19

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SequenceSizes:
    """Allowed sequence ``capacities``, in ascending order, and their training cost model.

    Cost is measured in tokens: a fixed ``overhead``, plus the capacity, plus a quadratic attention
    term that equals the capacity at a length of ``attention_parity``.
    """

    capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 256
    attention_parity: float = 50_000

    def __post_init__(self) -> None:
        if min(self.capacities, default=0) < 1 or list(self.capacities) != sorted(
            self.capacities
        ):
            raise ValueError("Capacities must be positive and ascending")

    def cost(self, capacity: int) -> float:
        return self.overhead + capacity * (1 + capacity / self.attention_parity)

    def holding(self, n_tokens: int) -> tuple[int, ...]:
        return self.capacities[bisect_left(self.capacities, n_tokens) :]


def pack_lengths(
    lengths: DataFrame,
    sizes: SequenceSizes | None = None,
    pieces_per_pool: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign rows of ``doc_id`` and ``n_tokens`` to sequences, returning one row per chunk.

    A chunk spans ``n_tokens`` of its document starting at ``token_start``. It is placed at
    ``offset`` in sequence ``sequence_id`` of size ``capacity``. Sequence ids are unique but not
    consecutive.

    Rows with a null or non-positive token count are skipped. Duplicate rows are all packed and
    numbered by ``copy``, and rows with a null id are packed too. Length ties are broken by id, so
    the result does not depend on partitioning. Empty input returns an empty result, and extra
    columns are ignored.
    """
    sizes = sizes or SequenceSizes()
    longest = sizes.capacities[-1]
    counts = materialize(
        lengths.selectExpr("bigint(doc_id)", "bigint(n_tokens)"), "lengths"
    )
    counts = counts.filter("n_tokens > 0")
    n_chunks = ceil(col("n_tokens") / longest)
    n_pools = math.ceil((counts.agg(F.sum(n_chunks)).first()[0] or 1) / pieces_per_pool)

    token_start = col("piece") * longest
    chunks = (
        counts.groupBy("doc_id", "n_tokens")
        .count()
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("piece", explode(sequence(lit(0), n_chunks - 1)))
        .select(
            "doc_id",
            "copy",
            "piece",
            token_start.alias("token_start"),
            least(col("n_tokens") - token_start, lit(longest)).alias("n_tokens"),
            _pool_id("n_tokens", n_pools).alias("pool"),
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, sizes, n_pools)

    return chunks.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)


def pack_documents(
    documents: DataFrame, tokenizer: Tokenizer, sizes: SequenceSizes | None = None
) -> DataFrame:
    """Run ``pack_lengths`` on each text's token count plus an end token; nulls count as empty."""
    n_tokens = tokenizer.count(col("text")) + 1
    return pack_lengths(documents.select("doc_id", n_tokens.alias("n_tokens")), sizes)


def pack_sequences(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sizes: SequenceSizes | None = None,
    pieces_per_pool: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    The first ``n_tokens`` of ``input_ids`` are content. The end token (maximum vocabulary id + 1)
    is appended to each text and also pads the sequence to its ``capacity``. ``pieces`` records each
    chunk's source and position, using the columns of ``pack_lengths``. Texts are tokenized once,
    and token ids are shuffled once, by pool.

    A null text yields only the end token. Duplicate rows and rows with a shared or null id each
    keep their own tokens. Empty input returns an empty result, and extra columns are ignored.
    """
    sizes = sizes or SequenceSizes()
    end_id = int(tokenizer.ranks.max()) + 1
    texts = documents.selectExpr(
        "bigint(doc_id)", "binary(text)", "xxhash64(text) AS version"
    )
    encoded = texts.mapInArrow(
        partial(_encode_chunks, tokenizer, end_id, sizes.capacities[-1]),
        _ENCODED_SCHEMA,
    )
    chunks = materialize(
        encoded.withColumn("row", monotonically_increasing_id()), "pieces"
    )
    n_pools = math.ceil((chunks.count() or 1) / pieces_per_pool)

    # Number the duplicates without the token ids column to avoid shuffling it a second time.
    copy_window = Window.partitionBy("doc_id", "doc_tokens", "piece").orderBy(
        "version", "row"
    )
    numbered = chunks.select(
        "row", (row_number().over(copy_window) - 1).cast("long").alias("copy")
    )
    duplicates = broadcast_if_small(materialize(numbered.filter("copy > 0"), "copies"))
    chunks = (
        chunks.join(duplicates, "row", "left")
        .fillna({"copy": 0})
        .drop("row", "version")
    )

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.Table.from_batches(batches)
        token_ids = pool["ids"].cast(pa.large_binary()).combine_chunks()
        pool = pool.drop_columns("ids").append_column(
            "row", pa.array(np.arange(len(token_ids)))
        )
        yield from _assemble_pool(
            _pack_pool(pool.sort_by("doc_tokens"), sizes, n_pools), token_ids, end_id
        )

    pools = chunks.withColumn("pool", _pool_id("doc_tokens", n_pools)).groupBy("pool")
    return pools.applyInArrow(pack_pool, _SEQUENCE_SCHEMA)


def assemble_sequences(
    placement: DataFrame, tokens: DataFrame, pad_id: int
) -> DataFrame:
    """Build each sequence's ``input_ids``, padded to capacity, along with its chunk offsets.

    ``tokens`` must have one row of ``doc_id`` and ``token_ids`` for each id in ``placement``.
    """
    chunk_tokens = F.slice("token_ids", col("token_start") + 1, col("n_tokens"))
    chunks = placement.join(tokens.select("doc_id", "token_ids"), "doc_id")
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", chunk_tokens.alias("ids")))
    )
    sequences = chunks.groupBy("sequence_id", "capacity").agg(
        sorted_chunks.alias("pieces")
    )
    token_ids = flatten("pieces.ids")
    padding = array_repeat(lit(pad_id), (col("capacity") - size(token_ids)).cast("int"))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit(
    lengths: list[int], sizes: SequenceSizes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's sequence id, offset and final capacity. ``lengths`` must be ascending."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    used_tokens: list[int] = []
    open_bins: list[tuple[int, int]] = []
    for chunk_idx in reversed(range(len(lengths))):
        length = lengths[chunk_idx]
        best_bin_idx = bisect_left(open_bins, (length, 0))
        if best_bin_idx < len(open_bins):
            free_space, sequence_id = open_bins.pop(best_bin_idx)
        else:
            free_space = _choose_capacity(lengths, chunk_idx, sizes)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            sequence_id,
            used_tokens[sequence_id],
        )
        used_tokens[sequence_id] += length
        if free_space - length >= lengths[0]:
            insort(open_bins, (free_space - length, sequence_id))
    capacities = np.array(
        [sizes.holding(n_tokens)[0] for n_tokens in used_tokens], np.int64
    )
    return sequence_ids, offsets, capacities[sequence_ids]


def _pool_id(doc_length_col: str, n_pools: int) -> Column:
    return pmod(xxhash64("doc_id", doc_length_col, "copy", "piece"), lit(n_pools))


def _pack_pool(pool: pa.Table, sizes: SequenceSizes, n_pools: int) -> pa.Table:
    tie_breakers = [(name, "descending") for name in ("doc_id", "copy", "piece")]
    pool = pool.sort_by([("n_tokens", "ascending"), *tie_breakers])
    sequence_ids, offsets, capacities = best_fit(pool["n_tokens"].to_pylist(), sizes)
    placement = {
        "sequence_id": sequence_ids * n_pools + pool["pool"].to_numpy(),
        "offset": offsets,
        "capacity": capacities,
    }
    return pa.table(
        dict(zip(pool.column_names, pool.columns)) | placement
    ).drop_columns("pool")


def _encode_chunks(
    tokenizer: Tokenizer, end_id: int, longest: int, batches: Batches
) -> Batches:
    """Tokenize and chunk each text, storing token ids in the smallest dtype that fits."""
    codec = Codec(tokenizer)
    for batch in slice_batches(batches, "text", MAX_BATCH_BYTES):
        token_lists = codec.encode(batch["text"])
        counts = token_lists.value_lengths().to_numpy().astype(np.int64) + 1
        token_ids = token_lists.flatten().to_numpy().astype(np.min_scalar_type(end_id))
        token_ids = np.insert(token_ids, np.cumsum(counts - 1), end_id)
        doc_idx, chunk_idx = enumerate_lists(-(-counts // longest))
        n_tokens = np.minimum(counts[doc_idx] - chunk_idx * longest, longest)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "version": batch["version"].take(doc_idx),
                "doc_tokens": counts[doc_idx],
                "piece": chunk_idx,
                "token_start": chunk_idx * longest,
                "n_tokens": n_tokens,
                "ids": pack_binary(token_ids, counts_to_offsets(n_tokens)),
            }
        )


def _assemble_pool(placement: pa.Table, token_ids: pa.Array, end_id: int) -> Batches:
    """Yield one pool's sequences in batches. A chunk's ``row`` is its index in ``token_ids``."""
    placement = placement.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    )
    bounds = np.append(
        np.flatnonzero(run_start_mask(placement["sequence_id"].to_numpy())),
        len(placement),
    )
    sequence_ids, capacities = (
        placement[name].to_numpy()[bounds[:-1]] for name in ("sequence_id", "capacity")
    )
    used_tokens = np.add.reduceat(placement["n_tokens"].to_numpy(), bounds[:-1])
    for start, stop in chunk_ranges(capacities, _TOKENS_PER_BATCH):
        rows = slice(start, stop)
        chunks = placement[bounds[start] : bounds[stop]]
        tokens, _ = unpack_binary(
            token_ids.take(chunks["row"].to_numpy()), np.min_scalar_type(end_id)
        )
        run_lengths = np.column_stack(
            [used_tokens[rows], capacities[rows] - used_tokens[rows]]
        ).ravel()
        input_ids = np.full(run_lengths.sum(), end_id, np.int32)
        input_ids[np.repeat(np.tile([True, False], stop - start), run_lengths)] = tokens
        chunk_structs = chunks.select(_CHUNK_FIELDS).to_struct_array().combine_chunks()
        chunk_bounds = bounds[start : stop + 1] - bounds[start]
        yield pa.record_batch(
            {
                "sequence_id": sequence_ids[rows],
                "capacity": capacities[rows],
                "n_tokens": used_tokens[rows],
                "input_ids": pa.ListArray.from_arrays(
                    counts_to_offsets(capacities[rows]), input_ids
                ),
                "pieces": pa.ListArray.from_arrays(chunk_bounds, chunk_structs),
            }
        )


def _choose_capacity(lengths: list[int], chunk_idx: int, sizes: SequenceSizes) -> int:
    """Return the capacity with the lowest cost per token if greedily filled with pending chunks."""

    def cost_per_token(capacity: int) -> float:
        free_space = capacity - lengths[chunk_idx]
        n_pending = chunk_idx
        while n_candidates := bisect_right(lengths, free_space, hi=n_pending):
            free_space = free_space - lengths[n_candidates - 1]
            n_pending = n_candidates - 1
        return sizes.cost(capacity) / (capacity - free_space)

    return min(sizes.holding(lengths[chunk_idx]), key=cost_per_token)
