"""Cross-document passage deduplication using prefix-partitioned suffix trees.

The corpus's word-level suffix tree is never built in full. Suffixes are partitioned into groups
that fit in memory using variable-length prefixes, with frequent prefixes extended, and each task
builds one group's subtrees (based on Mansour, Allam, Skiadopoulos and Kalnis, 2011). Deep internal
nodes identify the maximal repeats. Because each suffix is shuffled with its words, prefixes are
processed in waves, and each wave's shuffle files are cleaned up before the next one starts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    desc,
    sort_array,
    when,
)

from panelforge.llm.arrays import (
    SLICE_BYTES,
    counts_to_offsets,
    slice_batches,
    pack_binary,
    run_start_mask,
    unpack_binary,
)
from panelforge.llm.suffix_tree import (
    EDGE_DTYPE,
    EDGES_PER_SYMBOL,
    END_SYMBOL,
    SYMBOL_DTYPE,
    PrefixPartition,
    label_width,
    prefix_keys,
    prefix_lengths,
    find_repeated_leaves,
    suffix_labels,
)
from panelforge.llm.words import Words, split_words
from panelforge.session import option_set
from panelforge.sources.scratch import materialize, working_tables

# Each suffix takes about 90 bytes in the shuffle and about 300 while its subtree is being built.
GROUP_SIZE = 300_000
MAX_WAVES = 8
# Maximum number of hot prefixes sent to the tasks, per prefix length.
MAX_CROWDED_PREFIXES = 500_000

# Minimum number of prefixes per group, so that hash partitioning produces balanced groups.
_SAMPLES_PER_GROUP = 16
_SAMPLES_PER_HOT_PREFIX = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_POSITION_DTYPE = np.dtype([("id", "i8"), ("version", "i4"), ("start", "i4")])
_WINDOW_SCHEMA = "id long, version int, start int"
_CUT_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"

Batches = Iterator[pa.RecordBatch]


def cut_repeated_passages(
    documents: DataFrame,
    window_words: int = 13,
    *,
    min_passage_words: int = 0,
    group_size: int = GROUP_SIZE,
    max_waves: int = MAX_WAVES,
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed`` per row.

    Words are split on ASCII whitespace and compared as 64-bit hashes, without normalization. A word
    is removed if it falls in a window of ``window_words`` words that also appears in the input text
    of a document with a smaller id. Duplicate spans shorter than ``min_passage_words`` are kept.
    ``removed`` lists the removed word index ranges. The remaining text keeps its whitespace.

    Null text stays null and has no words. Repeats within a document or across rows with the same id
    are kept. Rows with a null id pass through and are excluded from matching. Texts are never
    truncated. Empty input returns an empty result, and extra columns are ignored.
    """
    options = window_words, min_passage_words, group_size, max_waves
    return _with_cuts(documents.select("doc_id", "text"), *options).selectExpr(
        "row.doc_id",
        "string(cut.text) AS text",
        "cut.n_words",
        "cut.n_removed",
        "cut.removed",
    )


def drop_repeated_passages(
    documents: DataFrame,
    window_words: int = 13,
    *,
    min_passage_words: int = 0,
    group_size: int = GROUP_SIZE,
    max_waves: int = MAX_WAVES,
) -> DataFrame:
    """Deduplicate passages as in ``cut_repeated_passages``, preserving all input columns.

    Documents with every word removed are dropped. For shortened documents, ``n_chars`` is
    recomputed if the column exists. All other documents are unchanged.
    """
    rows = _with_cuts(documents, window_words, min_passage_words, group_size, max_waves)
    text = col("cut.text").cast("string")
    updated_row = col("row").withField("text", text)
    if "n_chars" in documents.columns:
        n_chars = F.length(text).try_cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = when(col("cut.n_removed") > 0, updated_row).otherwise(col("row"))
    remaining = rows.filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
    return remaining.select(row.alias("row")).select("row.*")


def _with_cuts(
    documents: DataFrame,
    depth: int,
    min_passage_words: int,
    group_size: int,
    max_waves: int,
) -> DataFrame:
    """Pair each input ``row`` with its ``cut``. ``version`` distinguishes texts sharing an id."""
    if depth < 2 or group_size < 1 or max_waves < 1:
        raise ValueError("A window needs two words or more, and sizes must be positive")
    rows = documents.selectExpr(
        "bigint(doc_id) AS id", "hash(text) AS version", "struct(*) AS row"
    )
    text = col("row.text").cast("binary").alias("text")
    texts = rows.filter("id IS NOT NULL").select("id", "version", text)
    windows = _find_repeated_windows(texts, depth, group_size, max_waves)

    @arrow_udf(_CUT_SCHEMA)
    def remove_passages(texts: pa.Array, starts: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.record_batch({"text": texts, "starts": starts})], "text"
        )
        return pa.concat_arrays(
            [_cut_batch(batch, depth, min_passage_words) for batch in slices]
        )

    joined = rows.join(windows.hint("shuffle_hash"), ["id", "version"], "left")
    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its output.
    return joined.select(
        "row", remove_passages.asNondeterministic()(text, "starts").alias("cut")
    )


def _find_repeated_windows(
    texts: DataFrame, depth: int, group_size: int, max_waves: int
) -> DataFrame:
    """Return, per text, the sorted ``starts`` of windows that exactly cover its repeated words."""
    spark = texts.sparkSession
    with working_tables(spark, "suffix-trees") as store:
        corpus = store(
            texts.mapInArrow(
                _encode_symbols, "id long, version int, n_words long, symbols binary"
            )
        )
        n_suffixes = corpus.agg(F.sum("n_words")).first()[0] or 1
        n_groups = math.ceil(n_suffixes / group_size)
        n_waves = min(
            max_waves, math.ceil(n_groups / spark.sparkContext.defaultParallelism)
        )
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        groups_per_wave = max(math.ceil(n_groups / n_waves), n_tasks)
        partition = _partition(corpus, depth, group_size / _SAMPLES_PER_GROUP, store)

        wave_results = []
        with option_set(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            for wave_idx in range(n_waves):
                wave = _Wave(partition, wave_idx, n_waves, groups_per_wave)
                suffix_blocks = corpus.mapInArrow(
                    wave.deal, "group long, labels binary, places binary"
                )
                wave_results.append(
                    store(
                        suffix_blocks.groupBy("group").applyInArrow(
                            _make_repeat_finder(depth), _WINDOW_SCHEMA
                        )
                    )
                )
        by_text = reduce(DataFrame.union, wave_results).groupBy("id", "version")
        return materialize(
            by_text.agg(sort_array(collect_set("start")).alias("starts")), "repeats"
        )


def _partition(
    corpus: DataFrame,
    depth: int,
    max_per_prefix: float,
    store: Callable[[DataFrame], DataFrame],
) -> PrefixPartition:
    """Detect hot prefixes by sampling suffixes, much as a range partitioner estimates its bounds.

    Sampling affects only how suffixes are partitioned, never the result. If a length has too many
    hot prefixes to collect, all prefixes are extended beyond that length.
    """
    rate = min(1.0, _SAMPLES_PER_HOT_PREFIX / max_per_prefix)
    sampled = corpus.mapInArrow(
        partial(_sample_prefixes, depth, rate), "length long, key long, id long"
    )
    prefix_counts = sampled.groupBy("length", "key").agg(
        count("*").alias("n"), F.min("id").alias("holder")
    )
    hot_prefixes = store(prefix_counts.filter(col("n") > rate * max_per_prefix))
    over_limit = (
        hot_prefixes.groupBy("length")
        .count()
        .filter(col("count") > MAX_CROWDED_PREFIXES)
    )
    skipped_lengths = {row.length for row in over_limit.collect()} - {depth}

    partial_depth = hot_prefixes.filter(~col("length").isin(depth, *skipped_lengths))
    full_depth = hot_prefixes.filter(col("length") == depth).orderBy(desc("n"))
    collected = (
        partial_depth.union(full_depth.limit(MAX_CROWDED_PREFIXES))
        .toArrow()
        .sort_by("key")
    )
    lengths, keys, min_doc_ids = (
        collected[name].to_numpy() for name in ("length", "key", "holder")
    )
    keys_by_length = {
        n: keys[lengths == n] for n in prefix_lengths(depth) if n not in skipped_lengths
    }
    return PrefixPartition(depth, keys_by_length, min_doc_ids[lengths == depth])


def _encode_symbols(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        words = split_words(batch["text"])
        bounds = counts_to_offsets(words.counts + 2)
        is_word = np.ones(bounds[-1], bool)
        is_word[bounds[:-1]] = is_word[bounds[1:] - 1] = False
        symbols = np.full(bounds[-1], END_SYMBOL, SYMBOL_DTYPE)
        symbols[is_word] = np.maximum(words.hashes(), END_SYMBOL + 1)
        encoded = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield encoded.append_column("symbols", pack_binary(symbols, bounds))


def _locate_suffixes(
    batch: pa.RecordBatch, bounds: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``offsets`` where a full window fits, along with their document positions.

    ``offsets`` index into the batch's symbols and must be ascending.
    """
    row_idx = np.repeat(
        np.arange(batch.num_rows), np.diff(np.searchsorted(offsets, bounds))
    )
    in_bounds = (offsets > bounds[row_idx]) & (offsets + depth < bounds[row_idx + 1])
    offsets = offsets[in_bounds]
    row_idx = row_idx[in_bounds]
    positions = np.empty(len(offsets), _POSITION_DTYPE)
    positions["id"], positions["version"] = (
        batch["id"].to_numpy()[row_idx],
        batch["version"].to_numpy()[row_idx],
    )
    positions["start"] = offsets - bounds[row_idx] - 1
    return offsets, positions


def _sample_prefixes(depth: int, rate: float, batches: Batches) -> Batches:
    rng = np.random.default_rng(0)
    for batch in slice_batches(
        batches, "symbols", SYMBOL_DTYPE().itemsize * SLICE_BYTES
    ):
        symbols, bounds = unpack_binary(batch["symbols"], SYMBOL_DTYPE)
        sampled = rng.choice(
            len(symbols), rng.binomial(len(symbols), rate), replace=False
        )
        offsets, positions = _locate_suffixes(batch, bounds, np.sort(sampled), depth)
        for length in prefix_lengths(depth):
            keys = prefix_keys(symbols, offsets, length)
            yield pa.record_batch(
                {
                    "length": np.full_like(keys, length),
                    "key": keys,
                    "id": positions["id"],
                }
            )


@dataclass(frozen=True)
class _Wave:
    """One shuffle pass, covering the suffixes whose first two words hash to ``number``."""

    partition: PrefixPartition
    number: int
    n_waves: int
    n_groups: int

    def deal(self, batches: Batches) -> Batches:
        """Emit one block of suffixes per batch slice and group. Known duplicates omit labels."""
        depth = self.partition.depth
        for batch in slice_batches(batches, "symbols", self.n_waves * SLICE_BYTES):
            symbols, bounds = unpack_binary(batch["symbols"], SYMBOL_DTYPE)
            edges = symbols.astype(EDGE_DTYPE)
            bigram_hashes = (edges[:-1] * EDGE_DTYPE(0x9E3779B1) + edges[1:]) >> 16
            offsets = np.flatnonzero(bigram_hashes * self.n_waves >> 16 == self.number)
            offsets, positions = _locate_suffixes(batch, bounds, offsets, depth)
            keys, is_known_duplicate = self.partition.route(
                symbols, offsets, positions["id"]
            )
            # A run of known duplicate windows is covered by its ends and every depth-th window.
            redundant = np.flatnonzero(
                is_known_duplicate & (positions["start"] % depth > 0)
            )
            for step in (-1, 1):
                neighbours = offsets[redundant] + step
                redundant = redundant[
                    self.partition.route(
                        symbols, neighbours, positions["id"][redundant]
                    )[1]
                ]
            offsets, positions, keys, is_known_duplicate = (
                np.delete(values, redundant)
                for values in (offsets, positions, keys, is_known_duplicate)
            )

            groups = np.where(
                is_known_duplicate,
                -1 - positions["id"] % self.n_groups,
                keys % self.n_groups,
            )
            order = np.argsort(groups)
            groups = groups[order]
            n_known_duplicates = np.count_nonzero(is_known_duplicate)
            group_bounds = np.append(
                np.flatnonzero(run_start_mask(groups)), len(groups)
            )
            if len(order):
                labels = suffix_labels(
                    symbols, offsets[order[n_known_duplicates:]], depth
                )
                yield pa.record_batch(
                    {
                        "group": groups[group_bounds[:-1]],
                        "labels": pack_binary(
                            labels, np.maximum(group_bounds - n_known_duplicates, 0)
                        ),
                        "places": pack_binary(positions.take(order), group_bounds),
                    }
                )


def _make_repeat_finder(depth: int) -> Callable[[pa.Table], pa.Table]:
    def find_repeats(suffix_blocks: pa.Table) -> pa.Table:
        """Return each maximal repeat's first and last windows, plus enough between to cover it."""
        labels, _ = unpack_binary(suffix_blocks["labels"].combine_chunks(), EDGE_DTYPE)
        positions, _ = unpack_binary(
            suffix_blocks["places"].combine_chunks(), _POSITION_DTYPE
        )
        if len(labels):
            labels = labels.reshape(-1, label_width(depth))
            leaves, is_boundary = find_repeated_leaves(
                labels, positions["id"], EDGES_PER_SYMBOL
            )
            positions = positions.take(
                leaves[is_boundary | (positions["start"][leaves] % depth == 0)]
            )
        return pa.table({name: positions[name] for name in _POSITION_DTYPE.names})

    return find_repeats


def _cut_batch(
    batch: pa.RecordBatch, depth: int, min_passage_words: int
) -> pa.StructArray:
    words = split_words(batch["text"])
    row_idx = np.repeat(
        np.arange(batch.num_rows), batch["starts"].value_lengths().fill_null(0)
    )
    starts = batch["starts"].flatten().to_numpy().astype(np.int64)
    is_span_start = run_start_mask(row_idx) | (np.diff(starts, prepend=0) > depth)
    row_idx, starts, stops = (
        row_idx[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + depth,
    )
    is_long_enough = stops - starts >= min_passage_words
    row_idx = row_idx[is_long_enough]
    starts = starts[is_long_enough]
    stops = stops[is_long_enough]

    bounds = np.searchsorted(row_idx, np.arange(batch.num_rows + 1))
    texts = batch["text"].to_pylist()
    text_starts = counts_to_offsets([len(text or b"") for text in texts])
    for index in np.unique(row_idx).tolist():
        row_spans = slice(bounds[index], bounds[index + 1])
        texts[index] = _remove_word_ranges(
            words,
            index,
            text_starts[index : index + 2],
            starts[row_spans],
            stops[row_spans],
        )
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    columns = {
        "text": pa.array(texts, pa.binary()),
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(stops - starts)[bounds]),
        "removed": pa.ListArray.from_arrays(bounds, spans),
    }
    return pa.record_batch(columns).to_struct_array()


def _remove_word_ranges(
    words: Words,
    index: int,
    byte_range: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> bytes:
    """Remove word ranges from one text, keeping whichever adjacent separator has more newlines."""
    first, last = words.bounds[index : index + 2]
    (position, end), segments = byte_range, []
    for start, stop in zip(first + starts, first + stops):
        if start > first:
            segments.append(words.data[position : words.ends[start - 1]])
        if start > first and stop < last:
            separators = (
                words.data[words.ends[word_idx - 1] : words.starts[word_idx]]
                for word_idx in (start, stop)
            )
            segments.append(max(separators, key=lambda sep: sep.count(b"\n")))
        position = words.starts[stop] if stop < last else end
    return b"".join([*segments, words.data[position:end]])
