"""A logistic regression document classifier using style features and predictive words and stems."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exists,
    explode,
    greatest,
    log,
    struct,
    when,
    xxhash64,
)

from panelforge.functions.quoting import quoted
from panelforge.llm.arrays import slice_batches, run_start_mask, unpack_binary
from panelforge.llm.words import (
    PUNCTUATION,
    WHITE_SPACE,
    Words,
    shingle_sets,
    split_words,
)
from panelforge.sources.scratch import working_tables

MAX_TRAINING_ROWS = 20_000
# G-statistic threshold for a significant association between a word and a flaw (p of about 1e-5).
MIN_SIGNIFICANCE = 20.0
# Prefix lengths in bytes used as stems, so rare word forms share features with related forms.
STEM_BYTES = (4, 6, 8)

_RIDGE_PENALTY = 0.3
_STYLE_SCALE = 5.0
_FAMILY_SHINGLE_WORDS = 8

# Byte classes whose frequencies are used as style features; all other bytes map to class 0.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b".,",
    b"!?",
    b"#$%&*+<=>^|~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model with one ``weights`` column per label: style features, then ``markers``."""

    labels: tuple[str, ...]
    markers: np.ndarray
    weights: np.ndarray

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each label has its desired value, scoring each text in full."""
        words, hashes = _split_and_hash_words(texts)
        style = _compute_style_features(texts, words, hashes)
        logits = style @ self.weights[: style.shape[1]]
        text_idx, marker_idx = _find_markers(
            *_add_stem_hashes(words, hashes), self.markers
        )
        np.add.at(logits, text_idx, self.weights[style.shape[1] + marker_idx])
        return logits


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    desired_values: Mapping[str, int],
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> TextClassifier:
    """Train a classifier to predict whether each column of ``labels`` has its desired value.

    Samples at most ``max_training_rows`` labelled documents by id hash. Exact duplicates and most
    near-duplicates count once. Null labels are unknown, and any other undesired value is a flaw,
    which takes precedence when duplicate labels conflict. Labels without examples of both classes
    are omitted. All words and stems significantly associated with a flaw are used, with no limit.
    """
    flaws = [
        F.max(col(quoted(name)).cast("int") != value)
        for name, value in desired_values.items()
    ]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(array(*flaws).alias("flaws"))
        .filter(exists("flaws", lambda flaw: flaw.isNotNull()))
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features = labelled.select("flaws", col("text").cast("binary")).mapInArrow(
        _extract_features,
        "flaws array<boolean>, style array<double>, words array<long>, family long",
    )
    deduplicated = features.groupBy("family", "flaws").agg(
        F.max(struct("style", "words")).alias("x")
    )
    with working_tables(documents.sparkSession, "classifier") as materialize:
        examples = materialize(deduplicated.select("family", "flaws", "x.*"))
        markers = _select_markers(examples, len(desired_values))
        indexed = examples.mapInArrow(
            partial(_index_markers, markers),
            "family long, flaws array<boolean>, style array<double>, markers array<int>",
        )
        training = indexed.orderBy("family", "flaws").limit(max_training_rows)
        return _fit(training.toArrow(), list(desired_values), markers)


def _split_and_hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = split_words(texts, WHITE_SPACE + PUNCTUATION, lower=True)
    return words, words.hashes()


def _add_stem_hashes(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their stems, with per-text offsets.

    A stem hashes differently from a word with the same spelling. Words too short to truncate use
    their own hash instead.
    """
    terms = [hashes]
    for length in STEM_BYTES:
        stems = replace(words, ends=np.minimum(words.ends, words.starts + length))
        terms.append(np.where(stems.ends < words.ends, ~stems.hashes(), hashes))
    return np.column_stack(terms).ravel(), words.bounds * len(terms)


def _compute_style_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Return an intercept column followed by the scaled square roots of the style ratios.

    The ratios cover each byte class, consecutive duplicate words and repeated word trigrams.
    """
    data, text_offsets = unpack_binary(texts)
    class_ids = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)

    def compute_ratio(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / (
            np.diff(offsets) + 1
        )

    repeats_previous = ~run_start_mask(hashes)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    n_distinct_trigrams = np.diff(shingle_sets(hashes, words.counts, 3)[1])
    ratios = [
        compute_ratio(class_ids == i, text_offsets)
        for i in range(1, len(_BYTE_CLASSES) + 1)
    ]
    ratios.append(compute_ratio(repeats_previous, words.bounds))
    ratios.append(
        np.maximum(words.counts - 2 - n_distinct_trigrams, 0) / (words.counts + 1)
    )
    return np.column_stack([np.ones(len(texts)), *(_STYLE_SCALE * np.sqrt(ratios))])


def _find_markers(
    hashes: np.ndarray, offsets: np.ndarray, markers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, marker index) matches. ``markers`` must be sorted."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[markers.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    matches = candidates[np.isin(hashes[candidates], markers)]
    text_idx = np.searchsorted(offsets, matches, side="right") - 1
    pairs = np.unique(
        text_idx * len(markers) + np.searchsorted(markers, hashes[matches])
    )
    return np.divmod(pairs, max(1, len(markers)))


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract style features, term hashes and ``family``, a MinHash most near-duplicates share."""
    for batch in slice_batches(batches, "text"):
        words, hashes = _split_and_hash_words(batch["text"])
        terms, term_offsets = _add_stem_hashes(words, hashes)
        distinct_terms, offsets = shingle_sets(terms, np.diff(term_offsets), 1)
        shingles, shingle_offsets = shingle_sets(
            hashes, words.counts, _FAMILY_SHINGLE_WORDS
        )
        yield pa.record_batch(
            {
                "flaws": batch["flaws"],
                "style": pa.array(
                    list(_compute_style_features(batch["text"], words, hashes))
                ),
                "words": pa.ListArray.from_arrays(
                    offsets, distinct_terms.view(np.int64)
                ),
                "family": np.append(shingles.view(np.int64), 0)[
                    np.where(words.counts > 0, shingle_offsets[:-1], -1)
                ],
            }
        )


def _index_markers(
    markers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each example's ``words`` with the indices of the markers it contains."""
    for batch in batches:
        hashes = batch["words"].flatten().to_numpy().view(np.uint64)
        offsets = batch["words"].offsets.to_numpy()
        text_idx, marker_idx = _find_markers(hashes, offsets - offsets[0], markers)
        offsets = np.searchsorted(text_idx, np.arange(batch.num_rows + 1))
        marker_lists = pa.ListArray.from_arrays(offsets, marker_idx.astype(np.int32))
        yield batch.drop_columns("words").append_column("markers", marker_lists)


def _select_markers(examples: DataFrame, n_labels: int) -> np.ndarray:
    """Return the sorted hashes of words and stems significantly associated with a flaw (G-test)."""

    def count_classes(label_idx: int) -> Column:
        flaw = col("flaws")[label_idx]
        return struct(count_if(flaw).alias("bad"), count_if(~flaw).alias("good"))

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    counts = array(*map(count_classes, range(n_labels))).alias("tally")
    by_word = (
        examples.select("flaws", explode("words").alias("word"))
        .groupBy("word")
        .agg(counts)
    )
    selected = by_word.select("word").limit(0)
    for label_idx, (n_bad, n_good) in enumerate(examples.agg(counts).first().tally):
        if n_bad and n_good:
            bad = col("tally")[label_idx].bad
            good = col("tally")[label_idx].good
            expected = (bad + good) * n_bad / (n_bad + n_good)
            g_statistic = g_test_term(bad, expected) + g_test_term(
                good, bad + good - expected
            )
            significant = by_word.filter(
                (bad > greatest(good, expected)) & (g_statistic > MIN_SIGNIFICANCE)
            )
            selected = selected.union(significant.select("word"))
    return np.unique(
        np.array([row.word for row in selected.collect()], np.int64).view(np.uint64)
    )


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> _SparseMatrix:
        return _SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def _build_feature_matrix(examples: pa.Table, n_markers: int) -> _SparseMatrix:
    """Build one row per example: style features followed by multi-hot encoded markers."""
    style = np.array(examples["style"].to_pylist())
    marker_lists = examples["markers"].combine_chunks()
    rows, columns = np.nonzero(style)
    text_idx = marker_lists.value_parent_indices().to_numpy()
    marker_idx = marker_lists.flatten().to_numpy()
    return _SparseMatrix(
        np.append(rows, text_idx),
        np.append(columns, style.shape[1] + marker_idx),
        np.append(style[rows, columns], np.ones(len(marker_idx))),
        (len(style), style.shape[1] + n_markers),
    )


def _fit(examples: pa.Table, labels: list[str], markers: np.ndarray) -> TextClassifier:
    if not examples.num_rows:
        return TextClassifier((), markers, np.zeros((0, 0)))
    weights = {}
    for label, flaws in zip(labels, np.array(examples["flaws"].to_pylist(), float).T):
        if (flaws == 0).any() and (flaws == 1).any():
            is_labelled = ~np.isnan(flaws)
            features = _build_feature_matrix(examples.filter(is_labelled), len(markers))
            weights[label] = _fit_logistic_regression(features, 1 - flaws[is_labelled])
    return TextClassifier(tuple(weights), markers, np.array(list(weights.values())).T)


def _fit_logistic_regression(
    features: _SparseMatrix, targets: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, leaving the intercept almost unpenalized.

    Only Hessian-vector products are computed, so nothing is quadratic in the number of markers.
    """
    penalty = np.full(features.shape[1], _RIDGE_PENALTY)
    penalty[0] /= 100
    transposed = features.transposed()

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum() - targets @ logits + penalty @ weights**2 / 2
        )

    def apply_hessian(variance: np.ndarray, vector: np.ndarray) -> np.ndarray:
        return transposed @ (variance * (features @ vector)) + penalty * vector

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = transposed @ (probs - targets) + penalty * weights
        step = _solve_conjugate_gradient(
            partial(apply_hessian, probs * (1 - probs)), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` by the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (squared_error := residual @ residual) > 1e-10 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_error * direction
    return solution
