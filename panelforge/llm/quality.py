"""Quality scoring with hierarchical empirical Bayes over documents, paths and hosts.

A text classifier predicts the probability that each document is good. These probabilities are
summed by path and by host across the corpus. Each host's rate has a beta prior centered on the
corpus rate, and each path's rate has one centered on its host's posterior. Both prior strengths are
estimated from the between-group variance, so small sites shrink toward their parent while large
sites are dominated by their own data. The path's posterior then replaces the corpus rate as the
prior for each of its documents.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from panelforge.llm.arrays import slice_batches
from panelforge.llm.text_classifier import (
    MAX_TRAINING_ROWS,
    TextClassifier,
    fit_classifier,
)
from panelforge.operators.joins import broadcast_if_small, join_skewed_groups
from panelforge.sources.scratch import materialize

# Label values required for a document to pass the quality filter.
TARGET_LABELS = {"quality": 1, "toxic": 0}

# Bounds on prior strength, expressed as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e6
_MAX_LOG_ODDS = 20.0


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    target_labels: Mapping[str, int] = TARGET_LABELS,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score every row of ``documents`` using its text, ``host`` and ``path``.

    ``labels`` has ``doc_id`` and the 0/1 columns named in ``target_labels``. The classifier is
    trained on at most ``max_training_rows`` rows; all other steps use every document. Each label
    gets three probabilities of being 1: ``<label>_evidence`` from the text alone, ``<label>_prior``
    from the site's other documents, and ``<label>_score`` from both. ``kept`` is true if every
    target value has a probability of at least ``threshold``. ``row_hash`` distinguishes rows that
    share a ``doc_id``.

    Null text is treated as empty, and texts are never truncated. A null host or path forms its own
    site. Duplicate rows and rows with a null id are each scored. A label with no training examples
    for one class gets null probabilities and rejects nothing. Empty input returns an empty result,
    and extra columns are ignored.
    """
    classifier = fit_classifier(documents, labels, target_labels, max_training_rows)
    prob_cols = [f"chance_{index}" for index in range(len(classifier.labels))]
    text_scores = materialize(
        _score_texts(documents, host, path, classifier, prob_cols), "evidence"
    )
    site_stats = materialize(_aggregate_site_scores(text_scores, prob_cols), "sites")

    columns, keep_conditions = [], [lit(True)]
    for label, target_value in target_labels.items():
        text_prob = prior = score = lit(None).cast("double")
        if label in classifier.labels:
            prob_col = prob_cols[classifier.labels.index(label)]
            text_prob, (prior, corpus_rate) = col(prob_col), _site_prior(
                site_stats, prob_col
            )
            score = 1 - 1 / (
                1 + _odds(text_prob) * _odds(prior) / _odds(lit(corpus_rate))
            )
            keep_conditions.append(score >= threshold)
        for name, target_prob in (
            ("evidence", text_prob),
            ("prior", prior),
            ("score", score),
        ):
            columns.append(
                (target_prob if target_value else 1 - target_prob).alias(
                    f"{label}_{name}"
                )
            )
    joined = join_skewed_groups(
        text_scores.drop("host"), site_stats, ["site"], "n_path"
    )
    return joined.select(
        "doc_id", *columns, reduce(and_, keep_conditions).alias("kept"), "row_hash"
    )


def filter_quality_documents(
    documents: DataFrame, labels: DataFrame, host: Column, path: Column, **options
) -> DataFrame:
    """Return the rows that pass ``score_quality``, with all columns unchanged."""
    scores = score_quality(documents, labels, host, path, **options)
    rejected = materialize(
        scores.filter("NOT kept").select("doc_id", "row_hash"), "rejected"
    )
    rows = documents.select(
        struct("*").alias("row"), _row_hash(host, path).alias("hash")
    )
    join_condition = expr("hash = row_hash AND row.doc_id <=> doc_id")
    return rows.join(broadcast_if_small(rejected), join_condition, "left_anti").select(
        "row.*"
    )


def _row_hash(host: Column, path: Column) -> Column:
    return xxhash64("doc_id", "text", xxhash64(host), path)


def _odds(prob: Column) -> Column:
    return prob / (1 - prob)


def _score_texts(
    documents: DataFrame,
    host: Column,
    path: Column,
    classifier: TextClassifier,
    chances: list[str],
) -> DataFrame:
    rows = documents.select(
        "doc_id",
        _row_hash(host, path).alias("row_hash"),
        xxhash64(host).alias("host"),
        xxhash64(xxhash64(host), path).alias("site"),
        col("text").cast("binary"),
    )
    keys = rows.drop("text")
    if not chances:
        return keys
    schema = keys.withColumns(dict.fromkeys(chances, lit(None).cast("double"))).schema
    return rows.mapInArrow(partial(_classify_batches, classifier, chances), schema)


def _classify_batches(
    classifier: TextClassifier, chances: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        log_odds = classifier.log_odds(batch["text"]).clip(
            -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        scored = batch.drop_columns("text")
        for name, values in zip(chances, log_odds.T):
            scored = scored.append_column(name, pa.array(1 / (1 + np.exp(-values))))
        yield scored


def _aggregate_site_scores(text_scores: DataFrame, chances: list[str]) -> DataFrame:
    """Return one row per path, with path- and host-level document counts and probability sums."""
    path_stats = text_scores.groupBy("host", "site").agg(
        count("*").alias("n_path"),
        *(F.sum(name).alias(f"path_{name}") for name in chances),
    )
    path_stats = materialize(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n_path").alias("n_host"),
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in chances),
    )
    return join_skewed_groups(path_stats, host_stats, ["host"], "n_host").drop("host")


def _site_prior(site_stats: DataFrame, prob_col: str) -> tuple[Column, float]:
    """Return the leave-one-out posterior rate of a document's path, and the corpus rate.

    The document's own probability is excluded from the sums to avoid double counting.
    """
    n_path = col("n_path").cast("double")
    n_host = col("n_host").cast("double")
    path_sum = col(f"path_{prob_col}")
    host_sum = col(f"host_{prob_col}")
    totals = site_stats.agg(
        F.sum(n_path).alias("n"),
        F.sum(path_sum).alias("total"),
        count("*").alias("n_paths"),
        F.round(F.sum(n_path / n_host)).alias("n_hosts"),
        F.sum(path_sum**2 / n_path).alias("path_squares"),
        F.sum(path_sum * host_sum / n_host).alias("host_squares"),
        F.sum(n_path**2 / n_host).alias("path_sizes"),
        F.sum(n_path * n_host).alias("host_sizes"),
    ).first()
    if not totals.n:
        return lit(0.5), 0.5

    corpus_rate = totals.total / totals.n
    host_strength = _prior_strength(
        (totals.host_squares - totals.n * corpus_rate**2)
        / (corpus_rate * (1 - corpus_rate)),
        totals.n_hosts - 1,
        totals.n - totals.host_sizes / totals.n,
    )
    path_strength = _prior_strength(
        (totals.path_squares - totals.host_squares) / (corpus_rate * (1 - corpus_rate)),
        totals.n_paths - totals.n_hosts,
        totals.n - totals.path_sizes,
    )
    text_prob = col(prob_col)
    host_rate = (host_sum - text_prob + host_strength * corpus_rate) / (
        n_host - 1 + host_strength
    )
    path_rate = (path_sum - text_prob + path_strength * host_rate) / (
        n_path - 1 + path_strength
    )
    return path_rate, corpus_rate


def _prior_strength(chi2: float, null_chi2: float, max_chi2: float) -> float:
    """Estimate a beta prior's strength, in documents, by the method of moments.

    ``chi2`` is the chi-square statistic of groups around their parents. Its expected value is
    ``null_chi2`` if the groups do not differ, and ``max_chi2`` if each contains only one class.
    """
    if chi2 - null_chi2 < 1e-6 or max_chi2 - null_chi2 < 1e-6:
        return _MAX_STRENGTH
    return min(
        max((max_chi2 - chi2) / (chi2 - null_chi2), _MIN_STRENGTH), _MAX_STRENGTH
    )
