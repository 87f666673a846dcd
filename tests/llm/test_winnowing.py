"""Tests that winnowing matches the reference algorithm and meets its detection guarantee."""

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from panelforge.llm.winnowing import (
    CHARACTER_PATTERN,
    Winnowing,
    jaccard_similarity,
    shared_positions,
    with_fingerprints,
)
from tests.llm.corpus import generate_text, uses_python_udf, table


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_winnow(tokens, scheme):
    """Compute rolling k-gram hashes and select the rightmost minimum in each window."""
    token_hashes = [xxh64_intdigest(token.encode(), seed=42) for token in tokens]
    token_hashes += [0] * (scheme.gram_size - len(token_hashes)) * bool(token_hashes)
    rolling_hash, hashes = 0, []
    for i, token_hash in enumerate(token_hashes):
        rolling_hash = rotate_left(rolling_hash, 1) ^ token_hash
        if i >= scheme.gram_size:
            rolling_hash ^= rotate_left(
                token_hashes[i - scheme.gram_size], scheme.gram_size
            )
        if i + 1 >= scheme.gram_size:
            hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    n_windows = max(len(hashes) - scheme.window + 1, bool(hashes))
    windows = (
        range(len(hashes))[start : start + scheme.window] for start in range(n_windows)
    )
    min_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }
    return [(hashes[i], i) for i in sorted(min_positions)]


@pytest.mark.parametrize("scheme", [Winnowing(), Winnowing(1, 1), Winnowing(7, 5)])
def test_fingerprints_match_reference(spark, scheme):
    texts = [generate_text(n, n, vocabulary=2 + n % 3 * 50) for n in range(45)]
    texts += [None, "tie " * 30, "tie " * 30, generate_text(0, 30_000)]
    documents = table(spark, [(None, text) for text in texts]).withColumn(
        "fingerprint", lit(0)
    )
    fingerprinted = with_fingerprints(documents, scheme)
    assert not uses_python_udf(fingerprinted)
    rows = fingerprinted.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert list(map(tuple, row.fingerprint)) == reference_winnow(
            (row.text or "").split(), scheme
        )


def test_locates_shared_passages_at_guarantee_threshold(spark):
    scheme = Winnowing()
    passages = [generate_text(n, scheme.guarantee) for n in range(100)]
    rows = [
        (
            f"{generate_text(-1 - n, 20)} {passage} {generate_text(500 + n, 9)}",
            f"{generate_text(1000 + n, 7)} {passage}",
        )
        for n, passage in enumerate(passages)
    ]
    left, right = (scheme.fingerprint(col(name)) for name in "ab")
    pairs = table(spark, rows, "a string, b string")
    for (positions,) in pairs.select(shared_positions(left, right)).collect():
        assert positions and all(pos.left - 20 == pos.right - 7 for pos in positions)


def test_similarity_ignores_case_and_punctuation(spark):
    cases = [
        ("A do run, run run!", "a  do\nrun run run", 1.0),
        (generate_text(1, 50), generate_text(2, 50), 0.0),
        (None, "", 1.0),
        (None, "word", 0.0),
    ]
    pairs = table(spark, cases, "a string, b string, expected double")
    for scheme in (Winnowing(), Winnowing(12, 4, CHARACTER_PATTERN)):
        similarity = jaccard_similarity(
            scheme.fingerprint(col("a")), scheme.fingerprint(col("b"))
        )
        assert pairs.filter(similarity == col("expected")).count() == len(cases)


def test_empty_table(spark):
    assert with_fingerprints(table(spark, [])).collect() == []
