"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelforge.llm.minhash import MinHash
from panelforge.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    reference_components,
    table,
    words_of,
)


def shingles(text, size):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = "changed"
    return " ".join(words)


def test_clusters_match_brute_force(spark):
    chain_words = generate_text(1, 200).split()
    # Use variants near the similarity threshold so that LSH buckets contain multiple clusters.
    texts = [
        apply_random_edits(generate_text(n % 3, 60), n, 1 + n % 4) for n in range(240)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        generate_text(2, 40) + " " + generate_text(1000 + n, 8) for n in range(30)
    ]
    texts += [
        generate_text(9, 103),
        generate_text(9, 83),
        generate_text(8, 103),
        generate_text(8, 82),
    ]
    texts += [
        generate_text(7, 30_000),
        apply_random_edits(generate_text(7, 30_000), 0, 50),
        *["one hot text"] * 60,
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A  b",
        "a\tB\n",
        "É",
        "é",
        "a\xa0b",
        "x " * 50,
        "x " * 9,
    ]
    random.Random(0).shuffle(texts)
    rows = [(7 * n - 100, text) for n, text in enumerate(texts)]

    shingles_by_id = {doc_id: shingles(text, 4) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles_by_id.items(), 2)
        if x and 5 * (n_shared := len(x & y)) >= 4 * (len(x) + len(y) - n_shared)
    ]
    expected = [
        (doc_id, len(shingles_by_id[doc_id]), root, doc_id == root)
        for doc_id, root in reference_components(shingles_by_id, edges).items()
    ]
    actual = cluster_near_duplicates(
        table(spark, rows), MinHash(shingle_words=4), block_size=4
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    retained = [
        (1, text),
        (4, "apple"),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
    ]
    duplicates = [
        (1, text),
        (2, apply_random_edits(text, 0, 1)),
        (3, text.upper()),
        (4, "pear"),
        (7, "pear"),
    ]
    colliding_cols = {name: lit(name) for name in ("id", "row", "kept", "component_id")}
    deduplicated = drop_near_duplicates(
        table(spark, retained + duplicates).withColumns(colliding_cols)
    )
    assert deduplicated.columns == ["doc_id", "text", *colliding_cols]
    assert sort_rows(deduplicated.collect()) == sort_rows(
        (*row, *colliding_cols) for row in retained
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    tail = density[grid >= 0.8].sum() / density.sum()
    assert MinHash().chance_of_link(32, 22) == pytest.approx(tail)
    assert (
        MinHash().band_miss_probability(MinHash().band_size)
        <= MinHash().miss_probability
    )


@pytest.mark.parametrize(("n_own", "share_surviving"), [(10, 1.0), (50, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    n_own, share_surviving
):
    minhash, size = MinHash(), 80 + n_own
    hashes = np.random.default_rng(0).integers(
        2**64, size=(2000, size + n_own), dtype=np.uint64
    )
    hash_sets = np.concatenate([hashes[:, :size], hashes[:, n_own:]])
    signatures = minhash.signatures(hash_sets.ravel(), np.arange(4001) * size)
    pairs = np.arange(2000), np.arange(2000, 4000)
    left, _ = minhash.survivors(signatures, *pairs, minhash.pruning_bounds())
    assert len(left) / 2000 == share_surviving
