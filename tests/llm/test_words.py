"""Tests for vectorized word splitting and hashing against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelforge.llm.arrays import slice_batches
from panelforge.llm.graph import find_connected_components, union_find
from panelforge.llm.words import shingle_sets, split_words
from tests.llm.corpus import reference_components, table, words_of

TEXTS = st.lists(st.none() | st.text("abé\x00\xa0 \t\n\x0b", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashes_map_one_to_one_to_words_and_shingles(texts, size):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({digest for _, digest in pairs})
    )

    shingles, offsets = shingle_sets(words.hashes(), words.counts, size)
    expected_shingles = [
        {
            tuple(text[i : i + size])
            for i in range(max(len(text) - size + 1, bool(text)))
        }
        for text in expected
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected_shingles))
    assert len(set(shingles.tolist())) == len(set().union(*expected_shingles))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(split_words(pa.array(variants)).hashes())) == 100


def test_slice_batches_splits_on_row_boundaries():
    texts = ["a" * 50, None, "", "b" * 7, "c" * 7, "d"]
    slices = list(
        slice_batches([pa.record_batch({"text": texts})], "text", max_bytes=10)
    )
    assert [batch.num_rows for batch in slices] == [1, 4, 1]
    assert sum((batch["text"].to_pylist() for batch in slices), []) == texts


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_find(edges):
    roots = union_find(np.arange(20), *np.array(edges).T)
    assert dict(enumerate(roots)) == reference_components(range(20), edges)


def test_connected_components_are_independent_of_partitioning(spark):
    edges = (
        [(n, n + 1) for n in range(-5, 15)]
        + [(100, n) for n in range(90, 99)]
        + [(50, 50)]
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    for edges_per_task in (1000, 11):
        actual = find_connected_components(
            table(spark, edges, "a long, b long"), edges_per_task
        )
        assert dict(actual.collect()) == expected
