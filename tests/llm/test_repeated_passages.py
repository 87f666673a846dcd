"""Tests for passage deduplication against a dictionary-based n-gram reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelforge.llm import repeated_passages
from panelforge.llm.repeated_passages import (
    cut_repeated_passages,
    drop_repeated_passages,
)
from panelforge.llm.suffix_tree import find_repeated_leaves
from panelforge.llm.words import split_words
from tests.llm.corpus import sort_rows, generate_text, table, words_of


def reference_deduplicate_passages(rows, size):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(size))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(words_of(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(size)}
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def make_edge_case_corpus():
    common = generate_text(1, 30)
    texts = [
        f"{generate_text(n, n % 9)} {common}\n{generate_text(-n, n % 5)}"
        for n in range(100, 220)
    ]
    texts += [generate_text(n, 120, vocabulary=2) for n in range(40)]
    texts += [
        generate_text(2, 12),
        generate_text(2, 12),
        generate_text(2, 13),
        generate_text(2, 14),
        generate_text(2, 14).upper(),
    ]
    texts += [
        generate_text(3, 20_000),
        generate_text(4, 20) + " " + generate_text(3, 9_000),
        "la " * 500,
        "la\t" * 40,
    ]
    texts += [None, "", " \n", (generate_text(5, 20) + " ") * 2]
    rows = [(n * 37 % 211 - 50, text) for n, text in enumerate(texts)]
    return [
        *rows,
        rows[7],
        (999, generate_text(6, 20)),
        (999, generate_text(6, 15) + " " + common),
        (None, common),
    ]


@pytest.mark.parametrize(
    ("size", "group_size", "max_crowded"),
    [(13, 300_000, 1000), (13, 400, 1000), (3, 400, 2)],
)
def test_deduplication_matches_reference(
    spark, monkeypatch, size, group_size, max_crowded
):
    monkeypatch.setattr(repeated_passages, "MAX_CROWDED_PREFIXES", max_crowded)
    rows = make_edge_case_corpus()
    result = cut_repeated_passages(
        table(spark, rows), size, group_size=group_size, max_waves=2
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_deduplicate_passages(rows, size))


@pytest.mark.parametrize("group_size", [300_000, 400])
def test_distinguishes_words_with_32_bit_hash_collision(spark, group_size):
    # Generate enough synthetic words for two hashes to collide in their lower 32 bits.
    words = [f"item{n}" for n in range(400_000)]
    low_bits = split_words(pa.array(words)).hashes().astype(np.uint32)
    order = np.argsort(low_bits)
    collision_idx = np.flatnonzero(np.diff(low_bits[order]) == 0)[0]
    word_a = words[order[collision_idx]]
    word_b = words[order[collision_idx + 1]]

    templates = [
        f"{generate_text(1, 6)} {{}} {generate_text(2, 6)}",
        f"{{}} {generate_text(3, 20)}",
        f"{generate_text(4, 20)} {{}}",
    ]
    rows = list(
        enumerate(
            template.format(word)
            for word in [word_a] * 60 + [word_b]
            for template in templates
        )
    )
    result = cut_repeated_passages(
        table(spark, rows), group_size=group_size, max_waves=2
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_deduplicate_passages(rows, 13))


def test_flags_only_endpoints_of_maximal_repeat():
    documents = {1: [0, 9, 1, 2, 3, 4, 5, 0], 2: [0, 1, 2, 3, 4, 5, 8, 0]}
    labels = np.array(
        [text[i : i + 4] for text in documents.values() for i in range(5)], np.uint32
    )
    leaves, is_end = find_repeated_leaves(labels, np.repeat([1, 2], 5))
    assert sorted(zip(leaves, is_end)) == [(5, True), (6, False), (7, False), (8, True)]


def test_preserves_columns_whitespace_and_short_repeats(spark):
    long = generate_text(1, 25)
    short = generate_text(2, 15)
    texts = [
        f"{long} {short}",
        f"a  b {long}\n\nc\td ",
        long,
        f"x {short}",
        f"{long} y",
        None,
    ]
    schema = "doc_id long, text string, n_chars int"
    documents = table(spark, [(n, text, -1) for n, text in enumerate(texts)], schema)
    colliding_cols = {name: lit(name) for name in ("id", "row", "cut", "starts")}
    deduplicated = drop_repeated_passages(
        documents.withColumns(colliding_cols), min_passage_words=20
    )
    expected = [
        (0, texts[0], -1),
        (1, "a  b\n\nc\td ", 10),
        (3, texts[3], -1),
        (4, "y", 1),
        (5, None, -1),
    ]
    assert deduplicated.dtypes == documents.withColumns(colliding_cols).dtypes
    assert sort_rows(deduplicated.collect()) == sort_rows(
        (*row, *colliding_cols) for row in expected
    )


def test_empty_table(spark):
    assert cut_repeated_passages(table(spark, [])).collect() == []
