"""Tests that sequence packing places each token exactly once, at low cost and high utilization."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import array_append, col, lit

from panelforge.llm.bpe import Tokenizer
from panelforge.llm.packing import (
    SequenceSizes,
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_lengths,
    pack_sequences,
)
from tests.llm.corpus import sort_rows, generate_text, table

SCHEMA = "doc_id long, n_tokens long"


def total_cost(lengths, sizes):
    sequences, _, capacities = best_fit(sorted(lengths), sizes)
    return sum(sizes.cost(capacity) for _, capacity in set(zip(sequences, capacities)))


def test_best_fit_picks_tightest_sequence_and_shrinks_capacity():
    sequences, offsets, _ = best_fit([2, 4, 6, 7], SequenceSizes((10,)))
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 1, 0], [7, 6, 0, 0])
    # Both long pieces open a size-10 sequence to fit the short piece; the one without it shrinks.
    _, _, capacities = best_fit([4, 6, 6], SequenceSizes((6, 10)))
    assert capacities.tolist() == [10, 6, 10]


def test_cost_model_determines_sequence_size():
    assert set(best_fit([4] * 8, SequenceSizes((4, 16), overhead=100))[2]) == {16}
    assert set(
        best_fit([4] * 8, SequenceSizes((4, 16), overhead=0, attention_parity=1))[2]
    ) == {4}


def test_multiple_sizes_cost_less_than_max_size_only():
    rng = random.Random(0)
    lengths = [min(8192, 1 + int(rng.lognormvariate(6, 1.2))) for _ in range(3000)]
    assert total_cost(lengths, SequenceSizes()) < total_cost(
        lengths, SequenceSizes((8192,))
    )


def test_packing_is_complete_dense_and_deterministic(spark):
    rng = random.Random(0)
    sizes = SequenceSizes((32, 64, 128))
    rows = [(n, rng.choice([20, rng.randrange(1, 90)])) for n in range(900)]
    rows += [
        (900, 5000),
        (901, 128),
        (902, 0),
        (903, None),
        (904, -1),
        (None, 7),
        (None, 7),
        rows[0],
    ]
    lengths = table(spark, rows, SCHEMA).withColumns(
        {"pool": lit(0), "piece": lit("x")}
    )
    pieces = pack_lengths(lengths, sizes, pieces_per_pool=400).collect()
    assert sort_rows(pieces) == sort_rows(
        pack_lengths(lengths.coalesce(1), sizes, 400).collect()
    )

    token_counts = Counter(
        (piece.doc_id, piece.token_start + i)
        for piece in pieces
        for i in range(piece.n_tokens)
    )
    assert token_counts == Counter(
        (doc_id, i) for doc_id, n in rows for i in range(n or 0)
    )
    assert {piece.doc_id for piece in pieces if piece.piece} == {900}
    slots_by_sequence = defaultdict(list)
    for piece in pieces:
        slots_by_sequence[piece.sequence_id, piece.capacity] += range(
            piece.offset, piece.offset + piece.n_tokens
        )
    for (_, capacity), slots in slots_by_sequence.items():
        assert sorted(slots) == list(range(len(slots)))
        assert capacity == sizes.holding(len(slots))[0]
    assert token_counts.total() > 0.98 * sum(
        capacity for _, capacity in slots_by_sequence
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    tokenizer = Tokenizer.from_ranks({bytes([byte]): byte for byte in range(256)})
    texts = [generate_text(n, n) for n in range(20)] + [None]
    documents = table(spark, list(enumerate(texts)))
    placement = pack_documents(documents, tokenizer, SequenceSizes((16, 64)))
    tokens = documents.withColumn(
        "token_ids", array_append(tokenizer.encode(col("text")), 256)
    )
    sequences = {
        row[0]: row.input_ids
        for row in assemble_sequences(placement, tokens, -1).collect()
    }

    unpacked = defaultdict(list)
    for piece in sorted(placement.collect()):
        assert len(sequences[piece.sequence_id]) == piece.capacity
        unpacked[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.n_tokens
        ]
    assert list(unpacked.values()) == [[*(text or "").encode(), 256] for text in texts]


def test_packed_sequences_contain_all_tokens_and_match_plan(spark):
    tokenizer = Tokenizer.from_ranks({bytes([byte]): byte for byte in range(256)})
    sizes = SequenceSizes((16, 64))
    rows = [(n, generate_text(n, n)) for n in range(40)] + [
        (40, None),
        (41, "x" * 63),
        (42, "x" * 64),
    ]
    rows += [
        rows[30],
        (30, "another"),
        (None, "ab" * 50),
        (None, "cd" * 50),
        (None, "é"),
    ]
    documents = table(spark, rows)
    sequences = pack_sequences(documents, tokenizer, sizes, pieces_per_pool=30)

    ids_by_sequence = {}
    for row in sequences.collect():
        assert row.n_tokens == sum(piece.n_tokens for piece in row.pieces)
        assert row.input_ids[row.n_tokens :] == [256] * (row.capacity - row.n_tokens)
        ids_by_sequence[row.sequence_id] = row.input_ids
    pieces = sequences.selectExpr("sequence_id", "capacity", "inline(pieces)")
    actual = [
        (
            piece.doc_id,
            piece.token_start,
            ids_by_sequence[piece[0]][piece.offset :][: piece.n_tokens],
        )
        for piece in pieces.collect()
    ]
    encoded = [(doc_id, [*(text or "").encode(), 256]) for doc_id, text in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, i, ids[i : i + 64])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 64)
    )
    plan = pack_lengths(
        table(spark, [(n, len(ids)) for n, ids in encoded], SCHEMA), sizes, 30
    )
    assert sort_rows(pieces.select(plan.columns).collect()) == sort_rows(plan.collect())


def test_empty_table(spark):
    assert pack_lengths(table(spark, [], SCHEMA)).collect() == []
