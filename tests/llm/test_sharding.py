"""Tests that sharding balances byte sizes, clusters rows by metadata and preserves every row."""

import datetime
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from panelforge.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import sort_rows, generate_text, uses_python_udf, table

SCHEMA = "doc_id long, text string, source string, x double, shard string, size string"


def test_handles_skew_duplicates_and_edge_case_rows(spark, tmp_path):
    texts = [generate_text(n, 5 + n % 20) for n in range(1200)] + ["copy " * 10] * 600
    texts += ["twin"] * 5 + [None, "", "é" * 300]
    rows = [
        (
            n,
            text,
            ["hot", None, f"s{n % 7}"][n % 3],
            [n % 50 * 1.0, None][n % 97 == 0],
            "a",
            "b",
        )
        for n, text in enumerate(texts)
    ]
    rows += [rows[1], (None, "no id", None, float("inf"), None, None)]
    documents = table(spark, rows, SCHEMA)
    assignments = assign_shards(documents, ["source", "x"], n_shards=7)
    assert not uses_python_udf(assignments)

    assigned_rows = assignments.collect()
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert sort_rows(row[:3] for row in assigned_rows) == sort_rows(
        (n, len(b) + 1, crc32(b)) for n, b in encoded
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assigned_rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(shard_sizes) == list(range(7))
    assert max(shard_sizes.values()) < 1.25 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        len({row.shard for row in assigned_rows if row.text_crc32 == crc32(b"twin")})
        == 1
    )

    written = write_shards(documents, assignments, str(tmp_path / "shards"))
    expected = [(row.doc_id, row.shard) for row in assigned_rows]
    assert sort_rows(written.select("doc_id", "shard").collect()) == sort_rows(expected)


def test_splits_at_weighted_median_of_widest_dimension(spark):
    # On this 8x8 grid, the first two days contain as many bytes as the remaining six.
    rows = [
        (
            8 * x + day,
            f"{x}{day}".ljust(29 if day < 2 else 9),
            x,
            datetime.date(2020, 1, day + 1),
        )
        for x in range(8)
        for day in range(8)
    ]
    documents = table(spark, rows, "doc_id long, text string, x int, day date")
    assigned_rows = assign_shards(documents, ["x", "day"], target_bytes=240).collect()
    assert all(
        row.shard == 2 * (row.doc_id % 8 >= 2) + (row.doc_id >= 32)
        for row in assigned_rows
    )
    assert len(assigned_rows) == 64


def test_empty_table_and_invalid_arguments(spark):
    empty = table(spark, [], SCHEMA)
    assert assign_shards(empty, ["x"], n_shards=2).count() == 0
    with pytest.raises(ValueError, match="either"):
        assign_shards(empty, ["x"], n_shards=2, target_bytes=5)
