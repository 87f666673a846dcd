"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import base64
import os
import random
import sys
import unicodedata
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from panelforge.llm.bpe import DEFAULT_VOCABULARY, SPLIT_PATTERN, Tokenizer
from panelforge.llm.queries import read_table, token_round_trip
from tests.llm.corpus import generate_text, table

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_matches_tiktoken(spark, ranks, pattern, texts):
    tokenizer = Tokenizer.from_ranks(ranks, pattern)
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    documents_df = table(
        spark,
        [(None, text, "x") for text in texts],
        "doc_id long, text string, ids string",
    )
    encoded_df = documents_df.withColumn("ids", tokenizer.encode(col("text")))
    decoded_col = tokenizer.decode(col("ids"))
    count_col = tokenizer.count(col("text"))
    actual = encoded_df.select("text", "ids", decoded_col, count_col).collect()
    assert len(actual) == len(texts)
    for text, ids, decoded_bytes, n_tokens in actual:
        assert ids == reference.encode_ordinary(text or "")
        assert (decoded_bytes, n_tokens) == ((text or "").encode(), len(ids))


@pytest.fixture
def public_ranks():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def test_round_trip_digests_match_tiktoken_on_sample_documents(
    spark, small_dir, public_ranks
):
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=public_ranks, special_tokens={}
    )
    actual = {
        row.doc_id: row[1:] for row in token_round_trip(spark, small_dir).collect()
    }
    for row in read_table(spark, small_dir, "documents").collect():
        ids = np.array(reference.encode_ordinary(row.text), "<u4")
        digests = (sha256(data).hexdigest() for data in (ids, row.text.encode()))
        assert actual[row.doc_id] == (len(ids), *digests)


def test_public_vocabulary_matches_tiktoken_on_edge_cases(spark, public_ranks):
    fragments = [
        *"   \t\n\r\x0b\x1c\x85\xa0  　\x00é€漢🙂▁²7!'",
        "'s",
        "'ll",
        "the",
        "<unk>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        "a" * 5000,
        generate_text(0, 50_000),
    ]
    assert_matches_tiktoken(spark, public_ranks, SPLIT_PATTERN, texts)


def test_splits_recent_unicode_characters_like_tiktoken(spark):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    letters_and_numbers = regex.findall(r"[\p{L}\p{N}]", all_chars)
    recent_chars = [
        char for char in letters_and_numbers if unicodedata.category(char) == "Cn"
    ]
    # A merge with the preceding character shows whether both are in the same pre-token.
    byte_pairs = [
        bytes([prefix, lead_byte])
        for prefix in b"a1!"
        for lead_byte in range(0xC2, 0xF5)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        pair: rank for rank, pair in enumerate(byte_pairs, 256)
    }
    texts = [" ".join(prefix + char for char in recent_chars) for prefix in "a1!"]
    assert_matches_tiktoken(spark, ranks, SPLIT_PATTERN, texts)


def test_handles_merge_ties_rank_gaps_unreachable_tokens_and_custom_pattern(spark):
    ranks = SINGLE_BYTE_RANKS | {
        b"aa": 300,
        b"ab": 299,
        b"aab": 700,
        b"xyz": 800,
        b"a b": 900,
    }
    assert_matches_tiktoken(
        spark, ranks, r"(\w| )+|.", ["aaa", "aaab", "xyz", "xyzx", "a b", "a b,a"]
    )


def test_handles_unknown_ids_and_empty_input_and_rejects_incomplete_vocabulary(spark):
    tokenizer = Tokenizer.from_ranks(SINGLE_BYTE_RANKS)
    ids_df = table(spark, [(None,), ([97, None, -1, 999, 98],)], "ids array<int>")
    assert sorted(ids_df.select(tokenizer.decode(col("ids"))).collect()) == [
        (b"",),
        (b"ab",),
    ]
    assert table(spark, []).select(tokenizer.encode(col("text"))).collect() == []
    with pytest.raises(ValueError, match="single bytes"):
        Tokenizer.from_ranks({b"a": 0})
