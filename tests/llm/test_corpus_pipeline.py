"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import defaultdict

import pytest

import corpus_pipeline
from panelforge.llm.bpe import Tokenizer
from tests.llm.corpus import sort_rows, generate_text, table

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows, labels):
        documents = [
            (doc_id, text, None, "web", len(text or ""), "clash")
            for doc_id, text in rows
        ]
        table(spark, documents, SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        labels_df = table(spark, labels, "doc_id long, quality int, toxic int")
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_filters_deduplicates_and_packs_documents(spark, run_on):
    clean_docs = [(n, generate_text(n, 150)) for n in range(60)] + [
        (70, None),
        (71, ""),
        (None, generate_text(72, 20)),
    ]
    clean_docs.append((73, generate_text(73, 9_000)))
    # Synthetic text, deliberately corrupted for the test.
    low_quality_docs = [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(100, 130)
    ]
    duplicate_docs = [
        clean_docs[0],
        (200, clean_docs[1][1]),
        (201, clean_docs[2][1] + " more"),
    ]
    repeated_passage_docs = [
        (300, f"{generate_text(300, 90)} {generate_text(3, 60)}"),
        (301, generate_text(4, 60)),
    ]
    labels = [(n, 1, 0) for n in range(40)] + [(n, 0, 0) for n in range(100, 120)]

    sequences_df = run_on(
        clean_docs + low_quality_docs + duplicate_docs + repeated_passage_docs, labels
    )
    pieces_df = sequences_df.selectExpr("input_ids", "inline(pieces)")
    expected_docs_df = table(spark, [*clean_docs, (300, generate_text(300, 90))])
    expected_counts_df = expected_docs_df.select(
        "doc_id", Tokenizer.from_file().count(expected_docs_df.text) + 1
    )
    actual_counts_df = pieces_df.groupBy("doc_id").sum("n_tokens")
    assert sort_rows(actual_counts_df.collect()) == sort_rows(
        expected_counts_df.collect()
    )

    unpacked_tokens = defaultdict(list)
    for piece in pieces_df.orderBy("piece").collect():
        unpacked_tokens[piece.doc_id] += piece.input_ids[piece.offset :][
            : piece.n_tokens
        ]
    tokenizer = Tokenizer.from_file()
    encoded_rows = expected_docs_df.select(
        "doc_id", tokenizer.encode(expected_docs_df.text)
    ).collect()
    assert unpacked_tokens == {
        doc_id: [*ids, tokenizer.ranks.max() + 1] for doc_id, ids in encoded_rows
    }


def test_empty_input_returns_no_rows(run_on):
    assert run_on([], []).count() == 0
