"""Tests for quality classifier accuracy on held-out data and shrinkage of site-level priors."""

import pytest
from pyspark.sql.functions import avg, col, lit

from panelforge.llm import urls
from panelforge.llm.quality import filter_quality_documents, score_quality
from panelforge.llm.queries import read_table
from tests.llm.corpus import sort_rows, generate_text, table

SCHEMA = "doc_id long, text string, url string, kept string, row string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def site_columns():
    return urls.host(col("url")), urls.top_folder(col("url"))


def make_labelled_text(seed):
    """Return a synthetic (text, quality, toxic) example that is clean, corrupted or toxic."""
    text = generate_text(seed, 30 + seed % 50)
    bad_variants = {
        0: (text.replace(" ", "### "), 0, 0),
        1: (" ".join(word for word in text.split() for _ in range(6)), 0, 0),
        2: (f"{text} You {('Grobnak', 'snerd,')[seed // 8 % 2]} too", 1, 1),
    }
    return bad_variants.get(seed % 8, (text, 1, 0))


def test_detects_every_toxic_word_in_large_vocabulary(spark):
    # Generate 400 synthetic placeholders for toxic words. Every fifth text contains one.
    toxic_words = generate_text(0, 400, vocabulary=10**9).split()
    rows = [
        (n, generate_text(n, 12) + f" q{toxic_words[n // 5 % 400]}" * (n % 5 == 0))
        for n in range(22_000)
    ]
    labels = table(
        spark, [(n, 1, int(n % 5 == 0)) for n in range(20_000)], LABEL_SCHEMA
    )
    filtered = filter_quality_documents(
        table(spark, rows), labels, lit("host"), lit("path")
    )
    held_out_ids = {row.doc_id for row in filtered.filter("doc_id >= 20000").collect()}
    assert held_out_ids == {n for n in range(20_000, 22_000) if n % 5}


def test_filters_held_out_texts_and_edge_case_rows(spark):
    examples = {n: make_labelled_text(n) for n in range(800)}
    rows = [
        (n, examples[n][0], f"http://h{n % 7}.example/p{n % 3}/x", "a", "b")
        for n in examples
    ]
    good_edge_cases = [
        rows[3],
        (None, generate_text(1, 40), None, None, None),
        (900, generate_text(2, 50_000), "", "", ""),
    ]
    bad_edge_cases = [
        (3, examples[0][0], None, None, None),
        (None, examples[1][0], None, None, None),
    ]
    blank_rows = [(901, None, None, None, None), (902, "", None, None, None)]
    labels = [(n, *examples[n][1:]) for n in range(400)] + [
        (3, 1, 0),
        (500, None, None),
        (None, 0, 1),
    ]

    documents = table(
        spark, rows + good_edge_cases + bad_edge_cases + blank_rows, SCHEMA
    )
    filtered = filter_quality_documents(
        documents,
        table(spark, labels, LABEL_SCHEMA),
        *site_columns(),
        max_training_rows=350,
    )
    good_rows = [row for row in rows if examples[row[0]][1:] == (1, 0)]
    assert filtered.columns == documents.columns
    assert sort_rows(filtered.collect()) == sort_rows(
        good_rows + good_edge_cases + blank_rows
    )


def test_accuracy_on_held_out_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels, test_labels = (
        labels.filter(col("doc_id") % 2 == parity) for parity in (0, 1)
    )
    scores = score_quality(documents, train_labels, col("source"), col("lang"))
    by_label = scores.join(test_labels, "doc_id").groupBy("quality", "toxic")
    keep_rates = {
        row[:2]: row[2] for row in by_label.agg(avg(col("kept").cast("int"))).collect()
    }
    assert keep_rates[1, 0] > 0.995
    assert keep_rates[0, 0] < 0.03
    assert keep_rates[1, 1] < 0.12


def test_rejects_unseen_variants_of_toxic_stem(spark):
    # Each toxic text uses the same synthetic stem with a different suffix.
    texts = [
        generate_text(n, 40)
        + ("" if n % 4 else f" grobnak{generate_text(n, 1, 10**6)}")
        for n in range(400)
    ]
    documents = table(
        spark, [(n, text, None, None, None) for n, text in enumerate(texts)], SCHEMA
    )
    labels = table(spark, [(n, 1, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA)
    filtered = filter_quality_documents(documents, labels, *site_columns())
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(400) if n % 4
    ]


def test_sparse_sites_shrink_toward_parent_prior(spark):
    def make_spam_text(n):
        return make_labelled_text(8 * n)[0]

    borderline_text = generate_text(0, 60) + " a### b### c###"
    rows = [(generate_text(n, 40), f"good{n % 4}.example/a/") for n in range(200)]
    rows += [(make_spam_text(n), "spam.example/a/") for n in range(60)] + [
        (make_spam_text(99), "tiny.example/a/")
    ]
    rows += [
        (
            make_spam_text(n) if n % 2 else generate_text(n, 40),
            f"mixed.example/{n % 2}/",
        )
        for n in range(300, 360)
    ]
    labels = [(n, int("###" not in text), None) for n, (text, _) in enumerate(rows)]
    probe_urls = "good0.example/a/ new.example/a/ tiny.example/a/ spam.example/new/ spam.example/a/"
    probe_urls = [*probe_urls.split(), "mixed.example/0/", "mixed.example/1/"]
    rows += [(borderline_text, url) for url in probe_urls]

    documents = table(
        spark, [(n, *row, None, None) for n, row in enumerate(rows)], SCHEMA
    )
    scores = sorted(
        score_quality(
            documents, table(spark, labels, LABEL_SCHEMA), *site_columns()
        ).collect()
    )
    good, new, tiny, new_path, spam, good_path, bad_path = probes = scores[
        -len(probe_urls) :
    ]
    corpus_rate = sum(row.quality_evidence for row in scores) / len(scores)
    assert new.quality_prior == pytest.approx(corpus_rate)
    assert new.quality_score == pytest.approx(new.quality_evidence)
    assert (
        good.quality_score
        > new.quality_score
        > tiny.quality_score
        > new_path.quality_score
    )
    assert new_path.quality_score > spam.quality_score
    assert good_path.quality_prior > 0.9 > 0.1 > bad_path.quality_prior
    assert all(row.toxic_score is None for row in probes)


def test_keeps_documents_without_labels_and_handles_empty_table(spark):
    documents = table(spark, [(1, "### ###", None, None, None)], SCHEMA)
    assert (
        score_quality(documents, table(spark, [], LABEL_SCHEMA), *site_columns())
        .first()
        .kept
    )
    labels = table(spark, [(1, 1, 0), (2, 0, 1)], LABEL_SCHEMA)
    assert score_quality(table(spark, [], SCHEMA), labels, *site_columns()).count() == 0


def test_extracts_host_and_top_folder_from_url(spark):
    cases = [
        ("https://user@Blog.Example.org:8080/en/1?x=/y/#z", "blog.example.org", "en"),
        ("example.org/page", "example.org", ""),
        (None, "", ""),
    ]
    actual = table(spark, [case[:1] for case in cases], "url string").select(
        "url", *site_columns()
    )
    assert sort_rows(actual.collect()) == sort_rows(cases)
