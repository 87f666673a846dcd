"""Small synthetic corpora and naive reference implementations of the operators."""

import random
import re

from panelforge.sources.literals import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed, n_words, vocabulary=3000):
    """Generate text from random synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeioustnrl"))


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    return literal_table(spark, rows, schema).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(node_ids, edges):
    """Map each node to the smallest ID in its connected component, using label propagation."""
    labels = {node: node for node in node_ids}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|InArrow", df._jdf.queryExecution().toString()))
