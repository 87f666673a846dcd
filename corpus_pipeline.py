"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is materialized as Parquet on shared storage and read back by the next stage, so losing an
executor only requires recomputing the current stage.

Every stage treats null text as empty, processes long texts without truncation, and returns an empty
result for empty input. All but the last preserve the input columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelforge.llm.bpe import Tokenizer
from panelforge.llm.near_duplicates import drop_near_duplicates
from panelforge.llm.packing import pack_sequences
from panelforge.llm.quality import filter_quality_documents
from panelforge.llm.queries import read_table
from panelforge.llm.repeated_passages import drop_repeated_passages
from panelforge.sources.scratch import materialize

# Shorter repeats are mostly common phrases and boilerplate; removing them would fragment sentences.
MIN_PASSAGE_WORDS = 50


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier trained on the ``labels`` table.

    A null source or language is treated as a separate site. Duplicate rows get the same prediction,
    and rows with a null id are classified normally. Without usable labels, nothing is dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    return filter_quality_documents(docs, labels, host=col("source"), path=col("lang"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle overlap, keeping the smallest id.

    Duplicate rows are collapsed to one. Rows with blank text or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 words covered by 13-grams from documents with smaller ids.

    Documents left with no words are dropped. Rows with a null id are unchanged, and rows that share
    an id are not deduplicated against each other.
    """
    return drop_repeated_passages(docs, min_passage_words=MIN_PASSAGE_WORDS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence of 512 to 8,192 ``input_ids``, with its ``pieces``.

    Every input row is packed with an EOS token, including duplicate, empty and null-id rows.
    """
    return pack_sequences(docs, Tokenizer.from_file())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
