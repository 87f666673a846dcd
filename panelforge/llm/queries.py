"""Queries that run the corpus operators on a data directory with production settings.

Each query takes a SparkSession and the directory. Outputs as large as the corpus are reported as
hash digests, except for packed sequences, which are returned in full.
"""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, sha2, trim

from panelforge.llm.arrays import slice_batches
from panelforge.llm.bpe import MAX_BATCH_BYTES, Codec, Tokenizer
from panelforge.llm.embedding_duplicates import cluster_embeddings
from panelforge.llm.main_text import extract_main_text
from panelforge.llm.minhash import MinHash
from panelforge.llm.near_duplicates import cluster_near_duplicates
from panelforge.llm.packing import pack_sequences
from panelforge.llm.quality import score_quality
from panelforge.llm.repeated_passages import cut_repeated_passages
from panelforge.llm.sharding import assign_shards
from panelforge.sources import files

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return files.load(spark.read, files.join(data_dir, f"{name}.parquet"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, by language, source and length."""
    documents = read_table(spark, data_dir, "documents")
    sharded = assign_shards(documents, ["lang", "source", "n_chars"], n_shards=16)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it.

    The documents have no URL, so source is used as the host and language as the path.
    """
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, labels, col("source"), col("lang")).drop("row_hash")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = Tokenizer.from_file()

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(tokenizer)
        for batch in slice_batches(batches, "text", MAX_BATCH_BYTES):
            token_lists = codec.encode(batch["text"])
            token_arrays = (ids.values.to_numpy().astype("<u4") for ids in token_lists)
            decoded = codec.decode(token_lists).to_pylist()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_lists.value_lengths().cast(pa.int64()),
                    "ids_sha256": [sha256(ids).hexdigest() for ids in token_arrays],
                    "decoded_sha256": [sha256(text).hexdigest() for text in decoded],
                }
            )

    texts = read_table(spark, data_dir, "documents").selectExpr(
        "bigint(doc_id)", "binary(text)"
    )
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.mapInArrow(compute_digests, schema)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles overlap by at least 80%."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, MinHash(shingle_words=4))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity of at least 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated = cut_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITE_SPACE, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 tokens, with source document metadata."""
    return pack_sequences(
        read_table(spark, data_dir, "documents"), Tokenizer.from_file()
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
