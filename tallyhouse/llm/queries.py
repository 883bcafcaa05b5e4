"""Queries that run each corpus operator over a full stored dataset with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language_id import identify_languages, train_dictionaries
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.quality import TextClassifier, score_quality, train_text_classifier
from tallyhouse.llm.simhash_dedup import find_near_duplicate_groups
from tallyhouse.llm.span_labelers import FINDERS
from tallyhouse.llm.tokenizing import tokenize_into_pieces
from tallyhouse.sources.datasets import read_dataset

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

# Stored documents have no URL, so source is used as a proxy for the host and language for the top-level path.
SITE_COLUMNS = {"host": "source", "path": "lang"}

# DuckDB SQL for the exact nearest neighbours, used as ground truth to measure the recall of embedding_neighbours.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
  SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.vector, c.vector) AS score
  FROM usable q JOIN usable c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the number of lines removed."""
    return dedup_lines(
        read_dataset(spark, data_dir, "documents").select("doc_id", "text"),
        removed_column="n_removed",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram score, computed from the counts of all other documents."""
    return score_documents(read_dataset(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a SHA-256 digest of the rule-based spans."""

    def format_spans(spans_column: str) -> Column:
        return expr(
            f"array_join(transform({spans_column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    detections = find_personal_data(read_dataset(spark, data_dir, "documents"))
    return detections.withColumn("base", expr("filter(spans, s -> s.base)")).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(base, s -> s.kind = '{f.kind}'))) AS n_{f.kind}")
            for f in FINDERS
            if f.base
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    return find_contamination(
        read_dataset(spark, data_dir, "documents"),
        read_dataset(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being suitable for training, and whether to keep it."""
    documents = read_dataset(spark, data_dir, "documents")
    return score_quality(
        documents, train_quality_classifier(documents, data_dir), **SITE_COLUMNS
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest for evaluation."""
    documents = read_dataset(spark, data_dir, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    return identify_languages(
        documents, train_dictionaries(documents.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        col("language").alias("lang_accepted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_dataset(spark, data_dir, "documents"), SHINGLE_SIZE, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_manifest(read_dataset(spark, data_dir, "documents"))


def train_quality_classifier(documents: DataFrame, data_dir: str) -> TextClassifier:
    """Train on the stored labels, treating a document as good if it has good quality and is not marked toxic."""
    labels = read_dataset(documents.sparkSession, data_dir, "labels")
    return train_text_classifier(
        documents,
        labels.selectExpr("doc_id", "quality = 1 AND NOT toxic <=> 1 AS good"),
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a CRC32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
