"""Queries that run each corpus operator over a full table, given a SparkSession and a data directory.

Rows are assigned to the ``held_out`` split by a checksum of their id. Rows with a null id are never held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from chartverse.llm.chat import format_conversations
from chartverse.llm.class_ngrams import fit_class_model, score_texts
from chartverse.llm.decontamination import find_contamination
from chartverse.llm.embeddings import near_duplicate_vectors
from chartverse.llm.frames import settle
from chartverse.llm.language import fit_languages, identify_languages
from chartverse.llm.licenses import scan_licenses
from chartverse.llm.piece_model import load_piece_model
from chartverse.llm.pieces import tokenize_and_verify
from chartverse.llm.postings import PositionalIndex
from chartverse.llm.quality import fit_quality, score_quality
from chartverse.llm.secret_scan import BASE_RULES, SecretLedger
from chartverse.llm.simhash import near_duplicate_groups
from chartverse.llm.spelling import count_words, group_variants
from chartverse.llm.substrings import remove_duplicate_substrings
from chartverse.llm.tables import piece_model_path, read_documents, read_table
from chartverse.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from chartverse.scratch import scratch_path


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence matches and the best one by Dice score. Ties go to the first match."""
    scanned = scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses"
    )
    best = "try_element_at(licenses, int(array_position(licenses.dice, array_max(licenses.dice))))"
    return scanned.selectExpr(
        "doc_id", f"{best}.license AS license", f"{best}.dice AS dice", "licenses"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, with a SHA-256 digest of the base rules' findings."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    ledger = SecretLedger(spark, scratch_path(spark, "secret-ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether decoding them restores the original text."""
    model = load_piece_model(piece_model_path(tokenizer_dir))
    tokenized = tokenize_and_verify(read_documents(spark, data_dir), model)
    return tokenized.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the documents are ``held_out`` of training to measure accuracy."""
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    model = fit_quality(read_table(spark, data_dir, "documents"), labels)
    scored = score_quality(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98, keeping the first in each group."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within a Hamming distance of 2."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark, and summarise the matching items."""
    index = PositionalIndex.build(
        read_documents(spark, data_dir), scratch_path(spark, "postings")
    )
    return find_contamination(
        index, read_table(spark, data_dir, "benchmark"), window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's 13-word sequences that occur in an earlier document, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), min_words=13
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply eight-component PCA whitening to each finite vector, and measure the error from identity covariance.

    Returns one row per vector and ``component``. ``deviation`` is null if it overflows a 64-bit integer.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(
        vectors, components=8, grid=QuantizationGrid(scale=1024, offset=100_000)
    )
    whitened = settle(
        whiten(vectors, model).select("vec_id", "deviation", "whitened"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a class-based trigram model. A seventh are ``held_out`` of training to compare models."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", _in_fold(2, of=7).alias("held_out"), "text"
    )
    model = fit_class_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words of 7+ letters seen at least twice to a spelling at edit distance 1 that is at least 10x as frequent."""
    return group_variants(
        count_words(read_documents(spark, data_dir), min_length=7, min_count=2),
        min_ratio=10,
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
