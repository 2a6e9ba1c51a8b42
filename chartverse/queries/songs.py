"""Queries that extend rule-based matching with clustering, fuzzy matching and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartverse.learning.blocks import predict_lyrics
from chartverse.learning.hits import rank_hits, score_reviews
from chartverse.learning.retries import score_retries
from chartverse.operators.songs import cluster_tracks, suggest_songs
from chartverse.reports.recovery import recover_lyrics_from_clusters
from chartverse.schemas import PAGE, SEARCH
from chartverse.sources.tables import read_table, read_tables
from chartverse.sources.workspace import Workspace


def song_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each song's releases, remixes and spelling variants so that it is fetched and counted once."""
    return cluster_tracks(*read_tables(spark, data_dir, "chart_rows", SEARCH.table))


def lyrics_from_sibling_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lyrics for stored tracks that lack them, using another release in the same song cluster."""
    return recover_lyrics_from_clusters(
        song_clusters(spark, data_dir), read_table(spark, data_dir, "stored_lyrics")
    )


def fuzzy_match_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest songs for unmatched search terms using fuzzy matching."""
    return suggest_songs(*read_tables(spark, data_dir, "catalog_tracks", SEARCH.table))


def learned_hit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the hit in each held-out review matches the requested song."""
    tables = read_tables(spark, data_dir, SEARCH.table, "match_reviews")
    return score_reviews(Workspace.scratch(spark), *tables).predictions


def learned_best_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best hit for each query using a trained ranking model."""
    tables = read_tables(spark, data_dir, SEARCH.table, "match_reviews")
    return rank_hits(Workspace.scratch(spark), *tables).predictions


def learned_retry_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a page without lyrics will return them on retry."""
    return score_retries(
        Workspace.scratch(spark), read_table(spark, data_dir, PAGE.table)
    ).predictions


def learned_lyrics_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lyrics from the held-out pages with a model that does not use HTML attributes as features."""
    return predict_lyrics(
        Workspace.scratch(spark), read_table(spark, data_dir, PAGE.table)
    ).predictions
