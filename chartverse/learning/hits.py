"""Train a classifier on manual reviews to predict whether a search hit matches the requested song."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, regexp_extract

from chartverse.functions.guards import PASSED, is_mix
from chartverse.functions.text import TERM_SEPARATOR, normalize_name, simplify_title
from chartverse.learning.classifier import (
    HOLDOUT_START,
    Classifier,
    PredictionResult,
    area_under_roc,
)
from chartverse.operators.frames import spread
from chartverse.operators.keyed import first_per_key, approx_semi_join, lookup_join
from chartverse.operators.search import get_all_hits, get_latest_hits, with_hit_verdicts
from chartverse.scratch import materialize
from chartverse.sources.workspace import Workspace

_HIT_KEYS = ["query", "url"]
_HIT_FIELDS = ["url", "full_title", "title", "artist_names"]


def _similarity_sql(left: str, right: str) -> str:
    return f"1 - levenshtein({left}, {right}) / greatest(length({left}), length({right}), 1)"


HIT_MATCH_CLASSIFIER = Classifier(
    "hit_match",
    {
        "title_likeness": _similarity_sql("asked_title", "found_title"),
        "core_title_likeness": _similarity_sql("asked_title", "found_core"),
        "title_excess": "length(found_title) - length(asked_title)",
        "artist_credited": "contains(found_artists, asked_artist)",
        "artist_likeness": _similarity_sql(
            "asked_artist", "left(found_artists, length(asked_artist))"
        ),
        "mix_agrees": "asked_mix = found_mix",
        "editorial": "verdict = 'editorial'",
        "odd_url": "verdict IN ('emulation', 'not_lyrics')",
        "passes_guards": f"verdict = '{PASSED}'",
        "position": "hit_idx",
    },
)


def score_reviews(
    workspace: Workspace,
    searches: DataFrame,
    reviews: DataFrame,
    holdout_start: datetime = HOLDOUT_START,
) -> PredictionResult:
    """Train on labeled reviews before ``holdout_start`` and score every review from then on."""
    reviewed_hits = materialize(_join_reviews_to_hits(searches, reviews), "reviewed")
    is_holdout = col("reviewed_at") >= holdout_start
    model = HIT_MATCH_CLASSIFIER.train(
        workspace,
        reviewed_hits.filter(~is_holdout & col("is_match").isNotNull()),
        "is_match",
    )
    scored = model.score(reviewed_hits.filter(is_holdout)).select(
        "review_id", *_HIT_KEYS, "is_match", "score"
    )
    scores = workspace.snapshot("review_scores").publish(scored).read()
    return PredictionResult(
        scores, model.report(area_under_roc=area_under_roc(scores, "is_match"))
    )


def rank_hits(
    workspace: Workspace,
    searches: DataFrame,
    reviews: DataFrame,
    holdout_start: datetime = HOLDOUT_START,
) -> PredictionResult:
    """Select the top-scoring hit among each query's latest hits. Guard rules are used as features, not filters."""
    is_holdout = col("reviewed_at") >= holdout_start
    examples = _join_reviews_to_hits(
        searches, reviews.filter(~is_holdout & col("is_match").isNotNull())
    )
    model = HIT_MATCH_CLASSIFIER.train(workspace, examples, "is_match")

    candidates = get_latest_hits(searches, _HIT_FIELDS).dropna(
        subset=["full_title", "url"]
    )
    ranked = (
        model.score(_add_normalized_fields(candidates))
        .groupBy("query")
        .agg(
            expr("int(count(*)) AS candidates"),
            expr("max_by(struct(hit_idx, url), struct(score, -hit_idx)) AS best"),
            expr(f"min_by(url, IF(verdict = '{PASSED}', hit_idx, NULL)) AS guards_url"),
        )
    )
    best_hits = (
        workspace.snapshot("ranked_hits")
        .publish(ranked.select("query", "candidates", "best.*", "guards_url"))
        .read()
    )

    ground_truth = reviews.filter(is_holdout & col("is_match")).selectExpr(
        "query", "url AS right_url"
    )
    evaluated = (
        lookup_join(ground_truth, best_hits, ["query"], "inner")
        .groupBy("query")
        .agg(
            expr("max(int(right_url = url)) AS learned"),
            expr("max(int(right_url <=> guards_url)) AS guards"),
        )
    )
    metrics = evaluated.selectExpr(
        "count(*) AS queries",
        "avg(learned) AS accuracy",
        "avg(guards) AS guards_accuracy",
    )
    return PredictionResult(
        best_hits.drop("guards_url"), model.report(**metrics.first().asDict())
    )


def _join_reviews_to_hits(searches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each review to the latest hit for its query and URL. Unmatched reviews get null features."""
    reviewed_searches = approx_semi_join(
        spread(searches), reviews.select("query"), "query"
    )
    hits = get_all_hits(reviewed_searches, _HIT_FIELDS)
    latest_hits = first_per_key(
        hits, _HIT_KEYS, [desc("fetched_at"), desc("response_id"), "hit_idx"]
    )
    return _add_normalized_fields(lookup_join(reviews, latest_hits, _HIT_KEYS))


def _add_normalized_fields(hits: DataFrame) -> DataFrame:
    """Add the normalized query and hit columns that the features compare."""
    query_title = regexp_extract("query", f"(?s)^(.*(?={TERM_SEPARATOR})|.*)", 1)
    return with_hit_verdicts(hits).withColumns(
        {
            "asked_title": normalize_name(query_title),
            "asked_artist": normalize_name(
                regexp_extract("query", f"(?s)^.*{TERM_SEPARATOR}(.*)", 1)
            ),
            "asked_mix": is_mix(query_title),
            "found_title": normalize_name("title"),
            "found_core": normalize_name(simplify_title("title")),
            "found_artists": normalize_name("artist_names"),
            "found_mix": is_mix(col("title")),
        }
    )
