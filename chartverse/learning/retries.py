"""Train a classifier to predict whether retrying a page without lyrics will succeed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from chartverse.learning.classifier import (
    HOLDOUT_START,
    Classifier,
    PredictionResult,
    area_under_roc,
)
from chartverse.operators.frames import spread
from chartverse.operators.ordered import Timeline, count_preceding, last_preceding
from chartverse.operators.pages import read_pages
from chartverse.operators.responses import FETCH_ORDER, HTTP_THROTTLED
from chartverse.scratch import materialize
from chartverse.sources.workspace import Workspace

# Features use only the current and earlier fetches, which avoids target leakage.
RETRY_SUCCESS_CLASSIFIER = Classifier(
    "retry_success",
    {
        "passing_error": f"status IS NULL OR status = {HTTP_THROTTLED} OR status >= 500",
        "not_found": "status <=> 404",
        "unreleased": "page_state = 'unreleased'",
        "empty": "page_state = 'empty'",
        "unrecognized": "page_state = 'unrecognized'",
        "had_text": "earlier_texts > 0",
        "same_as_before": "previous.page_state <=> page_state",
    },
    depth=4,
    min_leaf_rows=5,
)


def score_retries(
    workspace: Workspace, pages: DataFrame, holdout_start: datetime = HOLDOUT_START
) -> PredictionResult:
    """For each fetch without lyrics from ``holdout_start`` on, predict the probability that the next has lyrics.

    Training uses only fetches whose next fetch also occurred before ``holdout_start``.
    """
    examples = _fetches_without_text(pages)
    model = RETRY_SUCCESS_CLASSIFIER.train(
        workspace,
        examples.filter(col("next_fetched_at") < holdout_start),
        "next_has_text",
    )
    scored = model.score(examples.filter(col("fetched_at") >= holdout_start))
    columns = ["response_id", "url", "page_state", "next_has_text", "score"]
    scores = workspace.snapshot("retry_scores").publish(scored.select(*columns)).read()
    return PredictionResult(
        scores, model.report(area_under_roc=area_under_roc(scores, "next_has_text"))
    )


def _fetches_without_text(pages: DataFrame) -> DataFrame:
    """Return each fetch without lyrics, with features from earlier fetches and the outcome of the next one."""
    parsed = read_pages(spread(pages)).selectExpr(
        "url", *FETCH_ORDER, "status", "page_state", "lyrics IS NOT NULL AS has_text"
    )
    timeline = (
        Timeline(parsed.distinct(), ["url"], FETCH_ORDER)
        .sliced()
        .look_back(
            previous=last_preceding(struct("response_id", "page_state")),
            earlier_texts=count_preceding(col("has_text")),
        )
    )
    fetches = materialize(timeline.rows, "fetches")
    next_fetches = fetches.filter("previous IS NOT NULL").selectExpr(
        "previous.response_id",
        "has_text AS next_has_text",
        "fetched_at AS next_fetched_at",
    )
    return fetches.filter("NOT has_text").join(next_fetches, "response_id", "left")
