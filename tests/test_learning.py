"""Tests for the ML jobs, using synthetic pages and scores."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.ml.classification import RandomForestClassifier

from chartverse.learning.blocks import predict_lyrics
from chartverse.learning.classifier import Classifier, area_under_roc
from chartverse.learning.retries import score_retries
from chartverse.schemas import PAGE
from tests.compare import collect_tuples
from tests.tables import make_df, lyrics_page, notice_page, response

MINUTES_PER_YEAR = 365 * 24 * 60


def test_extraction_handles_renamed_markup(spark, workspace):
    def make_page(url, content, minute=0):
        return response(
            PAGE,
            url,
            f"<h1>Title</h1><div>{content}<div>Buy now</div></div>",
            minute=minute,
        )

    rows = [
        make_page(f"/{n}", lyrics_page("[Coro]" + "<br>La la la" * (2 + n % 5)))
        for n in range(40)
    ]
    rows += [make_page(f"/soon-{n}", notice_page("Coming soon")) for n in range(10)]
    rows += [
        make_page(
            "/renamed",
            "<div data-verse>[Coro]<br>Uno dos<br>Tres cuatro</div>",
            MINUTES_PER_YEAR,
        )
    ]
    rows += [
        make_page("/notice", notice_page("Coming soon"), MINUTES_PER_YEAR),
        response(PAGE, "/blank", None, minute=MINUTES_PER_YEAR),
    ]
    result = predict_lyrics(workspace, make_df(spark, PAGE.table, rows))

    predicted = dict(collect_tuples(result.predictions, "url", "predicted_lyrics"))
    assert predicted == {
        "/renamed": "[Coro]\nUno dos\nTres cuatro",
        "/notice": None,
        "/blank": None,
    }
    (report_path,) = Path(workspace.root).glob("models/lyrics_block/*/report.json")
    assert (
        json.loads(report_path.read_text())["quality"]
        == result.quality
        == {"unrecognized_pages": 3, "gained_text": 1}
    )


def test_retry_scores_have_no_leakage_from_later_fetches(spark, workspace):
    def make_fetch_pair(url, status, minute, retry_lyrics):
        return [
            response(PAGE, url, None, status=status, minute=minute),
            response(PAGE, url, lyrics_page(retry_lyrics), minute=minute + 1),
        ]

    training_rows = [
        row
        for n in range(30)
        for row in make_fetch_pair(f"/{n}", (503, 404)[n % 2], 0, ("text", "")[n % 2])
    ]

    def compute_scores(retry_lyrics):
        rows = (
            training_rows
            + make_fetch_pair("/busy", 503, MINUTES_PER_YEAR, retry_lyrics)
            + make_fetch_pair("/gone", 404, MINUTES_PER_YEAR, retry_lyrics)
        )
        scored_df = score_retries(
            workspace, make_df(spark, PAGE.table, rows)
        ).predictions
        return dict(
            collect_tuples(
                scored_df.filter("page_state = 'http_error'"), "url", "score"
            )
        )

    scores_with_text = compute_scores("text")
    scores_without_text = compute_scores("")
    assert scores_with_text == pytest.approx(scores_without_text)
    assert scores_with_text["/busy"] > 0.8 > 0.2 > scores_with_text["/gone"]


def test_classifier_trains_on_bounded_sample_and_scores_all_rows(
    spark, workspace, monkeypatch
):
    sample_sizes = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, train_df):
        sample_sizes.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    df = spark.range(10_000).selectExpr("id", "id >= 5000 AS is_late")
    model = Classifier("late", {"id": "id"}, max_examples=300).train(
        workspace, df, "is_late"
    )
    # The prior adds one example of each class.
    assert 200 < sample_sizes[0] <= 300 + 2
    assert model.score(df).filter("(score > 0.5) = is_late").count() > 9500


def test_auc_counts_ties_as_half(spark):
    scored_df = spark.sql(
        "VALUES (0.9D, true), (0.5, true), (0.5, false), (0.1, false), (1, NULL) AS rows(score, label)"
    )
    assert area_under_roc(scored_df, "label") == 3.5 / 4
    assert area_under_roc(scored_df.filter("label"), "label") is None
