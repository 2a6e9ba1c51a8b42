"""Test that saved models reproduce the fitted models' results after scratch table cleanup. All text is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from chartverse.llm.class_ngrams import (
    BROADCAST_WORD_BYTES,
    ClassModel,
    ClusteringConfig,
    fit_class_model,
    score_texts,
)
from chartverse.llm.language import LanguageModel, fit_languages, identify_languages
from chartverse.llm.saved_models import SavedModel
from chartverse.llm.whitening import (
    QuantizationGrid,
    WhiteningModel,
    fit_whitening,
    whiten,
)
from chartverse.scratch import temporary_scratch
from tests.compare import assert_same_rows, collect_records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, prose

LABELLED_TEXTS = [
    ("the cat and the dog walk through the garden", "en"),
    ("der Hund und die schöne Katze gehen", "de"),
]


@pytest.mark.parametrize("labelled", [LABELLED_TEXTS, []], ids=["labelled", "empty"])
def test_loaded_language_model_matches_fitted_regardless_of_max_entries(
    spark, tmp_path, labelled
):
    docs_df = make_docs_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "the cats walked", "die Hunde und Katzen"])
    )
    with temporary_scratch(spark):
        fitted = fit_languages(
            spark.createDataFrame(labelled, "text string, lang string"), longest_ngram=3
        )
        expected = collect_records(identify_languages(docs_df, fitted))
        fitted.save(spark, str(tmp_path))
    for max_entries in (10_000, 20):
        loaded = LanguageModel.load(spark, str(tmp_path), max_entries)
        assert loaded.all_held == (max_entries > 20 or not labelled)
        assert_same_rows(
            collect_records(identify_languages(docs_df, loaded)),
            expected,
            list(expected[0]),
        )


@pytest.mark.parametrize("texts", [6, 0], ids=["trained", "empty"])
def test_loaded_class_model_matches_fitted_with_lower_broadcast_limit(
    spark, tmp_path, configure, texts
):
    training_df = make_docs_df(
        spark, [(seed, prose(seed, 60, vocabulary=30)) for seed in range(texts)]
    )
    docs_df = make_docs_df(
        spark, enumerate([*EDGE_CASE_TEXTS, prose(9, 80, vocabulary=40)])
    )
    with temporary_scratch(spark):
        fitted = fit_class_model(
            training_df, clustering=ClusteringConfig(classes=6, core_words=12)
        )
        expected = collect_records(score_texts(docs_df, fitted))
        fitted.save(spark, str(tmp_path))
    configure({"spark.chartverse.maxBroadcastBytes": str(5 * BROADCAST_WORD_BYTES)})
    loaded = ClassModel.load(spark, str(tmp_path))
    assert len(loaded.lexicon.held) == (5 if texts else 0)
    assert_same_rows(
        collect_records(score_texts(docs_df, loaded)), expected, list(expected[0])
    )


@pytest.mark.parametrize("count", [20, 0], ids=["fitted", "empty"])
def test_whitening_model_round_trips_exactly(spark, tmp_path, count):
    rows = enumerate(np.random.default_rng(0).normal(size=(count, 4)).tolist())
    embeddings_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)
    fitted = fit_whitening(
        embeddings_df, components=3, grid=QuantizationGrid(scale=1024, offset=7)
    )
    fitted.save(spark, tmp_path.as_uri())
    loaded = WhiteningModel.load(spark, tmp_path.as_uri())
    assert loaded.grid == fitted.grid and np.array_equal(
        loaded.covariance, fitted.covariance
    )
    assert collect_tuples(whiten(embeddings_df, loaded)) == collect_tuples(
        whiten(embeddings_df, fitted)
    )


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    SavedModel("toy", {"edition": 1}).write(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        SavedModel("toy", {"edition": 2}).write(spark, str(tmp_path))
    assert SavedModel.read(spark, str(tmp_path), "toy").values == {"edition": 1}
    with pytest.raises(ValueError, match="not a language model"):
        LanguageModel.load(spark, str(tmp_path))


def test_partially_written_model_cannot_be_loaded(spark, tmp_path):
    tables = {
        "whole": spark.range(2),
        "broken": spark.range(1).selectExpr("int(raise_error('lost')) AS id"),
    }
    with pytest.raises(Exception, match="lost"):
        SavedModel("toy", {}, tables=tables).write(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no complete model"):
        SavedModel.read(spark, str(tmp_path), "toy")
