"""Test language identification against a reference word-to-character-n-gram backoff model and on held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex

from chartverse.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_confidence,
)
from chartverse.llm.queries import language_id
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    index_by_id,
    make_docs_df,
    stored,
    with_colliding_columns,
)

TRAINING_EXAMPLES = [
    ("the cat and the dog were walking through the garden and the house", "en"),
    ("thinking of nothing, she was singing", "en"),
    ("der Hund und die Katze gehen durch den schönen Garten", "de"),
    ("el perro y el gato — canción del niño", "es"),
    ("unlabelled words teach nothing", None),
    (None, "fr"),
    ("1234", "it"),
]


@pytest.fixture(scope="module", params=[10_000, 60], ids=["all held", "few held"])
def model(spark, request):
    training_df = with_colliding_columns(
        spark.createDataFrame(TRAINING_EXAMPLES, "text string, lang string")
    )
    return fit_languages(training_df, max_entries=request.param)


def split_words(text):
    return regex.findall(r"[\pL\pM]+", text.lower())


def char_ngrams(word, length):
    if length < 2:
        return list(word) if length else [word]
    return [
        f" {word} "[start : start + length] for start in range(len(word) + 3 - length)
    ]


def reference_prediction(text):
    languages = ("en", "de", "es")
    counts = defaultdict(Counter)
    for sample, language in TRAINING_EXAMPLES[:4]:
        for length in range(5):
            counts[language, length].update(
                f for word in split_words(sample) for f in char_ngrams(word, length)
            )
    unseen_prob = 0.1 / max(counter.total() for counter in counts.values())

    def score_word(word, language):
        for length in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in char_ngrams(word, length)
                if any(f in counts[lang, length] for lang in languages)
            ]
            if known_features:
                lang_counts = counts[language, length]
                return fmean(
                    math.log(lang_counts[feature] / lang_counts.total() or unseen_prob)
                    for feature in known_features
                )
        return math.log(unseen_prob)

    likelihoods = {
        lang: math.exp(fmean(score_word(word, lang) for word in split_words(text)))
        for lang in languages
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


def test_known_words_and_all_backoff_levels_match_reference(spark, model):
    texts = [
        "The DOG",
        "Katzengarten",
        "ñ",
        "xöx",
        "talking",
        "nación…perro",
        "the der el",
        "日本語",
        "日本語 und",
    ]
    texts += [text for text, _ in TRAINING_EXAMPLES[:5]]
    result = index_by_id(
        identify_languages(make_docs_df(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        language, score = reference_prediction(text)
        assert (result[doc_id].lang_pred, result[doc_id].score) == (
            language,
            pytest.approx(score),
        ), text


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́ — ½ 😀"]
    result = index_by_id(
        identify_languages(make_docs_df(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        has_letter = bool(regex.search(r"\pL", text or ""))
        assert (
            (result[doc_id].lang_pred != "und")
            == (0 < result[doc_id].score <= 1)
            == has_letter
        )


def test_long_text_is_not_truncated(spark, model):
    docs = make_docs_df(spark, [(1, "the dog " * 300_000 + "der Hund " * 400_000)])
    assert collect_tuples(identify_languages(docs, model), "lang_pred") == [("de",)]


def test_invalid_utf8_bytes_are_not_treated_as_letters(spark, model):
    docs = spark.sql("SELECT string(X'FF64657220C3') AS text")
    assert collect_tuples(identify_languages(docs, model), "lang_pred") == [("de",)]


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    rows = [
        (1, "the dog"),
        (1, "the dog"),
        (None, "der Hund"),
        (2, "日本語"),
        (3, None),
        (4, "42"),
    ]
    filtered_df = filter_by_language_confidence(
        with_colliding_columns(make_docs_df(spark, rows)), model
    )
    assert collect_tuples(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert_colliding_columns_preserved(filtered_df)


def test_empty_inputs(spark, model):
    empty_model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert collect_tuples(
        identify_languages(make_docs_df(spark, [(1, "the")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(make_docs_df(spark, []), model).collect() == []


def test_colliding_columns_are_overwritten_or_preserved(spark, model):
    docs = with_colliding_columns(
        make_docs_df(spark, [(1, "der Hund"), (1, "der Hund"), (None, None)])
    )
    predictions = identify_languages(
        docs.selectExpr("*", "0 AS lang_pred", "1 AS digest", "2 AS begun"), model
    )
    assert collect_tuples(predictions, "lang_pred", "digest", "begun") == [
        ("de", 1, 2),
        ("de", 1, 2),
        ("und", 1, 2),
    ]
    assert_colliding_columns_preserved(predictions, "score")


def test_max_entries_limits_memory_without_changing_predictions(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    full_model, capped_model = (
        fit_languages(docs.filter("doc_id % 2 = 0"), max_entries=limit)
        for limit in (10**7, 2000)
    )
    assert (
        0
        < len(capped_model.scorer.held.gains)
        <= 2000
        < len(full_model.scorer.held.gains)
    )
    expected, actual = (
        index_by_id(identify_languages(docs, fitted).drop("text"))
        for fitted in (full_model, capped_model)
    )
    assert actual == {
        doc_id: pytest.approx(dict(row)) for doc_id, row in expected.items()
    }


def test_held_out_accuracy(spark, sample_dir):
    result = index_by_id(language_id(spark, sample_dir))
    docs = stored(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 4 == 2]
    assert len(result) == len(docs)
    assert {doc.doc_id for doc in held_out} == {
        doc_id for doc_id, row in result.items() if row.held_out
    }
    assert fmean(result[doc.doc_id].lang_pred == doc.lang for doc in held_out) >= 0.98
