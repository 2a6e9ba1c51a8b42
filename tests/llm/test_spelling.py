"""Test spelling variant grouping against a brute-force pairwise comparison. The misspellings are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import duckdb
import pytest
import regex

from chartverse.llm.queries import spelling_variants
from chartverse.llm.queries_sql import SPELLING_VARIANTS_SQL
from chartverse.llm.spelling import count_words, group_variants
from tests.compare import collect_tuples
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_colliding_columns,
)

SCHEMA = "word string, n long"


def one_edit_apart(word, other):
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variants(counts, min_ratio=10):
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return sorted(
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    )


def collect_variants(spark, counts, **options):
    return collect_tuples(
        group_variants(
            with_colliding_columns(spark.createDataFrame(list(counts.items()), SCHEMA)),
            **options,
        )
    )


@pytest.mark.parametrize(("settings", "tile_size"), [({}, 4096), (NO_BROADCASTS, 5)])
def test_dense_vocabulary_matches_brute_force(
    spark, configure, monkeypatch, settings, tile_size
):
    configure(
        settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": str(10 * tile_size)}
    )
    monkeypatch.setattr("chartverse.llm.spelling.BITSETS_AT_ONCE", 10 * tile_size)
    rng = random.Random(0)
    words = {
        "".join(rng.choices("aé😀\0", [5, 5, 2, 1], k=rng.randint(0, 9)))
        for _ in range(2000)
    }
    counts = {
        word: rng.choice([1, 2, 10, 20, 100, 1000, 10_000]) for word in sorted(words)
    }
    assert collect_variants(spark, counts, tile_size=tile_size) == reference_variants(
        counts
    )


def test_handles_bucket_spanning_multiple_bitset_words(spark):
    infixes = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abcde", repeat=length)
    ]
    counts = {f"pre{infix}fix": 1 + i * 37 % 101 for i, infix in enumerate(infixes)}
    assert collect_variants(spark, counts) == reference_variants(counts)


def test_resolves_long_variant_chains_to_root(spark):
    counts = {"a" * length: 2**length for length in range(1, 35)}
    assert {
        root for _, _, root, *_ in collect_variants(spark, counts, min_ratio=2)
    } == {"a" * 34}


def test_handles_ties_ratio_threshold_transpositions_and_long_words(spark):
    long_word = "ab" * 3000
    counts = {
        "colo￿r": 30,
        "colo😀r": 30,
        "colour": 3,
        "gray": 29,
        "grey": 3,
        "form": 500,
        "from": 1,
        long_word: 20,
        long_word[1:]: 2,
        f"{long_word[:4000]}x{long_word[4001:]}": 1,
    }
    actual = collect_variants(spark, counts)
    assert actual == reference_variants(counts)
    assert [row[:2] for row in actual if row[1] and len(row[0]) < 9] == [
        ("colour", "colo￿r")
    ]


def test_sums_duplicates_drops_invalid_rows_and_validates_min_ratio(spark):
    rows = [("cat", 6), ("cat", 4), ("cot", 1), (None, 5), ("cut", None), ("at", 0)]
    assert collect_tuples(
        group_variants(spark.createDataFrame(rows, SCHEMA))
    ) == reference_variants({"cat": 10, "cot": 1})
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(spark.createDataFrame(rows, SCHEMA), min_ratio=1)


@pytest.mark.parametrize("letters", [r"\pL\pM", "À-ÿ"])
def test_counts_words_in_edge_case_and_long_texts(spark, letters):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "Élan élan, ÉLAN—naïve×2",
        "again and " * 600_000 + "last",
    ]
    lowercased = " ".join(text or "" for text in texts).encode().lower().decode()
    expected = Counter(regex.findall(f"[a-z{letters}]+", lowercased))
    docs_df = with_colliding_columns(
        make_docs_df(spark, [(None, text) for text in texts])
    )
    assert dict(collect_tuples(count_words(docs_df, letters))) == expected
    assert dict(
        collect_tuples(count_words(docs_df, letters, min_length=4, min_count=2))
    ) == {"again": 600_000, "Élan": 2}


def test_handles_empty_input(spark):
    assert group_variants(count_words(make_docs_df(spark, []))).collect() == []


def test_sample_documents_match_duckdb(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = sorted(conn.sql(SPELLING_VARIANTS_SQL).fetchall())
    assert any(form for _, form, *_ in expected)
    assert collect_tuples(spelling_variants(spark, sample_dir)) == expected
