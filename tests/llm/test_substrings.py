"""Test substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartverse.llm.automaton import SuffixAutomaton
from chartverse.llm.queries import repeated_passages
from chartverse.llm.routing import (
    BUCKET_BYTES,
    MAX_FAN_OUT,
    WINDOW_DTYPE,
    BucketRouter,
    find_candidate_spans,
)
from chartverse.llm.substrings import (
    AUTOMATON_BYTES_PER_WORD,
    remove_duplicate_substrings,
)
from tests.compare import collect_records, collect_tuples
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    TINY_BATCHES,
    assert_colliding_columns_preserved,
    index_by_id,
    make_docs_df,
    prose,
    sha256,
    stored,
    with_colliding_columns,
)

LETTERS = st.text("abc", max_size=25)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_removal(rows, window_size):
    """Yield the document ID, word count, removed word count and remaining text for each row."""
    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def collect_summaries(df):
    rows = collect_records(df)
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.kept_text)))
        for row in rows
    )


@given(
    st.lists(st.tuples(st.integers(-2, 3), LETTERS), min_size=1),
    LETTERS,
    st.integers(-2, 4),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, doc_id):
    automaton_bytes = SuffixAutomaton.build(
        (source_id, list(letters)) for source_id, letters in passages
    ).to_bytes()
    earlier_text = " ".join(
        letters for source_id, letters in passages if source_id < doc_id
    )
    expected = [
        max(end - start for start in range(end + 1) if text[start:end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(
            SuffixAutomaton.from_bytes(automaton_bytes).matching_statistics(
                text, doc_id
            )
        )
        == expected
    )
    assert len(automaton_bytes) <= AUTOMATON_BYTES_PER_WORD * sum(
        len(letters) + 1 for _, letters in passages
    )


@pytest.mark.parametrize(
    ("settings", "shard_words"), [({}, 50_000), (NO_BROADCASTS | TINY_BATCHES, 40)]
)
def test_highly_repetitive_texts_match_reference(
    spark, configure, settings, shard_words
):
    configure(settings)
    rng = random.Random(0)
    rows = [
        (rng.randint(-50, 200), prose(seed, rng.randint(0, 90), 5))
        for seed in range(120)
    ]
    rows += [
        (201, prose(-1, 1500, 5)),
        (202, f"{prose(-2, 7, 5)} {prose(-1, 1500, 5)}"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        make_docs_df(spark, rows), min_words=6, shard_words=shard_words
    )
    assert collect_summaries(deduplicated_df) == Counter(reference_removal(rows, 6))


def test_removes_maximal_spans_and_preserves_other_whitespace(spark):
    rows = [(1, "a b c"), (2, "d e f"), (3, " x\n\na b\tc d  e f\ny\ta b c\n")]
    last_doc = index_by_id(
        remove_duplicate_substrings(make_docs_df(spark, rows), min_words=3)
    )[3]
    assert last_doc.removed == [{"start": 1, "end": 7}, {"start": 8, "end": 11}]
    assert last_doc.kept_text == " x\n\ny\t"


def test_handles_edge_case_and_long_texts(spark):
    shared_text = prose(1, 13)
    unshared_text = prose(2, 20)
    long_text = prose(0, 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, shared_text),
        (10, shared_text),
        (10, shared_text),
        (11, shared_text.upper()),
        (12, shared_text.rpartition(" ")[0]),
        (13, f"{unshared_text} {unshared_text}"),
        (14, long_text),
        (2**62, f"{long_text} new {shared_text}"),
        (2**62, "short"),
        *((20 + i, "same " * 2000) for i in range(3)),
    ]
    deduplicated_df = remove_duplicate_substrings(
        with_colliding_columns(make_docs_df(spark, rows))
    )
    assert collect_summaries(deduplicated_df) == Counter(reference_removal(rows, 13))
    assert_colliding_columns_preserved(deduplicated_df)


def test_hot_passage_is_distributed_across_sources(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    candidates_df = find_candidate_spans(
        make_docs_df(spark, [(doc_id, prose(0, 13)) for doc_id in range(900)]), 13
    )
    counts_by_source = Counter(
        source_id for (source_id,) in collect_tuples(candidates_df, "source")
    )
    assert counts_by_source.total() == 899 and max(counts_by_source.values()) <= 65


@pytest.mark.parametrize("fan_out", [4, 20])
def test_multi_hop_routing_matches_reference(spark, configure, monkeypatch, fan_out):
    configure(TINY_BATCHES)
    monkeypatch.setattr("chartverse.llm.routing.MAX_FAN_OUT", fan_out)
    monkeypatch.setattr("chartverse.llm.routing.BUCKET_BYTES", 500)
    rows = [(doc_id, f"{prose(doc_id, 40, 4)} {prose(0, 8)}") for doc_id in range(90)]
    assert collect_summaries(
        remove_duplicate_substrings(make_docs_df(spark, rows), min_words=6)
    ) == Counter(reference_removal(rows, 6))


@pytest.mark.parametrize(
    ("corpus_bytes", "hops"), [(10**9, 1), (10**12, 2), (10**14, 2)]
)
def test_batch_fan_out_is_bounded_regardless_of_corpus_size(corpus_bytes, hops):
    windows = np.zeros(600_000, WINDOW_DTYPE)
    router = BucketRouter.at_least(corpus_bytes // BUCKET_BYTES)
    windows["hash"] = np.random.default_rng(0).integers(
        2**64, size=len(windows), dtype=np.uint64
    )
    assert (
        router.hops == hops and 1 <= router.size / (corpus_bytes // BUCKET_BYTES) < 1.01
    )
    for hop in range(hops):
        target_buckets = router.deal(windows, router.size - 1, hop)[
            "bucket"
        ].to_pylist()
        assert (
            len(target_buckets)
            == len(set(target_buckets))
            == router.fan_out
            <= MAX_FAN_OUT
            and max(target_buckets) < router.size
        )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_docs_df(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    rows = [(doc.doc_id, doc.text) for doc in stored(sample_dir, "documents")]
    expected = [
        (*counts, sha256(kept_text))
        for *counts, kept_text in reference_removal(rows, 13)
    ]
    assert collect_tuples(repeated_passages(spark, sample_dir)) == expected
