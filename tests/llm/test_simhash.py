"""Test SimHash deduplication against reference fingerprints and brute-force pairwise Hamming distances."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from chartverse.llm.queries import simhash_near_duplicates
from chartverse.llm.simhash import (
    anchor_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from chartverse.operators.components import connected_components
from tests.compare import collect_tuples
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_docs_df,
    min_component_ids,
    prose,
    stored,
    with_colliding_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def reference_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return zip(
        ids,
        fingerprints,
        min_component_ids(
            ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
        ),
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_anchor_mask_excludes_all_changed_bytes(distance):
    for changed_bytes in combinations(range(8), distance):
        assert any(
            not mask & sum(1 << 8 * byte for byte in changed_bytes)
            for mask in anchor_masks(distance)
        )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(1, 1024), (2, 1024), (2, 16), (3, 64)]
)
def test_connected_components_match_brute_force(spark, distance, block_size):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1]
    for _ in range(900):
        # Restrict half of the bit flips to the lowest bytes to skew the shards whose masks exclude those bytes.
        bits = rng.sample(range(rng.choice([24, 64])), rng.randint(1, 4))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    fingerprints = list(set(fingerprints))
    nodes = [to_signed_int64(fingerprint) for fingerprint in fingerprints]
    component_ids = min_component_ids(
        nodes, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    )
    edges_df = link_fingerprints(
        spark.createDataFrame(zip(nodes), "fingerprint long"), distance, block_size
    )
    assert collect_tuples(connected_components(edges_df)) == sorted(
        pair for pair in zip(nodes, component_ids) if pair[0] != pair[1]
    )


def test_edge_case_rows_match_reference(spark):
    long_text = prose(0, 30_000)
    rows = [
        (None, "one"),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "two words"),
        (9, "two words"),
        (10, long_text),
        (11, long_text + " x"),
    ]
    groups_df = near_duplicate_groups(with_colliding_columns(make_docs_df(spark, rows)))
    expected = [
        (doc_id, to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert (
        collect_tuples(groups_df, "doc_id", "fingerprint", "component_id") == expected
    )
    assert [row[2] for row in expected] == [3, 0, 0, 0, 3, 4, 5, 6, 7, 4, 4, 10, 10]


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_deduplication_keeps_one_row_per_group(
    spark, configure, monkeypatch, filter_words
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr("chartverse.operators.keyed._FILTER_WORDS", filter_words)
    unique_rows = [(1000 + seed, prose(seed, 20)) for seed in range(300)]
    rows = [
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (6, "A"),
        (5, "b"),
        (None, "c"),
        (None, "c"),
        (8, ""),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(
            make_docs_df(
                spark, rows + unique_rows + [(9 + n, "hot") for n in range(500)]
            )
        )
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (5, "a"),
        (5, "b"),
        (7, None),
        (9, "hot"),
        *unique_rows,
    ]
    assert_colliding_columns_preserved(deduplicated_df)


def test_texts_are_shuffled_once(spark, sample_dir, configure, capsys):
    configure(NO_BROADCASTS)
    drop_near_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain(
        "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*row#", capsys.readouterr().out)) == 1


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    groups = reference_groups(
        [(doc.doc_id, doc.text) for doc in stored(sample_dir, "documents")]
    )
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    )
    assert collect_tuples(simhash_near_duplicates(spark, sample_dir)) == expected
