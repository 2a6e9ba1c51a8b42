"""Find benchmark passages in training texts using a positional inverted index.

Each sliding window of ``window`` words in a benchmark item is a search phrase; a shorter item is a single phrase.
Phrases are kept in a DataFrame, so the number of passes over the index is small and independent of benchmark size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zeroifnull

from chartverse.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)
from chartverse.llm.frames import map_texts, settle, unnest_rows, nest_rows
from chartverse.llm.postings import PositionalIndex, split_terms
from chartverse.operators.keyed import sparse_lookup_join
from chartverse.scratch import scratch_path

DOCUMENT_KEYS = ["segment", "place"]


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Search for each benchmark item's ``text``. Return one row per indexed row, including duplicate and null ids.

    ``matches`` lists ``(start, end, item_id, exact)`` with zero-based word offsets (end exclusive) and overlapping
    windows merged. A proximity match has a window's words in order with up to ``slop`` other words between them.
    ``n_hit`` counts the words, out of ``n_words``, covered by exact matches, and ``item_ids`` lists the ids of those
    items as sorted strings. ``near_item_ids`` lists the items that have only proximity matches.

    Items with no words never match. Items with a null id count towards ``n_hit`` but are omitted from the id lists,
    and duplicate items count once. ``doc_id`` is the only input column returned.
    """
    windows = _build_benchmark_windows(benchmark, window)
    doc_matches = _merge_matches_by_document(
        index.search(windows, slop).join(windows, "phrase")
    )
    # Matches are sorted by start, so each one adds only the words past the maximum end offset so far.
    coverage_expr = """aggregate(
        filter(matches, m -> m.exact),
        struct(0L AS words, 0L AS reach),
        (so_far, m) -> struct(
            so_far.words + greatest(0, m.end - greatest(m.start, so_far.reach)) AS words,
            greatest(so_far.reach, m.end) AS reach
        )
    ).words"""
    item_ids_template = (
        "sort_array(array_distinct(array_compact(filter(matches, m -> {}).item_id)))"
    )
    return (
        index.documents()
        .join(doc_matches, DOCUMENT_KEYS, "left")
        .selectExpr("doc_id", "n_words", "coalesce(matches, array()) AS matches")
        .selectExpr(
            "*",
            f"{coverage_expr} AS n_hit",
            f"{item_ids_template.format('m.exact')} AS item_ids",
        )
        .withColumn(
            "near_item_ids",
            expr(f"array_except({item_ids_template.format('NOT m.exact')}, item_ids)"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows with an exact benchmark match and return the rest unchanged.

    Rows that share a ``doc_id``, including a null one, are kept or dropped together.
    """
    index = PositionalIndex.build(docs, scratch_path(docs.sparkSession, "postings"))
    hits = (
        index.search(_build_benchmark_windows(benchmark, window))
        .select(DOCUMENT_KEYS)
        .distinct()
    )
    contaminated_ids = settle(
        index.documents().join(hits, DOCUMENT_KEYS).select("doc_id").distinct(),
        "contaminated",
    )
    return unnest_rows(
        sparse_lookup_join(
            nest_rows(docs, "doc_id"), contaminated_ids, ["doc_id"], "64", "left_anti"
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), "text")
    return settle(
        map_texts(
            items,
            partial(_extract_phrases, window=window),
            "item_id string, phrase string",
        ),
        "windows",
    )


def _extract_phrases(items: pa.RecordBatch, window: int) -> pa.Table:
    words = split_terms(items["text"])
    window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    item_indices = sizes_to_run_ids(window_counts)
    lengths = np.minimum(words.counts, window)[item_indices]
    terms = words.vocabulary.take(
        words.ids[
            concat_ranges(concat_ranges(words.offsets[:-1], window_counts), lengths)
        ]
    )
    phrases = pc.binary_join(list_array(sizes_to_offsets(lengths), terms), " ")
    windows = pa.table(
        {"item_id": items["item_id"].take(item_indices), "phrase": phrases}
    )
    return windows.group_by(windows.column_names, use_threads=False).aggregate([])


def _merge_matches_by_document(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches with the same ``item_id`` and ``exact`` flag into a sorted list per document."""
    group_keys = [*DOCUMENT_KEYS, "item_id", "exact"]
    match_window = Window.partitionBy(*group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") >= zeroifnull(prev_max_end), col("start"))
    return (
        matches.drop("phrase")
        .repartition(*DOCUMENT_KEYS)
        .withColumn("opening", span_start)
        .withColumn("start", F.max("opening").over(match_window))
        .groupBy(*group_keys, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            expr(
                "sort_array(collect_list(struct(start, end, item_id, exact))) AS matches"
            )
        )
    )
