"""Remove substrings that appear in an earlier document, using suffix automata over reference shards.

The reference is the text that later documents may duplicate. It is split into shards of bounded size, and a suffix
automaton is built for each shard. Documents are streamed through the automata to compute matching statistics, and
the maximal spans of matches that meet the minimum length are removed.

Probing every shard with every document would take quadratic time, so ``routing`` first determines which segments
need which shard. The automata of the most heavily probed shards are broadcast, as long as they are guaranteed to
fit the broadcast limit. The rest are joined so that they reach only the tasks that need them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    desc,
    expr,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from chartverse.llm.automaton import SuffixAutomaton
from chartverse.llm.frames import (
    MAX_TASKS,
    with_batch_column,
    partition_groups,
    settle,
    unnest_rows,
    sanitized_text,
    nest_rows,
)
from chartverse.llm.routing import find_candidate_spans
from chartverse.operators.frames import (
    get_broadcast_limit,
    with_expensive_column,
    union_by_name,
)
from chartverse.operators.keyed import lookup_join, sparse_lookup_join
from chartverse.session import lend_defaults

TRIMMED_TYPE = pa.struct(
    {
        "kept_text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
    }
)

# Each word adds at most two 24-byte states and three 10-byte transitions to a serialized automaton.
AUTOMATON_BYTES_PER_WORD = 80
MAX_BROADCAST_SHARDS = 1000

# A task streams this multiple of a shard's word count, which amortizes the cost of loading the automaton.
READS_PER_LOAD = 4

# Number of automata built, or probe groups matched, per task. When a join determines the partitioning, tasks have to
# be sized in bytes instead.
GROUPS_PER_TASK = 4
JOIN_TASK_BYTES = 4 << 20


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, shard_words: int = 50_000
) -> DataFrame:
    """Remove every run of at least ``min_words`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input rather than the
    trimmed text. Adds ``kept_text``, ``removed`` (maximal spans as zero-based, end-exclusive word offsets),
    ``n_words`` and ``n_removed``, replacing any input columns with those names. Whitespace following a span is
    removed with it; other whitespace is preserved.

    Passages repeated only within one document are kept. Rows with the same id are not matched against each other,
    and rows with a null id are excluded from matching on both sides. ``shard_words`` controls the automaton size
    and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    candidates = settle(find_candidate_spans(texts, min_words), "routes")
    segments = settle(
        _extract_segments(texts, _assign_shards(candidates, shard_words)), "stretches"
    )
    spans = _match_segments(segments, min_words)

    rows = nest_rows(docs, "doc_id", _text_version())
    rows_with_spans = sparse_lookup_join(
        rows, spans, ["doc_id", "version"], "128 + 32 * size(spans)"
    )
    texts = rows_with_spans.withColumn("text", col("row.text"))
    trimmed = with_batch_column(
        texts, "trimmed", from_arrow_type(TRIMMED_TYPE), _trim_batch, "spans"
    )
    return unnest_rows(
        trimmed, **{field.name: col("trimmed")[field.name] for field in TRIMMED_TYPE}
    )


def _text_version() -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return xxhash64("text").alias("version")


def _assign_shards(candidates: DataFrame, shard_words: int) -> DataFrame:
    """Assign each segment a ``shard``. Probe segments also get a salt, ``share``, which is null for reference segments."""
    source_keys = ["source", "source_part"]
    reference = candidates.groupBy(*source_keys).agg(
        F.min("source_start").alias("start"), F.max("source_end").alias("end")
    )
    n_shards = (
        1
        + reference.selectExpr("coalesce(sum(end - start), 0)").first()[0]
        // shard_words
    )
    shard = pmod(xxhash64(*source_keys), n_shards).alias("shard")

    probes = candidates.select(shard, "doc_id", "start", "end")
    n_salts = expr(f"ceil(sum(end - start) / {READS_PER_LOAD * shard_words}) AS shares")
    probes = lookup_join(probes, probes.groupBy("shard").agg(n_salts), ["shard"])
    probes = probes.withColumn(
        "share", expr("pmod(xxhash64(doc_id, start), shares)")
    ).drop("shares")
    reference = reference.select(shard, col("source").alias("doc_id"), "start", "end")
    return probes.unionByName(reference, allowMissingColumns=True)


def _extract_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    doc_spans = segments.groupBy("doc_id").agg(
        expr("collect_list(struct(shard, share, start, end)) AS cuts")
    )
    matched_texts = sparse_lookup_join(
        texts, settle(doc_spans, "cuts"), ["doc_id"], "64 + 48 * size(cuts)", "inner"
    )
    tokenized = with_expensive_column(
        matched_texts, "words", regexp_extract_all(sanitized_text(), lit(r"\S+"), 0)
    )

    def with_text(span: Column) -> Column:
        return span.withField(
            "text",
            array_join(F.slice("words", span.start + 1, span.end - span.start), " "),
        )

    return tokenized.select(
        "doc_id", _text_version(), transform("cuts", with_text).alias("cuts")
    ).select("doc_id", "version", inline("cuts"))


def _match_segments(segments: DataFrame, min_words: int) -> DataFrame:
    n_shards, n_groups = segments.selectExpr(
        "count(DISTINCT shard)", "count(DISTINCT shard, share)"
    ).first()
    is_broadcast = col("shard").isin(_select_broadcast_shards(segments))
    hot = segments.where(is_broadcast)
    cold = segments.where(~is_broadcast)
    joined_probes = [
        _group_probe_segments(hot, n_groups).join(
            broadcast(_build_automata(hot, n_shards)), "shard"
        ),
        lookup_join(
            _group_probe_segments(cold, n_groups),
            _build_automata(cold, n_shards),
            ["shard"],
            "inner",
        ),
    ]
    match_batches = partial(_match_probe_batches, min_words=min_words)
    spans = union_by_name(joined_probes).mapInArrow(
        match_batches, "doc_id long, version long, start long, end long"
    )
    spans = spans.groupBy("doc_id", "version").agg(
        expr("sort_array(collect_set(array(start, end))) AS spans")
    )
    aqe_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(JOIN_TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            min(n_groups + 1, MAX_TASKS)
        ),
    }
    with lend_defaults(segments.sparkSession, aqe_conf):
        return settle(spans, "repeats")


def _select_broadcast_shards(segments: DataFrame) -> list[int]:
    """Return the most heavily probed shards whose combined automata are guaranteed to fit the broadcast limit."""
    max_bytes = f"octet_length(text) + {AUTOMATON_BYTES_PER_WORD} * (end - start + 1)"
    shard_stats = segments.groupBy("shard").agg(
        expr(f"sum({max_bytes}) FILTER (WHERE share IS NULL) AS bytes"),
        expr("sum(end - start) FILTER (WHERE share IS NOT NULL) AS reads"),
    )
    hot_shards = (
        shard_stats.orderBy(desc("reads"), "shard")
        .limit(MAX_BROADCAST_SHARDS)
        .toArrow()
    )
    within_limit = np.cumsum(hot_shards["bytes"].to_numpy()) < get_broadcast_limit(
        segments.sparkSession
    )
    return hot_shards["shard"].filter(within_limit).to_pylist()


def _build_automata(segments: DataFrame, n_shards: int) -> DataFrame:
    reference = segments.where("share IS NULL").select("shard", "doc_id", "text")
    by_shard = partition_groups(reference, ["shard"], n_shards, GROUPS_PER_TASK)
    return by_shard.applyInArrow(_build_shard_automaton, "shard long, automaton binary")


def _group_probe_segments(segments: DataFrame, n_groups: int) -> DataFrame:
    probe_groups = partition_groups(
        segments.where("share IS NOT NULL"),
        ["shard", "share"],
        n_groups,
        GROUPS_PER_TASK,
    )
    return probe_groups.agg(
        expr("collect_list(struct(doc_id, version, start, text)) AS stretches")
    )


def _build_shard_automaton(rows: pa.Table) -> pa.Table:
    passages = set(zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()))
    automaton = SuffixAutomaton.build(
        (doc_id, text.split(" ")) for doc_id, text in passages
    )
    return pa.table({"shard": rows["shard"][:1], "automaton": [automaton.to_bytes()]})


def _match_probe_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized, segments in zip(batch["automaton"], batch["stretches"]):
            automaton = SuffixAutomaton.from_bytes(serialized.as_py())
            spans = [
                (doc_id, version, offset + start, offset + end)
                for doc_id, version, offset, text in zip(
                    *(field.to_pylist() for field in segments.values.flatten())
                )
                if text
                for start, end in automaton.repeated_spans(
                    text.split(" "), doc_id, min_words
                )
            ]
            columns = np.array(spans, np.int64).reshape(-1, 4).T
            yield pa.record_batch(list(columns), ["doc_id", "version", "start", "end"])


def _trim_batch(texts: pa.Array, found: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_trim_text, texts.cast(pa.binary()).to_pylist(), found.to_pylist())),
        TRIMMED_TYPE,
    )


def _trim_text(text: bytes, spans: list[list[int]] | None) -> tuple:
    if not spans:
        return text, [], len(text.split()), 0
    removed = _merge_spans(spans)
    word_offsets = [word.start() for word in re.finditer(rb"\S+", text)] + [len(text)]
    bounds = [
        0,
        *(word_offsets[word_index] for span in removed for word_index in span),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        kept_text,
        removed,
        len(word_offsets) - 1,
        sum(end - start for start, end in removed),
    )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
