"""Convert logged chat turns into training texts using only DataFrame functions.

A service that logs the full history on every request produces many snapshots of one conversation. A rolling hash
over the turns identifies every prefix of every conversation. An anti-join then drops conversations whose full
hash matches a proper prefix of another, so only maximal conversations are rendered.

Prefix hashing uses digests. Texts are shuffled once, after a fixed-size Bloom filter prunes superseded snapshots
at scan time. No window or group holds more than two blocks of a conversation's turns, regardless of its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lag,
    lead,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from chartverse.llm.frames import settle, sanitized_text
from chartverse.operators.frames import broadcast_if_small
from chartverse.operators.keyed import semi_join, approx_semi_join, lookup_join

# Sort order for roles that share a turn number. Unlisted roles sort first.
ROLE_ORDER = ("system", "user", "assistant")
UNKNOWN_ROLE = "unknown"

BLOCK_TURNS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``after_role``, text and ``closing``. Defaults to ChatML.

    An *exchange* is a run of turns in ``prompt_roles`` together with the non-prompt turns that follow it.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    prompt_roles: tuple[str, ...] = ("system", "user")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Render the maximal conversations in ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text``, ``trained_spans`` and ``n_parts``; other columns are dropped.
    Each span is the zero-based ``(start, end)`` code point range of a trained role's text, including ``closing``.

    After every ``part_turns`` turns, a conversation is split into a new row at the next exchange boundary. Its
    ``n_parts`` rows are numbered by ``part`` from 0, and no turn is dropped. An exchange may be split only if it is
    longer than ``part_turns``, in which case the next part starts with a copy of its last prompt turn.

    Conversations are deduplicated on their ordered roles and texts, ignoring turn numbers and keeping the lowest id.
    Duplicate rows count once. Turns with the same number are ordered by ``ROLE_ORDER`` and then by content digest,
    and null turn numbers sort last. A null role becomes ``unknown``. Rows with a null ``conv_id`` belong to no
    conversation and are dropped.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", role, sanitized_text().alias("text")
    )
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        array_position(lit(list(ROLE_ORDER)), col("role")).alias("rank"),
        struct(
            xxhash64("role", "text").alias("high"),
            xxhash64("text", "role").alias("low"),
        ).alias("digest"),
        col("role").isin(*template.prompt_roles).alias("prompts"),
    )
    rows = rows.select("conv_id", sort_key.alias("place"), "role", "text")
    prefixes = settle(
        _hash_prefixes(rows.select("conv_id", "place").distinct()), "turn-prefixes"
    )
    maximal = settle(
        _find_maximal_conversations(prefixes).select("conv_id", "state.position"),
        "maximal-conversations",
    )

    # Only turns in long conversations need a part assignment, and there are usually few of them.
    long_conv_turns = semi_join(
        prefixes, maximal.filter(col("position") > part_turns), ["conv_id"]
    )
    turn_parts = settle(_assign_parts(long_conv_turns, part_turns), "turn-parts")
    rows = approx_semi_join(rows, maximal.select("conv_id"), "conv_id")
    parts = (
        lookup_join(rows, broadcast_if_small(turn_parts, "256"), ["conv_id", "place"])
        .groupBy("conv_id", zeroifnull("part").alias("part"))
        .agg(expr("sort_array(collect_set(struct(place, role, text))) AS turns"))
    )
    counts = lookup_join(
        maximal,
        turn_parts.groupBy("conv_id").agg(expr("max(part) + 1 AS n_parts")),
        ["conv_id"],
    )
    part_ids = counts.fillna(1, "n_parts").selectExpr(
        "conv_id", "explode(sequence(0, n_parts - 1)) AS part", "n_parts"
    )
    return _render(parts.join(part_ids, ["conv_id", "part"]), template)


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign a ``part`` to each turn. A prompt repeated across parts gets one row per part.

    Turns are aggregated in blocks of ``part_turns``. Turns before a block's ``cut`` belong to the previous part.
    """
    join_keys = ["conv_id", "block"]
    block_window = Window.partitionBy("conv_id").orderBy("block")
    turns = turns.selectExpr(
        "conv_id", "place", "position", f"(position - 1) div {part_turns} AS block"
    )
    blocks = turns.groupBy(*join_keys).agg(
        expr("collect_list(position) FILTER (WHERE place.prompts) AS prompts"),
        expr(
            "max(struct(position, place)) FILTER (WHERE place.prompts) AS last_prompt"
        ),
        expr("NOT every(place.prompts) AS replies"),
        expr("max(position) + 1 AS end"),
    )
    blocks = blocks.withColumns(
        {
            "earlier": F.max("last_prompt").over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "is_last": lead("block").over(block_window).isNull(),
            "after_replies": lag("replies").over(block_window),
        }
    )
    boundary = "array_min(array_except(prompts, transform(array_append(prompts, earlier.position), p -> p + 1)))"
    cut_expr = f"IF(block = 0, 0, coalesce({boundary}, IF(is_last AND (replies OR after_replies), end, NULL)))"
    blocks = blocks.withColumn("cut", expr(cut_expr))

    turn_parts = lookup_join(turns, blocks.select(*join_keys, "cut"), join_keys)
    turn_parts = turn_parts.selectExpr(
        "conv_id", "place", "IF(position < cut, block - 1, block) AS part"
    )
    blocks_without_prompt = blocks.filter(
        "cut IS NULL AND last_prompt IS NULL AND earlier IS NOT NULL"
    )
    return turn_parts.unionByName(
        blocks_without_prompt.selectExpr("conv_id", "earlier.place", "block AS part")
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Add each turn's one-based ``position`` and ``prefix``, the rolling hash of the conversation up to that turn.

    The hash is a sum of 94-bit hashes of position and content, so billions of turns fit without overflow.
    """
    numbered_turns = _running_sum(
        turns, "position", lit(1), f"place.turn div {BLOCK_TURNS}", "place"
    )
    turn_hash = expr(
        "CAST(xxhash64(position, place.digest.high) AS decimal(19)) * 1073741824"
        " + shiftrightunsigned(xxhash64(position, place.digest.low), 34)"
    )
    return _running_sum(
        numbered_turns, "prefix", turn_hash, f"position div {BLOCK_TURNS}", "position"
    )


def _running_sum(
    turns: DataFrame, sum_col: str, value: Column, block_expr: str, order: str
) -> DataFrame:
    """Add a running sum of ``value`` per conversation: the sum within a block plus the totals of preceding blocks."""
    block_keys = ["conv_id", "block"]
    with_blocks = turns.withColumns({"block": expr(block_expr), sum_col: value})
    block_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("block"))
    preceding_total = F.sum(F.sum(sum_col)).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = with_blocks.withColumn(sum_col, F.sum(sum_col).over(turn_window))
    sums = lookup_join(
        sums,
        with_blocks.groupBy(*block_keys).agg(preceding_total.alias("carried")),
        block_keys,
    )
    return sums.withColumn(sum_col, col(sum_col) + coalesce("carried", lit(0))).drop(
        "block", "carried"
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    full_hashes = prefixes.groupBy("conv_id").agg(
        F.max(struct("position", "prefix")).alias("state")
    )
    proper_prefixes = lookup_join(prefixes, full_hashes, ["conv_id"]).filter(
        "position < state.position"
    )
    prefix_hashes = proper_prefixes.select(
        struct("position", "prefix").alias("state")
    ).distinct()
    return (
        full_hashes.groupBy("state")
        .agg(F.min("conv_id").alias("conv_id"))
        .join(prefix_hashes, "state", "left_anti")
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_body(turn: Column) -> Column:
        return concat(turn.text, lit(template.closing))

    def render_turn(turn: Column) -> Column:
        return concat(
            lit(template.opening),
            turn.role,
            lit(template.after_role),
            render_body(turn),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.length + length(render_turn(turn))
        span = struct(
            (end - length(render_body(turn))).alias("start"), end.alias("end")
        )
        spans = when(
            turn.role == template.trained_role, array_append(acc.spans, span)
        ).otherwise(acc.spans)
        return struct(end.alias("length"), spans.alias("spans"))

    initial_acc = expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans).spans.alias("trained_spans"),
        "n_parts",
    )
