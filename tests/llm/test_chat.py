"""Test chat formatting against a brute-force comparison of all conversations. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from chartverse.llm.chat import ChatTemplate, format_conversations
from chartverse.llm.queries import chat_transcripts
from tests.compare import collect_records, collect_tuples
from tests.llm.corpus import NO_BROADCASTS, stored, with_colliding_columns

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(opening="", after_role=":", closing=";")


def reference_transcripts(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id].append((role, text))
    return [
        (
            conv_id,
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns),
        )
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    ]


@pytest.mark.parametrize("filter_is_saturated", [False, True])
def test_deduplicates_prefixes_and_keeps_branches(
    spark, configure, monkeypatch, filter_is_saturated
):
    configure(NO_BROADCASTS)
    if filter_is_saturated:
        monkeypatch.setattr("chartverse.operators.keyed._FILTER_WORDS", 1)
    rng, rows = random.Random(0), []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(-3000, 3000), rng.randint(1, 7)))
        roles = ["user", "assistant"] * 4
        rows += [
            (conv_id, turn, role, rng.choice("ab"))
            for turn, role in zip(turn_numbers, roles)
        ]
    result = format_conversations(spark.createDataFrame(rows + rows[::5], SCHEMA))
    assert collect_tuples(result, "conv_id", "text") == reference_transcripts(rows)


def test_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "assistant", "é😀"),
        (1, 0, "user", "first"),
        (1, 1, None, None),
        (1, 1, "unknown", ""),
        (2, 0, "user", "ab"),
        (3, 0, "usera", "b"),
        (4, 0, "assistant", "x" * 2_000_000),
        (None, 0, "user", "stray"),
    ]
    turns = with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
    result = {
        row.conv_id: row
        for row in collect_records(format_conversations(turns, PLAIN_TEMPLATE))
    }
    assert result.keys() == {1, 2, 3, 4}
    assert result[1].text == "user:first;assistant:é😀;unknown:;user:last;"
    assert [
        result[1].text[span["start"] : span["end"]] for span in result[1].trained_spans
    ] == ["é😀;"]
    assert (result[2].trained_spans, result[4].trained_spans) == (
        [],
        [{"start": 10, "end": 2_000_011}],
    )


def test_long_conversations_are_deduplicated_before_splitting_into_parts(spark):
    def make_turns(conv_id, length, step):
        return [(conv_id, turn * step, "user", str(turn)) for turn in range(length)]

    rows = [
        *make_turns(1, 2100, 1),
        *make_turns(2, 2500, 7),
        *make_turns(3, 2100, 1),
        (3, 2100, "user", "branch"),
    ]
    parts = collect_tuples(
        format_conversations(
            spark.createDataFrame(rows, SCHEMA), PLAIN_TEMPLATE, 1000
        ).drop("trained_spans")
    )
    assert [part[:3] for part in parts] == [
        (2, 0, 1000),
        (2, 1, 1000),
        (2, 2, 500),
        (3, 0, 1000),
        (3, 1, 1000),
        (3, 2, 101),
    ]
    assert "".join(part[3] for part in parts[:3]) == "".join(
        f"user:{turn};" for turn in range(2500)
    )


def test_leading_system_turn_does_not_split_reply_from_prompt(spark):
    rows = [
        (1, turn, role, "")
        for turn, role in enumerate(["system", *["user", "assistant"] * 513])
    ]
    assert collect_tuples(
        format_conversations(spark.createDataFrame(rows, SCHEMA), PLAIN_TEMPLATE),
        "part",
        "n_parts",
        "text",
    ) == [(0, 2, "system:;" + "user:;assistant:;" * 512), (1, 2, "user:;assistant:;")]


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_parts_respect_size_limit_and_keep_exchanges_intact_or_repeat_prompt(
    spark, configure, settings
):
    configure(settings)
    rng, part_size = random.Random(1), 4
    conversations = [
        rng.choices(["system", "user", "assistant", "tool"], [1, 3, 5, 3], k=length)
        for length in range(1, 60)
    ]
    rows = [
        (len(roles), turn, role, f"{len(roles)}.{turn}")
        for roles in conversations
        for turn, role in enumerate(roles)
    ]
    result = collect_records(
        format_conversations(
            spark.createDataFrame(rows, SCHEMA), PLAIN_TEMPLATE, part_size
        ).orderBy("part")
    )
    for roles in conversations:
        conv_rows = [row for row in result if row.conv_id == len(roles)]
        assert [(row.part, row.n_parts) for row in conv_rows] == [
            (part, len(conv_rows)) for part in range(len(conv_rows))
        ]
        parts = [
            [int(turn) for turn in re.findall(r"(\d+);", row.text)] for row in conv_rows
        ]
        assert [*dict.fromkeys(sum(parts, []))] == [*range(len(roles))] and max(
            map(len, parts)
        ) <= 2 * part_size + 1

        turn_kinds = "".join(
            "p" if role in PLAIN_TEMPLATE.prompt_roles else "r" for role in roles
        )
        for exchange in re.finditer("p*r*", turn_kinds):
            assert len(exchange[0]) > part_size or any(
                {*range(*exchange.span())} <= {*part} for part in parts
            )
        for reply in (turn for turn, kind in enumerate(turn_kinds) if kind == "r"):
            [part] = [part for part in parts if reply in part]
            assert turn_kinds.rfind("p", 0, reply) in (-1, *part)


def test_empty_input(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sample_conversations_match_reference_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("chartverse.llm.chat.settle", lambda rows, label: rows)
    result = chat_transcripts(spark, sample_dir)
    rows = [
        (row.conv_id, row.turn, row.role, row.text)
        for row in stored(sample_dir, "conversations")
    ]
    assert collect_tuples(result, "conv_id", "text") == reference_transcripts(rows)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian",
        result._jdf.queryExecution().executedPlan().toString(),
    )
