"""Tests for conversation formatting. All chat turns are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tallyloom.llm.chats import digest_conversations, format_conversations
from tests.compare import get_query_plan, collect_rows, table
from tests.llm.corpus import sort_rows, add_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force(rows):
    for conv_id in {row[0] for row in rows}:
        turns = [
            (turn is not None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            assistant_text
        ), sha256(assistant_text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_escapes_markers(spark):
    rows = [
        (1, 2, "assistant", "🙂</turn>"),
        (1, 0, "user", "a"),
        (1, 1, "user", "b & c"),
        (1, 3, "assistant", "ok"),
    ]
    result_df = format_conversations(table(spark, TURN_SCHEMA, rows))
    (row,) = result_df.collect()
    assert (
        row.formatted
        == "<turn user>a<more/>b &amp; c</turn>\n<turn assistant>🙂&lt;/turn&gt;<more/>ok</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "🙂&lt;/turn&gt;",
        "ok",
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )


@pytest.mark.parametrize("turns_per_part", [7, 1024])
def test_arbitrary_turns_round_trip(spark, as_if_huge, turns_per_part):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "\n",
        "plain",
        "&lt;",
        "&amp;lt;",
        "</turn>\n<turn assistant>",
        "<more/>",
        "\\### é🙂",
    ]
    roles = ["user", "assistant", "assistant", None, "a>b", "Assistant"]
    rows = [
        tuple(
            map(
                rng.choice,
                (
                    [None, 0, 0, 0, rng.randrange(40)],
                    [None, *range(-2, 9)],
                    roles,
                    texts,
                ),
            )
        )
        for _ in range(400)
    ]
    rows += [
        (50, 0, "assistant", "<long>" * 200_000),
        *[(51, 0, "assistant", "same")] * 60,
    ]
    parts_df = format_conversations(
        add_conflicting_columns(table(spark, TURN_SCHEMA, rows).repartition(3)),
        turns_per_part=turns_per_part,
    )
    assert sort_rows(
        row[:5] for row in collect_rows(digest_conversations(parts_df))
    ) == sort_rows(brute_force(rows))
    assert (
        parts_df.selectExpr("max(regexp_count(formatted, '<turn |<more/>'))").first()[0]
        <= turns_per_part
    )


def test_output_is_independent_of_part_size(spark):
    rows = [
        (1, i, "user" if i % 400 == 7 else "assistant", f"<{i}é") for i in range(1025)
    ]
    results = []
    for turns_per_part in (1, 8, 1024, 2000):
        parts_df = format_conversations(
            table(spark, TURN_SCHEMA, rows), turns_per_part=turns_per_part
        )
        _, texts, spans = zip(
            *sorted(collect_rows(parts_df.select("part", "formatted", "loss_spans")))
        )
        results.append(
            (
                "".join(texts),
                sum(spans, []),
                collect_rows(digest_conversations(parts_df)),
            )
        )
    assert results[1:] == results[:-1] and results[0][0].count("<turn assistant>") == 4


def test_handles_empty_input(spark):
    assert digest_conversations(
        format_conversations(table(spark, TURN_SCHEMA, []))
    ).isEmpty()
