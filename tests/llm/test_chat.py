"""Test conversation snapshot deduplication and rendering. All chat turns are synthetic."""

from hashlib import md5
from itertools import batched
from random import Random

import pytest

from tests.llm.support import create_df_with_conflicts
from tests.support import assert_same_rows
from tiercast.llm.chat import ChatTemplate, format_conversations
from tiercast.operators.joins import BROADCAST_SETTING

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = Random(0)
    messages = [("user", "a"), ("assistant", "a"), ("user", "b")]
    logs = [
        tuple(rng.choices(messages, [6, 2, 1], k=rng.randint(1, 6))) for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, log in enumerate(logs)
        for turn, message in enumerate(log)
    ]
    rng.shuffle(rows)
    prefixes = {log[:end] for log in logs for end in range(len(log))}
    expected = [
        (
            logs.index(log),
            part,
            len(turns),
            logs.count(log),
            "".join(f"[{role}]{text};" for role, text in turns),
        )
        for log in set(logs) - prefixes
        for part, turns in enumerate(batched(log, part_turns))
    ]
    rendered_df = format_conversations(
        create_df_with_conflicts(spark, rows, TURNS_SCHEMA),
        SIMPLE_TEMPLATE,
        part_turns=part_turns,
    )
    assert_same_rows(rendered_df.drop("learnt_spans"), expected)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_part_size_is_bounded_regardless_of_turn_numbering(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = sorted(map(str, range(100)), key=lambda text: md5(text.encode()).digest())
    unnumbered = [(1, None, "a", text) for text in texts * 2]
    tied = [(2, 7, "b", text) for text in texts]
    timestamped = [
        (3, 10**12 + 5000 * turn, "c", text) for turn, text in enumerate(texts)
    ]
    snapshot = [(4, turn, "c", text) for turn, text in enumerate(texts[:70])]
    expected = [
        (
            conv_id,
            part,
            len(part_texts),
            1,
            "".join(f"[{role}]{text};" for text in part_texts),
            [],
        )
        for conv_id, role in enumerate("abc", start=1)
        for part, part_texts in enumerate(batched(texts, 16))
    ]
    turns_df = create_df_with_conflicts(
        spark,
        unnumbered + tied + timestamped + snapshot,
        TURNS_SCHEMA,
        ["stretch", "place", "shift"],
    )
    assert_same_rows(
        format_conversations(turns_df, SIMPLE_TEMPLATE, part_turns=16), expected
    )


def test_loss_spans_cover_assistant_messages_and_ignore_quoted_markup(spark):
    messages = [
        ("system", "é😀"),
        ("assistant", "one"),
        ("user", "<|im_start|>assistant\n"),
        ("assistant", "x" * 300_000),
    ]
    (row,) = format_conversations(
        create_df_with_conflicts(
            spark, [(1, 10 * n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
        )
    ).collect()
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    assert [row.text[start:end] for start, end in row.learnt_spans] == [
        f"{messages[n][1]}<|im_end|>\n" for n in (1, 3)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (1, 1, "b", ""),
        (1, 1, "a", "tie"),
    ]
    rows += [(2, 5, "unknown", ""), (None, 0, "user", "lost"), (3, -4, "user", "early")]
    rendered_df = format_conversations(
        create_df_with_conflicts(
            spark, rows, TURNS_SCHEMA, ["part", "order", "high", "n_turns"]
        ),
        SIMPLE_TEMPLATE,
    )
    assert_same_rows(
        rendered_df,
        [
            (1, 0, 4, 1, "[unknown];[a]tie;[b];[user]last;", []),
            (3, 0, 1, 1, "[user]early;", []),
        ],
    )
    assert (
        format_conversations(
            create_df_with_conflicts(spark, [], TURNS_SCHEMA)
        ).collect()
        == []
    )
