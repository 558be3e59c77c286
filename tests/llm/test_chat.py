"""Tests for chat windows: token budgets, context overlap and lossless round trips. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, length, lit

from promptmeter.llm.chat import DEFAULT_TEMPLATE, format_conversations, loss_texts
from promptmeter.llm.chat_template import Template
from promptmeter.llm.jobs import describe_chats, formatted_chats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table, rows, sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def group_by_conversation(turns):
    conversations = defaultdict(list)
    normalized = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    ]
    for conv_id, _, role, text in sorted(
        normalized, key=lambda row: (row[1] is not None, *row[1:])
    ):
        conversations[conv_id].append((role, text))
    return conversations


def describe_conversations(turns):
    def summarize(messages):
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        return (
            len(messages),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    return {
        conv_id: summarize(messages)
        for conv_id, messages in group_by_conversation(turns).items()
    }


def random_turns():
    rng = Random(3)
    roles = [
        [
            *["system"] * (conv_id % 2),
            *["user", "assistant"] * rng.choice([0, 1, 3, 25]),
        ]
        for conv_id in range(40)
    ]
    return [
        (
            conv_id,
            turn,
            role,
            "w" * rng.choice([0, 1, 3, 8, 15, 30] + [70, 120] * (role != "system")),
        )
        for conv_id, conv_roles in enumerate(roles)
        for turn, role in enumerate(conv_roles)
    ]


def test_escaping_removes_every_control_string_and_is_reversible(table):
    rng = Random(1)
    controls = DEFAULT_TEMPLATE.controls
    fragments = [
        *controls,
        *(control[1:] for control in controls),
        "<",
        "[",
        "\\",
        "\\\\",
        "$0",
        "\n",
        "a",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2_000)
    ] + ["a < b[0] \\n <p>"]
    escaped = DEFAULT_TEMPLATE.escape(col("text"))
    actual = sorted_rows(
        table(enumerate(texts)).select(
            "doc_id", escaped, DEFAULT_TEMPLATE.unescape(escaped)
        )
    )
    assert [restored for _, _, restored in actual] == texts and actual[-1][1] == texts[
        -1
    ]
    assert not any(
        control in escaped_text for _, escaped_text, _ in actual for control in controls
    )


def test_windows_match_hand_computed_example(table):
    messages = [
        ("system", "S"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "😕{/}"),
        ("user", "q3"),
    ]
    turns = table(
        [(1, turn, *message) for turn, message in enumerate(messages)], SCHEMA
    )
    windows = format_conversations(
        turns, 40, 10, Template("{+}", "{:}", "{/}", ()), text_tokens=lit(6)
    )
    first = "{+}system{:}S{/}{+}user{:}q1{/}{+}assistant{:}a1{/}{+}user{:}q2{/}"
    second = "{+}system{:}S{/}{+}user{:}q2{/}{+}assistant{:}😕{\\/}{/}{+}user{:}q3{/}"
    assert rows(windows.orderBy("first_turn")) == [
        (1, 0, first, [{"start": 46, "length": 2}], 0, 40, False),
        (1, 4, second, [{"start": 46, "length": 5}], 2, 40, False),
    ]


@pytest.mark.parametrize("history", [0, 25])
def test_windows_respect_token_budget_and_maximize_history(table, history):
    def count_tokens(messages):
        return sum(len(text) + 4 for _, text in messages)

    windows = format_conversations(
        table(random_turns(), SCHEMA), 100, history, text_tokens=length("text")
    )
    parsed_cols = DEFAULT_TEMPLATE.read_turns(col("text")), loss_texts(
        col("text"), col("loss_spans")
    )
    parsed = windows.select(
        "conv_id", "first_turn", *parsed_cols, "repeated_turns", "tokens", "over_budget"
    )
    conversations = group_by_conversation(random_turns())
    next_turn = defaultdict(int)
    for conv_id, first, turns, targets, num_repeated, tokens, over_budget in rows(
        parsed.orderBy("first_turn")
    ):
        conv, turns = conversations[conv_id], [
            (turn["role"], turn["text"]) for turn in turns
        ]
        system, new_turns = conv[: conv[0][0] == "system"], turns[num_repeated:]
        earliest = first - num_repeated + len(system)
        assert (
            first == next_turn[conv_id]
            and turns == system + conv[earliest : first + len(new_turns)]
        )
        assert targets == [text for role, text in new_turns if role == "assistant"]
        assert (
            tokens == count_tokens(turns)
            and over_budget == (tokens > 100)
            and (not over_budget or len(turns) == len(system) + 1)
        )
        assert count_tokens(conv[earliest:first]) <= history
        if earliest > len(system):
            assert (
                count_tokens(conv[earliest - 1 : first]) > history
                or tokens + count_tokens([conv[earliest - 1]]) > 100
            )
        next_turn[conv_id] += len(new_turns)
    assert next_turn == {conv_id: len(conv) for conv_id, conv in conversations.items()}


def test_blockwise_sums_for_long_conversations_give_same_result(table):
    turns = table(
        [*random_turns(), *[(None, None, "assistant", "again")] * 300], SCHEMA
    )
    assert_same_table(
        format_conversations(turns, 40, 10, turns_per_task=10),
        format_conversations(turns, 40, 10),
    )


def test_edge_case_turns_round_trip(table):
    turns = [
        *[
            (1, turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, *DEFAULT_TEMPLATE.controls])
        ],
        *[
            (2, 0, None, "no role"),
            (2, None, "user", "no turn"),
            (2, 0, "<|im_sep|>\n", "<"),
            (2, 0, "assistant", ""),
        ],
        *[(None, 5, "assistant", "twice")] * 2,
        *[
            (3, turn, role, generate_text(turn, 20_000))
            for turn, role in enumerate(["system", "user", "assistant", "system"])
        ],
        (4, 0, "system", "alone"),
    ]
    actual = describe_chats(
        with_conflicting_columns(
            table(turns, SCHEMA), "tokens", "start", "system", "conversation"
        )
    )
    assert {row[0]: row[1:5] for row in rows(actual)} == describe_conversations(turns)


def test_sample_round_trips_with_one_shuffle_and_no_python_udfs(spark, sample, plan):
    turns = read_stored_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    assert {
        row[0]: row[1:5] for row in rows(formatted_chats(spark, sample))
    } == describe_conversations(turns)
    physical_plan = plan(
        format_conversations(spark.read.parquet(f"{sample}/conversations.parquet")),
        "simple",
    )
    assert physical_plan.count("Exchange") == 1 and "Python" not in physical_plan


def test_parsing_windows_adds_no_shuffle(spark, sample, plan):
    assert plan(formatted_chats(spark, sample), "simple").count("Exchange") == 1


def test_skewed_conversations_round_trip(table):
    turns = [
        *random_turns(),
        *[
            (-7, turn, ("user", "assistant")[turn % 2], f"line {turn}")
            for turn in range(10_050)
        ],
    ]
    actual = rows(describe_chats(table(turns, SCHEMA)))
    assert len(actual) == len(describe_conversations(turns)) and {
        row[0]: row[1:5] for row in actual
    } == describe_conversations(turns)


def test_empty_input_returns_no_rows(table):
    assert rows(describe_chats(table([], SCHEMA))) == []


@pytest.mark.parametrize("end", ["<", "<|im_sep|>", "<a<b>", "<\\>"])
def test_rejects_unescapable_control_strings(end):
    with pytest.raises(ValueError, match="Control strings"):
        Template(end=end)
