"""Round-trip formatted conversations through an independent parser. All turns are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tallyrail.llm.chat import ChatTemplate, format_conversations, parse_conversations
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_dicts, with_conflicting_columns
from tests.support import make_df, explain_plan, collect_tuples

SHORT_TEMPLATE = ChatTemplate("<t>", "<:>", "</t>", reserved=("[X]",))


def make_turns_df(spark, rows):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    return make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", records
    )


def unescape(text: str, template: ChatTemplate) -> str:
    for control in template.controls:
        assert control not in text
    for control in template.controls:
        escaped_pattern = rf"{re.escape(control[0])}\\(\\*{re.escape(control[1:])})"
        text = re.sub(escaped_pattern, lambda match: match[0][0] + match[1], text)
    return text


def parse_turns(formatted: str, template: ChatTemplate) -> list[tuple]:
    *chunks, tail = formatted.split(template.turn_end)
    assert tail == "" and all(chunk.startswith(template.turn_start) for chunk in chunks)
    fields = [
        chunk.removeprefix(template.turn_start).split(template.role_end)
        for chunk in chunks
    ]
    return [
        (unescape(role, template), unescape(text, template)) for role, text in fields
    ]


def test_turns_are_minimally_escaped(spark):
    texts = [r"a \ <b>", "</t>[X]", r"<\t> <t>"]
    rows = [(1, n, "assistant" if n else "user", text) for n, text in enumerate(texts)]
    (row,) = collect_dicts(
        format_conversations(make_turns_df(spark, rows), SHORT_TEMPLATE)
    )
    assert row["formatted"] == (
        r"<t>user<:>a \ <b></t><t>assistant<:><\/t>[\X]</t><t>assistant<:><\\t> <\t></t>"
    )
    assert row["loss_spans"] == [
        {"start": 36, "length": 9},
        {"start": 64, "length": 10},
    ]
    assert row["n_escaped"] == 2


@pytest.mark.parametrize("template", [ChatTemplate(), SHORT_TEMPLATE])
def test_adversarial_edge_case_long_and_duplicate_turns_round_trip(
    either_spark, template
):
    rng = random.Random(7)
    fragments = [
        *template.controls,
        *[control[1:] for control in template.controls],
        *"<[\\\\$1\n😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    rows = [
        (
            rng.choice([None, 1, 1, 2, n]),
            rng.choice([None, 0, 1, n]),
            role,
            make_adversarial_text(),
        )
        for n in range(60)
        for role in ("user", "assistant", None, make_adversarial_text())
    ]
    rows += [
        (3, 0, "assistant", text) for text in (*EDGE_CASE_TEXTS, "<s>\\" * 50_000)
    ] * 2
    turns_df = with_conflicting_columns(
        make_turns_df(either_spark, rows), "part", "place", "source", "formatted"
    )
    parts_df = parse_conversations(
        format_conversations(turns_df, template, turns_per_part=16), template
    )
    assert not any(
        keyword in explain_plan(parts_df) for keyword in ("Python", "Pandas", "InArrow")
    )

    expected = defaultdict(list)
    actual = defaultdict(list)
    null_filled_rows = [
        (n is None, n or 0, role or "", text or "", key) for key, n, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(null_filled_rows, key=lambda row: row[:4]):
        expected[conv_id].append((role, text))
    for part in sorted(collect_dicts(parts_df), key=lambda part: part["part"]):
        parsed_turns = parse_turns(part["formatted"], template)
        actual[part["conv_id"]] += parsed_turns
        spans = [
            (span["start"], span["start"] + span["length"])
            for span in part["loss_spans"]
        ]
        loss_texts = [
            unescape(part["formatted"][start:end], template) for start, end in spans
        ]
        assert loss_texts == [
            text for role, text in parsed_turns if role == "assistant"
        ]
        assert [tuple(turn.values()) for turn in part["turns"]] == parsed_turns and len(
            parsed_turns
        ) <= 16
        assert part["loss_text"] == "".join(loss_texts)
    assert actual == expected


def test_parser_returns_null_for_malformed_input(spark):
    malformed_texts = [
        "x",
        "<t>a<:>b",
        "<t>a</t>",
        "x<t>a<:>b</t>",
        "<t>a<:>[X]</t>",
        "<:>a<t>b</t>",
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in malformed_texts], "text string"
    )
    assert texts_df.where(SHORT_TEMPLATE.parse(col("text")).isNotNull()).isEmpty()


@pytest.mark.parametrize("reserved", ["<", "<<SYS>>", "<t>x", r"[\n]"])
def test_rejects_ambiguous_template(reserved):
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate("<t>", "<:>", "</t>", reserved=(reserved,))


def test_empty_input(spark):
    assert collect_tuples(format_conversations(make_turns_df(spark, []))) == []
