"""Chat template formatting with round-trip validation, implemented entirely in Spark SQL.

The grammar is ``(turn_start role role_end text turn_end)*``, where neither role nor text contains a
control token. Each turn is rendered, parsed and compared with its source. On a mismatch, it is
retried at the next escaping level:

1. no escaping;
2. insert a backslash after the first character of each control token;
3. also add a backslash to sequences that already look escaped, which always succeeds.

The parser removes one backslash from each escaped token. The concatenated turns are validated
again, and the job fails rather than emit text that does not round-trip.
"""

import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    forall,
    format_string,
    get,
    isnull,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyrail.functions.columns import with_columns_no_pushdown, floor_div
from tallyrail.plans.groups import Groups
from tallyrail.plans.scans import row_number

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus other ``reserved`` control tokens that must not appear unescaped in text."""

    turn_start: str = "<|start_header_id|>"
    role_end: str = "<|end_header_id|>"
    turn_end: str = "<|eot_id|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        # Reject control tokens that could overlap or form across a text boundary.
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            is_prefix = sum(other.startswith(token) for other in self.controls) > 1
            if (
                len(token) < 2
                or "\\" in token
                or first_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the control string {token!r} makes the grammar ambiguous"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def render(self, turn: Column) -> Column:
        """Render a struct of ``role`` and ``text`` with the turn delimiters, without escaping."""
        turn_start, role_end, turn_end = map(
            lit, (self.turn_start, self.role_end, self.turn_end)
        )
        return concat(turn_start, turn["role"], role_end, turn["text"], turn_end)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into unescaped turns, or return null if it does not match the grammar."""

        def parse_chunks(chunks: Column) -> Column:
            parsed = transform(F.slice(chunks, 1, size(chunks) - 1), self._parse_turn)
            return when(element_at(chunks, -1) == "", _let(parsed, null_if_malformed))

        def null_if_malformed(parsed: Column) -> Column:
            return when(forall(parsed, lambda turn: turn.isNotNull()), parsed)

        return _let(split(formatted, re.escape(self.turn_end)), parse_chunks)

    def escape(self, text: Column, include_escaped: bool) -> Column:
        """Insert a backslash into each control token, optionally including already escaped ones."""
        backslashes = r"\\*+" if include_escaped else ""
        return regexp_replace(text, self._opener_before(backslashes), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Remove one backslash from each escaped control token."""
        return regexp_replace(text, self._opener_before(r"\\++") + r"\\", "$1")

    def _parse_turn(self, chunk: Column) -> Column:
        def parse_fields(fields: Column) -> Column:
            role, text = get(fields, 1), get(fields, 2)
            header = concat(lit(self.turn_start), role, lit(self.role_end))
            is_valid = (size(fields) == 3) & chunk.startswith(header)
            return when(is_valid, _turn(self.unescape(role), self.unescape(text)))

        return _let(split(chunk, self._any_control()), parse_fields)

    def _any_control(self) -> str:
        return self._guarded(
            "|".join(f"{prefix}(?:{suffixes})" for prefix, suffixes in self._families())
        )

    def _opener_before(self, backslashes: str) -> str:
        alternatives = [
            f"{prefix}(?={backslashes}(?:{suffixes}))"
            for prefix, suffixes in self._families()
        ]
        return self._guarded("|".join(alternatives))

    def _guarded(self, pattern: str) -> str:
        """Capture ``pattern`` as group 1, with a lookahead to skip non-matching characters quickly."""
        return f"(?=[{''.join(prefix for prefix, _ in self._families())}])({pattern})"

    def _families(self) -> list[tuple[str, str]]:
        """Group control tokens by first character into (prefix, suffix alternation) regex pairs."""
        return [
            (re.escape(prefix), "|".join(re.escape(token[1:]) for token in tokens))
            for prefix, tokens in groupby(sorted(self.controls), lambda token: token[0])
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` and ``n_escaped`` (the escaped turn
    count). Each conversation is one row, unless it exceeds ``turns_per_part`` and is split into parts,
    numbered from 0, that concatenate to the full text. ``loss_spans`` holds the zero-based ``start``
    and the ``length``, in code points, of each ``trained_role`` text.

    Null roles and texts become empty strings, and texts are never truncated. Turns are sorted by turn
    (nulls last), role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Empty input produces empty output. Other columns are ignored.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    normalized = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        make_valid_utf8(role).alias("role"),
        make_valid_utf8(text).alias("text"),
    )
    conversations = Groups.of(normalized, ["conv_id"]).ordered_by(
        "unnumbered", "turn", "role", "text"
    )
    numbered_turns = conversations.with_scans(place=row_number()).rows()
    source = _turn(col("role"), col("text")).alias("source")
    part = floor_div(col("place") - 1, turns_per_part).alias("part")
    parts = numbered_turns.groupBy("conv_id", part).agg(
        sort_array(collect_list(struct("place", source)))["source"].alias("sources")
    )

    parts = with_columns_no_pushdown(
        parts, safe=transform("sources", lambda turn: _escape_turn(turn, template))
    )
    rendered = transform("safe", template.render)
    parts = with_columns_no_pushdown(parts, formatted=array_join(rendered, ""))
    round_trips = template.parse(col("formatted")).eqNullSafe(col("sources"))
    round_trip_error = raise_error(
        format_string("conversation %s does not read back", "conv_id")
    )
    escaped_flags = zip_with(
        "sources", "safe", lambda source, escaped: source != escaped
    )
    return parts.select(
        "conv_id",
        "part",
        when(round_trips, col("formatted"))
        .otherwise(round_trip_error)
        .alias("formatted"),
        _loss_spans(col("safe"), col("sources"), template, trained_role).alias(
            "loss_spans"
        ),
        size(array_remove(escaped_flags, False)).alias("n_escaped"),
    )


def parse_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` and ``loss_text``, the unescaped text covered by ``loss_spans``."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            substring("formatted", span["start"] + 1, span["length"])
        )

    loss_text = array_join(transform("loss_spans", extract_span_text), "")
    return with_columns_no_pushdown(
        parts, turns=template.parse(col("formatted")), loss_text=loss_text
    )


def _escape_turn(turn: Column, template: ChatTemplate) -> Column:
    """Return the least escaped form of the turn that round-trips through the parser."""

    def keep_if_round_trips(candidate: Column) -> Column:
        return when(
            template.parse(template.render(candidate)) == array(turn), candidate
        )

    escaped = [
        _turn(
            template.escape(turn["role"], include_escaped),
            template.escape(turn["text"], include_escaped),
        )
        for include_escaped in (False, True)
    ]
    return coalesce(
        *[_let(candidate, keep_if_round_trips) for candidate in (turn, *escaped)]
    )


def _loss_spans(
    escaped_turns: Column,
    source_turns: Column,
    template: ChatTemplate,
    trained_role: str,
) -> Column:
    def build_spans(lengths: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            end = aggregate(
                F.slice(lengths, 1, index + 1), lit(0), lambda acc, n: acc + n
            )
            length = F.length(turn["text"])
            start = end - len(template.turn_end) - length
            is_trained_role = source_turns[index]["role"] == trained_role
            return when(
                is_trained_role, struct(start.alias("start"), length.alias("length"))
            )

        return F.filter(
            transform(escaped_turns, build_span), lambda span: span.isNotNull()
        )

    return _let(
        transform(escaped_turns, lambda turn: F.length(template.render(turn))),
        build_spans,
    )


def _turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _let(value: Column, body) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
