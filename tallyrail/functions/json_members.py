"""Fallback parser for JSON that Spark rejects. Supports duplicate keys and any size or depth.

This module is pickled by value and sent to the executors, so it must not import from ``tallyrail``.
"""

import json
import re

import pyarrow as pa

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_SPACE = r"[ \t\n\r]*+"
_VALUE = re.compile(
    rf"{_SPACE}({_STRING}|{_SCALAR}|\[{_SPACE}\]|\{{{_SPACE}\}}|([\[{{]))"
)
_NAME = re.compile(rf"{_SPACE}({_STRING}){_SPACE}:")
_AFTER_VALUE = re.compile(rf"{_SPACE}([,\]}}]|\Z)")
_BITS = {"int": 32, "bigint": 64}
_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def members(text: str) -> list[tuple[str, slice]] | None:
    """Return each top-level key and its value's slice, or None unless the text is one JSON object."""
    member_spans, bracket_stack, pos = [], [], 0
    while True:
        if bracket_stack and bracket_stack[-1] == "}":
            if not (name := _NAME.match(text, pos)):
                return None
            pos = name.end()
        value = _VALUE.match(text, pos)
        if not value or not (bracket_stack or text[value.start(1)] == "{"):
            return None
        pos = value.end()
        if len(bracket_stack) == 1:
            key, start = json.loads(name[1]), value.start(1)
        if value[2]:
            bracket_stack.append("}" if value[2] == "{" else "]")
            continue
        while True:
            if len(bracket_stack) == 1:
                member_spans.append((key, slice(start, pos)))
            delimiter = _AFTER_VALUE.match(text, pos)
            if not bracket_stack:
                return member_spans if delimiter and not delimiter[1] else None
            if not delimiter or delimiter[1] not in (",", bracket_stack[-1]):
                return None
            pos = delimiter.end()
            if delimiter[1] == ",":
                break
            bracket_stack.pop()


def extract_field_occurrences(texts: pa.Array, fields: dict[str, str]) -> pa.Array:
    """Return one struct per text, listing all non-null values of each field.

    Values of the wrong type appear as None. The struct is null if the text is not a JSON object.
    """
    struct_type = pa.struct(
        [(name, pa.list_(_ARROW_TYPES[kind])) for name, kind in fields.items()]
    )
    rows = []
    for text in texts.cast(pa.binary()).to_pylist():
        text = text and text.decode(errors="replace")
        member_spans = members(text) if text else None
        rows.append(None if member_spans is None else {name: [] for name in fields})
        for name, span in member_spans or ():
            if name in fields and text[span] != "null":
                rows[-1][name].append(_coerce_value(text[span], fields[name]))
    return pa.array(rows, struct_type)


def extract_raw_values(texts: pa.Array, name: str) -> pa.Array:
    """Return the last non-null value of the named field in each text, as verbatim JSON."""
    raw_values = []
    for text in texts.to_pylist():
        occurrences = [
            text[span] for key, span in members(text or "") or () if key == name
        ]
        raw_values.append(
            next((value for value in reversed(occurrences) if value != "null"), None)
        )
    return pa.array(raw_values, pa.string())


def _coerce_value(value: str, kind: str) -> object:
    if kind in _BITS:
        is_integer = re.fullmatch("-?[0-9]{1,19}", value)
        limit = 2 ** (_BITS[kind] - 1)
        return int(value) if is_integer and -limit <= int(value) < limit else None
    if kind in ("string", "timestamp"):
        return _replace_lone_surrogates(json.loads(value)) if value[0] == '"' else None
    if value[0] != "{":
        return None
    entries = {}
    for name, span in members(value):
        entry = _coerce_value(value[span], "string")
        if entry is None and value[span] != "null":
            return None
        name = _replace_lone_surrogates(name)
        entries[name] = entries.get(name) if entry is None else entry
    return list(entries.items())


def _replace_lone_surrogates(text: str) -> str:
    """Replace each unpaired surrogate with a question mark, as Spark does."""
    return text.encode(errors="replace").decode()
