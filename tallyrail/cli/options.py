"""Shared CLI options and the context that builds job dependencies from them."""

import re
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.times import utc
from tallyrail.jobs.consumers import Consumer, standard_consumers
from tallyrail.jobs.payments import SENSITIVE_ENTRIES
from tallyrail.model import CONSUMER_GROUPS, TOPIC_PARTITIONS
from tallyrail.operators.dead_letters import ReplayFilter
from tallyrail.operators.fraud import FraudRules
from tallyrail.operators.intake import IntakePolicy
from tallyrail.operators.settlement import Schedule
from tallyrail.operators.validate import standard_rules
from tallyrail.queries.catalog import QUERIES
from tallyrail.sources.feeds import read_feed, stream_feed
from tallyrail.sources.kafka import KafkaTopics
from tallyrail.sources.store import Store
from tallyrail.sources.tables import ALL_TABLES, Table
from tallyrail.sources.topics import Topics
from tallyrail.streaming.partitions import STEP_ROWS
from tallyrail.streaming.runner import StreamRunner
from tallyrail.streaming.settlement import EVERY_MINUTE

_KAFKA = "kafka://"
_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``200ms``, ``300s``, ``5m``, ``1h`` or ``7d``."""
    match = re.fullmatch(r"([0-9]+)(ms|[smhd])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a duration such as 300s, 5m or 1h")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def partition_count(text: str) -> tuple[str, int]:
    """Parse a topic and its partition count, such as ``payments.dlq=3``."""
    match = re.fullmatch(r"(.*)=([1-9][0-9]*)", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not of the form TOPIC=COUNT")
    return match[1], int(match[2])


def keywords(func: Callable, overrides: Sequence[str]) -> dict[str, object]:
    """Return a function's keyword-only defaults with ``NAME=VALUE`` overrides applied.

    Each value is parsed as the type of its default, and tuple values are comma-separated.
    ``NAME.FIELD`` overrides one field of a dataclass, such as the fraud rules or a schedule.
    """
    kwargs = dict(func.__kwdefaults__ or {})
    for override in overrides:
        path, _, text = override.partition("=")
        name, _, field = path.partition(".")
        try:
            current = kwargs[name]
            if is_dataclass(current):
                kwargs[name] = replace(
                    current,
                    **{field: _parse_like_default(getattr(current, field), text)},
                )
            else:
                kwargs[name] = _parse_like_default(current, text)
        except (ArgumentTypeError, AttributeError, KeyError, ValueError) as error:
            raise SystemExit(
                f"cannot set {override}; the settings are {kwargs}"
            ) from error
    return kwargs


def _parse_like_default(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(_parse_like_default(default[0], part) for part in text.split(","))
    parsers = {datetime: utc, date: date.fromisoformat, timedelta: duration}
    return parsers.get(type(default), type(default))(text)


def _duration_option(default: timedelta | None, description: str) -> dict:
    suffix = "" if default is None else f" (default {default.total_seconds():g}s)"
    return {"type": duration, "default": default, "help": description + suffix}


_RULE_OPTIONS = {
    field.name.replace("_", "-"): {
        "type": duration if field.type is timedelta else field.type,
        "default": field.default,
        "help": f"fraud rule setting (default {field.default})",
    }
    for field in fields(FraudRules)
}

OPTIONS = {
    "store": {"required": True, "help": "folder of the tables"},
    "base": {"help": "a store to continue from without changing it"},
    "topics": {"required": True, "help": f"folder of the topics, or {_KAFKA}HOST:PORT"},
    "input": {"help": "Parquet feed to read instead of the store's table or the topic"},
    "output": {"help": "new folder for the result"},
    "target": {"required": True, "help": "folder to write to"},
    "landing": {"required": True, "help": "folder of JSON lines"},
    "progress": {
        "required": True,
        "help": "folder for the stream's position and state",
    },
    "every": _duration_option(None, "keep running and look for data this often"),
    "step-bytes": {
        "type": int,
        "help": "take the oldest files up to this size at a time",
    },
    "step-rows": {
        "type": int,
        "default": STEP_ROWS,
        "help": "records to move in one step",
    },
    "horizon": _duration_option(
        StreamRunner.horizon, "how long stored keys stay in state"
    ),
    "expected-keys": {
        "type": int,
        "default": StreamRunner.expected_keys,
        "help": "keys in all history",
    },
    "partitions": {
        "nargs": "+",
        "type": partition_count,
        "default": (),
        "metavar": "TOPIC=COUNT",
    },
    "tick": _duration_option(EVERY_MINUTE.tick, "windows close at multiples of this"),
    "tables": {
        "nargs": "+",
        "choices": ALL_TABLES,
        "required": True,
        "metavar": "TABLE",
    },
    "as-of": {"type": utc, "help": "time of the run (default now)"},
    "key-lifetime": _duration_option(
        IntakePolicy.key_lifetime, "how long a repeat counts as a retry"
    ),
    "no-validation": {
        "action": "store_true",
        "help": "book whatever can be normalized",
    },
    "columns-win": {
        "action": "store_true",
        "help": "do not let metadata replace columns",
    },
    "drop-entries": {
        "nargs": "+",
        "default": (),
        "help": "metadata entries to leave out",
    },
    "redact": {
        "nargs": "+",
        "default": SENSITIVE_ENTRIES,
        "help": "metadata entries to remove",
    },
    "window": _duration_option(Schedule.size, "length of a settlement window"),
    "buffer": _duration_option(Schedule.buffer, "wait after a window's end"),
    "offset": _duration_option(
        Schedule.offset, "start of the windows after midnight UTC"
    ),
    "at-most": {"type": int, "help": "publish only this many of the oldest rows"},
    "consumers": {"nargs": "+", "choices": CONSUMER_GROUPS, "default": CONSUMER_GROUPS},
    "consumer": {"help": "only letters of this consumer group"},
    "error": {"help": "only letters whose error matches this regular expression"},
    "since": {"type": utc, "help": "only from this time on"},
    "before": {"type": utc, "help": "only before this time"},
    "fixes": {"help": "approved rows of dlq-repair, as Parquet"},
    "cut-off": {
        "type": utc,
        "required": True,
        "help": "time between training and scoring",
    },
    "name": {
        "choices": QUERIES,
        "required": True,
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
    "set": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "the query's keywords",
    },
    **_RULE_OPTIONS,
}

STORE_OPTIONS = ("store", "base")
STREAM_OPTIONS = (
    *STORE_OPTIONS,
    "progress",
    "every",
    "as-of",
    "step-bytes",
    "horizon",
    "expected-keys",
)
DEAD_LETTER_OPTIONS = ("consumer", "error", "since", "before", "fixes")
POLICY_OPTIONS = ("key-lifetime", "no-validation", "columns-win", "drop-entries")
SCHEDULE_OPTIONS = ("window", "buffer", "offset")
FRAUD_RULE_OPTIONS = tuple(_RULE_OPTIONS)


@dataclass
class Invocation:
    """The Spark session and parsed arguments for one command."""

    spark: SparkSession
    given: Namespace

    @cached_property
    def store(self) -> Store:
        """The table store, layered over ``--base`` if given."""
        if self.given.base:
            return Store(
                self.spark,
                self.given.store,
                Store.existing(self.spark, self.given.base),
            )
        return Store.existing(self.spark, self.given.store)

    @cached_property
    def topics(self) -> Topics | KafkaTopics:
        """The topic backend, either file-based or Kafka."""
        if self.given.topics.startswith(_KAFKA):
            return KafkaTopics(self.spark, self.given.topics.removeprefix(_KAFKA))
        return Topics(self.spark, self.given.topics)

    @cached_property
    def as_of(self) -> datetime:
        """The run timestamp: ``--as-of`` if given, otherwise the current time."""
        return self.given.as_of or datetime.now(UTC)

    @property
    def runner(self) -> StreamRunner:
        """The runner that starts this command's streaming queries."""
        args = self.given
        state_settings = args.horizon, args.expected_keys
        return StreamRunner(
            self.store, args.progress, args.every, args.as_of, *state_settings
        )

    @property
    def selection(self) -> ReplayFilter:
        """The filter that selects which dead letters to replay."""
        return ReplayFilter(
            self.given.consumer, self.given.error, self.given.since, self.given.before
        )

    @property
    def fixes(self) -> DataFrame | None:
        """The approved dead-letter repairs, or None if ``--fixes`` is not set."""
        return self.spark.read.parquet(self.given.fixes) if self.given.fixes else None

    @property
    def partitions(self) -> dict[str, int]:
        """The partition count for each topic."""
        return TOPIC_PARTITIONS | dict(self.given.partitions)

    @property
    def policy(self) -> IntakePolicy:
        """The intake policy."""
        return IntakePolicy(
            rules=list if self.given.no_validation else standard_rules,
            key_lifetime=self.given.key_lifetime,
            metadata_wins=not self.given.columns_win,
            dropped_entries=tuple(self.given.drop_entries),
        )

    @property
    def rules(self) -> FraudRules:
        """The fraud rules."""
        return FraudRules(
            *[getattr(self.given, field.name) for field in fields(FraudRules)]
        )

    @property
    def schedule(self) -> Schedule:
        """The settlement window schedule."""
        return Schedule(self.given.window, self.given.buffer, self.given.offset)

    @property
    def consumers(self) -> list[Consumer]:
        """The consumers selected by ``--consumers``."""
        all_consumers = standard_consumers(self.rules)
        return [
            consumer
            for consumer in all_consumers
            if consumer.group in self.given.consumers
        ]

    def rows(self, table: Table, topic: str | None = None) -> DataFrame:
        """Read ``--input`` if given, otherwise the topic if given, otherwise the store's table."""
        if self.given.input:
            return read_feed(self.spark, table, self.given.input)
        return self.topics.read(topic) if topic else self.store.read(table)

    def feed(self, table: Table, topic: str | None = None) -> DataFrame:
        """Read the same source as ``rows`` as a streaming DataFrame."""
        max_batch_bytes = self.given.step_bytes
        if self.given.input:
            return stream_feed(self.spark, table, self.given.input, max_batch_bytes)
        return (
            self.topics.stream(topic, max_batch_bytes)
            if topic
            else self.store.stream(table, max_batch_bytes)
        )
