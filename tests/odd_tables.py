"""Small synthetic tables covering nulls, ties, duplicates, extreme values and boundary timestamps.

Values are sampled from short lists, so key and timestamp collisions are frequent. Malformed
payloads are intentional.
"""

import json
from datetime import timedelta, timezone
from random import Random

from tallyrail.functions.times import utc
from tallyrail.model import CONSUMER_GROUPS, NEXT_STATES, STATES, Topic
from tests.support import INT64_MAX, INT64_MIN, as_json

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
ACCOUNTS = [
    *["busy"] * 7,
    *["b", "B", " b", "", "c|d", "clearing_account"],
    *["\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"],
]
CURRENCIES = [*["INR"] * 12, "USD", "inr", "", " ", "EURO"]
AMOUNTS = [
    *[500] * 8,
    7,
    0,
    -1230,
    500_000,
    500_001,
    1_000_000,
    1_000_001,
    INT64_MAX,
    INT64_MIN,
]
AMOUNT_TEXTS = [
    *["25", "25.", ".5", "+5", "-0.05", "-.5", "007.10", f"\t72.1{NO_BREAK_SPACE}"],
    *[
        "",
        " ",
        ".",
        "-",
        "+.5",
        "--5",
        "1.-5",
        "1e2",
        "1,000",
        "1.005",
        "1.2.3",
        "1.a\nb",
    ],
    *[
        "92233720368547758.07",
        "92233720368547758.08",
        "-92233720368547758.08",
        "9" * 50,
    ],
]
ANCHOR_TIMES = [
    *["2025-02-20 10:00"] * 8,
    *[
        "2025-01-31",
        "2025-02-01",
        "2025-02-16",
        "2025-02-18",
        "2025-02-22",
        "2025-02-24 18:30",
    ],
    *["2025-02-25 11:00", "2025-02-25", "2025-02-28", "2025-03-01", "2025-03-07 23:00"],
]
OFFSETS = [
    0,
    0,
    0,
    1e-6,
    -1e-6,
    30,
    60,
    60.000001,
    120,
    300,
    600,
    3600,
    3900,
    86400,
    172800,
]
TOPICS = [
    *[Topic.RECEIVED] * 6,
    Topic.PAYOUTS,
    Topic.PAYOUTS,
    Topic.SETTLED,
    "",
    "odd/topic %41",
]
VALID_TRANSITIONS = [
    (state, target) for state, targets in NEXT_STATES.items() for target in targets
]
INVALID_TRANSITIONS = [
    (None, "VALIDATED"),
    ("FAILED", "CAPTURED"),
    ("captured", "SETTLED"),
    ("X", "X"),
]


class EdgeCaseTables:
    """Generate all input tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.payment_ids = [f"{i:08x}-0000-4000-8000-00000000abcd" for i in range(150)]
        self.batch_ids = [f"batch-{i}" for i in range(45)]
        self.payments = [
            self.payment(payment_id) for payment_id in self.payment_ids[:135]
        ]
        self.batches = [self.batch(batch_id) for batch_id in self.batch_ids[:40]]
        self.outbox = [self.outbox_row(outbox_id) for outbox_id in self.serial_ids(160)]

    def tables(self) -> dict[str, list[dict]]:
        statuses = [
            "active",
            " TRUE\t",
            f"{NO_BREAK_SPACE}1",
            "Disabled",
            "frozen",
            "",
            None,
        ]
        return {
            "payments": self.payments,
            "settlement_batches": self.batches,
            "outbox": self.outbox,
            "accounts": [
                {"account_id": account_id, "status": status}
                for account_id, status in zip(
                    dict.fromkeys(ACCOUNTS), ["enabled", *statuses]
                )
            ],
            "submissions": [self.submission(seq) for seq in self.ids(400)],
            "topic_records": self.with_copies(
                [self.record(row_id) for row_id in self.ids(420)]
            ),
            "ledger_entries": [self.entry(row_id) for row_id in self.serial_ids(260)],
            "state_transitions": [
                self.logged_step(row_id) for row_id in self.serial_ids(260)
            ],
            "transition_requests": self.with_copies(
                [self.request(row_id) for row_id in self.ids(200)]
            ),
            "status_requests": [self.status_request(row_id) for row_id in self.ids(60)],
            "bank_confirmations": self.with_copies(
                [self.bank_line(row_id) for row_id in self.ids(70)]
            ),
            "fraud_reviews": [self.review(row_id) for row_id in self.ids(60)],
        }

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.85 else self.pick(*alternatives)

    def ids(self, count: int) -> list[int]:
        return [INT64_MIN, *self.random.sample(range(-5, 2**40), count - 2), INT64_MAX]

    def serial_ids(self, count: int) -> list[int]:
        """Return IDs with just enough headroom below INT64_MAX for the rows that jobs insert."""
        return [*self.ids(count)[:-1], INT64_MAX - 2000]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=20) + [rows[1]] * 15

    def time(self):
        return utc(self.pick(*ANCHOR_TIMES)) + timedelta(seconds=self.pick(*OFFSETS))

    def payment_id(self) -> str:
        return self.pick(*self.payment_ids[: self.pick(1, 12, 150, 150)])

    def batch_id(self) -> str:
        return self.pick(*self.batch_ids[-self.pick(7, 25) :])

    def money(self) -> dict:
        return {"amount_minor": self.pick(*AMOUNTS), "currency": self.pick(*CURRENCIES)}

    def metadata(self) -> dict | None:
        entries = {
            "card_number": self.mostly(
                f"token-{self.random.randrange(40) ** 2 // 99}", "", None
            ),
            "upi_id": self.mostly("token-1", " ", None),
            "account_age_days": self.pick("0", "0", "00", "30", None),
            "note": 'a "quoted" \\ line\nand \N{SNOWMAN}',
        }
        return self.mostly(entries, None, {}, {"card_number": "only"})

    def payment(self, payment_id: str) -> dict:
        created_at = self.time()
        return self.money() | {
            "payment_id": payment_id,
            "idempotency_key": self.mostly(f"key-{payment_id[:8]}", "booked", "key-1"),
            "source": self.pick("CARD", "CARD", "CARD", "UPI", "WALLET"),
            "external_txn_id": self.pick("x", "x", "y", "", None),
            "account_id": self.pick(*ACCOUNTS),
            "state": self.pick(
                *STATES, "VALIDATED", "SETTLED", "CAPTURED", "CAPTURED", "captured"
            ),
            "schema_version": 1,
            "metadata": self.metadata(),
            "created_at": created_at,
            "updated_at": created_at + timedelta(seconds=abs(self.pick(*OFFSETS))),
        }

    def submission(self, seq: int) -> dict:
        overrides = {
            "amount": self.pick(*AMOUNT_TEXTS),
            self.pick(
                "idempotency_key", "currency", "account_id", "Currency", "state"
            ): (self.pick("", "b", None)),
            self.pick("upi_trx_id", "external_txn_id", "wallet_ref"): self.pick(
                "ref", "", None
            ),
        }
        metadata = self.metadata()
        if metadata:
            metadata |= {
                key: overrides[key] for key in overrides if self.random.random() < 0.3
            }
        return {
            "seq": seq,
            "submitted_at": self.time(),
            "call_id": self.pick(None, 1, 1, 2, seq),
            "idempotency_key": self.pick(
                "storm", "booked", "", None, " ", f"key-{seq % 60}"
            ),
            "source": self.mostly(
                self.pick("CARD", "UPI"), "WALLET", "BANK_TRANSFER", "upi", None
            ),
            "external_txn_id": self.pick("x", "", None),
            "account_id": self.mostly(self.pick(*ACCOUNTS), None),
            "amount_minor": self.mostly(self.pick(*AMOUNTS), None),
            "currency": self.mostly(self.pick(*CURRENCIES), "INR", None),
            "schema_version": self.mostly(1, 1, 2, None),
            "metadata": metadata,
        }

    def batch(self, batch_id: str) -> dict:
        start = utc(self.pick(*ANCHOR_TIMES[:12])) + timedelta(
            seconds=self.pick(0, 0, 0, 60, 3600)
        )
        return {
            "batch_id": batch_id,
            "account_id": self.pick(*ACCOUNTS),
            "currency": self.pick(*CURRENCIES),
            "window_start": start,
            "window_end": start
            + timedelta(seconds=self.pick(3600, 3600, 60, 0, -60, 90000)),
            "total_minor": self.mostly(500, *AMOUNTS),
            "txn_count": self.pick(0, 1, 2),
            "status": self.pick(
                "PENDING", "PENDING", "PAYOUT_SENT", "RECONCILED", "pending"
            ),
            "created_at": self.time(),
        }

    def payload(self, topic: str) -> str:
        tz = timezone(timedelta(minutes=self.pick(0, 330, -720)))
        if topic == Topic.RECEIVED:
            fields = self.mostly(
                self.pick(*self.payments), self.payment(self.payment_id())
            ).copy()
            fields["created_at"] = fields["created_at"].astimezone(tz)
        elif topic == Topic.DEAD_LETTERS:
            fields = {
                "original_topic": self.mostly(Topic.RECEIVED, Topic.SETTLED),
                "original_key": self.pick("busy", "", None, 5),
                "original_payload": self.pick(
                    "{", "", self.damaged(self.payload(Topic.RECEIVED))
                ),
                "error": self.pick(
                    "", f"lost {self.payment_id()}", self.payment_id().upper()
                ),
                "failed_at": self.time().astimezone(tz),
                "consumer_group": self.pick(*CONSUMER_GROUPS),
            }
        else:
            fields = self.batch(self.batch_id()) | {
                "payout_id": f"out-{self.random.randrange(40)}"
            }
        if self.random.random() < 0.3:
            invalid_value = self.pick(
                None, "", 5, "5", 1.0, True, [], {"a": 1}, "2025-02-30", INT64_MAX + 1
            )
            fields[self.pick(*fields)] = invalid_value
        return as_json(**fields)

    def damaged(self, payload: str) -> str:
        pretty_json = json.dumps(json.loads(payload), indent=1)
        malformed = [
            payload[:-9],
            f"{payload} x",
            payload * 2,
            f"[{payload}]",
            f"{payload},1",
        ]
        return self.mostly(
            payload,
            *malformed,
            payload.replace('"', "'"),
            pretty_json,
            "",
            " null",
            "{}",
        )

    def outbox_row(self, outbox_id: int) -> dict:
        topic = self.pick(*TOPICS)
        return {
            "outbox_id": outbox_id,
            "aggregate_id": (
                self.payment_id() if topic == Topic.RECEIVED else self.batch_id()
            ),
            "topic": topic,
            "partition_key": self.pick(*ACCOUNTS),
            "payload": self.mostly(self.payload(topic), "{}"),
            "created_at": self.time(),
            "published_at": self.pick(None, self.time(), self.time()),
        }

    def record(self, record_id: int) -> dict:
        topic = self.pick(*TOPICS, Topic.DEAD_LETTERS, Topic.DEAD_LETTERS)
        new_message = {"topic": topic, "payload": self.payload(topic)}
        message = self.pick(new_message, new_message, self.pick(*self.outbox))
        return {
            "record_id": record_id,
            "topic": message["topic"],
            "partition_no": self.pick(0, 0, 1, 11),
            "record_key": self.pick(*ACCOUNTS, None),
            "payload": (
                None if record_id % 37 == 0 else self.damaged(message["payload"])
            ),
            "appended_at": self.time(),
        }

    def entry(self, entry_id: int) -> dict:
        return self.money() | {
            "entry_id": entry_id,
            "payment_id": self.payment_id(),
            "account": self.pick("clearing_account", self.pick(*ACCOUNTS)),
            "direction": self.mostly(self.pick("DEBIT", "CREDIT"), "debit"),
            "created_at": self.time(),
        }

    def step(self) -> dict:
        return dict(
            zip(
                ("from_state", "to_state"),
                self.mostly(self.pick(*VALID_TRANSITIONS), *INVALID_TRANSITIONS),
            )
        )

    def logged_step(self, transition_id: int) -> dict:
        ids = {"transition_id": transition_id, "payment_id": self.payment_id()}
        return ids | self.step() | {"created_at": self.time()}

    def request(self, request_id: int) -> dict:
        ids = {
            "request_id": request_id,
            "payment_id": self.mostly(self.payment_id(), None, ""),
        }
        return ids | self.step() | {"requested_at": self.time()}

    def status_request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "payment_id": self.pick(
                self.payment_id(), self.payment_id().upper(), "", None, " "
            ),
            "idempotency_key": self.pick("booked", "BOOKED", "key-00000003", "", None),
            "requested_at": self.time(),
        }

    def bank_line(self, confirmation_id: int) -> dict:
        return {
            "confirmation_id": confirmation_id,
            "batch_id": self.pick(
                self.batch_id(), self.batch_id(), self.batch_id(), "", None
            ),
            "account_id": self.mostly("busy", "b", None),
            "currency": self.mostly("INR", "USD", None),
            "amount_minor": self.mostly(500, INT64_MAX, None),
            "confirmed_at": self.time(),
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "payment_id": self.payment_id(),
            "reviewed_by": self.pick("analyst", None),
            "reviewed_at": self.time(),
            "is_fraud": self.pick(True, False, False, False, None),
        }
