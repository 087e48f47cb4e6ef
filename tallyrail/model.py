"""Domain constants for the payment system: rails, states, topics and consumer groups."""

# The payment networks allowed as a submission's source.
RAILS = ("CARD", "UPI", "BANK_TRANSFER", "WALLET")

# The metadata key that identifies the payment instrument, for rails that have one.
INSTRUMENT_ENTRIES = {"CARD": "card_number", "UPI": "upi_id"}

# The ledger account that every payment is credited to, and the two sides of an entry.
CLEARING_ACCOUNT = "clearing_account"
DEBIT = "DEBIT"
CREDIT = "CREDIT"


class State:
    """Payment lifecycle states."""

    RECEIVED = "RECEIVED"
    VALIDATED = "VALIDATED"
    AUTHORIZED = "AUTHORIZED"
    CAPTURED = "CAPTURED"
    SETTLED = "SETTLED"
    RECONCILED = "RECONCILED"
    FAILED = "FAILED"


# Allowed state transitions. FAILED and RECONCILED are terminal.
NEXT_STATES = {
    State.RECEIVED: (State.VALIDATED, State.FAILED),
    State.VALIDATED: (State.AUTHORIZED, State.CAPTURED, State.FAILED),
    State.AUTHORIZED: (State.CAPTURED, State.FAILED),
    State.CAPTURED: (State.SETTLED, State.FAILED),
    State.SETTLED: (State.RECONCILED,),
}
UNPOSTED_STATES = (State.RECEIVED, State.VALIDATED, State.AUTHORIZED)
POSTED_STATES = (State.CAPTURED, State.SETTLED, State.RECONCILED)
BATCHED_STATES = (State.SETTLED, State.RECONCILED)
STATES = (*UNPOSTED_STATES, *POSTED_STATES, State.FAILED)


class BatchStatus:
    """Settlement batch statuses, in lifecycle order."""

    PENDING = "PENDING"
    PAYOUT_SENT = "PAYOUT_SENT"
    RECONCILED = "RECONCILED"


# The status of a payout that has no bank statement line yet and is still within its deadline.
WAITING = "WAITING"


class Topic:
    """The message topics. Every record is JSON, keyed by account."""

    RECEIVED = "payments.received"
    SETTLED = "payments.settled"
    PAYOUTS = "payouts.requested"
    DEAD_LETTERS = "payments.dlq"


TOPICS = (Topic.RECEIVED, Topic.SETTLED, Topic.PAYOUTS, Topic.DEAD_LETTERS)

# Partition count per topic.
TOPIC_PARTITIONS = {
    Topic.RECEIVED: 12,
    Topic.SETTLED: 12,
    Topic.PAYOUTS: 6,
    Topic.DEAD_LETTERS: 3,
}

# Retention period per topic, in days.
TOPIC_RETENTION_DAYS = {Topic.RECEIVED: 7, Topic.SETTLED: 30, Topic.DEAD_LETTERS: 14}


class ConsumerGroup:
    """The consumer groups of the received topic. Each group receives every event."""

    LEDGER = "ledger-consumer"
    FRAUD = "fraud-consumer"
    NOTIFICATION = "notification-consumer"


CONSUMER_GROUPS = (
    ConsumerGroup.LEDGER,
    ConsumerGroup.FRAUD,
    ConsumerGroup.NOTIFICATION,
)

# Maximum attempts per record. Errors known to be permanent are not retried.
MAX_ATTEMPTS = 3
