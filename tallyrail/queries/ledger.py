"""Ledger posting and reporting queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyrail.jobs import ledger as jobs
from tallyrail.operators import ledger
from tallyrail.queries.common import FIRST_DAY, LAST_DAY, SandboxStore, read
from tallyrail.sources.store import Store
from tallyrail.sources.tables import ACCOUNT_BALANCES, LEDGER_ENTRIES, PAYMENTS
from tallyrail.streaming import totals

_LEGS = """
legs AS (
    SELECT *, if(direction = 'DEBIT', amount_minor, 0)::HUGEINT AS debit,
        if(direction = 'CREDIT', amount_minor, 0)::HUGEINT AS credit
    FROM ledger_entries WHERE direction IN ('DEBIT', 'CREDIT'))"""


def ledger_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected debit and credit legs for each booked payment."""
    return ledger.legs(read(spark, data_dir, PAYMENTS))


LEDGER_LEGS_SQL = """
SELECT payment_id, unnest(['DEBIT', 'CREDIT']) AS direction,
    unnest([account_id, 'clearing_account']) AS account, amount_minor, currency, created_at
FROM payments WHERE amount_minor > 0
"""


def post_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the missing legs of all booked payments and return the new ledger entries."""
    store = SandboxStore.of(spark, data_dir).store
    jobs.post_ledger(store)
    return store.added(LEDGER_ENTRIES).select(
        "payment_id", "direction", "account", "amount_minor", "currency", "created_at"
    )


POST_LEDGER_SQL = f"""
SELECT * FROM ({LEDGER_LEGS_SQL}) ANTI JOIN ledger_entries USING (payment_id, direction)
"""


def ledger_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payment's debit and credit legs net to zero."""
    return ledger.check_payment_balances(read(spark, data_dir, LEDGER_ENTRIES))


LEDGER_BALANCE_SQL = f"""
WITH {_LEGS}
SELECT payment_id, currency, count(*) FILTER (direction = 'DEBIT') AS debit_legs,
    count(*) FILTER (direction = 'CREDIT') AS credit_legs,
    TRY_CAST(sum(credit - debit) AS BIGINT) AS net_minor,
    debit_legs = 1 AND credit_legs = 1 AND sum(credit) = sum(debit) AS balanced
FROM legs GROUP BY payment_id, currency
"""


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between ledger entries and booked payments."""
    store = Store.existing(spark, data_dir)
    return ledger.find_posting_mismatches(
        store.read(PAYMENTS), store.read(LEDGER_ENTRIES)
    )


LEDGER_RECONCILIATION_SQL = f"""
WITH {_LEGS}
SELECT payment_id, 'UNKNOWN_PAYMENT' AS fault FROM legs ANTI JOIN payments USING (payment_id)
UNION SELECT payment_id, 'MISSING_LEG' FROM payments LEFT JOIN legs USING (payment_id)
    WHERE state IN ('CAPTURED', 'SETTLED', 'RECONCILED')
    GROUP BY payment_id HAVING count(DISTINCT direction) < 2
UNION SELECT payment_id, 'UNEXPECTED_LEG' FROM payments JOIN legs USING (payment_id)
    WHERE state NOT IN ('CAPTURED', 'SETTLED', 'RECONCILED')
UNION SELECT payment_id, 'WRONG_AMOUNT' FROM payments p JOIN legs l USING (payment_id)
    WHERE p.amount_minor <> l.amount_minor
UNION SELECT payment_id, 'WRONG_CURRENCY' FROM payments p JOIN legs l USING (payment_id)
    WHERE p.currency <> l.currency
UNION SELECT payment_id, 'WRONG_ACCOUNT' FROM payments JOIN legs USING (payment_id)
    WHERE account <> if(direction = 'DEBIT', account_id, 'clearing_account')
"""


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a running-balance statement per ledger account, including the clearing account."""
    return ledger.build_statements(read(spark, data_dir, LEDGER_ENTRIES))


ACCOUNT_STATEMENTS_SQL = f"""
WITH {_LEGS}
SELECT entry_id, account, currency, payment_id, row_number() OVER lines AS line_no,
    TRY_CAST(credit - debit AS BIGINT) AS signed_minor,
    TRY_CAST(sum(credit - debit) OVER lines AS BIGINT) AS balance_minor
FROM legs WINDOW lines AS (PARTITION BY account, currency ORDER BY created_at, entry_id)
"""


def daily_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute daily opening and closing balances, debits and credits per account and currency."""
    return ledger.daily_balances(
        read(spark, data_dir, LEDGER_ENTRIES), first_day, last_day
    )


DAILY_BALANCES_SQL = f"""
WITH {_LEGS}
SELECT account, currency, day,
    TRY_CAST(sum(if(booked_on < day, credit - debit, 0)) AS BIGINT) AS opening_minor,
    TRY_CAST(sum(if(booked_on = day, debit, 0)) AS BIGINT) AS debit_minor,
    TRY_CAST(sum(if(booked_on = day, credit, 0)) AS BIGINT) AS credit_minor,
    TRY_CAST(sum(credit - debit) AS BIGINT) AS closing_minor
FROM (
    SELECT *, created_at::DATE AS booked_on, DATE '2025-02-01' + unnest(range(28))::INT AS day
    FROM legs)
WHERE booked_on <= day GROUP BY account, currency, day
"""


def stream_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger entry stream into a trial balance per account and currency."""
    sandbox = SandboxStore.of(spark, data_dir)
    entries = sandbox.source.stream(LEDGER_ENTRIES)
    totals.stream_account_balances(sandbox.runner, entries).awaitTermination()
    return sandbox.store.read(ACCOUNT_BALANCES)


STREAM_ACCOUNT_BALANCES_SQL = f"""
WITH {_LEGS}
SELECT account, currency, count(*) AS entry_count, TRY_CAST(sum(debit) AS BIGINT) AS debit_minor,
    TRY_CAST(sum(credit) AS BIGINT) AS credit_minor,
    TRY_CAST(sum(credit - debit) AS BIGINT) AS balance_minor, max(created_at) AS last_entry_at
FROM legs GROUP BY account, currency
"""
