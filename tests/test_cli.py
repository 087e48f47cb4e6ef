"""Tests that run every CLI command against a small store."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyrail import Store, Topics
from tallyrail.cli import main, parser
from tallyrail.cli.commands import COMMANDS
from tallyrail.cli.options import keywords
from tallyrail.functions.times import DAY
from tallyrail.operators.settlement import Schedule
from tallyrail.queries.catalog import QUERIES
from tallyrail.sources.tables import FRAUD_SCORES, SETTLEMENT_BATCHES, TOPIC_RECORDS
from tests.support import (
    as_json,
    at,
    collect_by_key,
    payment,
    submission,
    collect_tuples,
)

AS_OF = "2025-03-08T00:00Z"

# Commands that depend on another command's stored output.
PREREQUISITE_COMMANDS = {
    "classify": ["train-classifier"],
    "record-reviews": ["score-fraud"],
    "flag-overdue": ["stream-payout-matching"],
}


@pytest.fixture(scope="module")
def finished(request, spark, data_root, tmp_path_factory):
    """Run the selected commands and map each to a future holding its output directory."""
    root = tmp_path_factory.mktemp("commands")
    base = data_root / "sf0.001"
    (root / "landing.json").write_text(as_json(**submission(1)))

    def run_command(command):
        output_dir = root / command
        values = {
            name: output_dir / name
            for name in ("store", "topics", "target", "progress", "output")
        }
        values |= {"base": base, "landing": root / "landing.json"}
        values |= {"as-of": AS_OF, "cut-off": "2025-02-20", "tables": "outbox"}
        if command == "query":
            values |= {"store": base, "name": "stuck_payments", "set": f"as_of={AS_OF}"}
        steps = [*PREREQUISITE_COMMANDS.get(command, []), command]
        if any("topics" in COMMANDS[step][1] for step in steps):
            Topics(spark, values["topics"]).add(Store(spark, base).read(TOPIC_RECORDS))
        for step in steps:
            options = [
                f"--{name}={values[name]}"
                for name in COMMANDS[step][1]
                if name in values
            ]
            main([step, *options], spark)
        return output_dir

    selected_commands = [
        item.callspec.params["command"]
        for item in request.session.items
        if "finished" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            command: pool.submit(run_command, command) for command in selected_commands
        }


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_output(finished, command):
    output_dir = finished[command].result()
    written_dirs = {
        path.relative_to(output_dir).parts[0] for path in output_dir.rglob("*.parquet")
    }
    assert written_dirs & {"store", "target", "output"}


def test_options_are_passed_to_job(spark, store_of):
    store = store_of(payments=[payment("p1", 400, state="CAPTURED")])
    schedule = ["--window", "10m", "--offset", "300s", "--buffer", "0s"]
    main(
        [
            "settle",
            "--store",
            store.root.path,
            "--as-of",
            at(900).isoformat(),
            *schedule,
        ],
        spark,
    )
    windows = collect_tuples(
        store.read(SETTLEMENT_BATCHES), "window_start", "window_end"
    )
    assert windows == [(at(300), at(900))]


def test_record_reviews_updates_score_with_latest_review(spark, store_of):
    reviews = [
        {
            "review_id": 1,
            "payment_id": "p1",
            "reviewed_by": "second",
            "reviewed_at": at(90),
        },
        {
            "review_id": 2,
            "payment_id": "p1",
            "reviewed_by": "first",
            "reviewed_at": at(60),
        },
        {
            "review_id": 3,
            "payment_id": "unbooked",
            "reviewed_by": "first",
            "reviewed_at": at(60),
        },
    ]
    store = store_of(payments=[payment("p1"), payment("p2")], fraud_reviews=reviews)
    main(["record-reviews", "--store", store.root.path], spark)
    assert not store.has(FRAUD_SCORES)

    for command in ("score-fraud", "record-reviews"):
        main([command, "--store", store.root.path], spark)
    actual = collect_by_key(
        store.read(FRAUD_SCORES), "payment_id", "reviewed_by", "reviewed_at"
    )
    assert actual == {"p1": ("second", at(90)), "p2": (None, None)}


def test_query_settings_are_parsed_using_default_value_types():
    kwargs = keywords(
        QUERIES["assign_windows"].run, ["as_of=2025-02-10T09:00", "schedule.size=1d"]
    )
    assert kwargs == {"as_of": at(0), "schedule": Schedule(size=DAY)}
    assert keywords(QUERIES["claim_ttl_sweep"].run, ["ttl_seconds=1,2"]) == {
        "ttl_seconds": (1, 2)
    }
    with pytest.raises(SystemExit, match="cannot set as_of"):
        keywords(QUERIES["ledger_balance"].run, ["as_of=2025-02-10"])


def test_invalid_duration_prints_error(capsys):
    with pytest.raises(SystemExit):
        parser().parse_args(["settle", "--store", "books", "--window", "hourly"])
    assert "not a duration" in capsys.readouterr().err
