"""Command-line interface with one subcommand per job."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyrail.cli.commands import COMMANDS
from tallyrail.cli.options import OPTIONS, Invocation
from tallyrail.session import build_session


def parser() -> ArgumentParser:
    """Build the argument parser for all registered commands."""
    root = ArgumentParser("tallyrail", description="Payment processing jobs on Spark.")
    subparsers = root.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return root


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and write any result to ``--output``, or show its first rows if that is unset."""
    args = parser().parse_args(argv)
    action, _ = COMMANDS[args.command]
    result_df = action(
        Invocation(spark or build_session(f"tallyrail {args.command}"), args)
    )
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=60)
