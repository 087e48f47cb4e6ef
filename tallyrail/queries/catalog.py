"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyrail.queries import (
    consumers,
    estimates,
    fraud,
    intake,
    ledger,
    lifecycle,
    outbox,
    payments,
    payouts,
    settlement,
    topics,
)

AREAS = (
    intake,
    outbox,
    topics,
    consumers,
    lifecycle,
    payments,
    ledger,
    fraud,
    settlement,
    payouts,
    estimates,
)


class Query(NamedTuple):
    """A query function, the first line of its docstring, and its reference SQL, if any."""

    run: Callable[..., DataFrame]
    summary: str
    sql: str | None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


QUERIES = {
    name: Query(
        func, func.__doc__.splitlines()[0], getattr(module, f"{name.upper()}_SQL", None)
    )
    for module in AREAS
    for name, func in vars(module).items()
    if _is_query(func)
}
