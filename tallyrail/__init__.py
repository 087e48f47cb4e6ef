"""Payment intake, ledger, fraud scoring and settlement as Spark jobs."""

from tallyrail.session import build_session
from tallyrail.sources.store import Store
from tallyrail.sources.topics import Topics

__all__ = ["Store", "Topics", "build_session"]
