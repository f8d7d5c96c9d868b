"""Spark jobs for an event-driven payments backend: ingest, outbox, alerts, audits and service metrics."""

from txnflow.session import build_session
from txnflow.sources.store import Store

__all__ = ["Store", "build_session"]
