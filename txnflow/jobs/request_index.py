"""Daily index of request events, partitioned by UTC day."""

from txnflow.sources.catalog import REQUEST_EVENTS
from txnflow.sources.store import Store


def index_request_history(source: Store, output: Store) -> None:
    """Append stored request events to the daily index."""
    output.append(REQUEST_EVENTS, source.read(REQUEST_EVENTS))
