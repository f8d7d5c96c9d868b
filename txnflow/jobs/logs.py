"""Batch jobs that load raw logs into tables."""

from dataclasses import replace

from pyspark.sql import functions as F

from txnflow.operators.access_logs import parse_access_logs
from txnflow.sources.caching import cached
from txnflow.sources.catalog import LOG_LINES
from txnflow.sources.concurrency import concurrently
from txnflow.sources.log_files import read_log_files
from txnflow.sources.store import Store
from txnflow.sources.table import Table

ACCESS_FIELDS_SCHEMA = (
    "client_ip string, remote_user string, ts timestamp, method string, path string, status int, bytes_sent bigint,"
    " referer string, user_agent string, forwarded_for string, upstream string, response_seconds double, tries int"
)
ACCESS_LOG = Table(
    "access_log",
    f"file_path string, line_no bigint, {ACCESS_FIELDS_SCHEMA}",
    key=LOG_LINES.key,
    dated_by="ts",
)
MALFORMED_LINES = replace(LOG_LINES, name="access_log_unfit_lines")


def import_log_files(source: Store, output: Store) -> None:
    """Append the lines of all log files under the source directory to the log lines table.

    Lines are keyed by file path and line number, so a rerun picks up new files and lines appended to existing ones.
    File names must be stable: import from an archive, not from a directory with active log rotation.
    """
    output.append(LOG_LINES, read_log_files(source.spark, source.root))


def load_access_logs(source: Store, output: Store) -> None:
    """Parse proxy access logs into a typed table partitioned by UTC date, and quarantine malformed lines."""
    with cached(
        parse_access_logs(source.read(LOG_LINES).distinct())
    ) as parsed_df, concurrently(output.spark) as submit:
        submit(output.append, MALFORMED_LINES, parsed_df.filter(F.isnull("ts")))
        submit(output.append, ACCESS_LOG, parsed_df.filter(F.isnotnull("ts")))
