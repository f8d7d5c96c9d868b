"""Parsing and analysis of container logs in JSON Lines format, with ``log``, ``stream`` and ``time`` fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json_text import JsonSchema, as_string
from txnflow.functions.text import has_phrase, phrase_tokens
from txnflow.functions.times import iso_instant
from txnflow.operators.ordering import BLOCK_BITS, with_running_aggregates
from txnflow.operators.skew import top_n_per_key

CONTAINER_FOLDER = "containers/"
LOG_ENTRY_SCHEMA = JsonSchema(
    "log string, stream string, time string", typed=("log", "stream")
)

_LEVEL = "(?:ERROR|FATAL|WARN|INFO|DEBUG|TRACE)"
_BEFORE_LEVEL = (
    rf"(?:\[?\d[\d\-/:.,+TZ ]*+\]?)? *+(?:\[(?! *{_LEVEL} *\])[^\]]*\] ++)?\[? *+"
)
_ERROR_ENTRY = (
    rf"(?s)\A{_BEFORE_LEVEL}(ERROR|FATAL)\b[\]:]? *+(?:\d+ --- \[[^\]]*\] *+)?(.*)"
)
_EXCEPTION = r"(?:[a-z_]\w*+\.)++[A-Z][\w$]*+|[\w$.]*(?:Exception|Error|Throwable)"
_TRACE_LINE = rf"\A(?! ++{_LEVEL}\b)(?:[ \t]|\z|Caused by:|(?:{_EXCEPTION})(?::|\z))"


def parse_container_logs(lines: DataFrame) -> DataFrame:
    """Parse the ``lines`` that come from container log files and extract ``container_id`` from the file path."""
    container_id = F.split_part("file_path", F.lit("/"), F.lit(2))
    return parse_entries(
        _filter_container_lines(lines).withColumn("container_id", container_id)
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Add ``parsed``, ``message``, ``log_stream`` and ``ts``. If parsing fails, the message is the raw line."""
    is_parsed = F.isnotnull("log")
    return (
        lines.withColumn("entry", LOG_ENTRY_SCHEMA.parse("line"))
        .withColumn("log", as_string(F.col("entry.log")))
        .select(
            *lines.columns,
            is_parsed.alias("parsed"),
            F.coalesce(F.regexp_replace("log", r"\n\z", ""), "line").alias("message"),
            F.when(is_parsed, as_string(F.col("entry.stream"))).alias("log_stream"),
            F.when(is_parsed, iso_instant(F.col("entry.time"))).alias("ts"),
        )
    )


def with_rotation(files: DataFrame) -> DataFrame:
    """Split ``file_path`` into the active file's ``log_path`` and the rotation index, ``rotations`` (0 if active)."""
    suffix = r"\.(\d{1,9})\z"
    rotations = F.zeroifnull(F.regexp_extract("file_path", suffix, 1).try_cast("int"))
    return files.withColumns(
        {"log_path": F.regexp_replace("file_path", suffix, ""), "rotations": rotations}
    )


def search_phrases(
    lines: DataFrame, phrases: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the latest ``limit`` timestamped log entries whose message contains each phrase, using a single scan.

    A raw line is parsed only if it contains the longest token of a phrase, or a Unicode escape that could encode it.
    """
    prefilter = "|".join(max(phrase_tokens(phrase), key=len) for phrase in phrases)
    messages = parse_container_logs(
        _filter_container_lines(lines).filter(
            F.col("line").rlike(rf"(?iu){prefilter}|\\u")
        )
    )
    matched_phrases = [
        F.when(has_phrase(F.col("message"), phrase), phrase) for phrase in phrases
    ]
    matches = (
        messages.select(
            F.explode(F.array(*matched_phrases)).alias("phrase"),
            "file_path",
            "line_no",
            "ts",
            "message",
        )
        .dropna(subset=["phrase", "ts"])
        .distinct()
    )
    latest = top_n_per_key(
        matches, ["phrase"], [F.desc("ts"), "file_path", "line_no"], limit
    )
    return latest.select("phrase", "position", "file_path", "line_no", "ts", "message")


def group_errors_by_signature(messages: DataFrame) -> DataFrame:
    """Aggregate logged errors by ``signature``: the log level and text, with every number replaced by ``#``.

    The level is the first word after an optional timestamp. Empty lines, indented lines, exception headers and
    ``Caused by:`` lines are treated as the stack trace of the preceding entry, even across a log rotation.
    """
    message = F.col("message")
    in_trace = F.col("in_trace")
    level, text = (
        F.regexp_extract(message, _ERROR_ENTRY, group_index) for group_index in (1, 2)
    )
    lines = (
        with_rotation(messages.filter("parsed"))
        .withColumn("in_trace", message.rlike(_TRACE_LINE))
        .withColumn(
            "signature",
            F.when(
                level != "",
                F.regexp_replace(F.concat_ws(" ", level, text), r"\d+", "#"),
            ),
        )
        .select(
            "log_path",
            "rotations",
            "line_no",
            "container_id",
            "ts",
            in_trace,
            "signature",
        )
        .distinct()
    )
    entry = F.when(~in_trace, F.struct(-F.col("rotations"), "line_no", "signature"))
    block = F.array(-F.col("rotations"), F.shiftright("line_no", BLOCK_BITS))
    return (
        with_running_aggregates(
            lines, ["log_path"], "line_no", block=block, maxima={"entry": entry}
        )
        .groupBy(
            F.when(in_trace, F.col("entry.signature"))
            .otherwise(F.col("signature"))
            .alias("signature")
        )
        .agg(
            F.count_if(~in_trace).alias("errors"),
            F.count_if(in_trace).alias("trace_lines"),
            F.count_distinct("container_id").alias("containers"),
            F.min(F.when(~in_trace, F.col("ts"))).alias("first_seen"),
            F.max(F.when(~in_trace, F.col("ts"))).alias("last_seen"),
        )
        .filter(F.isnotnull("signature"))
    )


def _filter_container_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_path").startswith(CONTAINER_FOLDER))
