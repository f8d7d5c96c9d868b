"""Parse proxy access logs and derive health metrics for the upstream servers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.json_text import evaluate_once
from txnflow.functions.numbers import decimal_number
from txnflow.functions.times import floor_time, shift_timestamp
from txnflow.sources.scratch import materialized

PROXY_FOLDER = "proxy/"
FIRST_FAILURE_STATUS = 400
# Status codes on which the proxy marks a server as failed, and how long that server stays out of rotation.
FAILOVER_STATUSES = (500, 502, 503, 504)
EPISODE_GAP = timedelta(seconds=30)
MIN_EPISODE_FAILURES = 3

_QUOTED = r'"([^"\n]*+)"'
_LIST = r"([^\s,]++(?:, [^\s,]++)*+)"
# Log line fields in order, separated by a single space. A "-" marks a missing value.
_FORMAT = {
    "client_ip": r"(\S++) -",
    "remote_user": r"(\S++)",
    "time": r"\[(\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]",
    "request": _QUOTED,
    "status": r"(\d++)",
    "bytes_sent": r"(\d++)",
    "referer": _QUOTED,
    "user_agent": _QUOTED,
    "forwarded_for": _QUOTED,
    "servers": f"upstream: {_LIST}",
    "seconds": f"response_time: {_LIST}",
}
_REQUEST_LINE = r"\A\s*+(\S++)\s++(\S++)\s++\S++\s*+\z"


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """Filter ``lines`` to the proxy's log files and parse them with ``parse_access_lines``."""
    return parse_access_lines(lines.filter(F.col("file_path").startswith(PROXY_FOLDER)))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns. ``ts`` is null if and only if the line is malformed.

    A retried request lists several ``servers``; ``upstream`` and ``response_seconds`` come from the last attempt.
    """
    # Run the regex once per line: join the capture groups with newlines, which no line contains, then split them.
    pattern = rf"\A(?:{' '.join(_FORMAT.values())}\z|(?s:.*))"
    replacement = "\n".join(f"${group}" for group in range(1, len(_FORMAT) + 1))
    values = F.col("values")
    fields = {name: values[index] for index, name in enumerate(_FORMAT)}
    servers = F.split(fields["servers"], ", ")
    typed_columns = {
        "client_ip": fields["client_ip"],
        "remote_user": _null_if_dash(fields["remote_user"]),
        "method": F.nullif(
            F.regexp_extract(fields["request"], _REQUEST_LINE, 1), F.lit("")
        ),
        "path": F.nullif(
            F.regexp_extract(fields["request"], _REQUEST_LINE, 2), F.lit("")
        ),
        "status": fields["status"].try_cast("int"),
        "bytes_sent": fields["bytes_sent"].try_cast("bigint"),
        "referer": _null_if_dash(fields["referer"]),
        "user_agent": _null_if_dash(fields["user_agent"]),
        "forwarded_for": _null_if_dash(fields["forwarded_for"]),
        "servers": F.array_remove(servers, "-"),
        "upstream": _null_if_dash(F.element_at(servers, -1)),
        "response_seconds": decimal_number(
            F.substring_index(fields["seconds"], ", ", -1)
        ),
    }
    return (
        lines.withColumn(
            "values",
            evaluate_once(
                F.split(F.regexp_replace("line", pattern, replacement), "\n")
            ),
        )
        .withColumn(
            "ts",
            evaluate_once(
                F.try_to_timestamp(fields["time"], F.lit("dd/MMM/yyyy:HH:mm:ss xx"))
            ),
        )
        .withColumns(typed_columns)
        .withColumn("tries", F.size("servers"))
        .drop("values")
    )


def _null_if_dash(value: Column) -> Column:
    return F.nullif(value, F.lit("-"))


def to_request_events(requests: DataFrame) -> DataFrame:
    """Convert logged requests to the request metrics schema, stripping query strings and removing duplicates."""
    return (
        requests.filter(F.isnotnull("ts"))
        .select(
            "file_path",
            "line_no",
            "ts",
            F.substring_index("path", "?", 1).alias("endpoint"),
            F.col("status").alias("status_code"),
            F.rint(F.col("response_seconds") * 1000)
            .try_cast("int")
            .alias("latency_ms"),
        )
        .distinct()
    )


def upstream_distribution(requests: DataFrame) -> DataFrame:
    """Compute success and failure counts, share of all successes and mean response time per upstream server."""
    succeeded = F.coalesce(F.col("status") < FIRST_FAILURE_STATUS, F.lit(False))
    server_stats = materialized(
        requests.filter(F.isnotnull("ts"))
        .select("file_path", "line_no", "upstream", "status", "response_seconds")
        .distinct()
        .groupBy(F.coalesce("upstream", F.lit("none")).alias("upstream"))
        .agg(
            F.count_if(succeeded).alias("successes"),
            F.count_if(~succeeded).alias("failures"),
            F.avg("response_seconds").alias("mean_response_seconds"),
        )
    )
    # Use decimals because doubles cannot reliably represent a rounding tie in the third decimal place.
    total_successes = (
        server_stats.agg(F.sum("successes")).scalar().cast("decimal(16,0)")
    )
    percent = F.try_divide(
        (F.col("successes") * 100).cast("decimal(18,0)"), total_successes
    )
    share = F.bround(percent, 2).cast("decimal(5,2)").alias("success_share")
    return server_stats.select(
        "upstream", "successes", "failures", share, "mean_response_seconds"
    )


def failed_tries(requests: DataFrame) -> DataFrame:
    """Return one row per attempt that ``failed_over`` to another server or ended the request with a failover status."""
    return (
        requests.filter(F.isnotnull("ts"))
        .select(
            "file_path",
            "line_no",
            "ts",
            "status",
            "tries",
            F.posexplode("servers").alias("attempt", "upstream"),
        )
        .withColumn("failed_over", F.col("attempt") + 1 < F.col("tries"))
        .filter(F.col("failed_over") | F.col("status").isin(*FAILOVER_STATUSES))
        .select("file_path", "line_no", "attempt", "upstream", "ts", "failed_over")
        .distinct()
    )


def find_outage_episodes(
    failures: DataFrame,
    gap: timedelta = EPISODE_GAP,
    min_failures: int = MIN_EPISODE_FAILURES,
) -> DataFrame:
    """Sessionize each server's failed attempts into episodes, with consecutive failures at most ``gap`` apart.

    Attempts in the same interval of length ``gap`` always share an episode, so they are pre-aggregated. Each
    server's window partition then has one row per interval, regardless of traffic volume.
    """
    intervals = failures.groupBy("upstream", floor_time("ts", gap)).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("failed_tries"),
        F.count_if("failed_over").alias("failed_over"),
    )
    window = Window.partitionBy("upstream").orderBy("started_at")
    return (
        intervals.withColumn(
            "after_gap",
            F.col("started_at") > shift_timestamp(F.lag("ended_at").over(window), gap),
        )
        .withColumn("episode", F.count_if("after_gap").over(window))
        .groupBy("upstream", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failed_tries").alias("failed_tries"),
            F.sum("failed_over").alias("failed_over"),
        )
        .filter(F.col("failed_tries") >= min_failures)
        .drop("episode")
    )
