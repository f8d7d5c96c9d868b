"""Match captured URLs against blocklists and allowlists as of each URL's fetch time.

An entry is a host, which also matches its subdomains, optionally followed by a path, which also matches its
subpaths: ``example.org`` or ``example.org/forum``. Lists are given as a timestamped change log because entries can
be added, removed and re-added, for example when a domain changes ownership.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.documents import attach
from txnflow.llm.steps import keeps_only_result, stored
from txnflow.operators.ordering import with_running_aggregates, with_sequence
from txnflow.operators.skew import join_lookup, union_all

# Matches an optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
_ENTRY_KEY = ["entry", "list_name"]


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert ``changes`` (list_name, entry, changed_at, listed) into validity intervals for each entry and list.

    Intervals are half-open, [``valid_from``, ``valid_to``), and ``valid_to`` is null while the entry is still listed.
    Duplicate rows and redundant additions or removals have no effect. An addition takes precedence over a removal
    with the same timestamp. Changes with a null field or an entry without a host are dropped.
    """
    entry = F.col("entry")
    valid_changes = (
        changes.select("entry", "list_name", "changed_at", "listed")
        .dropna()
        .filter(_extract_host(entry) != "")
    )
    valid_changes = valid_changes.withColumn(
        "entry", F.concat(_extract_host(entry), _path(entry))
    )
    deduplicated = valid_changes.groupBy(*_ENTRY_KEY, "changed_at").agg(
        F.max("listed").alias("listed")
    )
    removed_at = F.when(~F.col("listed"), F.col("changed_at"))
    return (
        with_running_aggregates(
            with_sequence(deduplicated, [*_ENTRY_KEY, "changed_at"]),
            _ENTRY_KEY,
            maxima={"last_removal": removed_at},
        )
        .groupBy(*_ENTRY_KEY, "last_removal")
        .agg(
            F.expr("min(if(listed, changed_at, NULL)) AS valid_from"),
            F.min(removed_at).alias("valid_to"),
        )
        .filter("valid_from IS NOT NULL")
        .drop("last_removal")
    )


def flag_blocked_captures(
    captures: DataFrame, changes: DataFrame, allow_lists: Sequence[str] = ()
) -> DataFrame:
    """Add the ``listings`` that matched at fetch time and a ``blocked`` flag to ``captures`` (url, fetched_at).

    Listings are sorted by entry and list. The longest matching entry takes precedence and blocks the capture unless
    its list is in ``allow_lists``; blocklists win ties. Host matching ignores case, port and trailing dot. Path
    matching is exact and ignores the query string. Captures with a null or empty URL or a null fetch time have no
    listings and are not blocked. URLs of any length are supported, and each input row is returned exactly once.
    """
    join_keys = {"url": F.col("url"), "fetched_at": F.col("fetched_at")}
    joined, match_col = attach(
        captures, _join_listings_as_of(captures, changes), join_keys
    )
    listings = F.coalesce(F.col(match_col)["listings"], F.array())

    def get_precedence(listing: Column) -> Column:
        is_blocklist = ~listing["list_name"].isin(*allow_lists)
        return F.struct(
            F.length(listing["entry"]).alias("length"), is_blocklist.alias("blocks")
        )

    blocked = F.coalesce(
        F.array_max(F.transform(listings, get_precedence))["blocks"], F.lit(False)
    )
    return joined.withColumns({"listings": listings, "blocked": blocked}).drop(
        match_col
    )


@keeps_only_result
def _join_listings_as_of(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join captures to the listings that were valid at fetch time.

    Captures and intervals are sorted into one timeline per entry and scanned in blocks. This spreads skewed hosts
    across tasks and matches each capture to at most one interval per entry.
    """
    intervals = stored(build_validity_intervals(changes))
    depths = (F.max(F.size(F.split("entry", separator))) for separator in (r"\.", "/"))
    max_labels, max_segments = (depth or 1 for depth in intervals.agg(*depths).first())
    candidates = _with_covering_entries(
        captures.select("url", "fetched_at").dropna().distinct(),
        max_labels,
        max_segments,
    )
    fetch_events = join_lookup(
        candidates, intervals.select(*_ENTRY_KEY).distinct(), ["entry"]
    ).withColumn("at", F.col("fetched_at"))
    interval_starts = intervals.selectExpr(
        *_ENTRY_KEY, "valid_from AS at", "struct(valid_from, valid_to) AS period"
    )
    timeline = with_sequence(
        union_all([fetch_events, interval_starts]), [*_ENTRY_KEY, "at", "url"]
    )
    return (
        with_running_aggregates(
            timeline, _ENTRY_KEY, maxima={"latest": F.col("period")}
        )
        .filter(
            "url IS NOT NULL AND latest IS NOT NULL AND (at < latest.valid_to) IS NOT false"
        )
        .groupBy("url", "fetched_at")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(*_ENTRY_KEY, "latest.valid_from", "latest.valid_to")
                )
            ).alias("listings")
        )
    )


def _with_covering_entries(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into every combination of host suffix and path prefix, up to the given depths."""

    def explode_affixes(column: str, separator: str, depth: int, sign: str) -> Column:
        counts = f"sequence(1, least(size(split({column}, '[{separator}]')), {depth}))"
        return F.expr(
            f"explode(transform({counts}, n -> substring_index({column}, '{separator}', {sign}n)))"
        )

    return (
        captures.withColumns(
            {"host": _extract_host(F.col("url")), "path": _path(F.col("url"))}
        )
        .withColumn("host", explode_affixes("host", ".", max_labels, "-"))
        .withColumn("path", explode_affixes("path", "/", max_segments, "+"))
        .select(*captures.columns, F.concat("host", "path").alias("entry"))
    )


def _extract_host(url: Column) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))


def _path(url: Column) -> Column:
    return F.rtrim(F.regexp_extract(url, _URL, 2), F.lit("/"))
