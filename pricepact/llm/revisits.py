"""Resolve a crawl's "not modified" revisit records to their original responses.

A crawler that gets a 304 stores a revisit record without a body. The body comes from the latest
earlier full response for the same URL, provided that the validators match. The 304's headers
then update the stored ones as they would in a cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    greatest,
    last,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    unix_micros,
    upper,
    when,
)

from pricepact.llm.expressions import let
from pricepact.llm.warc import get_header
from pricepact.operators.joins import join_aggregate
from pricepact.sources.scratch import stored, force_materialize

RESOLVED = "resolved"
NO_ORIGINAL = "no_original"
MISMATCH = "mismatch"
UNVERIFIED = "unverified"

# Hop-by-hop headers and headers that describe the stored payload; a 304 cannot set them.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"^(?i:utm_[a-z]+|fbclid|gclid)(=|$)"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters (letters, digits and - . _ ~), which never need escaping.
_UNRESERVED_ESCAPE = "%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_MICROS_PER_DAY = 86_400_000_000


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    The scheme and host are lower-cased. User info, default port, fragment and tracking parameters
    are removed, and the remaining parameters are sorted. An empty path becomes `/`. Percent escapes
    and dot segments are normalised as in RFC 3986, section 6.2.2.
    """

    def rebuild_url(cleaned_url: Column) -> Column:
        scheme, host, path, query = (
            regexp_extract(cleaned_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        origin_with_port = lower(concat(scheme, lit("://"), host))
        origin = regexp_replace(
            origin_with_port, r"^(http:.*):80$|^(https:.*):443$", "$1$2"
        )
        params = F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
        )
        sorted_query = let(
            array_join(sort_array(params), "&"), lambda value: when(value != "", value)
        )
        base_url = concat(origin, let(path, _remove_dot_segments))
        return when(host != "", concat_ws("?", base_url, sorted_query))

    return let(let(btrim(url, lit("<> \t")), _normalize_escapes), rebuild_url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row for each not-modified revisit in the output of `warc.parse_records`.

    The columns are record_id, url, captured_at, outcome, original_id, original_at, headers and
    payload. The original is the latest untruncated 200 response for the canonical URL before
    the revisit, with ties broken by the greatest id. The outcome is

    - `resolved` if the ETags match (falling back to Last-Modified), or if neither has a validator;
    - `mismatch` if they differ, and `unverified` if the two have no validator in common;
    - `no_original` if no original is found, e.g. for a revisit with no URL or date.

    Only resolved rows have headers and a payload. Duplicate revisits each produce a row, duplicate
    responses do not cause join fan-out, and extra input columns are ignored.
    """
    is_full_response = expr(
        "warc_type = 'response' AND status = 200 AND NOT (truncated <=> true)"
    )
    is_revisit = expr(
        "warc_type = 'revisit' AND profile LIKE '%/revisit/server-not-modified'"
    )
    captures = force_materialize(
        records.filter(is_full_response | is_revisit).select(
            monotonically_increasing_id().alias("row"),
            is_full_response.alias("full"),
            canonicalize_url(col("target_uri")).alias("url"),
            "record_id",
            "captured_at",
            coalesce(get_header(col("headers"), "ETag"), "warc_etag").alias("etag"),
            get_header(col("headers"), "Last-Modified").alias("modified"),
            coalesce("headers", array()).alias("headers"),
            when(is_full_response, col("payload")).alias("payload"),
        ),
        compression="zstd",
    )
    revisits = join_aggregate(
        captures.filter("NOT full").drop("row", "payload"),
        _as_of_join(captures),
        ["url", "captured_at"],
        "left",
    )
    original_struct = struct(
        "record_id", "captured_at", "etag", "modified", "headers", "payload"
    )
    originals = captures.filter("full").select("row", original_struct.alias("original"))
    is_resolved = col("outcome") == RESOLVED
    return (
        revisits.join(originals, "row", "left")
        .withColumn("outcome", _classify_revisit(col("original")))
        .select(
            "record_id",
            "url",
            "captured_at",
            "outcome",
            col("original.record_id").alias("original_id"),
            col("original.captured_at").alias("original_at"),
            when(
                is_resolved, _merge_headers(col("original.headers"), col("headers"))
            ).alias("headers"),
            when(is_resolved, col("original.payload")).alias("payload"),
        )
    )


def _normalize_escapes(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case all other escapes."""

    def normalize_part(part: Column) -> Column:
        escape = upper(regexp_extract(part, f"^{_PERCENT_ESCAPE}", 0))
        decoded = unhex(substring(escape, 2, 2)).cast("string")
        prefix = when(escape.rlike(_UNRESERVED_ESCAPE), decoded).otherwise(escape)
        return concat(prefix, substr(part, length(escape) + 1))

    parts = transform(split(url, f"(?={_PERCENT_ESCAPE})"), normalize_part)
    return when(url.contains("%"), array_join(parts, "")).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` segments in the path without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = split(regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    resolved_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return (
        when(path == "", "/").when(path.contains("/."), resolved_path).otherwise(path)
    )


def _as_of_join(captures: DataFrame) -> DataFrame:
    """Run the as-of join on key columns only and return (url, captured_at, row).

    A crawl can be heavily skewed towards one URL, so its captures are reduced to one per timestamp
    and partitioned by day. Revisits with no earlier response that day fall back to a daily aggregate.
    """
    response = when(col("full"), struct("captured_at", "record_id", "etag", "row"))
    per_timestamp = stored(
        captures.dropna(subset=["url", "captured_at"])
        .groupBy("url", "captured_at")
        .agg(F.max(response).alias("response"))
        .withColumn("day", floor(unix_micros("captured_at") / _MICROS_PER_DAY))
    )

    def get_previous_response(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return last("response.row", ignorenulls=True).over(preceding_rows)

    daily = (
        per_timestamp.groupBy("url", "day")
        .agg(F.max("response").alias("response"))
        .select("url", "day", get_previous_response("day", "url").alias("overnight"))
    )
    intraday = per_timestamp.withColumn(
        "today", get_previous_response("captured_at", "url", "day")
    )
    return intraday.join(daily, ["url", "day"]).selectExpr(
        "url", "captured_at", "coalesce(today, overnight) AS row"
    )


def _classify_revisit(original: Column) -> Column:
    etag = col("etag")
    # A weak ETag matches its weak or strong form; a strong ETag requires an exact match.
    weak_etag = concat(lit("W/"), original["etag"])
    validators_match = coalesce(
        (etag == original["etag"]) | (etag == weak_etag),
        col("modified") == original["modified"],
    )
    has_no_validators = coalesce(
        etag, "modified", original["etag"], original["modified"]
    ).isNull()
    return (
        when(original.isNull(), NO_ORIGINAL)
        .when(validators_match | has_no_validators, RESOLVED)
        .when(~validators_match, MISMATCH)
        .otherwise(UNVERIFIED)
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the revisit's headers by name, skipping protected and hop-by-hop headers.

    An update replaces all stored headers with the same name.
    """

    def get_names(headers: Column) -> Column:
        return transform(headers, lambda header: lower(header["name"]))

    def drop_headers(headers: Column, excluded_names: Column) -> Column:
        return let(
            excluded_names,
            lambda names: F.filter(
                headers, lambda header: ~array_contains(names, lower(header["name"]))
            ),
        )

    connection_values = F.filter(
        revisit_headers, lambda header: lower(header["name"]) == "connection"
    )["value"]
    hop_by_hop_names = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
    allowed_headers = drop_headers(
        revisit_headers, concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    )
    return let(
        allowed_headers,
        lambda updates: concat(
            drop_headers(stored_headers, get_names(updates)), updates
        ),
    )
