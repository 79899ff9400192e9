"""Resolve WARC "server not modified" revisits to their original responses.

A revisit refers to the latest strictly earlier full response for its canonical URL. A full response
has status 200 and is not truncated; timestamp ties go to the largest record id. If the validators
match, the revisit gets the response's payload, and the stored headers updated with its own.

The as-of join sorts only headers, range-partitioned by URL and time, so one URL may span many
tasks. Payloads are joined afterwards, and only for resolved revisits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    last,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    sha2,
    spark_partition_id,
    struct,
    substring_index,
    unhex,
    when,
)

from pitchpace.functions.sql import let
from pitchpace.llm.http_headers import (
    canonicalize_url,
    get_header,
    merge_headers,
    get_status_code,
)
from pitchpace.operators.joins import broadcast_if_small
from pitchpace.scratch import saved

# Matches the profile URI suffix in both WARC 1.0 and 1.1.
NOT_MODIFIED_PROFILE = r"/revisit/server-not-modified>?$"

RESOLVED = "resolved"

_VALIDATORS = ("etag", "last-modified")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve not-modified revisits in rows of ``warc_headers``, ``http_headers`` and ``payload``.

    Returns one row per revisit with ``record_id``, ``url``, ``captured_at``, ``original_id``,
    ``original_at``, ``checked``, ``outcome`` and, if the outcome is 'resolved', ``http_headers`` and
    ``payload``. ``checked`` lists which of 'etag', 'last-modified', 'payload-digest' and 'refers-to'
    were compared. It is empty for a revisit resolved by URL and time alone, because neither side
    has a validator. The other outcomes are:

    - 'malformed': the revisit has no URL or no valid date, or an HTTP status other than 304;
    - 'no_original': there is no earlier full response;
    - 'mismatch': a validator, payload digest or referenced id differs from the response's;
    - 'unverified': one side has a validator, but the two have no comparable field.

    Null payloads are treated as empty, records without WARC headers are ignored, and revisits are
    not deduplicated. ``records`` is scanned again to fetch the payloads.
    """
    captures = saved(_extract_captures(records))
    matched = _match_previous_response(captures)
    original = col("original")
    is_resolved = col("outcome") == RESOLVED
    headers = merge_headers(original["http_headers"], col("capture.http_headers"))
    revisits = saved(
        matched.withColumn("checks", _compare_validators(col("capture"), original))
        .withColumn(
            "outcome", _classify_revisit(col("capture"), original, col("checks"))
        )
        .select(
            "capture.record_id",
            "url",
            "capture.captured_at",
            original["record_id"].alias("original_id"),
            original["captured_at"].alias("original_at"),
            map_keys("checks").alias("checked"),
            "outcome",
            when(is_resolved, headers).alias("http_headers"),
            when(is_resolved, original["record_key"]).alias("record_key"),
        )
    )
    resolved = revisits.filter(is_resolved)
    with_payloads = resolved.join(
        _get_original_payloads(records, captures, resolved), "record_key"
    )
    result = with_payloads.unionByName(
        revisits.filter(~is_resolved), allowMissingColumns=True
    )
    return result.drop("record_key")


def _extract_captures(records: DataFrame) -> DataFrame:
    """Extract all not-modified revisits, and full responses with a URL and date. Omit payloads."""
    warc = col("warc_headers")
    http = col("http_headers")
    warc_type = lower(get_header(warc, "warc-type"))
    is_revisit = (warc_type == "revisit") & get_header(warc, "warc-profile").rlike(
        NOT_MODIFIED_PROFILE
    )
    is_full = (get_status_code(http) == 200) & get_header(
        warc, "warc-truncated"
    ).isNull()
    capture = struct(
        get_header(warc, "warc-date").try_cast("timestamp").alias("captured_at"),
        get_header(warc, "warc-record-id").alias("record_id"),
        _record_key(),
        get_header(warc, "warc-refers-to").alias("refers_to"),
        lower(get_header(warc, "warc-payload-digest")).alias("digest"),
        http,
    )
    url = canonicalize_url(get_header(warc, "warc-target-uri")).alias("url")
    parsed = struct(
        url, (warc_type == "response").alias("is_response"), capture.alias("capture")
    )
    has_url_and_date = col("url").isNotNull() & col("capture.captured_at").isNotNull()
    return (
        records.filter(is_revisit | (warc_type == "response") & is_full)
        .select(inline(array(parsed)))
        .filter(has_url_and_date | ~col("is_response"))
    )


def _match_previous_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to its ``original``: the previous response for its URL in the same
    range partition, falling back to the last response of all earlier partitions if the URL matches.
    """
    sort_keys = [
        "url",
        "capture.captured_at",
        "is_response",
        "capture.record_id",
        "capture.record_key",
    ]
    partitioned = saved(
        captures.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    response = when(col("is_response"), struct("url", "capture"))

    prior_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_responses = saved(
        partitioned.groupBy("range")
        .agg(F.max(response).alias("last"))
        .select("range", F.max("last").over(prior_partitions).alias("carried"))
    )
    url_window = Window.partitionBy("range", "url").orderBy(*sort_keys[1:])
    running_window = url_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = coalesce("nearby", "carried")
    original = when(latest["url"] == col("url"), latest["capture"])
    return (
        partitioned.withColumn(
            "nearby", last(response, ignorenulls=True).over(running_window)
        )
        .filter(~col("is_response"))
        .join(broadcast_if_small(boundary_responses), "range")
        .select("url", "capture", original.alias("original"))
    )


def _get_original_payloads(
    records: DataFrame, captures: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return one payload per referenced ``record_key``. Only duplicate records are shuffled."""
    key = "record_key"
    payload = coalesce(col("payload").cast("binary"), lit(b"")).alias("payload")
    payloads = records.select(_record_key(), payload).join(
        broadcast_if_small(resolved.select(key)), key, "left_semi"
    )
    key_counts = captures.filter("is_response").groupBy(f"capture.{key}").count()
    duplicate_keys = broadcast_if_small(saved(key_counts.filter(col("count") > 1)))
    deduplicated = (
        payloads.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(F.max("payload"))
    )
    return payloads.join(duplicate_keys, key, "left_anti").union(deduplicated)


def _classify_revisit(revisit: Column, original: Column, checks: Column) -> Column:
    new_headers = revisit["http_headers"]
    old_headers = original["http_headers"]
    is_malformed = col("url").isNull() | revisit["captured_at"].isNull()
    all_match = array_min(map_values(checks))
    validators = [
        get_header(headers, name)
        for headers in (new_headers, old_headers)
        for name in _VALIDATORS
    ]
    return (
        when(is_malformed | (get_status_code(new_headers) != 304), "malformed")
        .when(original.isNull(), "no_original")
        .when(all_match, RESOLVED)
        .when(~all_match, "mismatch")
        .when(coalesce(*validators).isNotNull(), "unverified")
        .otherwise(RESOLVED)
    )


def _compare_validators(revisit: Column, original: Column) -> Column:
    """Return a map from each applicable check to whether the revisit and original match.

    ETags are compared if both sides have one, otherwise Last-Modified dates (RFC 9111, 4.3.4). A
    strong ETag on the revisit requires the same strong ETag; a weak one matches either form.
    """
    new_headers = revisit["http_headers"]
    old_headers = original["http_headers"]
    new_etag = get_header(new_headers, "etag")
    old_etag = get_header(old_headers, "etag")
    same_date = get_header(new_headers, "last-modified") == get_header(
        old_headers, "last-modified"
    )
    same_algorithm = _digest_algorithm(revisit["digest"]) == _digest_algorithm(
        original["digest"]
    )

    def build_checks(same_etag: Column) -> Column:
        checks = {
            "etag": same_etag,
            "last-modified": when(same_etag.isNull(), same_date),
            "payload-digest": when(
                same_algorithm, revisit["digest"] == original["digest"]
            ),
            "refers-to": revisit["refers_to"] == original["record_id"],
        }
        check_map = map_from_arrays(lit(list(checks)), array(*checks.values()))
        return map_filter(check_map, lambda _, is_match: is_match.isNotNull())

    return let(new_etag.isin(old_etag, concat(lit("W/"), old_etag)), build_checks)


def _digest_algorithm(digest: Column) -> Column:
    return substring_index(digest, ":", 1)


def _record_key() -> Column:
    """Hash a record's headers into a join key. For duplicate keys, the maximum payload is used."""
    headers = concat_ws("\n\n", "warc_headers", "http_headers")
    return unhex(sha2(headers, 256)).alias("record_key")
