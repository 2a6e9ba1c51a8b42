"""Deduplicate and decode raw responses, which may include many responses per request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr, max_by, struct

from chartverse.functions.formats import JSON_SETTINGS, extract_json_value
from chartverse.operators.frames import estimate_size_bytes, union_by_name
from chartverse.operators.keyed import first_per_key, approx_semi_join, lookup_join
from chartverse.schemas import Endpoint, Responses
from chartverse.session import set_missing_settings

# Columns that sort the responses to one request chronologically.
FETCH_ORDER = ("fetched_at", "response_id")

HTTP_OK = 200
HTTP_THROTTLED = 429

# Maximum size in bytes of a response table that may be shuffled with its payloads.
PAYLOAD_SHUFFLE_SETTING = "spark.chartverse.maxPayloadShuffleBytes"
_PAYLOAD_SHUFFLE_DEFAULT = 2**30

_MAX_HOT_KEYS = 10_000


def get_latest_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest response per request, regardless of status: a later failure replaces a success."""
    return first_per_key(
        responses, [endpoint.key], [desc(name) for name in FETCH_ORDER]
    )


def decode_latest_responses(
    responses: DataFrame,
    endpoint: Endpoint,
    decode: Callable[[DataFrame], DataFrame],
    request_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the latest responses, using ``decode`` to replace each payload with its parsed content.

    A small table is deduplicated first to avoid parsing superseded responses. For a large table that shuffle
    would dominate the job, so payloads are parsed first and only the parsed content is shuffled.
    If ``request_keys`` is given, most responses to other requests are filtered out at the scan.
    """

    def prefilter(df: DataFrame) -> DataFrame:
        return (
            df
            if request_keys is None
            else approx_semi_join(df, request_keys, endpoint.key)
        )

    max_shuffle_bytes = responses.sparkSession.conf.get(
        PAYLOAD_SHUFFLE_SETTING, str(_PAYLOAD_SHUFFLE_DEFAULT)
    )
    if estimate_size_bytes(responses) <= int(max_shuffle_bytes):
        return decode(get_latest_responses(prefilter(responses), endpoint))
    return get_latest_responses(
        decode(prefilter(deduplicate_hot_keys(responses, endpoint))), endpoint
    )


def successful_payload(endpoint: Endpoint) -> Column:
    """Return the payload of a successful response, else null, so that failures are never parsed."""
    return expr(f"IF(status = {HTTP_OK}, {endpoint.payload}, NULL)")


def extract_payload_value(
    responses: DataFrame, endpoint: Endpoint, path: str, value_type: str
) -> Column:
    """Extract the value at ``path`` from successful, valid JSON responses, applying any missing session settings."""
    set_missing_settings(responses.sparkSession, JSON_SETTINGS)
    return extract_json_value(successful_payload(endpoint), path, value_type)


def to_request_schema(
    responses: DataFrame, endpoint: Endpoint, *extra_exprs: str
) -> DataFrame:
    """Project one endpoint's responses to the schema that all endpoints share, plus ``extra_exprs``."""
    return responses.selectExpr(
        f"'{endpoint.kind}' AS kind",
        f"{endpoint.key} AS request_key",
        "response_id",
        "status",
        "fetched_at",
        *extra_exprs,
    )


def build_response_log(responses: Responses, *extra_exprs: str) -> DataFrame:
    """Union the responses of all endpoints, without their payloads."""
    return union_by_name(
        to_request_schema(df, endpoint, *extra_exprs)
        for endpoint, df in responses.items()
    )


def deduplicate_hot_keys(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Drop the superseded responses of hot request keys, without shuffling payloads.

    A key is hot if it holds more than ``1 / _MAX_HOT_KEYS`` of the rows, so fewer than ``_MAX_HOT_KEYS`` keys
    are broadcast.
    """
    request_stats = responses.groupBy(endpoint.key).agg(
        count("*").alias("_fetches"),
        max_by("response_id", struct(*FETCH_ORDER)).alias("_current"),
    )
    hot_keys = request_stats.filter(
        col("_fetches") > responses.count() / _MAX_HOT_KEYS
    ).drop("_fetches")
    joined = lookup_join(responses, broadcast(hot_keys), [endpoint.key])
    return joined.filter("_current IS NULL OR _current = response_id").drop("_current")
