"""Provider request volume and health metrics. None of these reports read response payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from chartverse.functions.times import utc_date
from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import flag_existing_keys
from chartverse.operators.responses import HTTP_OK, HTTP_THROTTLED, build_response_log
from chartverse.schemas import REQUEST_KEY, Responses


def daily_health(responses: Responses) -> DataFrame:
    """Return response counts by status and the number of refetches, per endpoint and UTC day."""
    response_log = build_response_log(responses).withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    day_key = ["kind", "fetch_date"]
    status_counts = (
        response_log.select(*day_key, "response_id", "status")
        .distinct()
        .groupBy(*day_key)
        .agg(
            expr("count(*) AS responses"),
            expr(f"count_if(status = {HTTP_OK}) AS ok"),
            expr(f"count_if(status = {HTTP_THROTTLED}) AS throttled"),
            expr("count_if(status IS NULL) AS no_answer"),
        )
    )
    # Every response after a key's first is a refetch, so counting first fetches per day avoids a per-key sort.
    first_fetches = (
        response_log.groupBy(*REQUEST_KEY)
        .agg(expr("min(fetch_date) AS fetch_date"))
        .groupBy(*day_key)
        .count()
    )
    return status_counts.join(first_fetches, day_key, "left").selectExpr(
        *status_counts.columns,
        "responses - ok - throttled - no_answer AS other_errors",
        "responses - zeroifnull(count) AS refetches",
        "ok / responses AS ok_share",
    )


def count_requests_by_kind(traced_requests: DataFrame) -> DataFrame:
    """Count requests of each kind before and after deduplication across tracks."""
    request_counts = traced_requests.groupBy(*REQUEST_KEY, "landed").agg(
        expr("count(*) AS calls")
    )
    return request_counts.groupBy("kind").agg(
        expr("sum(calls) AS requests"),
        expr("count(*) AS distinct_requests"),
        expr("count_if(NOT landed) AS missing_requests"),
        expr("min_by(request_key, struct(-calls, request_key)) AS busiest_key"),
        expr("max(calls) AS busiest_requests"),
        expr("1 - count(*) / sum(calls) AS saved_share"),
    )


def find_hot_request_keys(responses: Responses, min_share: float = 0.005) -> DataFrame:
    """Find request keys that account for at least ``min_share`` of their table's rows.

    A frequent-items sketch yields about ``1 / min_share`` candidates per table, including every hot key. The
    candidates are broadcast and counted exactly in a second scan, so the other keys are never shuffled.
    """
    candidates = union_by_name(
        df.freqItems([endpoint.key], min_share * 0.9)
        .toDF("keys")
        .selectExpr(f"'{endpoint.kind}' AS kind", "explode(keys) AS request_key")
        for endpoint, df in responses.items()
    )
    flagged = flag_existing_keys(
        build_response_log(responses),
        broadcast(candidates),
        REQUEST_KEY,
        "is_candidate",
    )
    counts = flagged.groupBy(
        "kind", expr("IF(is_candidate, request_key, NULL) AS request_key")
    ).count()
    counts_with_totals = counts.selectExpr(
        *REQUEST_KEY,
        "count AS approx_rows",
        "sum(count) OVER (PARTITION BY kind) AS table_rows",
    )
    return counts_with_totals.filter(
        f"request_key IS NOT NULL AND approx_rows >= {min_share} * table_rows"
    )
