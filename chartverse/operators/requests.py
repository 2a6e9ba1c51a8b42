"""Plan the cascade's provider requests and identify those that are still pending."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, inline, lit

from chartverse.operators.cascade import ATTEMPTS, gather_attempts
from chartverse.operators.keyed import first_per_key, lookup_join
from chartverse.operators.responses import FETCH_ORDER, build_response_log
from chartverse.schemas import ENDPOINTS, REQUEST_KEY, TRACK_KEY, Responses
from chartverse.sources.providers import TRANSIENT_STATUSES

# Two searches and a page at the primary provider, then two searches and two lyrics requests at the fallback.
MAX_REQUESTS_PER_TRACK = 7

_TERM_EMPTY = "primary_term.state <=> 'EMPTY'"
_TITLE_UNMATCHED = f"NOT {_TERM_EMPTY} AND primary_title_again.target IS NULL"
_FALLBACK_TERM_FAILED = "NOT fallback_term.state <=> 'TEXT'"

# The default policy's attempts in execution order, each mapped to the condition that triggers it.
_ATTEMPT_CONDITIONS = {
    "primary_term": "true",
    "primary_title_again": f"NOT {_TERM_EMPTY}",
    "fallback_term": f"{_TERM_EMPTY} OR {_TITLE_UNMATCHED}",
    "fallback_title": f"{_TERM_EMPTY} AND {_FALLBACK_TERM_FAILED}",
    "fallback_title_again": f"{_TITLE_UNMATCHED} AND {_FALLBACK_TERM_FAILED}",
}


def plan_requests(tracks: DataFrame, resolved_queries: DataFrame) -> DataFrame:
    """Return one row per track with an ordered ``requests`` array of kind, key and ``last_fetched_at``.

    A request without a response has a null timestamp. It counts as a miss, and later attempts are still planned.
    """
    query_results = resolved_queries.select(
        "provider", "query", "state", "searched_at", "target", "target_fetched_at"
    )
    request_exprs = []
    for name, condition in _ATTEMPT_CONDITIONS.items():
        attempt = ATTEMPTS[name]
        search_kind, lyrics_kind = (
            endpoint.kind
            for endpoint in ENDPOINTS
            if endpoint.provider == attempt.provider
        )
        for kind, key, time_col in (
            (search_kind, attempt.query, "searched_at"),
            (lyrics_kind, f"{name}.target", "target_fetched_at"),
        ):
            request = f"struct('{kind}' AS kind, {key} AS request_key, {name}.{time_col} AS last_fetched_at)"
            request_exprs.append(
                f"IF(({condition}) AND {key} IS NOT NULL, {request}, NULL)"
            )
    return gather_attempts(tracks, query_results).selectExpr(
        *TRACK_KEY, f"array_compact(array({', '.join(request_exprs)})) AS requests"
    )


def trace(request_plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per request, numbered from 1 within its track."""
    return request_plan.selectExpr(
        *TRACK_KEY, "posexplode(requests) AS (offset, request)"
    ).selectExpr(
        *TRACK_KEY,
        "offset + 1 AS step",
        "request.kind",
        "request.request_key",
        "request.last_fetched_at IS NOT NULL AS landed",
    )


def count_requests(request_plan: DataFrame, responses: Responses) -> DataFrame:
    """Count each track's distinct ``requests`` and those ``given_up`` (latest status null or a transient error)."""
    latest_responses = first_per_key(
        build_response_log(responses), REQUEST_KEY, [desc(name) for name in FETCH_ORDER]
    )
    track_requests = trace(request_plan).select(*TRACK_KEY, *REQUEST_KEY).distinct()
    return (
        lookup_join(track_requests, latest_responses, REQUEST_KEY)
        .groupBy(*TRACK_KEY)
        .agg(
            expr("int(count(*)) AS requests"),
            expr(
                f"int(count_if(status IS NULL OR status IN {TRANSIENT_STATUSES})) AS given_up"
            ),
        )
    )


def worklist(
    request_plan: DataFrame, stale_before: datetime | None = None
) -> DataFrame:
    """Return the distinct requests to send next, with the number of ``tracks`` waiting for each.

    A track waits for its first request that has no response, or none since ``stale_before``. Its later
    requests depend on that response and are not listed yet.
    """
    cutoff = lit(stale_before).cast("timestamp")
    pending = F.filter(
        "requests",
        lambda request: request.last_fetched_at.isNull()
        | (request.last_fetched_at < cutoff),
    )
    next_requests = request_plan.select(inline(F.slice(pending, 1, 1)))
    return (
        next_requests.groupBy(*REQUEST_KEY, "last_fetched_at")
        .count()
        .selectExpr(
            *REQUEST_KEY,
            "IF(last_fetched_at IS NULL, 'missing', 'stale') AS reason",
            "last_fetched_at",
            "count AS tracks",
        )
    )
