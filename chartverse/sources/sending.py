"""Send a DataFrame of requests from the executors to live providers, or replay recorded replies."""

from __future__ import annotations

import math
import secrets
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import approx_semi_join, lookup_join, top_n_per_key
from chartverse.schemas import ENDPOINTS, REQUEST_KEY
from chartverse.scratch import materialize
from chartverse.sources.providers import (
    NO_REPLY,
    TRANSIENT_STATUSES,
    RateLimit,
    Reply,
    Transport,
)

_MICROS_PER_SECOND = 1_000_000
_REPLIES_PER_BATCH = 100
_REPLY_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "request_key": pa.string(),
        "response_id": pa.int64(),
        "status": pa.int32(),
        "payload": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "attempt": pa.int32(),
        "pause_seconds": pa.float64(),
    }
)

# Optional columns for resuming an interrupted request: its attempt count and the time its backoff ends.
_RETRY_STATE_COLUMNS = ("attempts_made", "not_before")


@dataclass(frozen=True)
class LiveProviders:
    """Sends requests through ``transport`` to the providers in ``limits``. Requests to other providers are skipped.

    Jobs persist replies roughly every ``chunk_requests`` requests, which bounds how many are resent after a restart.
    """

    transport: Transport
    limits: Mapping[str, RateLimit]
    chunk_requests: int = 2000

    def send(self, requests: DataFrame, after_micros: int = 0) -> DataFrame:
        """Send ``requests``, resuming rate limiting from ``after_micros``, and return one row per ``attempt``.

        The result is materialized, so an attempt is duplicated only if a lost task is rerun.
        ``pause_seconds`` is the backoff before the request's next attempt, or null after its final attempt.
        """
        fetch_reply = partial(_fetch_live_reply, self.transport)
        last_sent = min(after_micros, _now_micros())
        return _send(
            _select_request_columns(requests),
            self.limits,
            last_sent,
            fetch_reply,
            _sleep_until,
        )


@dataclass(frozen=True)
class RecordedProviders:
    """Replays a ``provider_replies`` table instead of using the network, for dry runs or reproducing a run.

    A request's n-th attempt gets its n-th reply by ``reply_id``, or ``NO_REPLY`` once these are exhausted. Delays
    are simulated: ``fetched_at`` advances without sleeping.
    """

    replies: DataFrame
    limits: Mapping[str, RateLimit]
    chunk_requests: int = 100_000_000

    def send(self, requests: DataFrame, after_micros: int = 0) -> DataFrame:
        max_attempts = 1 + max(limit.retries for limit in self.limits.values())
        candidate_replies = approx_semi_join(
            self.replies, requests.select("request_key"), "request_key"
        )
        recorded = (
            top_n_per_key(
                candidate_replies, REQUEST_KEY, ["reply_id"], max_attempts, "attempt"
            )
            .groupBy(*REQUEST_KEY)
            .agg(
                sort_array(collect_list(struct("attempt", *Reply._fields))).alias(
                    "recorded"
                )
            )
        )
        joined = lookup_join(_select_request_columns(requests), recorded, REQUEST_KEY)
        return _send(
            joined,
            self.limits,
            max(after_micros, _now_micros()),
            _get_recorded_reply,
            lambda due: due,
        )


Providers = LiveProviders | RecordedProviders


def _select_request_columns(requests: DataFrame) -> DataFrame:
    return requests.select(
        *REQUEST_KEY,
        *(name for name in _RETRY_STATE_COLUMNS if name in requests.columns),
    )


def _send(
    requests: DataFrame,
    limits: Mapping[str, RateLimit],
    after_micros: int,
    fetch_reply: Callable[[dict, int], Reply],
    wait_until: Callable[[int], int],
) -> DataFrame:
    def send_partition(
        partition: Iterator[pa.RecordBatch], limit: RateLimit
    ) -> Iterator[dict]:
        """Send a partition's requests sequentially, throttled to its share of the rate limit."""
        interval = math.ceil(
            _MICROS_PER_SECOND * limit.connections / limit.requests_per_second
        )
        due = after_micros + interval
        for request in (row for batch in partition for row in batch.to_pylist()):
            due = max(due, request.get("not_before") or 0)
            for attempt in range(request.get("attempts_made") or 0, limit.retries + 1):
                now = wait_until(due)
                reply = fetch_reply(request, attempt)
                due = now + interval
                backoff = (
                    limit.pause_after(attempt, reply)
                    if reply.status in (None, *TRANSIENT_STATUSES)
                    else None
                )
                yield request | reply._asdict() | {
                    "response_id": secrets.randbits(63),
                    "fetched_at": now,
                    "attempt": attempt + 1,
                    "pause_seconds": backoff if attempt < limit.retries else None,
                }
                if backoff is None:
                    break
                due = max(due, wait_until(now) + round(_MICROS_PER_SECOND * backoff))

    def fetch_batches(
        partition: Iterator[pa.RecordBatch], limit: RateLimit
    ) -> Iterator[pa.RecordBatch]:
        attempts = send_partition(partition, limit)
        while rows := list(islice(attempts, _REPLIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _REPLY_SCHEMA)

    replies = []
    for provider, limit in limits.items():
        kinds = [
            endpoint.kind for endpoint in ENDPOINTS if endpoint.provider == provider
        ]
        partitioned = requests.where(col("kind").isin(kinds)).repartition(
            limit.connections, *REQUEST_KEY
        )
        replies.append(
            partitioned.mapInArrow(
                partial(fetch_batches, limit=limit), from_arrow_schema(_REPLY_SCHEMA)
            )
        )
    return materialize(union_by_name(replies), "replies")


def _fetch_live_reply(transport: Transport, request: dict, _attempt: int) -> Reply:
    return Reply(*transport(request["kind"], request["request_key"]))


def _get_recorded_reply(request: dict, attempt: int) -> Reply:
    recorded = request["recorded"] or []
    return (
        Reply(*map(recorded[attempt].get, Reply._fields))
        if attempt < len(recorded)
        else NO_REPLY
    )


def _sleep_until(due: int) -> int:
    time.sleep(max(0, due - _now_micros()) / _MICROS_PER_SECOND)
    return max(due, _now_micros())


def _now_micros() -> int:
    """Return the current epoch time in microseconds, the unit of all timestamps in this module."""
    return time.time_ns() // 1000
