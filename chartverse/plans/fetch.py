"""Plan the cascade's pending requests, send them and append the responses to the landing tables."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from chartverse.operators.answers import (
    ParsedResponseCache,
    ParsedResponses,
    join_searches_to_texts,
)
from chartverse.operators.backfill import get_pending_tracks
from chartverse.operators.cascade import explode_track_queries
from chartverse.operators.catalog import with_queries
from chartverse.operators.keyed import anti_join, first_per_key, lookup_join
from chartverse.operators.requests import (
    MAX_REQUESTS_PER_TRACK,
    plan_requests,
    count_requests,
    worklist,
)
from chartverse.operators.responses import (
    FETCH_ORDER,
    HTTP_OK,
    HTTP_THROTTLED,
    build_response_log,
)
from chartverse.plans.counts import observe_counts, job
from chartverse.plans.lyrics import update_lyrics
from chartverse.schemas import ENDPOINTS, REQUEST_KEY, TRACK_KEY, Endpoint, Responses
from chartverse.scratch import materialize
from chartverse.sources.sending import Providers
from chartverse.sources.tables import read_attempts, read_landed, table_path
from chartverse.sources.workspace import Workspace

EFFORT_TABLE = "refetch_effort"
EFFORT_SCHEMA = "dataset string, uri string, requests int, given_up int"


def get_stale_cutoff(searches: DataFrame, max_age: timedelta) -> datetime | None:
    """Return the latest search timestamp minus ``max_age``, or None (nothing is stale) if there are no searches."""
    max_micros = searches.agg(unix_micros(F.max("fetched_at"))).first()[0]
    return (
        None
        if max_micros is None
        else datetime.fromtimestamp(0, UTC)
        + timedelta(microseconds=max_micros)
        - max_age
    )


def publish_worklist(
    workspace: Workspace,
    planned_requests: DataFrame,
    stale_before: datetime | None = None,
) -> DataFrame:
    """Write the next requests to send, partitioned by kind, and return the written table."""
    return (
        workspace.partitioned("worklist", "kind")
        .publish(worklist(planned_requests, stale_before))
        .read()
    )


def publish_rounds(workspace: Workspace, request_trace: DataFrame) -> DataFrame:
    """Write one worklist per fetch round until no requests are pending, and return all worklists.

    Each round takes every track's first request that no earlier round scheduled for any track. The written
    worklists are the only state, so a restart resumes after the last one.
    """
    worklists = workspace.appended("round_worklists")
    steps = materialize(request_trace, "trace")
    for round_no in range(
        max(worklists.last_batch(), 0) + 1, MAX_REQUESTS_PER_TRACK + 1
    ):
        pending_steps = (
            anti_join(steps, worklists.read(), REQUEST_KEY) if round_no > 1 else steps
        )
        next_requests = (
            first_per_key(pending_steps, TRACK_KEY, ["step"])
            .groupBy(*REQUEST_KEY, "landed")
            .count()
        )
        requests, metrics = observe_counts(
            next_requests.selectExpr(
                *REQUEST_KEY, f"{round_no} AS round_no", "count AS tracks", "landed"
            ),
            requests="true",
        )
        worklists.append(requests, round_no)
        if not metrics.get["requests"]:
            break
    return worklists.read()


def land_replies(
    responses: DataFrame, data_dir: str, endpoints: Iterable[Endpoint] = ENDPOINTS
) -> None:
    """Append responses to their endpoints' landing tables."""
    for endpoint in endpoints:
        df = responses.filter(col("kind") == endpoint.kind).selectExpr(
            "response_id",
            f"request_key AS {endpoint.key}",
            "status",
            f"payload AS {endpoint.payload}",
            "fetched_at",
            "greatest(fetched_at, current_timestamp()) AS landed_at",
            "attempt",
            "pause_seconds",
        )
        df.write.mode("append").parquet(table_path(data_dir, endpoint.table))


def copy_responses(responses: Responses, data_dir: str) -> None:
    """Seed a new ``data_dir`` with copies of the response tables, leaving the originals unchanged."""
    for endpoint, df in responses.items():
        df.write.parquet(table_path(data_dir, endpoint.table))


class FetchLoop:
    """Sends successive worklists for ``tracks`` and appends the responses to the tables in ``data_dir``.

    Responses are parsed once, when a plan first needs them. A worklist stays open in the workspace until all of
    its responses are written, so a restarted loop finishes the interrupted worklist first.
    """

    def __init__(
        self,
        workspace: Workspace,
        tracks: DataFrame,
        data_dir: str,
        providers: Providers,
        stale_before: datetime | None = None,
    ):
        self._spark = workspace.spark
        self._data_dir = data_dir
        self._providers = providers
        self._tracks = materialize(with_queries(tracks), "waiting")
        self._stale_before = stale_before
        self._endpoints = [
            endpoint for endpoint in ENDPOINTS if endpoint.provider in providers.limits
        ]
        self._open = workspace.snapshot(
            f"open_worklists/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex}"
        )
        self._decoded: ParsedResponseCache | None = None
        self._arrivals: list[Responses] = []
        self._latest: int | None = None

    def has_tracks(self) -> bool:
        return not self._tracks.isEmpty()

    def answers(self) -> ParsedResponses:
        """Return the latest parsed responses for the tracks' queries and their follow-up requests."""
        if self._decoded is None:
            self._decoded = ParsedResponseCache(
                read_landed(self._spark, self._data_dir),
                explode_track_queries(self._tracks),
            )
            self._arrivals.clear()
        while self._arrivals:
            self._decoded.add(self._arrivals.pop(0))
        return self._decoded.current()

    def hop(self) -> Counter[int | None]:
        """Send each pending track's next request, in chunks, and return response counts by status."""
        requests = (
            self._rest_of_worklist() if self._is_open() else self._next_worklist()
        )
        status_counts: Counter[int | None] = Counter()
        first_sent: dict[str, int] = {}
        for chunk in _chunk_requests(requests, self._providers):
            for kind, status, count, min_micros, _ in self._send_and_land(chunk):
                status_counts[status] += count
                first_sent[kind] = min(first_sent.get(kind, min_micros), min_micros)
        if self._is_open():
            self._open.commit(replace(self._open.current(), folders=[]))

        responses = read_landed(
            self._spark,
            self._data_dir,
            [ep for ep in ENDPOINTS if ep.kind in first_sent],
        )
        cutoffs = {
            kind: timestamp_micros(lit(micros)) for kind, micros in first_sent.items()
        }
        self._arrivals.append(
            {
                ep: df.filter(df.fetched_at >= cutoffs[ep.kind])
                for ep, df in responses.items()
            }
        )
        return status_counts

    def finish(self) -> int:
        """Run fetch rounds until no requests are pending and return the total response count."""
        total_count, has_more = 0, self.has_tracks()
        while has_more:
            was_interrupted = self._is_open()
            response_count = self.hop().total()
            total_count = total_count + response_count
            has_more = was_interrupted or response_count > 0
        return total_count

    def effort(self) -> DataFrame:
        """Return the ``requests`` and ``given_up`` counts so far per track, reusing the parsed responses."""
        return count_requests(self._planned(), read_landed(self._spark, self._data_dir))

    def _planned(self) -> DataFrame:
        return plan_requests(self._tracks, join_searches_to_texts(*self.answers()))

    def _is_open(self) -> bool:
        return self._open.exists() and bool(self._open.current().folders)

    def _sendable(self, requests: DataFrame) -> DataFrame:
        return requests.filter(
            col("kind").isin([endpoint.kind for endpoint in self._endpoints])
        )

    def _next_worklist(self) -> DataFrame:
        requests = materialize(
            self._sendable(worklist(self._planned(), self._stale_before)), "worklist"
        )
        return requests if requests.isEmpty() else self._open.publish(requests).read()

    def _rest_of_worklist(self) -> DataFrame:
        """Return open requests that have had no response since planning or whose last attempt needs a retry."""
        response_log = build_response_log(
            read_attempts(self._spark, self._data_dir), "attempt", "pause_seconds"
        )
        latest_attempts = first_per_key(
            response_log, REQUEST_KEY, [desc(name) for name in FETCH_ORDER]
        )
        joined = lookup_join(
            self._sendable(self._open.read()), latest_attempts, REQUEST_KEY
        )
        flagged_requests = joined.withColumn(
            "begun", expr("fetched_at IS DISTINCT FROM last_fetched_at")
        )
        remaining_requests = flagged_requests.filter(
            "NOT begun OR pause_seconds IS NOT NULL"
        ).selectExpr(
            *REQUEST_KEY,
            "IF(begun, attempt, 0) AS attempts_made",
            "IF(begun, unix_micros(fetched_at) + ceil(pause_seconds * 1e6), 0) AS not_before",
        )
        return materialize(remaining_requests, "worklist")

    def _send_and_land(self, requests: DataFrame) -> list[Row]:
        """Send requests, write the responses and return the count and min/max fetch time per kind and status."""
        if self._latest is None:
            self._latest = _last_fetch_micros(
                build_response_log(
                    read_landed(self._spark, self._data_dir, self._endpoints)
                )
            )
        responses = self._providers.send(requests, self._latest)
        micros = unix_micros("fetched_at")
        stats = (
            responses.groupBy("kind", "status")
            .agg(F.count("*"), F.min(micros), F.max(micros).alias("last"))
            .collect()
        )
        land_replies(
            responses,
            self._data_dir,
            [ep for ep in ENDPOINTS if ep.kind in {row.kind for row in stats}],
        )
        self._latest = max([self._latest, *(row.last for row in stats)])
        return stats


@job
def fetch_missing(
    workspace: Workspace,
    tracks: DataFrame,
    data_dir: str,
    providers: Providers,
    stale_before: datetime | None = None,
) -> dict[str, int]:
    """Send each pending track's next request and append every attempt to the tables in ``data_dir``.

    Rerunning an interrupted job finishes its planned worklist without resending recorded attempts. If no tracks
    are pending, nothing is sent or written. A response can trigger a follow-up request, which ``fetch_all`` also sends.
    """
    status_counts = FetchLoop(
        workspace, tracks, data_dir, providers, stale_before
    ).hop()
    return {
        "replies": status_counts.total(),
        "ok": status_counts[HTTP_OK],
        "throttled": status_counts[HTTP_THROTTLED],
    }


@job
def fetch_all(
    workspace: Workspace,
    tracks: DataFrame,
    data_dir: str,
    providers: Providers,
    stale_before: datetime | None = None,
) -> dict[str, int]:
    """Run fetch rounds until none of ``tracks`` has a pending request."""
    return {
        "replies": FetchLoop(
            workspace, tracks, data_dir, providers, stale_before
        ).finish()
    }


@job
def refetch_lyrics(
    workspace: Workspace, catalog: DataFrame, run_dir: str, providers: Providers
) -> dict[str, int]:
    """Refetch every stored track with missing lyrics, then merge the results into the store.

    Only responses in ``run_dir`` are used. A new directory starts a new run; an existing one resumes its run.
    ``read_refetch_effort`` then returns request counts per track. If no lyrics are missing, nothing is sent or written.
    """
    loop = FetchLoop(
        workspace,
        get_pending_tracks(catalog, workspace.lyrics.read()),
        run_dir,
        providers,
    )
    response_count = loop.finish()
    if loop.has_tracks():
        workspace.snapshot(EFFORT_TABLE).publish(loop.effort())
    return {"replies": response_count} | update_lyrics(
        workspace, catalog, loop.answers(), start_stores=False
    ).counts


def read_refetch_effort(workspace: Workspace) -> DataFrame:
    """Read ``requests`` and ``given_up`` per track for the latest non-empty refetch, or no rows if none has run.

    ``given_up`` distinguishes tracks worth retrying from those for which the providers have no lyrics.
    """
    table = workspace.snapshot(EFFORT_TABLE)
    return (
        table.read()
        if table.exists()
        else workspace.spark.createDataFrame([], EFFORT_SCHEMA)
    )


def _chunk_requests(requests: DataFrame, providers: Providers) -> Iterator[DataFrame]:
    num_chunks = math.ceil(requests.count() / providers.chunk_requests)
    chunked_requests = requests.withColumn(
        "chunk", pmod(xxhash64(*REQUEST_KEY), num_chunks)
    )
    if num_chunks > 1:
        # Sort by chunk to enable data skipping when each chunk is scanned.
        chunked_requests = materialize(
            chunked_requests.sortWithinPartitions("chunk"), "chunks"
        )
    return (
        chunked_requests.filter(col("chunk") == chunk_id)
        for chunk_id in range(num_chunks)
    )


def _last_fetch_micros(responses: DataFrame) -> int:
    """Return the latest fetch time in epoch microseconds, or 0 if none. Rate limiting resumes from this time."""
    return responses.agg(unix_micros(F.max("fetched_at"))).first()[0] or 0
