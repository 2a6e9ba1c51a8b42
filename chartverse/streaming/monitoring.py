"""Streaming jobs for provider monitoring.

Fetch time is used as the event time. Responses may be duplicated, out of order or arbitrarily late.
These streams use no watermark, so late responses are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lag,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from chartverse.operators.frames import union_by_name
from chartverse.operators.keyed import anti_join, semi_join
from chartverse.operators.ordered import as_of
from chartverse.operators.responses import (
    FETCH_ORDER,
    HTTP_THROTTLED,
    build_response_log,
)
from chartverse.operators.search import decode_hits, with_best_hit
from chartverse.schemas import Responses
from chartverse.scratch import cached
from chartverse.sources.snapshots import AppendTable, KeyedTable
from chartverse.sources.workspace import Workspace
from chartverse.streaming.runner import Stream

LATE_AFTER = timedelta(hours=24)
EPISODE_GAP = timedelta(minutes=10)
PAGE_DEADLINE = timedelta(minutes=10)

# Maps each count column to the search outcome it counts.
_OUTCOME_COUNT_COLUMNS = {
    "http_errors": "http_error",
    "bad_bodies": "bad_body",
    "no_hits": "no_hits",
    "with_hits": "hits",
    "late": "late",
}

_PAIR_SCHEMA = (
    "search_id bigint, query string, url string, page_id bigint, page_status int"
)


def count_search_outcomes(
    workspace: Workspace, searches: DataFrame, late_after: timedelta = LATE_AFTER
) -> Stream:
    """Maintain hourly outcome counts in ``live_search_outcomes``. Late responses are counted separately."""
    hour = timedelta(hours=1)
    is_late = unix_micros("landed_at") - unix_micros("fetched_at") > _to_micros(
        late_after
    )
    outcome = when(is_late, "late").otherwise(col("outcome"))
    events = decode_hits(searches).select(
        "response_id",
        unix_micros("landed_at").alias("landed"),
        timestamp_micros(_time_bucket(hour) * _to_micros(hour)).alias("window_start"),
        *(
            (outcome == value).cast("long").alias(name)
            for name, value in _OUTCOME_COUNT_COLUMNS.items()
        ),
    )
    counts_table = workspace.keyed("live_search_outcomes", ["window_start"])
    return Stream(
        events,
        counts_table,
        _make_exactly_once_aggregator(
            events, counts_table, dict.fromkeys(_OUTCOME_COUNT_COLUMNS, "sum")
        ),
    )


def track_throttling(
    workspace: Workspace, responses: Responses, gap: timedelta = EPISODE_GAP
) -> Stream:
    """Sessionize each endpoint's HTTP 429 responses at most ``gap`` apart into ``live_throttle_episodes``.

    A session window would send each endpoint's responses to one task. Responses in the same time bucket of length
    ``gap`` always share an episode, so they are pre-aggregated in parallel and only the buckets are sessionized.
    """
    throttled_df = build_response_log(responses, "landed_at").filter(
        col("status") == HTTP_THROTTLED
    )
    events = throttled_df.withColumn("slot", _time_bucket(gap)).selectExpr(
        "response_id",
        "unix_micros(landed_at) AS landed",
        "kind",
        "slot",
        "fetched_at AS started_at",
        "fetched_at AS ended_at",
        "1L AS throttled",
    )
    aggregations = {"started_at": "min", "ended_at": "max", "throttled": "sum"}
    slots_table = workspace.keyed("live_throttled_slots", ["kind", "slot"])
    update_slots = _make_exactly_once_aggregator(events, slots_table, aggregations)

    def sessionize_slots() -> DataFrame:
        # Window partition size is bounded by the number of time buckets, regardless of traffic volume.
        window_spec = Window.partitionBy("kind").orderBy("slot")
        idle_micros = unix_micros("started_at") - unix_micros(
            lag("ended_at").over(window_spec)
        )
        sessionized_df = slots_table.read().withColumn(
            "episode", count_if(idle_micros > _to_micros(gap)).over(window_spec)
        )
        return _combine(sessionized_df, ["kind", "episode"], aggregations).drop(
            "episode"
        )

    episodes_table = workspace.snapshot("live_throttle_episodes").create(
        sessionize_slots().schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_slots(batch_df, batch_id)
        episodes_table.publish(sessionize_slots())

    return Stream(events, episodes_table, process_batch)


def pair_searches_with_pages(
    workspace: Workspace,
    searches: DataFrame,
    pages: DataFrame,
    deadline: timedelta = PAGE_DEADLINE,
) -> Stream:
    """Upsert the first fetch of each search's matched page within ``deadline`` into ``live_search_pages``.

    A stream-stream join would emit every search-page pair for a URL within the time range and drop late rows.
    Instead, events are logged by URL and time bucket of length ``deadline``, with pages also copied to the
    previous bucket. Each (url, slot) group then contains all candidate pages for its searches, and a
    micro-batch recomputes only the affected groups.
    """
    slot = _time_bucket(deadline)
    matched_df = with_best_hit(searches).filter("surviving_hits > 0")
    search_events = matched_df.select(
        "hit.url", slot.alias("slot"), *FETCH_ORDER, "query"
    )
    page_events = pages.select(
        "url", explode(array(slot, slot - 1)).alias("slot"), *FETCH_ORDER, "status"
    )
    events_table = workspace.appended("live_fetch_events")
    pairs_table = workspace.keyed("live_search_pages", ["search_id"]).create(
        StructType.fromDDL(_PAIR_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.append(batch_df, batch_id)
        affected_keys = events_table.read_last_batch().select("url", "slot").distinct()
        # A literal lower bound is pushed down, so the scan can skip older log files using their statistics.
        recent_events = events_table.read().filter(
            col("slot") >= affected_keys.agg(F.min("slot")).first()[0]
        )
        affected_events = (
            semi_join(recent_events, affected_keys, affected_keys.columns)
            .drop("slot")
            .distinct()
        )
        pairs_table.upsert(_next_pages(affected_events, deadline), batch_id)

    return Stream(
        union_by_name([search_events, page_events]), pairs_table, process_batch
    )


def _next_pages(events: DataFrame, deadline: timedelta) -> DataFrame:
    """Match each search to the next page fetch within ``deadline`` using a forward as-of join.

    ``as_of`` looks backward, so time and ID order are reversed. The one-microsecond offset includes pages
    fetched at the same time as the search.
    """
    reversed_df = events.selectExpr(
        "*", "-unix_micros(fetched_at) AS time_back", "~response_id AS id_back"
    )
    searches = reversed_df.filter("query IS NOT NULL")
    pages = reversed_df.filter("query IS NULL").selectExpr(
        "*", "struct(response_id, status, time_back) AS page"
    )
    joined_df = as_of(
        searches,
        pages,
        "url",
        at=col("time_back") + 1,
        order=["time_back", "id_back"],
        value="page",
    )
    within_deadline = f"time_back - page.time_back <= {_to_micros(deadline)}"
    return joined_df.selectExpr(
        "response_id AS search_id",
        "query",
        "url",
        f"IF({within_deadline}, page.response_id, NULL) AS page_id",
        f"IF({within_deadline}, page.status, NULL) AS page_status",
    )


def _make_exactly_once_aggregator(
    events: DataFrame, table: KeyedTable, aggregations: Mapping[str, str]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that aggregates each response into its row of ``table`` exactly once.

    Processed responses are logged alongside the table for deduplication. Duplicates share the original's landing
    time, so each batch reads only its own ``landed`` range of the log and skips the rest using file statistics.
    """
    dedup_log = AppendTable(table.spark, f"{table.path}/seen").create(events.schema)
    table.create(events.select(*table.keys, *aggregations).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            landed_range = incoming_df.selectExpr("min(landed)", "max(landed)").first()
            processed_df = dedup_log.read().filter(col("landed").between(*landed_range))
            dedup_log.append(
                anti_join(incoming_df, processed_df, ["response_id", *table.keys]),
                batch_id,
            )
        delta_df = _combine(dedup_log.read_last_batch(), table.keys, aggregations)
        existing_df = semi_join(table.read(), delta_df, table.keys)
        table.upsert(
            _combine(delta_df.unionByName(existing_df), table.keys, aggregations),
            batch_id,
        )

    return process_batch


def _combine(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in aggregations.items()
        )
    )


def _time_bucket(duration: timedelta) -> Column:
    """Return the index, from the Unix epoch, of the ``duration``-long tumbling window containing ``fetched_at``."""
    return expr(
        f"(unix_micros(fetched_at) - pmod(unix_micros(fetched_at), {_to_micros(duration)})) DIV {_to_micros(duration)}"
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
