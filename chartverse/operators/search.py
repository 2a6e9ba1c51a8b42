"""Decode the primary provider's search responses and match each query to a song."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, transform

from chartverse.functions.guards import (
    DEFAULT_GUARD_RULES,
    PASSED,
    GuardRules,
    query_is_remix,
)
from chartverse.operators.frames import with_expensive_column, spread
from chartverse.operators.keyed import first_per_key
from chartverse.operators.responses import (
    HTTP_OK,
    decode_latest_responses,
    extract_payload_value,
)
from chartverse.schemas import SEARCH

# The fields of a flattened search hit. The three release parts come from "release_date_components".
HIT_FIELDS = {
    "api_path": "string",
    "artist_names": "string",
    "full_title": "string",
    "header_image_thumbnail_url": "string",
    "header_image_url": "string",
    "id": "bigint",
    "language": "string",
    "lyrics_owner_id": "bigint",
    "lyrics_state": "string",
    "path": "string",
    "relationships_index_url": "string",
    "release_year": "int",
    "release_month": "int",
    "release_day": "int",
    "release_date_for_display": "string",
    "song_art_image_thumbnail_url": "string",
    "song_art_image_url": "string",
    "title": "string",
    "title_with_featured": "string",
    "url": "string",
}
ALL_FIELDS = tuple(HIT_FIELDS)
RELEASE_PARTS = {"release_year": "year", "release_month": "month", "release_day": "day"}
SONG_FIELDS = (
    "title",
    "artist_names",
    "url",
    "language",
    "lyrics_state",
    "release_year",
)

_GUARDED_FIELDS = ("full_title", "url")


def decode_hits(searches: DataFrame, fields: Sequence[str] = ("id",)) -> DataFrame:
    """Replace ``body`` with the parsed ``hits`` (null for a failed or malformed response) and an ``outcome``.

    Only ``fields`` are decoded; the parser skips the rest.
    """
    struct_fields = [
        f"{name}: {HIT_FIELDS[name]}" for name in fields if name not in RELEASE_PARTS
    ]
    if any(name in RELEASE_PARTS for name in fields):
        struct_fields.append(
            "release_date_components: struct<year: int, month: int, day: int>"
        )
    hits_type = f"array<struct<result: struct<{', '.join(struct_fields)}>>>"
    decoded = with_expensive_column(
        searches,
        "hits",
        extract_payload_value(searches, SEARCH, "response.hits", hits_type),
    )
    return decoded.selectExpr(
        "* EXCEPT (body)",
        f"""CASE
            WHEN status IS DISTINCT FROM {HTTP_OK} THEN 'http_error'
            WHEN hits IS NULL THEN 'bad_body'
            WHEN size(hits) = 0 THEN 'no_hits'
            ELSE 'hits'
        END AS outcome""",
    )


def get_all_hits(searches: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Return one row per hit of every stored response, unfiltered, with its zero-based ``hit_idx``."""
    return _flatten_hits(decode_hits(searches, fields), fields)


def get_latest_hits(
    searches: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Return the rows of ``get_all_hits`` that come from each query's latest response."""
    return _flatten_hits(
        decode_latest_responses(searches, SEARCH, partial(decode_hits, fields=fields)),
        fields,
    )


def with_hit_verdicts(
    hits: DataFrame, guards: GuardRules = DEFAULT_GUARD_RULES
) -> DataFrame:
    """Add ``query_is_remix`` and the guards' ``verdict`` to flattened hits."""
    is_remix_query = query_is_remix(col("query"))
    verdict = guards.verdict(col("full_title"), col("url"), is_remix_query)
    return hits.withColumns({"query_is_remix": is_remix_query, "verdict": verdict})


def with_best_hit(
    searches: DataFrame,
    fields: Sequence[str] = ("url",),
    guards: GuardRules = DEFAULT_GUARD_RULES,
) -> DataFrame:
    """Add each response's first hit that passes the guards as the struct ``hit``, or null if none passes.

    The hit is selected with array functions, so hits are neither exploded nor shuffled.
    """
    decoded = decode_hits(searches, list(dict.fromkeys([*fields, *_GUARDED_FIELDS])))
    is_remix_query = query_is_remix(col("query"))
    pass_flags = transform(
        "hits.result",
        lambda song: guards.verdict(song.full_title, song.url, is_remix_query)
        == PASSED,
    )
    flagged = with_expensive_column(decoded, "passes", pass_flags)
    indexed = flagged.withColumn(
        "hit_idx", expr("int(array_position(passes, true)) - 1")
    )
    hit_fields_sql = ", ".join(
        ["hit_idx", *_flat_field_exprs("get(hits, hit_idx).result", fields)]
    )
    return indexed.selectExpr(
        "* EXCEPT (hits, passes, hit_idx)",
        f"IF(hit_idx >= 0, struct({hit_fields_sql}), NULL) AS hit",
        "array_size(array_remove(passes, false)) AS surviving_hits",
    )


def best_hits(
    searches: DataFrame, fields: Sequence[str], guards: GuardRules = DEFAULT_GUARD_RULES
) -> DataFrame:
    """Return the best hit for each query whose latest response has a hit that passes the guards."""
    matched = decode_latest_responses(
        searches, SEARCH, partial(with_best_hit, fields=fields, guards=guards)
    )
    return matched.filter("surviving_hits > 0").selectExpr(
        "query", "hit.*", "surviving_hits"
    )


def get_latest_songs(searches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per song in the search results, with ``fields`` taken from its latest hit."""
    hits = get_all_hits(spread(searches), ["id", *fields]).filter("id IS NOT NULL")
    latest = first_per_key(
        hits, ["id"], [desc("fetched_at"), desc("response_id"), "hit_idx"]
    )
    return latest.selectExpr("id", *fields)


def song_directory(searches: DataFrame) -> DataFrame:
    """Aggregate all hits by song: latest metadata, hit and query counts, and first and last seen times."""
    hits = (
        get_all_hits(spread(searches), ["id", *SONG_FIELDS])
        .filter("id IS NOT NULL")
        .distinct()
    )
    # Structs compare field by field, so the maximum holds the song metadata of the latest hit.
    ranked_song = f"struct(fetched_at, response_id, -hit_idx, struct({', '.join(SONG_FIELDS)}) AS song)"
    songs = hits.groupBy("id").agg(
        expr(f"max({ranked_song}).song AS song"),
        expr("count(*) AS sightings"),
        expr("count(DISTINCT query) AS queries"),
        expr("min(fetched_at) AS first_seen"),
        expr("max(fetched_at) AS last_seen"),
    )
    return songs.selectExpr(
        "id", "song.*", "sightings", "queries", "first_seen", "last_seen"
    )


def _flatten_hits(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    response_cols = ("query", "response_id", "fetched_at")
    hits = decoded.selectExpr(
        *response_cols, "posexplode(hits.result) AS (hit_idx, song)"
    )
    return hits.selectExpr(
        *response_cols, "hit_idx", *_flat_field_exprs("song", fields)
    )


def _flat_field_exprs(song_expr: str, fields: Sequence[str]) -> list[str]:
    paths = {
        name: f"release_date_components.{part}" for name, part in RELEASE_PARTS.items()
    }
    return [f"{song_expr}.{paths.get(name, name)} AS {name}" for name in fields]
