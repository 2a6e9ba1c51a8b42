"""DuckDB reference SQL for the queries on landed responses. Queries that parse HTML have no SQL equivalent."""

from chartverse.queries import shared_sql as sql

_LATEST_HITS = sql.hits_with_verdicts(sql.LATEST_SEARCHES)


def _texts(*fields: str) -> str:
    return ", ".join(f"song ->> '{field}' AS {field}" for field in fields)


COMPACT_RESPONSES_SQL = f"""
    SELECT kind, request_key, response_id, status, fetched_at, length(payload)::int AS payload_length, fetches
    FROM {sql.current(sql.RESPONSES, "kind, request_key")}
    JOIN (SELECT kind, request_key, count(*) AS fetches FROM {sql.RESPONSES} GROUP BY ALL)
        USING (kind, request_key)
"""

SEARCH_OUTCOMES_SQL = f"""
    SELECT query, response_id, status, outcome, coalesce(len(hits), 0)::int AS hit_count
    FROM {sql.decoded(sql.LATEST_SEARCHES)}
"""

FLATTEN_SEARCH_HITS_SQL = f"""
    SELECT query, hit_idx, {_texts("api_path")}, artist_names, full_title,
        {_texts("header_image_thumbnail_url", "header_image_url")}, id, {_texts("language")},
        (song ->> 'lyrics_owner_id')::bigint AS lyrics_owner_id,
        {_texts("lyrics_state", "path", "relationships_index_url")}, release_year, release_month, release_day,
        {_texts("release_date_for_display", "song_art_image_thumbnail_url", "song_art_image_url")},
        {_texts("title", "title_with_featured")}, url
    FROM {_LATEST_HITS}
"""

HIT_VERDICTS_SQL = f"SELECT query, hit_idx, full_title, url, query_is_remix, verdict FROM {_LATEST_HITS}"

BEST_HITS_SQL = f"SELECT query, hit_idx, id, url, full_title, artist_names, surviving_hits FROM {sql.BEST_HITS}"

SONG_DIRECTORY_SQL = f"""
    SELECT id, {_texts("title")}, artist_names, url, {_texts("language", "lyrics_state")}, release_year,
        count(*) OVER same_song AS sightings, count(DISTINCT query) OVER same_song AS queries,
        min(fetched_at) OVER same_song AS first_seen, max(fetched_at) OVER same_song AS last_seen
    FROM {sql.hits_with_verdicts(sql.DISTINCT_SEARCHES)} WHERE id IS NOT NULL WINDOW same_song AS (PARTITION BY id)
    QUALIFY row_number() OVER (same_song ORDER BY fetched_at DESC, response_id DESC, hit_idx) = 1
"""

MATCH_HISTORY_SQL = sql.periods(
    f"""(
        SELECT r.query, r.fetched_at, response_id, url FROM {sql.decoded(sql.DISTINCT_SEARCHES)} r
        LEFT JOIN {sql.best_hits(sql.DISTINCT_SEARCHES)} USING (response_id) WHERE r.hits IS NOT NULL
    )""",
    key="query",
    time="fetched_at",
    order="fetched_at, response_id",
    values="url",
    count="responses",
)

GUARD_ACCURACY_SQL = f"""
    WITH labels AS (
        SELECT query, url, arg_max(is_match, (reviewed_at, review_id)) AS is_match
        FROM match_reviews WHERE is_match IS NOT NULL GROUP BY ALL
    ), judged AS (
        SELECT query, url, min(hit_idx) AS hit_idx, arg_min(verdict, hit_idx) AS verdict
        FROM {_LATEST_HITS} GROUP BY ALL
    )
    SELECT coalesce(j.verdict, 'not_in_response') AS verdict,
        coalesce(j.hit_idx = b.hit_idx, false) AS chosen,
        count(*) AS pairs, count(*) FILTER (is_match) AS right_pairs, right_pairs / pairs AS right_share
    FROM labels LEFT JOIN judged j USING (query, url) LEFT JOIN {sql.BEST_HITS} b USING (query) GROUP BY 1, 2
"""

FALLBACK_LOOKUP_SQL = f"""
    SELECT query, song_id, nullif({sql.json_at("$.results.description", "t")} ->> 'text', '') AS lyrics,
        CASE WHEN s.status IS DISTINCT FROM 200
                THEN '1) Term not found. Status code: ' || coalesce(s.status::text, 'none')
            WHEN song_id IS NULL THEN '2) No data for the term passed'
            WHEN t.status IS DISTINCT FROM 200
                THEN '1) Lyrics not found. Status code: ' || coalesce(t.status::text, 'none')
        END AS error_case
    FROM (
        SELECT query, status, {sql.json_at("$.results.data[0]", "r")} ->> 'id' AS song_id
        FROM {sql.current("fallback_search", "query")} r
    ) s LEFT JOIN {sql.current("fallback_text", "song_id")} t USING (song_id)
"""

PROVIDER_HEALTH_DAILY_SQL = f"""
    SELECT kind, (fetched_at AT TIME ZONE 'UTC')::date AS fetch_date, count(*) AS responses,
        count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
        count(*) FILTER (status IS NULL) AS no_answer,
        count(*) FILTER (status NOT IN (200, 429)) AS other_errors,
        count(*) FILTER (nth > 1) AS refetches, ok / responses AS ok_share
    FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, request_key ORDER BY fetched_at, response_id) AS nth
        FROM {sql.RESPONSES}
    ) GROUP BY 1, 2
"""
