"""DuckDB reference SQL for each stream's final output. Streams that parse HTML have no SQL equivalent."""

from chartverse.queries import shared_sql as sql
from chartverse.queries.charts_sql import VALIDATED_FILES_CTE

STREAM_CHART_FILES_SQL = f"""
    {VALIDATED_FILES_CTE}
    SELECT dataset, source_file, f.reason AS file_reason, count(l.line_no) - count(l.reason) AS loaded_rows,
        count(l.reason) AS rejected_lines
    FROM files f LEFT JOIN lines l USING (dataset, source_file) GROUP BY ALL
"""

STREAM_CATALOG_SQL = f"""
    SELECT uri, artist_names, track_name, {sql.term()} AS search_term, landed_at AS added_at
    FROM chart_rows n ANTI JOIN chart_rows o ON o.dataset = 'old' AND n.uri IS NOT DISTINCT FROM o.uri
    WHERE dataset = 'new'
    QUALIFY row_number() OVER (PARTITION BY uri
        ORDER BY landed_at, chart_date DESC, source_file DESC, line_no) = 1
"""

STREAM_BEST_HITS_SQL = f"""
    SELECT query, response_id, hit_idx, id, url
    FROM {sql.LATEST_SEARCHES} LEFT JOIN {sql.BEST_HITS} USING (query, response_id)
"""

STREAM_RETRY_MERGE_SQL = f"""
    SELECT s.dataset, s.uri, {sql.coalesce_updates("r", "s")}, r.result_id
    FROM (SELECT * REPLACE (nullif(lyrics, '') AS lyrics) FROM stored_lyrics) s
    LEFT JOIN (
        FROM retry_results WHERE lyrics != ''
        QUALIFY result_id = min(result_id) OVER (PARTITION BY dataset, uri)
    ) r ON {sql.track_join_condition("s", "r")} AND s.lyrics IS NULL
"""

STREAM_PROVIDER_ERRORS_SQL = f"""
    SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
        count(*) FILTER (counted = 'http_error') AS http_errors,
        count(*) FILTER (counted = 'bad_body') AS bad_bodies,
        count(*) FILTER (counted = 'no_hits') AS no_hits, count(*) FILTER (counted = 'hits') AS with_hits,
        count(*) FILTER (counted = 'late') AS late
    FROM (
        SELECT *, CASE WHEN landed_at > fetched_at + INTERVAL 24 HOUR THEN 'late' ELSE outcome END AS counted
        FROM {sql.decoded(sql.DISTINCT_SEARCHES)}
    ) GROUP BY ALL
"""

STREAM_THROTTLE_EPISODES_SQL = f"""
    WITH gaps AS (
        SELECT *, lag(fetched_at) OVER (PARTITION BY kind ORDER BY fetched_at) AS previous,
            fetched_at > previous + INTERVAL 10 MINUTE AS opens
        FROM {sql.RESPONSES} WHERE status = 429
    )
    SELECT kind, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS throttled
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY kind ORDER BY fetched_at) AS episode FROM gaps)
    GROUP BY kind, episode
"""

STREAM_SEARCH_TO_PAGE_SQL = f"""
    SELECT s.response_id AS search_id, query, s.url, p.response_id AS page_id, p.status AS page_status
    FROM {sql.best_hits(sql.DISTINCT_SEARCHES)} s LEFT JOIN page_responses p
        ON p.url = s.url AND p.fetched_at BETWEEN s.fetched_at AND s.fetched_at + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (PARTITION BY s.response_id ORDER BY p.fetched_at, p.response_id) = 1
"""
