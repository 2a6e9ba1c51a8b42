"""DuckDB SQL equivalents of the catalog queries."""

from chartverse.queries import shared_sql as sql
from chartverse.queries.charts_sql import INGEST_CHART_FILES_SQL

_TRACK = f"uri, artist_names, track_name, {sql.term()} AS search_term"


def _catalogs_sql(relation: str) -> str:
    return f"""(
        FROM {relation} WHERE dataset IN ('old', 'new')
        QUALIFY row_number() OVER (PARTITION BY dataset, uri {sql.LATEST_LINE_ORDER}) = 1
            AND (dataset = 'old' OR NOT bool_or(dataset = 'old') OVER (PARTITION BY uri))
    )"""


BUILD_OLD_CATALOG_SQL = (
    f"SELECT {_TRACK} FROM {_catalogs_sql('chart_rows')} WHERE dataset = 'old'"
)

BUILD_NEW_CATALOG_SQL = (
    f"SELECT {_TRACK} FROM {_catalogs_sql('chart_rows')} WHERE dataset = 'new'"
)

CATALOG_FROM_CHART_FILES_SQL = (
    f"SELECT dataset, {_TRACK} FROM {_catalogs_sql(f'({INGEST_CHART_FILES_SQL})')}"
)

APPEND_CATALOG_SQL = f"""
    SELECT dataset, {_TRACK}, false AS appended FROM catalog_tracks
    UNION ALL
    SELECT dataset, {_TRACK}, true FROM {_catalogs_sql("chart_rows")} n
    ANTI JOIN catalog_tracks c ON {sql.track_join_condition("n", "c")}
"""

CATALOG_CSV_ROUND_TRIP_SQL = f"""
    SELECT dataset, nullif(uri, '') AS uri, nullif(artist_names, '') AS artist_names,
        nullif(track_name, '') AS track_name, search_term
    FROM (SELECT dataset, {_TRACK} FROM catalog_tracks)
"""

SIMPLIFY_TITLES_SQL = f"""
    SELECT track_name, {sql.stem("track_name")} AS stem,
        {sql.remove_spans("stem", "(", ")")} AS without_parens,
        {sql.title()} AS title, {sql.title("title")} AS title_again
    FROM (SELECT DISTINCT track_name FROM chart_rows WHERE track_name IS NOT NULL)
"""

SEARCH_TERMS_SQL = f"""
    SELECT *, {sql.main_artist()} AS main_artist, {sql.term()} AS search_term
    FROM (SELECT DISTINCT artist_names, track_name FROM chart_rows)
"""

SHARED_SEARCH_TERMS_SQL = f"""
    SELECT query_level, query, count(DISTINCT uri) AS tracks,
        count(DISTINCT {sql.lower(sql.main_artist())}) AS main_artists, min(uri) AS first_uri
    FROM (
        SELECT *, 'term' AS query_level, {sql.term()} AS query FROM catalog_tracks
        UNION ALL SELECT *, 'title', {sql.title(sql.title())} FROM catalog_tracks
    )
    WHERE uri IS NOT NULL AND query IS NOT NULL GROUP BY ALL HAVING tracks > 1
"""

CATALOG_DRIFT_SQL = f"""
    SELECT c.dataset, uri, c.artist_names AS stored_artists, c.track_name AS stored_title,
        n.artist_names AS latest_artists, n.track_name AS latest_title,
        {sql.term("stored_title", "stored_artists")}
            IS DISTINCT FROM {sql.term("latest_title", "latest_artists")} AS term_changed
    FROM catalog_tracks c
    JOIN (FROM chart_rows QUALIFY row_number() OVER (PARTITION BY uri {sql.LATEST_LINE_ORDER}) = 1) n USING (uri)
    WHERE stored_artists IS DISTINCT FROM latest_artists OR stored_title IS DISTINCT FROM latest_title
"""

TRACK_NAME_HISTORY_SQL = sql.periods(
    f"""(
        FROM chart_rows WHERE uri || artist_names || track_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uri, chart_date {sql.LATEST_LINE_ORDER}) = 1
    )""",
    key="uri",
    time="chart_date",
    order="chart_date",
    values="artist_names, track_name",
    count="weeks_seen",
)

TRACK_CHART_FACTS_SQL = f"""
    WITH tracks AS (
        SELECT dataset, uri, CASE WHEN release_year BETWEEN 1 AND 9999
            THEN try(make_date(release_year, release_month, release_day)) END AS release_date
        FROM (SELECT *, {sql.term()} AS query FROM catalog_tracks WHERE uri IS NOT NULL)
        LEFT JOIN {sql.BEST_HITS} USING (query)
    )
    SELECT t.dataset, uri, min(chart_date) AS first_week, max(chart_date) AS last_week,
        count(DISTINCT chart_date) AS weeks, count(DISTINCT market) AS markets, min(rank) AS best_rank,
        try_cast(coalesce(sum(streams), 0) AS bigint) AS total_streams, release_date,
        (min(chart_date) - release_date)::int AS days_to_chart
    FROM tracks t LEFT JOIN {sql.DISTINCT_LINES} USING (uri) GROUP BY t.dataset, uri, release_date
"""
