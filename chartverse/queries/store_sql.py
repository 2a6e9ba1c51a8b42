"""DuckDB reference SQL for the lyrics store queries. Queries that parse HTML have no SQL equivalent."""

from chartverse.queries import shared_sql as sql

_LYRICS_BY_URI = """(
    SELECT uri, lyrics_source, lyrics FROM stored_lyrics WHERE lyrics != ''
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY dataset) = 1
)"""
_ENTRIES_WITH_LYRICS = (
    f"(FROM {sql.DISTINCT_LINES} LEFT JOIN {_LYRICS_BY_URI} USING (uri))"
)

PENDING_TRACKS_SQL = f"""
    SELECT dataset, uri, artist_names, track_name, {sql.term()} AS search_term
    FROM catalog_tracks c
    SEMI JOIN stored_lyrics s ON {sql.track_join_condition("c", "s")} AND coalesce(s.lyrics, '') = ''
"""

FIRST_RETRY_RESULTS_SQL = """
    SELECT dataset, uri, artist_names, track_name, search_term, lyrics_source, lyrics, result_id
    FROM retry_results QUALIFY result_id = min(result_id) OVER (PARTITION BY dataset, uri) AND lyrics != ''
"""

MERGE_RETRY_RESULTS_SQL = f"""
    SELECT s.dataset, s.uri, {sql.coalesce_updates("r", "s")}, r.result_id IS NOT NULL AS updated
    FROM stored_lyrics s LEFT JOIN ({FIRST_RETRY_RESULTS_SQL}) r ON {sql.track_join_condition("s", "r")}
"""

PUBLISH_LYRICS_SNAPSHOT_SQL = """
    SELECT dataset, uri, artist_names, track_name, search_term, lyrics_source, lyrics
    FROM stored_lyrics WHERE lyrics != ''
"""

BACKFILL_PRIORITY_SQL = f"""
    SELECT dataset, (row_number() OVER (PARTITION BY dataset
        ORDER BY exact_streams DESC, uri))::int AS priority,
        uri, search_term, try_cast(exact_streams AS bigint) AS total_streams
    FROM (
        SELECT p.dataset, uri, search_term, coalesce(sum(streams), 0) AS exact_streams
        FROM ({PENDING_TRACKS_SQL}) p LEFT JOIN {sql.DISTINCT_LINES} USING (uri) WHERE uri IS NOT NULL GROUP BY ALL
    ) QUALIFY priority <= 100
"""

PROFILE_STORED_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, name AS column_name, cid::int AS position,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(type, ' ', 1)) END AS data_type,
        non_null, (SELECT count(*) FROM {table}) AS row_count, (count(*) OVER ())::int AS column_count
    FROM pragma_table_info('{table}')
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME name VALUE non_null)
        USING (name)
    """ for table in ("catalog_tracks", "stored_lyrics", "chart_rows"))

PREVIEW_STORED_TABLES_SQL = """
    SELECT table_name, dataset,
        (row_number() OVER (PARTITION BY table_name, dataset ORDER BY uri NULLS FIRST))::int AS position,
        uri, artist_names, track_name, search_term, lyrics_source, lyrics
    FROM (
        SELECT *, 'catalog_tracks' AS table_name FROM catalog_tracks
        UNION ALL BY NAME SELECT *, 'stored_lyrics' AS table_name FROM stored_lyrics
    ) QUALIFY position <= 15
"""

STORE_INTEGRITY_SQL = f"""
    SELECT dataset, uri, 'not_enriched' AS problem
    FROM catalog_tracks c ANTI JOIN stored_lyrics s ON {sql.track_join_condition("c", "s")}
    UNION SELECT dataset, uri, 'in_both_catalogs' FROM catalog_tracks n
    SEMI JOIN catalog_tracks o ON n.uri IS NOT DISTINCT FROM o.uri AND n.dataset = 'new' AND o.dataset = 'old'
    UNION SELECT dataset, uri, 'never_charted'
    FROM catalog_tracks c ANTI JOIN chart_rows r ON c.uri IS NOT DISTINCT FROM r.uri
    UNION SELECT dataset, uri, 'no_term' FROM catalog_tracks WHERE artist_names IS NULL OR track_name IS NULL
    UNION SELECT dataset, uri, 'orphan_lyrics'
    FROM stored_lyrics s ANTI JOIN catalog_tracks c ON {sql.track_join_condition("c", "s")}
    UNION SELECT dataset, uri, 'not_cataloged'
    FROM chart_rows r ANTI JOIN catalog_tracks c ON c.uri IS NOT DISTINCT FROM r.uri
"""

LYRICS_SHARED_ACROSS_ARTISTS_SQL = rf"""
    SELECT dataset, uri, main_artist, min(uri) OVER same_text AS group_uri,
        count(*) OVER same_text AS group_rows,
        count(DISTINCT main_artist) OVER same_text AS group_artists
    FROM stored_lyrics
    JOIN (SELECT dataset, uri, {sql.lower(sql.main_artist())} AS main_artist FROM catalog_tracks)
        USING (dataset, uri)
    WHERE main_artist IS NOT NULL AND regexp_matches(lyrics, '[^\s\x0b]')
        AND lyrics != 'This song is an instrumental'
    WINDOW same_text AS (PARTITION BY lyrics) QUALIFY group_artists > 1
"""

EXPORT_CHARTS_WITH_LYRICS_SQL = f"""
    SELECT dataset, source_file, line_no, market, chart_date, rank, uri, artist_names, track_name, streams,
        lyrics_source, lyrics
    FROM {_ENTRIES_WITH_LYRICS}
"""

WEEKLY_LYRICS_COVERAGE_SQL = f"""
    SELECT market, chart_date, count(*) AS entries, count(lyrics) AS entries_with_text,
        try_cast(coalesce(sum(streams), 0) AS bigint) AS total_streams,
        try_cast(coalesce(sum(streams) FILTER (lyrics IS NOT NULL), 0) AS bigint) AS streams_with_text,
        coalesce(sum(streams) FILTER (lyrics IS NOT NULL), 0) / nullif(sum(streams), 0) AS stream_share,
        min(rank) FILTER (lyrics IS NULL) AS best_missing_rank
    FROM {_ENTRIES_WITH_LYRICS} GROUP BY market, chart_date
"""

ARTIST_LYRICS_COVERAGE_SQL = f"""
    SELECT {sql.lower(sql.main_artist())} AS main_artist, count(*) AS entries, count(DISTINCT uri) AS tracks,
        count(DISTINCT uri) FILTER (lyrics IS NOT NULL) AS tracks_with_text,
        try_cast(coalesce(sum(streams), 0) AS bigint) AS total_streams,
        try_cast(coalesce(sum(streams) FILTER (lyrics IS NULL), 0) AS bigint) AS missing_streams
    FROM {_ENTRIES_WITH_LYRICS} WHERE uri IS NOT NULL GROUP BY ALL
"""

CLOSE_CHART_YEAR_SQL = f"""
    WITH lines AS (
        FROM {sql.DISTINCT_LINES} WHERE dataset IN ('old', 'new')
        QUALIFY dataset = 'new' OR NOT bool_or(dataset = 'new') OVER (PARTITION BY source_file)
    ), baseline AS (
        SELECT uri, count(*) OVER (PARTITION BY uri) AS chart_lines, {sql.term()} AS term FROM lines
        QUALIFY row_number() OVER (PARTITION BY uri {sql.LATEST_LINE_ORDER}) = 1
    ), tracks AS (
        FROM catalog_tracks WHERE dataset IN ('old', 'new')
        QUALIFY row_number() OVER (PARTITION BY uri ORDER BY dataset = 'old' DESC) = 1
    ), store AS (
        FROM stored_lyrics WHERE dataset IN ('old', 'new')
        QUALIFY row_number() OVER (PARTITION BY uri ORDER BY coalesce(lyrics, '') = '', dataset = 'old' DESC) = 1
    )
    SELECT u.uri, coalesce(b.chart_lines, 0) AS chart_lines, b.term AS baseline_term,
        t.dataset AS catalog_from, t.artist_names AS catalog_artists, t.track_name AS catalog_title,
        s.dataset AS store_from, s.artist_names, s.track_name, s.search_term, s.lyrics_source, s.lyrics
    FROM (SELECT uri FROM baseline UNION SELECT uri FROM tracks UNION SELECT uri FROM store) u
    LEFT JOIN baseline b ON b.uri IS NOT DISTINCT FROM u.uri
    LEFT JOIN tracks t ON t.uri IS NOT DISTINCT FROM u.uri
    LEFT JOIN store s ON s.uri IS NOT DISTINCT FROM u.uri
"""
