"""DuckDB reference SQL for the chart queries."""

from chartverse.queries.shared_sql import DISTINCT_LINES, LATEST_LINE_ORDER

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|'
_NUMERIC_COLUMNS = {
    "rank": "int",
    "peak_rank": "int",
    "previous_rank": "int",
    "weeks_on_chart": "int",
    "streams": "bigint",
}
_STRING_COLUMNS = ("uri", "artist_names", "track_name", "source")

_COLUMN_EXPRS = ", ".join(
    f"nullif(l.fields[list_position(f.header, '{column}')], '') AS {column}"
    for column in (*_STRING_COLUMNS, *_NUMERIC_COLUMNS)
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"({column} NOT SIMILAR TO '-?[0-9]+' OR {column} IS NOT NULL AND try_cast({column} AS {sql_type}) IS NULL)"
    for column, sql_type in _NUMERIC_COLUMNS.items()
)

VALIDATED_FILES_CTE = rf"""
    WITH raw_lines AS (
        SELECT dataset, source_file, unnest(lines) AS line, generate_subscripts(lines, 1)::int AS line_no
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
            FROM chart_files
        )
    ), split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN [
            CASE WHEN field[1] = '"' THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"', '\1'), '""', '"')
                ELSE field END
            FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END AS fields
        FROM raw_lines
    ), files AS (
        SELECT f.dataset, f.source_file, h.fields AS header,
            regexp_extract(f.source_file, '^regional-([a-z0-9]+)-weekly-(\d{{4}}-\d\d-\d\d)\.csv$',
                ['market', 'day']) AS name,
            name['market'] AS market, try_cast(name['day'] AS date) AS chart_date,
            CASE WHEN f.dataset NOT IN ('old', 'new') THEN 'bad_dataset'
                WHEN chart_date IS NULL OR year(chart_date) < 1 THEN 'bad_name'
                WHEN coalesce(content, '') = '' THEN 'empty'
                WHEN header IS NULL OR list_unique(header) < len(header)
                    OR NOT list_has_all(header, ['uri', 'artist_names', 'track_name']) THEN 'bad_header'
            END AS reason
        FROM chart_files f LEFT JOIN (FROM split_lines WHERE line_no = 1) h USING (dataset, source_file)
    ), lines AS (
        SELECT *, CASE WHEN malformed THEN 'malformed' WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END AS reason
        FROM (
            SELECT dataset, source_file, line_no, market, chart_date, {_COLUMN_EXPRS},
                len(l.fields) IS DISTINCT FROM len(f.header) AS malformed
            FROM files f JOIN split_lines l USING (dataset, source_file)
            WHERE f.reason IS NULL AND line_no > 1 AND line != ''
        )
    )
"""

INGEST_CHART_FILES_SQL = f"""
    {VALIDATED_FILES_CTE}
    SELECT dataset, source_file, line_no, market, chart_date, try_cast(rank AS int) AS rank,
        uri, artist_names,
        track_name, source, try_cast(peak_rank AS int) AS peak_rank,
        try_cast(previous_rank AS int) AS previous_rank,
        try_cast(weeks_on_chart AS int) AS weeks_on_chart, try_cast(streams AS bigint) AS streams
    FROM lines WHERE reason IS NULL
"""

CHART_FILE_REJECTS_SQL = f"""
    {VALIDATED_FILES_CTE}
    SELECT dataset, source_file, 0 AS line_no, reason FROM files WHERE reason IS NOT NULL
    UNION ALL SELECT dataset, source_file, line_no, reason FROM lines WHERE reason IS NOT NULL
"""

MERGE_CHART_DOWNLOADS_SQL = f"""
    WITH editions AS (
        SELECT dataset, source_file, downloaded, count(*) AS row_count, count(DISTINCT uri) AS track_count,
            try_cast(coalesce(sum(streams), 0) AS bigint) AS total_streams
        FROM (
            SELECT *, false AS downloaded FROM {DISTINCT_LINES}
            UNION ALL BY NAME SELECT *, true AS downloaded FROM ({INGEST_CHART_FILES_SQL})
        ) GROUP BY ALL
    )
    SELECT dataset, source_file,
        CASE WHEN NOT downloaded THEN 'kept' WHEN count(*) OVER file = 2 THEN 'replaced' ELSE 'added'
        END AS action,
        row_count, track_count, total_streams
    FROM editions WINDOW file AS (PARTITION BY dataset, source_file)
    QUALIFY downloaded = max(downloaded) OVER file
"""

ROUTE_DATASETS_SQL = """
    SELECT dataset, market, count(DISTINCT source_file) AS file_count, count(*) AS row_count,
        min(chart_date) AS first_date, max(chart_date) AS last_date
    FROM chart_rows WHERE dataset IN ('old', 'new') GROUP BY ALL
"""

EXPORT_CHARTS_NEWEST_FIRST_SQL = f"""
    SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY source_file DESC, line_no) AS position,
        source_file, line_no, rank, uri, artist_names, track_name, streams
    FROM {DISTINCT_LINES}
"""

CHART_FILE_AUDIT_SQL = """
    WITH lines AS (
        SELECT *, count(*) OVER (PARTITION BY dataset, source_file, uri) AS lines_of_uri
        FROM (SELECT *, count(*) AS copies FROM chart_rows GROUP BY ALL)
    )
    SELECT dataset, source_file, count(*) AS line_count, sum(copies - 1)::bigint AS repeated_rows,
        count(*) - count(uri) AS null_uris, count(*) - count(artist_names || track_name) AS unnamed_rows,
        count(DISTINCT uri) FILTER (lines_of_uri > 1) AS repeated_uris,
        coalesce(max(rank) FILTER (rank > 0), 0) - count(DISTINCT rank) FILTER (rank > 0) AS skipped_ranks,
        ((max(landed_at) AT TIME ZONE 'UTC')::date - max(chart_date))::int AS days_to_land
    FROM lines GROUP BY ALL
"""

MISSING_CHART_WEEKS_SQL = """
    SELECT market, lag(chart_date) OVER (PARTITION BY market ORDER BY chart_date) AS last_before,
        chart_date AS first_after, len(range(7, first_after - last_before, 7))::int AS missing_weeks
    FROM (SELECT DISTINCT market, chart_date FROM chart_rows) QUALIFY missing_weeks > 0
"""

CHART_RANK_CONTRADICTIONS_SQL = f"""
    WITH entries AS (
        FROM chart_rows WHERE uri IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY market, chart_date, uri {LATEST_LINE_ORDER}) = 1
    )
    SELECT e.market, e.chart_date, e.uri, e.previous_rank,
        CASE WHEN b.uri IS NULL THEN -1 ELSE b.rank END AS loaded_rank
    FROM entries e
    SEMI JOIN chart_rows w ON w.market = e.market AND w.chart_date = e.chart_date - 7
    LEFT JOIN entries b ON b.market = e.market AND b.chart_date = e.chart_date - 7 AND b.uri = e.uri
    WHERE e.previous_rank != loaded_rank
"""
