"""Shared fragments of the DuckDB reference SQL that defines each query module's expected results.

The SQL reads views named after the input tables. It documents and tests the queries; no job runs it.
"""

LATEST_LINE_ORDER = "ORDER BY chart_date DESC, source_file DESC, dataset, line_no"
DISTINCT_LINES = "(SELECT DISTINCT * FROM chart_rows)"


def track_join_condition(left: str, right: str) -> str:
    return f"{left}.dataset = {right}.dataset AND {left}.uri IS NOT DISTINCT FROM {right}.uri"


def lower(text: str) -> str:
    """Build a lowercase expression. DuckDB maps each character alone, so handle dotted I and final sigma first."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g'))"


def stem(track_col: str) -> str:
    return lower(f"string_split({track_col}, ' - ')[1]")


def remove_spans(text: str, open_bracket: str, close_bracket: str) -> str:
    stripped_expr = (
        rf"regexp_replace({text}, '\{open_bracket}[^\n]+?\{close_bracket}', '', 'g')"
    )
    return rf"trim(regexp_replace({stripped_expr}, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ')"


def title(track_col: str = "track_name") -> str:
    return remove_spans(remove_spans(stem(track_col), "(", ")"), "[", "]")


def main_artist(artists_col: str = "artist_names") -> str:
    return f"string_split({artists_col}, ',')[1]"


def term(track_col: str = "track_name", artists_col: str = "artist_names") -> str:
    return lower(f"{title(track_col)} || ' by ' || {main_artist(artists_col)}")


def current(table: str, key: str) -> str:
    return f"""(
        FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC) = 1
    )"""


def json_at(path: str, alias: str) -> str:
    return f"(CASE WHEN {alias}.status = 200 AND json_valid({alias}.body) THEN {alias}.body END -> '{path}')"


def decoded(responses: str) -> str:
    return f"""(
        SELECT r.* EXCLUDE (body), {json_at("$.response.hits", "r")} AS found,
            CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS hits,
            CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error' WHEN hits IS NULL THEN 'bad_body'
                WHEN len(hits) = 0 THEN 'no_hits' ELSE 'hits' END AS outcome
        FROM {responses} r
    )"""


def hits_with_verdicts(responses: str) -> str:
    return rf"""(
        SELECT query, response_id, fetched_at, (place - 1)::int AS hit_idx, hit -> 'result' AS song,
            (song ->> 'id')::bigint AS id, song ->> 'url' AS url, song ->> 'full_title' AS full_title,
            song ->> 'artist_names' AS artist_names,
            (song ->> '$.release_date_components.year')::int AS release_year,
            (song ->> '$.release_date_components.month')::int AS release_month,
            (song ->> '$.release_date_components.day')::int AS release_day,
            regexp_matches(replace(url_encode(query), '%20', '+'), '(?i)\bremix\b') AS query_is_remix,
            CASE WHEN full_title IS NULL OR url IS NULL THEN 'incomplete'
                WHEN regexp_matches(full_title, 'by[^\pL\pN_](Genius|Spotify|Apple)') THEN 'editorial'
                WHEN regexp_matches(full_title, '(?i)(^|[^\pL\pN_])(remix|mix)($|[^\pL\pN_])')
                    AND NOT query_is_remix THEN 'remix'
                WHEN contains(url, 'emulation') THEN 'emulation'
                WHEN NOT contains(url, 'lyrics') THEN 'not_lyrics' ELSE 'ok' END AS verdict
        FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM {decoded(responses)})
    )"""


def best_hits(responses: str) -> str:
    return f"""(
        SELECT *, (count(*) OVER (PARTITION BY response_id))::int AS surviving_hits
        FROM {hits_with_verdicts(responses)} WHERE verdict = 'ok'
        QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY hit_idx) = 1
    )"""


def periods(
    relation: str, key: str, time: str, order: str, values: str, count: str
) -> str:
    return f"""
        WITH marked AS (
            SELECT *, row({values})
                IS DISTINCT FROM lag(row({values})) OVER (PARTITION BY {key} ORDER BY {order}) AS opens
            FROM {relation}
        ), numbered AS (
            SELECT *, (sum(opens::int) OVER (PARTITION BY {key} ORDER BY {order}))::int AS version FROM marked
        )
        SELECT {key}, version, {values}, min({time}) AS valid_from,
            lead(min({time})) OVER (PARTITION BY {key} ORDER BY version) AS valid_to, count(*) AS {count}
        FROM numbered GROUP BY {key}, version, {values}
    """


def coalesce_updates(update_alias: str, stored_alias: str) -> str:
    columns = ("artist_names", "track_name", "search_term", "lyrics_source", "lyrics")
    return ", ".join(
        f"coalesce({update_alias}.{column}, {stored_alias}.{column}) AS {column}"
        for column in columns
    )


DISTINCT_SEARCHES = "(SELECT DISTINCT * FROM search_responses)"
LATEST_SEARCHES = current("search_responses", "query")
BEST_HITS = best_hits(LATEST_SEARCHES)

RESPONSES = """(
    SELECT 'search' AS kind, query AS request_key, response_id, status, fetched_at,
        body AS payload FROM search_responses
    UNION SELECT 'page', url, response_id, status, fetched_at, html FROM page_responses
    UNION SELECT 'fallback_search', query, response_id, status, fetched_at, body FROM fallback_search
    UNION SELECT 'fallback_text', song_id, response_id, status, fetched_at, body FROM fallback_text
)"""
