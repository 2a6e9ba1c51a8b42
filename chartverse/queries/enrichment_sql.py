"""DuckDB reference SQL for the enrichment queries. Queries that parse HTML have no SQL equivalent."""

from chartverse.queries import shared_sql as sql
from chartverse.queries.responses_sql import FALLBACK_LOOKUP_SQL

FALLBACK_BY_TRACK_SQL = f"""
    SELECT dataset, uri, query AS search_term, 'RapidApi ' || attempt AS lyrics_source, lyrics
    FROM (
        SELECT *, 1 AS attempt, {sql.term()} AS query FROM catalog_tracks
        UNION ALL SELECT *, 2, {sql.title()} FROM catalog_tracks
    ) JOIN ({FALLBACK_LOOKUP_SQL}) USING (query)
    WHERE lyrics IS NOT NULL QUALIFY row_number() OVER (PARTITION BY dataset, uri ORDER BY attempt) = 1
"""
