"""DuckDB reference SQL for the song queries. Approximate and ML-based queries have no SQL equivalent."""

from chartverse.queries import shared_sql as sql

SONG_CLUSTERS_SQL = f"""
    WITH RECURSIVE terms AS (
        SELECT DISTINCT uri, {sql.term()} AS query FROM chart_rows WHERE uri IS NOT NULL
    ), links AS (
        SELECT uri, 'term ' || query AS link FROM terms
        UNION SELECT uri, 'song ' || id FROM terms JOIN {sql.BEST_HITS} USING (query)
    ), reachable AS (
        SELECT uri, uri AS other FROM terms
        UNION SELECT r.uri, b.uri FROM reachable r JOIN links a ON a.uri = r.other JOIN links b USING (link)
    )
    SELECT uri, min(other) AS cluster_uri, count(*) AS cluster_size FROM reachable GROUP BY uri
"""
