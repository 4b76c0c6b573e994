"""DuckDB reference query for the response import job."""

from cratemill.plans import ingest_sql

_FLATTENED_QUERIES = {
    "artists": f"SELECT *, 0 AS position FROM ({ingest_sql.INGESTED_ARTISTS})",
    "albums": ingest_sql.INGESTED_ALBUMS,
    "songs": ingest_sql.INGESTED_SONGS,
    "features": ingest_sql.INGESTED_FEATURES,
}

IMPORTED_RESPONSE_ROWS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, row_number() OVER (ORDER BY r.seq, position) AS seq, id
    FROM ({query}) r WHERE id IS NOT NULL"""
    for kind, query in _FLATTENED_QUERIES.items()
)
