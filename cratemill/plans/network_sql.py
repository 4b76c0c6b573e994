"""DuckDB reference queries for the graph jobs."""

from cratemill.plans.common_sql import CLEANED_ARTIST_ROWS, deduplicate_sql


def _edges_sql(artists: str) -> str:
    return f"""(SELECT src, dst, min(place)::INT AS place
        FROM (SELECT id AS src, unnest(related_artists) AS dst,
                     generate_subscripts(related_artists, 1) AS place FROM {artists})
        WHERE dst IS NOT NULL GROUP BY ALL)"""


RELATED_EDGES = f"""
WITH edges AS {_edges_sql(deduplicate_sql("raw_artists"))}
SELECT *, EXISTS (FROM edges back WHERE back.src = e.dst AND back.dst = e.src) AS mutual,
    dst IN (SELECT id FROM raw_artists) AS crawled
FROM edges e"""

REACHABLE_ARTISTS = f"""
WITH RECURSIVE edges AS {_edges_sql("raw_artists")}, reached(id, hops) USING KEY (id) AS (
    (SELECT id, 0 FROM raw_artists ORDER BY seq LIMIT 1)
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN edges ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.reached)
)
SELECT id, hops, id IN (SELECT id FROM raw_artists) AS crawled FROM reached"""

ARTIST_COMPONENTS = f"""
WITH RECURSIVE kept AS {CLEANED_ARTIST_ROWS}, edges AS (
    SELECT unnest([src, dst]) AS src, unnest([dst, src]) AS dst
    FROM (FROM {_edges_sql("kept")} WHERE dst IN (SELECT id FROM kept))
), labels(id, component) USING KEY (id) AS (
    SELECT id, id FROM kept
    UNION ALL
    SELECT dst, min(sender.component)
    FROM labels sender JOIN edges ON src = sender.id JOIN recurring.labels held ON held.id = dst
    WHERE sender.component < held.component GROUP BY dst
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS members FROM labels"""

ARTIST_PAGERANK = f"""
WITH RECURSIVE nodes AS (SELECT id, count(*) OVER () AS total FROM {deduplicate_sql("raw_artists")}),
edges AS (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree
    FROM {_edges_sql(deduplicate_sql("raw_artists"))} WHERE src <> dst AND dst IN (SELECT id FROM nodes)
), scores(id, score, total, iteration) AS (
    SELECT id, 1 / total, total, 0 FROM nodes
    UNION ALL
    SELECT id,
        0.15 / total + 0.85 * (coalesce(inflow, 0)
            + sum(if(id IN (SELECT src FROM edges), 0, score)) OVER () / total),
        total, iteration + 1
    FROM scores LEFT JOIN (
        SELECT dst, sum(score / degree) AS inflow FROM scores JOIN edges ON src = id GROUP BY dst
    ) ON dst = id
    WHERE iteration < 20
)
SELECT id, score FROM scores WHERE iteration = 20"""
