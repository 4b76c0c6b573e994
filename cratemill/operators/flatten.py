"""Flatten landed API responses into rows for the four raw tables.

Flattening has two steps. *Parsing* reads each response once and adds an array of rows per entity
kind, keeping one row per response for quarantine and bookkeeping. *Unnesting* explodes one of those
arrays into rows. Only artists require a shuffle, since their rows combine two responses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.operators.dedup import keep_first
from cratemill.operators.skew import skew_join
from cratemill.schemas import RESPONSE_BODY_SCHEMAS, RECORD_SCHEMAS, TABLE_SCHEMAS
from cratemill.sources.responses import parse_bodies
from cratemill.sources.scratch import materialize

_RESPONSE_COLUMNS = (*TABLE_SCHEMAS["responses"].names, "usable")


def _album_rows_sql(items: str) -> str:
    return f"""transform(array_compact({items}), item -> struct(
        item.id AS id, item.name AS name, item.artists.id AS artists, item.album_type AS type,
        item.release_date AS release_date, item.total_tracks AS total_tracks,
        item.available_markets AS markets))"""


def _song_rows_sql(tracks: str, album_id: str) -> str:
    return f"""transform(array_compact({tracks}), track -> struct(
        track.id AS id, track.name AS name, {album_id} AS album, track.artists.id AS artists,
        track.duration_ms AS duration_ms, track.explicit AS explicit,
        track.disc_number AS disc_number, track.track_number AS track_number))"""


_EMBEDDED_SONG_ROWS_SQL = f"""flatten(array_compact(transform(
    albums_body.albums, album -> {_song_rows_sql("album.tracks.items", "album.id")})))"""

# SQL expressions that extract a response's rows, keyed by entity kind and then by source endpoint.
_ROWS_SQL_BY_KIND = {
    "albums": {"artist_albums": _album_rows_sql("artist_albums_body.items")},
    "songs": {
        "albums": _EMBEDDED_SONG_ROWS_SQL,
        "album_tracks": _song_rows_sql("album_tracks_body.items", "request_id"),
    },
    "features": {"audio_features": "array_compact(audio_features_body.audio_features)"},
}

# Entity kinds whose rows come from a single response, so they can be flattened in a streaming query.
SELF_CONTAINED_KINDS = tuple(_ROWS_SQL_BY_KIND)

ARTIST_ENDPOINTS = ("artist", "related_artists")

# Number of low bits in a row's unique ``seq`` that store its position within the response.
POSITION_BITS = 20


def endpoints_for_kind(kind: str) -> tuple[str, ...]:
    """Return the source endpoints of the raw table for ``kind``."""
    return ARTIST_ENDPOINTS if kind == "artists" else tuple(_ROWS_SQL_BY_KIND[kind])


def parse_nested_rows(
    responses: DataFrame, kinds: Sequence[str] = SELF_CONTAINED_KINDS
) -> DataFrame:
    """Parse the HTTP 200 responses for ``kinds``, adding ``usable`` and an array of rows per kind."""
    schemas = {
        endpoint: RESPONSE_BODY_SCHEMAS[endpoint]
        for kind in kinds
        for endpoint in _ROWS_SQL_BY_KIND[kind]
    }
    array_exprs = [
        f"coalesce({', '.join(_ROWS_SQL_BY_KIND[kind].values())}) AS {kind}"
        for kind in kinds
    ]
    return parse_bodies(responses, schemas).selectExpr(*_RESPONSE_COLUMNS, *array_exprs)


def unnest_rows(nested: DataFrame, kind: str) -> DataFrame:
    """Explode the ``kind`` array into rows with ``position`` and the response's ``seq`` and ``fetched_at``."""
    exploded = nested.select(
        "seq", "fetched_at", F.posexplode(kind).alias("position", "row")
    )
    return exploded.select("seq", "fetched_at", "position", "row.*")


def identified_rows(nested: DataFrame, kind: str) -> DataFrame:
    """Unnest the rows of ``kind`` and drop those with a null id, which raw tables do not allow."""
    return unnest_rows(nested, kind).filter("id IS NOT NULL")


def with_unique_seq(df: DataFrame) -> DataFrame:
    """Pack ``position`` into ``seq``, making it unique per row while preserving arrival order.

    This needs no shuffle or counter, so the result does not depend on micro-batch boundaries.
    """
    packed_sql = f"try_add(try_multiply(seq, {2**POSITION_BITS}), position)"
    overflow_error_sql = (
        "raise_error('seq or position is too large for an arrival number')"
    )
    checked_sql = f"coalesce(if(position < {2**POSITION_BITS}, {packed_sql}, NULL), {overflow_error_sql})"
    return df.withColumn("seq", F.expr(checked_sql)).drop("position")


def parse_artist_responses(responses: DataFrame) -> DataFrame:
    """Parse the artist crawl's HTTP 200 responses, listing each one's artists in ``described``."""
    parsed = parse_bodies(
        responses, {name: RESPONSE_BODY_SCHEMAS[name] for name in ARTIST_ENDPOINTS}
    )
    artists_sql = (
        "array_compact(coalesce(related_artists_body.artists, array(artist_body)))"
    )
    return parsed.selectExpr(*_RESPONSE_COLUMNS, f"{artists_sql} AS described")


def parse_nested_artists(responses: DataFrame) -> DataFrame:
    """Like ``parse_nested_rows``, for artists: a related-artists response yields the requested artist.

    The response lists the related artists, but the requested artist's name, followers and genres come
    from the first response that described it. Responses for artists with no description yet are
    skipped, so that a later run can still process them.
    """
    parsed = materialize(parse_artist_responses(responses))
    return join_artist_descriptions(parsed, extract_artist_mentions(parsed))


def extract_artist_mentions(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per artist description, with ``seq`` and ``position``."""
    mentions = parsed.select(
        "seq", F.posexplode("described").alias("position", "artist")
    )
    return mentions.select("seq", "position", "artist.*")


def join_artist_descriptions(parsed: DataFrame, mentions: DataFrame) -> DataFrame:
    """Like ``parse_nested_artists``, for parsed responses, with descriptions taken from ``mentions``."""
    descriptions = keep_first(mentions).selectExpr(
        "id AS request_id", "id", "name", "followers.total AS followers", "genres"
    )
    related_responses = parsed.filter(
        "usable AND endpoint = 'related_artists'"
    ).selectExpr(*_RESPONSE_COLUMNS, "described.id AS related_artists")
    nested = skew_join(related_responses, descriptions, "request_id").select(
        *_RESPONSE_COLUMNS,
        F.array(F.struct(*RECORD_SCHEMAS["artists"].names)).alias("artists"),
    )
    unusable = parsed.filter("NOT usable").select(*_RESPONSE_COLUMNS)
    return nested.unionByName(unusable, allowMissingColumns=True)
