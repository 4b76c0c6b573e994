"""Track crawl progress and find pending requests.

Wanted and completed keys are compared with a union and an aggregation rather than a join. Partial
aggregation then reduces a hot key with millions of rows to one row per task before the only shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cratemill.operators.ranking import with_global_row_number
from cratemill.schemas import STRING, build_struct
from cratemill.sources.responses import (
    HTTP_OK,
    HTTP_RATE_LIMITED,
    check_bodies,
    parse_bodies,
)

# API limits: items per page, and ids per batch lookup of albums or audio features.
PAGE_SIZE = 50
ALBUMS_PER_LOOKUP = 20
FEATURES_PER_LOOKUP = 50

REQUEST_KEY_COLUMNS = ("endpoint", "request_id", "page_offset")

# Pruned schemas: crawl planning needs only these body fields, so the parser can skip the rest.
_ID_SCHEMA = build_struct(id=STRING)
_NEXT_PAGE_SCHEMA = build_struct(next=STRING)
_PAGING_FIELDS = {
    "artist_albums": _NEXT_PAGE_SCHEMA,
    "album_tracks": _NEXT_PAGE_SCHEMA,
    "albums": build_struct(
        albums=ArrayType(build_struct(id=STRING, tracks=_NEXT_PAGE_SCHEMA))
    ),
}
_MENTION_FIELDS = {
    "artist": _ID_SCHEMA,
    "related_artists": build_struct(artists=ArrayType(_ID_SCHEMA)),
}
_LOOKUP_FIELDS = {
    "albums": build_struct(albums=ArrayType(_ID_SCHEMA)),
    "audio_features": build_struct(audio_features=ArrayType(_ID_SCHEMA)),
}


def get_key_status(
    wanted: DataFrame, done: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct key in ``wanted`` with a ``done`` flag, dropping keys that contain nulls."""
    flagged = wanted.selectExpr(*keys, "false AS done").union(
        done.selectExpr(*keys, "true AS done")
    )
    grouped = flagged.dropna().groupBy(*keys)
    status = grouped.agg(F.expr("any(NOT done) AS wanted"), F.expr("any(done) AS done"))
    return status.filter("wanted").drop("wanted")


def get_pending_keys(
    wanted: DataFrame, done: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the distinct keys in ``wanted`` that are not in ``done``."""
    return get_key_status(wanted, done, keys).filter("NOT done").drop("done")


def stage_progress(
    stage: str, written: DataFrame, wanted: DataFrame, done: DataFrame
) -> DataFrame:
    """Return one row with a crawl stage's counts of ``written`` rows, wanted ids and pending ids."""
    written_flags = written.selectExpr("true AS is_row", "true AS done")
    flags = (
        get_key_status(wanted, done, ["id"])
        .selectExpr("false AS is_row", "done")
        .union(written_flags)
    )
    return flags.selectExpr(
        f"'{stage}' AS stage",
        "count_if(is_row) AS written",
        "count_if(NOT is_row) AS wanted",
        "count_if(NOT done) AS pending",
    )


def get_fetched_pages(responses: DataFrame) -> DataFrame:
    """Return every usable page of a paginated list, with ``continues`` set if it has a next page.

    The tracks nested in an album lookup count as that album's first page and are flagged ``embedded``.
    """
    embedded_sql = """transform(filter(albums_body.albums, album -> album.id IS NOT NULL),
        album -> struct('album_tracks' AS endpoint, album.id AS request_id, 0 AS page_offset,
                        album.tracks.next AS next, true AS embedded))"""
    requested_sql = """array(struct(endpoint, request_id, coalesce(page_offset, 0) AS page_offset,
        coalesce(artist_albums_body.next, album_tracks_body.next) AS next, false AS embedded))"""
    usable = parse_bodies(responses, _PAGING_FIELDS).filter("usable")
    pages = usable.selectExpr(
        f"inline(if(endpoint = 'albums', {embedded_sql}, {requested_sql}))"
    )
    return pages.selectExpr(
        *REQUEST_KEY_COLUMNS, "coalesce(next != '', false) AS continues", "embedded"
    )


def next_pages(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the next pages that usable responses link to but that have no usable response yet."""
    page_flags = get_fetched_pages(responses).selectExpr(
        "endpoint",
        "request_id",
        f"""stack(2, page_offset + {page_size}, false, continues, page_offset, true, NOT embedded)
            AS (page_offset, landed, applies)""",
    )
    status = (
        page_flags.filter("applies")
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(F.max("landed").alias("landed"))
    )
    return status.filter("NOT landed").drop("landed")


def aggregate_artist_activity(responses: DataFrame) -> DataFrame:
    """Compute the count and first ``seq`` of each artist's mentions and related-artist expansions.

    Supports both batch and streaming DataFrames.
    """
    usable = parse_bodies(responses, _MENTION_FIELDS).filter("usable")
    expanded_sql = "array(if(endpoint = 'related_artists', request_id, NULL))"
    mentioned_sql = "coalesce(related_artists_body.artists.id, array(artist_body.id))"
    events = usable.selectExpr(
        "seq", f"posexplode(concat({expanded_sql}, {mentioned_sql})) AS (place, id)"
    )
    return (
        events.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("min(if(place > 0, seq, NULL)) AS discovered_seq"),
            F.expr("count_if(place > 0) AS mentions"),
            F.expr("min(if(place = 0, seq, NULL)) AS expanded_seq"),
            F.expr("count_if(place = 0) AS expansions"),
        )
    )


def pending_artists(responses: DataFrame) -> DataFrame:
    """Return the crawl frontier: mentioned artists with no usable related-artists response yet."""
    frontier = aggregate_artist_activity(responses).filter("expansions = 0")
    return frontier.selectExpr("id", "mentions", "discovered_seq AS first_seq")


def failed_requests(responses: DataFrame) -> DataFrame:
    """Return the requests that have no usable response, with their attempt count and last status."""
    attempts = check_bodies(responses).groupBy(*REQUEST_KEY_COLUMNS)
    request_stats = attempts.agg(
        F.count("*").alias("attempts"),
        F.max("seq").alias("last_seq"),
        F.max_by("status", "seq").alias("last_status"),
        F.max("usable").alias("answered"),
    )
    return request_stats.filter("NOT answered").drop("answered")


def unavailable_ids(responses: DataFrame) -> DataFrame:
    """Return the ids for which batch lookups only ever returned null.

    Results are matched to ids by position, so responses with a length mismatch are ignored.
    """
    lookups = parse_bodies(responses, _LOOKUP_FIELDS).selectExpr(
        "endpoint",
        "split(request_id, ',') AS id",
        "coalesce(albums_body.albums, audio_features_body.audio_features) AS answer",
    )
    aligned = lookups.filter("array_size(id) = array_size(answer)")
    results = aligned.selectExpr("endpoint", "inline(arrays_zip(id, answer))")
    counts = results.groupBy("endpoint", "id").agg(
        F.expr("count_if(answer IS NULL) AS null_answers"),
        F.count("answer").alias("found"),
    )
    return counts.filter("found = 0").drop("found")


def count_hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Count successful, rate-limited and failed requests per UTC hour and endpoint.

    Supports both batch and streaming DataFrames, and is independent of the session time zone.
    """
    hour_sql = "timestamp_micros(unix_micros(fetched_at) - pmod(unix_micros(fetched_at), 3600000000))"
    return responses.groupBy(F.expr(hour_sql).alias("hour_start"), "endpoint").agg(
        F.expr(f"count_if(status = {HTTP_OK}) AS answered"),
        F.expr(f"count_if(status = {HTTP_RATE_LIMITED}) AS rate_limited"),
        F.expr(f"count_if(status NOT IN ({HTTP_OK}, {HTTP_RATE_LIMITED})) AS failed"),
    )


def assign_batches(
    ids: DataFrame, batch_size: int, order_by: Sequence[str | Column] = ("id",)
) -> DataFrame:
    """Assign each ``id`` a row number (``place``) and a ``batch``; only the last batch can be partial."""
    if batch_size < 1:
        raise ValueError("a batch must hold at least one id")
    numbered = with_global_row_number(ids, order_by, "place")
    return numbered.selectExpr("id", f"(place - 1) div {batch_size} AS batch", "place")


def collect_batch_ids(batched: DataFrame) -> DataFrame:
    """Return one row per ``batch`` with an ordered array of its ``ids``."""
    return batched.groupBy("batch").agg(
        F.expr("sort_array(collect_list((place, id))).id AS ids")
    )


def limit_batches(batched: DataFrame, max_batches: int) -> DataFrame:
    """Keep the first ``max_batches`` batches; 0 means no limit."""
    return batched.filter(F.col("batch") < max_batches) if max_batches else batched
