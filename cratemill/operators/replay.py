"""Replay a crawl from its stored responses instead of calling the API.

A responses table can contain data outside a given crawl: other runs, artists that were later
filtered out, or pages after a pagination gap. These operators keep only the rows reachable from
the seed artists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.operators.crawl_state import (
    PAGE_SIZE,
    REQUEST_KEY_COLUMNS,
    get_fetched_pages,
)
from cratemill.operators.related import reachable_artists
from cratemill.operators.skew import skew_join
from cratemill.schemas import RESPONSE_BODY_SCHEMAS
from cratemill.sources.responses import parse_bodies

_PAGINATION_KEYS = ["endpoint", "request_id"]


def get_seed_artists(responses: DataFrame) -> DataFrame:
    """Return the ``id`` of each seed artist, i.e. one requested directly to start a crawl."""
    artist_responses = parse_bodies(
        responses, {"artist": RESPONSE_BODY_SCHEMAS["artist"]}
    )
    return artist_responses.select("artist_body.id").dropna()


def filter_reachable_artists(artist_rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Keep the flattened artist rows reachable from ``seeds`` through related-artist links."""
    reachable_ids = reachable_artists(artist_rows, seeds).select("id")
    return skew_join(artist_rows, reachable_ids, "id", "left_semi")


def get_last_page_offsets(
    responses: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the reachable ``last_offset`` of each paginated list whose first page was fetched.

    Pagination stops at the first page that has no next page, or whose next page was not fetched.
    """
    page_flags = get_fetched_pages(responses).selectExpr(
        *_PAGINATION_KEYS,
        f"""stack(2, page_offset, continues, false, page_offset - {page_size}, NULL, true)
            AS (page_offset, continues, followed)""",
    )
    pages = page_flags.groupBy(*REQUEST_KEY_COLUMNS).agg(
        F.max("continues").alias("continues"), F.max("followed").alias("followed")
    )
    is_valid_offset = f"page_offset >= 0 AND page_offset % {page_size} = 0"
    fetched_pages = pages.filter(f"continues IS NOT NULL AND {is_valid_offset}")
    offset_ranges = fetched_pages.groupBy(*_PAGINATION_KEYS).agg(
        F.min("page_offset").alias("first_offset"),
        F.expr("min(if(continues AND followed, NULL, page_offset)) AS last_offset"),
    )
    return offset_ranges.filter("first_offset = 0").drop("first_offset")


def filter_reachable_pages(
    responses: DataFrame, last_offsets: DataFrame, endpoint: str, parent_ids: DataFrame
) -> DataFrame:
    """Keep the ``endpoint`` responses for ``parent_ids``, up to each list's last reachable page."""
    parent_offsets = last_offsets.filter(F.col("endpoint") == endpoint).join(
        parent_ids.selectExpr("id AS request_id"), "request_id", "left_semi"
    )
    pages = skew_join(
        responses.filter(F.col("endpoint") == endpoint),
        parent_offsets,
        _PAGINATION_KEYS,
    )
    return pages.filter("coalesce(page_offset, 0) <= last_offset").select(
        *responses.columns
    )
