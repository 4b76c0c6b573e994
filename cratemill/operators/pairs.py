"""Pairwise co-occurrence counts that split large groups across tasks to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratemill.operators.skew import skew_join
from cratemill.sources.sizes import get_shuffle_partitions

# Groups with more members than this are split into blocks of about this size.
BLOCK_MEMBERS = 128


def count_shared_groups(
    memberships: DataFrame,
    group_column: str,
    member_column: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return partial counts of the ``groups`` shared by each member pair ``low``, ``high``.

    The caller must sum the partial counts. ``memberships`` must be distinct and is read twice.
    ``extra_columns`` are group-level attributes that are passed through to the output.

    Pairs are not enumerated per group. Each group becomes one *tile* of its sorted members or, if
    it is large, one tile per pair of blocks. Identical tiles, such as a band's line-up on all its
    songs, are counted first, so only the distinct tiles are exploded into pairs.
    """
    group_sizes = memberships.groupBy(group_column).count().filter("count > 1")
    block_counts = group_sizes.selectExpr(
        group_column, f"int(ceil(count / {BLOCK_MEMBERS})) AS blocks"
    )
    replicated = skew_join(memberships, block_counts, group_column).selectExpr(
        group_column,
        member_column,
        *extra_columns,
        f"pmod(hash({member_column}), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    tile_key = [F.least("block", "partner"), F.greatest("block", "partner")]
    tiles = replicated.groupBy(
        group_column, *extra_columns, *tile_key, F.expr("block = partner AS diagonal")
    ).agg(
        F.expr(
            f"sort_array(collect_list(if(block <= partner, {member_column}, NULL))) AS across"
        ),
        F.expr(
            f"sort_array(collect_list(if(block > partner, {member_column}, NULL))) AS down"
        ),
    )
    distinct_tiles = tiles.groupBy("diagonal", "across", "down", *extra_columns).agg(
        F.count("*").alias("groups")
    )
    # Tiles are small until exploded, so the partition count must not be based on their byte size.
    repartitioned = distinct_tiles.repartition(
        get_shuffle_partitions(memberships), "across", "down", *extra_columns
    )
    partners_sql = "if(diagonal, slice(across, index + 2, size(across)), down)"
    return (
        repartitioned.selectExpr("*", "posexplode(across) AS (index, one)")
        .selectExpr(
            *extra_columns, "groups", "one", f"explode({partners_sql}) AS other"
        )
        .selectExpr(
            "least(one, other) AS low",
            "greatest(one, other) AS high",
            *extra_columns,
            "groups",
        )
    )
