"""DuckDB SQL for the pairwise correlations between measures."""

from itertools import combinations

from cratemill.schemas import MEASURES

MEASURE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count({a} + {b}) AS n,
        nullif(corr({a}, {b}), 'NaN') AS r FROM db_songs"""
    for a, b in combinations(sorted(MEASURES), 2)
)
