"""Mergeable aggregates for weighted means, standard deviations, minima and maxima.

A *partial aggregate* summarizes values with ``n``, ``mean``, ``squares`` (the sum of squared
deviations from the mean), ``minimum`` and ``maximum``. Unlike raw sums of squares, this form is
numerically stable when the values are large and close together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_measures(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` into rows of ``id_columns``, the ``measure`` index and its ``value``."""
    values_sql = ", ".join(f"double(`{measure}`)" for measure in measures)
    return df.select(
        *id_columns,
        F.expr(f"posexplode(array({values_sql}))").alias("measure", "value"),
    )


def measure_name(measures: Sequence[str]) -> Column:
    """Return an expression that maps the index in the ``measure`` column to its name."""
    return F.expr(f"array({', '.join(map(repr, measures))})[measure]")


def compute_partial_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a partial aggregate of ``value`` per key and ``weight`` (a frequency weight)."""
    by_weight = df.groupBy(*keys, "weight").agg(
        F.expr("count(value) * weight AS n"),
        F.expr("avg(value) AS mean"),
        F.expr("var_pop(value) * count(value) * weight AS squares"),
        F.expr("min(value) AS minimum"),
        F.expr("max(value) AS maximum"),
    )
    return by_weight.drop("weight")


def merge_moments(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the partial aggregates into one row per key. Assumes few partials per key."""
    key_window = Window.partitionBy(*keys)
    overall_mean = F.try_divide(
        F.expr("sum(n * mean)").over(key_window), F.sum("n").over(key_window)
    )
    return (
        partials.withColumn("overall", overall_mean)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("max(overall) AS mean"),
            F.expr("sum(squares + n * pow(mean - overall, 2)) AS squares"),
            F.expr("min(minimum) AS minimum"),
            F.expr("max(maximum) AS maximum"),
        )
    )


def stddev_from_moments(*, population: bool = False) -> Column:
    """Return the standard deviation: exactly 0 for equal values, null if there are too few."""
    degrees_of_freedom = "n" if population else "n - 1"
    return F.expr(
        f"CASE WHEN {degrees_of_freedom} < 1 THEN NULL WHEN minimum = maximum THEN 0D"
        f" ELSE sqrt(squares / ({degrees_of_freedom})) END"
    )
