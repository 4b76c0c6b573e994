"""Z-score standardization of the ten audio measures, so they contribute equally to distances."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cratemill.schemas import MEASURES


def drop_incomplete_songs(songs: DataFrame) -> DataFrame:
    """Drop songs that have a null in any measure."""
    return songs.filter(" AND ".join(f"{measure} IS NOT NULL" for measure in MEASURES))


@dataclass(frozen=True)
class Scaling:
    """The count, mean and population standard deviation of each measure's non-null values."""

    counts: tuple[int, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, songs: DataFrame) -> "Scaling":
        """Compute the scaling statistics of ``songs`` in a single pass."""
        agg_exprs = [
            f"(count({m}), coalesce(avg({m}), 0D), if(min({m}) < max({m}), stddev_pop({m}), 0D))"
            for m in MEASURES
        ]
        return cls(*zip(*songs.selectExpr(*agg_exprs).first()))

    def standardize(self, songs: DataFrame) -> DataFrame:
        """Replace each measure with its z-score, or with 0 if the measure is constant."""
        zscore_exprs = {
            measure: f"({measure} - {mean!r}D) * {1 / stddev if stddev else 0.0!r}D AS {measure}"
            for measure, mean, stddev in zip(MEASURES, self.means, self.deviations)
        }
        return songs.selectExpr(
            *(zscore_exprs.get(name, f"`{name}`") for name in songs.columns)
        )
