"""Vector transformations that are fitted on the corpus, saved, and applied to new vectors without refitting.

A fitted model has a few parameters per dimension, inlined in the query plan as literals, so applying it needs no join.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    count,
    get,
    lit,
    posexplode,
    stddev_samp,
    struct,
    transform,
    when,
    zip_with,
)

from tunemesh.functions.columns import ColumnLike, double_array, let
from tunemesh.functions.numbers import dot, min_max_scale, squared_distance
from tunemesh.sources.stored import load_model, save_model

MIN_STDDEV = 1e-12


class PersistableModel:
    """Mixin that saves and loads dataclasses of plain numbers and lists."""

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        return cls(**load_model(spark, path).settings)


def _aggregate_by_dimension(
    df: DataFrame, vector_col: str, *agg_exprs: Column
) -> list[list]:
    """Aggregate `value` per dimension and return one list per aggregate, ordered by dimension."""
    stats = sorted(
        df.select(posexplode(vector_col).alias("dim", "value"))
        .groupBy("dim")
        .agg(*agg_exprs)
        .collect()
    )
    return [[row[index] for row in stats] for index in range(1, len(agg_exprs) + 1)]


@dataclass(frozen=True)
class MinMaxScaler(PersistableModel):
    """Maps each dimension's range to [0, 1], and a constant dimension to 0.5. New values are not clipped."""

    lows: list[float]
    highs: list[float]

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str = "vector") -> "MinMaxScaler":
        return cls(
            *_aggregate_by_dimension(df, vector_col, F.min("value"), F.max("value"))
        )

    def apply(self, vector: ColumnLike) -> Column:
        lows = double_array(self.lows)
        highs = double_array(self.highs)
        return transform(
            vector,
            lambda value, dim: min_max_scale(value, get(lows, dim), get(highs, dim)),
        )


@dataclass(frozen=True)
class StandardScaler(PersistableModel):
    """Maps each dimension to z-scores using its sample standard deviation, and a constant dimension to 0."""

    means: list[float]
    deviations: list[float]
    size: int

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str = "vector") -> "StandardScaler":
        stddev = coalesce(stddev_samp("value"), lit(0.0))
        means, stddevs, counts = _aggregate_by_dimension(
            df, vector_col, avg("value"), stddev, count("value")
        )
        return cls(means, stddevs, max(counts, default=0))

    def apply(self, vector: ColumnLike) -> Column:
        centred = zip_with(
            vector, double_array(self.means), lambda value, mean: value - mean
        )
        return zip_with(
            centred,
            double_array(self.deviations),
            lambda value, stddev: when(stddev > MIN_STDDEV, value / stddev).otherwise(
                0.0
            ),
        )


@dataclass(frozen=True)
class PrincipalAxes(PersistableModel):
    """All principal components of the standardised vectors, by descending variance; empty for fewer than two vectors.

    Each component's sign is chosen so that its entry of largest magnitude is positive.
    """

    scaler: dict
    components: list[list[float]]
    variances: list[float]

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str = "vector") -> "PrincipalAxes":
        scaler = StandardScaler.fit(df, vector_col)
        if scaler.size < 2:
            return cls(asdict(scaler), [], [])
        standardised = df.select(array_to_vector(scaler.apply(vector_col)).alias("z"))
        model = PCA(k=len(scaler.means), inputCol="z", outputCol="scores").fit(
            standardised
        )
        axes = model.pc.toArray().T
        dominant_loadings = np.take_along_axis(
            axes, np.abs(axes).round(12).argmax(axis=1, keepdims=True), axis=1
        )
        # Each non-constant dimension has variance 1, so their count is the denominator of the explained variance ratios.
        total_variance = sum(stddev > MIN_STDDEV for stddev in scaler.deviations)
        variances = np.nan_to_num(model.explainedVariance.toArray()) * total_variance
        return cls(
            asdict(scaler),
            (axes * np.sign(dominant_loadings)).tolist(),
            variances.tolist(),
        )

    def apply(self, vector: ColumnLike, num_components: int) -> Column:
        """Standardise a raw vector and project it onto the first `num_components` principal axes."""
        axes = (
            double_array(self.components[:num_components])
            if self.components
            else array().cast("array<array<double>>")
        )
        standardised = StandardScaler(**self.scaler).apply(vector)
        return let(standardised, lambda z: transform(axes, lambda axis: dot(z, axis)))


@dataclass(frozen=True)
class ClusterCentres(PersistableModel):
    centres: list[list[float]]

    def assign(self, vector: ColumnLike) -> Column:
        """Return the 0-based index of the nearest cluster centre."""
        distances = transform(
            double_array(self.centres),
            lambda centre, index: struct(
                squared_distance(vector, centre), index.alias("number")
            ),
        )
        return array_min(distances)["number"]
