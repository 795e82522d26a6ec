"""Jobs that build track profiles (22 per-coefficient means per track) and fit models on them."""

from itertools import accumulate

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, posexplode

from tunemesh.functions.columns import double_array
from tunemesh.functions.numbers import euclidean, mean_vector
from tunemesh.operators.documents import PROFILE_DIMENSIONS, file_profiles
from tunemesh.operators.scaling import (
    ClusterCentres,
    MinMaxScaler,
    PrincipalAxes,
    StandardScaler,
)
from tunemesh.sources.stored import publish_table
from tunemesh.sources.tables import read_table
from tunemesh.workspace import (
    literal_table,
    materialize,
    materialize_with_count,
    scratch_folder,
)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_profiles(read_table(spark, data_dir, "feature_docs"))


def track_profiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one vector per file to `profiles`; return a row per dimension (centroid, 20 MFCCs, zero-crossing rate)."""
    profiles = publish_table(
        read_profiles(spark, data_dir),
        f"{output or scratch_folder(spark, 'profiles')}/profiles",
    )
    return profiles.select("*", posexplode("vector").alias("dim", "mean")).select(
        "file", "dim", "doc_id", "mean"
    )


def minmax_profiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Scale each profile dimension to [0, 1] over the corpus, and save the bounds as `minmax_scaler`."""
    profiles = materialize(read_profiles(spark, data_dir))
    scaler = MinMaxScaler.fit(profiles)
    scaler.save(spark, f"{output or scratch_folder(spark, 'minmax')}/minmax_scaler")
    lo, hi = (
        get(double_array(bounds), "dim") for bounds in (scaler.lows, scaler.highs)
    )
    scaled = profiles.select(
        "file", posexplode(scaler.apply("vector")).alias("dim", "scaled")
    )
    return scaled.select("file", "dim", lo.alias("lo"), hi.alias("hi"), "scaled")


def standardize(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert each profile dimension to z-scores over the corpus, and save the fitted scaler as `standard_scaler`."""
    profiles = materialize(read_profiles(spark, data_dir))
    scaler = StandardScaler.fit(profiles)
    scaler.save(
        spark, f"{output or scratch_folder(spark, 'standardize')}/standard_scaler"
    )
    return profiles.select(
        "file", posexplode(scaler.apply("vector")).alias("dim", "z")
    ).withColumn("z", F.round("z", 6))


def reduce_dimensions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    components: int = 5,
) -> DataFrame:
    """Project standardised profiles onto their top principal components, and save the PCA model as `principal_axes`."""
    profiles = materialize(read_profiles(spark, data_dir))
    pca = PrincipalAxes.fit(profiles)
    pca.save(spark, f"{output or scratch_folder(spark, 'pca')}/principal_axes")
    scores = profiles.select("file", posexplode(pca.apply("vector", components)))
    return scores.selectExpr("file", "pos + 1 AS component", "round(col, 6) AS score")


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each principal component, to help choose the number of components."""
    variances = PrincipalAxes.fit(materialize(read_profiles(spark, data_dir))).variances
    variance_ratios = [variance / (sum(variances) or 1.0) for variance in variances]
    stats = zip(variances, variance_ratios, accumulate(variance_ratios), strict=True)
    rows = [
        (component, *(round(value, 6) for value in values))
        for component, values in enumerate(stats, 1)
    ]
    return literal_table(
        spark,
        rows,
        "component int, eigenvalue double, share double, cumulative_share double",
    )


def cluster_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Cluster track profiles with k-means for stations and browsing, and save the `cluster_centres`."""
    profiles, num_profiles = materialize_with_count(read_profiles(spark, data_dir))
    fitted_centres = [[0.0] * PROFILE_DIMENSIONS]
    if num_profiles:
        model = KMeans(k=clusters, seed=seed).fit(
            profiles.select(array_to_vector("vector").alias("features"))
        )
        fitted_centres = [centre.tolist() for centre in model.clusterCenters()]
    assignments = profiles.withColumn(
        "cluster_no", ClusterCentres(fitted_centres).assign("vector")
    )
    # Training may stop before convergence, so recompute centres from the final assignments before measuring distances.
    means = dict(
        assignments.groupBy("cluster_no")
        .agg(mean_vector("vector", PROFILE_DIMENSIONS))
        .collect()
    )
    centres = ClusterCentres(
        [
            means.get(cluster_no, centre)
            for cluster_no, centre in enumerate(fitted_centres)
        ]
    )
    centres.save(
        spark, f"{output or scratch_folder(spark, 'clusters')}/cluster_centres"
    )
    assigned_centre = get(double_array(centres.centres), "cluster_no")
    return assignments.select(
        "file", "cluster_no", euclidean("vector", assigned_centre).alias("distance")
    )
