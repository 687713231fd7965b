"""Market segmentation: k-means clustering on price, achievements, playtime and review count.

The restarts and most iterations run on data pre-aggregated into fine-grained bins. The full catalog is then
scanned only to check that the clusters are stable for individual games, and to refine them if not.
"""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameshelf.functions.parsing import is_finite
from gameshelf.ml.encoding import WEIGHT_COLUMN, Scale, assemble_vector
from gameshelf.ml.splits import DEFAULT_SEED
from gameshelf.operators.audience import with_total_ratings
from gameshelf.parallel import run_in_parallel
from gameshelf.sources.scratch import snapshot
from gameshelf.sources.sizes import get_table_size

CLUSTER_FEATURES = ("price", "achievements", "average_playtime", "total_ratings")
NUM_SEGMENTS = 8
NUM_RESTARTS = 4

_COORDINATE_COLUMNS = tuple(f"_{name}" for name in CLUSTER_FEATURES)
_CELLS_PER_STDDEV = 4
# Clustering has converged once at most this fraction of games is closer to another segment's mean.
_REASSIGNMENT_TOLERANCE = 0.02
_MAX_REFINEMENTS = 50

Centroids = list[list[float]]


def segment_games(
    games: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster games, adding a zero-based ``segment`` and the ``distance`` to that segment's mean.

    Only games whose ``CLUSTER_FEATURES`` are all finite and non-negative are kept. Distances are computed on
    standardised ``ln(1 + x)`` values.
    """
    df = with_total_ratings(games)
    for name in CLUSTER_FEATURES:
        df = df.filter((F.col(name) >= 0) & is_finite(F.col(name)))
    scaled_df = _with_scaled_features(df)
    centres, means = _settle(
        scaled_df, _fit_best_centres(scaled_df, num_segments, seed)
    )
    return (
        scaled_df.withColumn("segment", _nearest_centre_index(centres))
        .withColumn("distance", F.sqrt(F.get(_squared_distances(means), "segment")))
        .drop(*_COORDINATE_COLUMNS)
    )


def _with_scaled_features(df: DataFrame) -> DataFrame:
    log_features = dict(
        zip(_COORDINATE_COLUMNS, map(F.log1p, CLUSTER_FEATURES), strict=True)
    )
    stats = df.agg(
        *(
            F.array(F.avg(expr), F.stddev_samp(expr)).alias(name)
            for name, expr in log_features.items()
        )
    ).first()
    return df.withColumns(
        {
            name: Scale(*stats[name]).apply(expr, centre=True)
            for name, expr in log_features.items()
        }
    )


def _squared_distances(centres: Centroids) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        diffs = (
            f"({name} - ({coordinate!r}D))"
            for name, coordinate in zip(_COORDINATE_COLUMNS, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.array(*(F.expr(build_distance_sql(centre)) for centre in centres)).cast(
        "array<double>"
    )


def _nearest_centre_index(centres: Centroids) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_best_centres(scaled_df: DataFrame, num_segments: int, seed: int) -> Centroids:
    """Run k-means with several seeds and return the centres with the lowest training cost."""
    grouped = scaled_df.groupBy(
        *(
            F.rint(F.col(name) * _CELLS_PER_STDDEV).alias(f"cell{name}")
            for name in _COORDINATE_COLUMNS
        )
    )
    binned_df = grouped.agg(
        *(F.avg(name).alias(name) for name in _COORDINATE_COLUMNS),
        F.count("*").alias(WEIGHT_COLUMN),
    )
    # Sort because k-means initialisation depends on row order, even with a fixed seed.
    binned_df = snapshot(binned_df.sortWithinPartitions(*binned_df.columns))
    # MLlib needs at least two clusters and one row per cluster. Missing centres are placed during refinement.
    num_clusters = min(num_segments, get_table_size(binned_df).rows)
    if num_clusters < 2:
        return [[0.0] * len(_COORDINATE_COLUMNS)] * num_segments
    features_df = assemble_vector(binned_df, _COORDINATE_COLUMNS, "features")

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed + restart,
            weightCol=WEIGHT_COLUMN,
            maxIter=100,
            tol=0.01,
        ).fit(features_df)

    models = run_in_parallel(
        scaled_df.sparkSession,
        (partial(fit_kmeans, restart) for restart in range(NUM_RESTARTS)),
    )
    centres = [
        centre.tolist()
        for centre in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]
    # Pad with duplicate centres. No games are assigned to them, so refinement treats them as empty clusters.
    return sorted(centres + centres[:1] * (num_segments - len(centres)))


def _settle(scaled_df: DataFrame, centres: Centroids) -> tuple[Centroids, Centroids]:
    """Run k-means iterations on the full dataset until convergence. Return the centres and their segments' means."""
    mean_vector = F.array(*map(F.avg, _COORDINATE_COLUMNS))
    previous_centres = None
    for _ in range(_MAX_REFINEMENTS):
        is_reassigned = (
            _nearest_centre_index(previous_centres) != F.col("segment")
            if previous_centres
            else F.lit(True)
        )
        segment_stats = (
            scaled_df.withColumn("segment", _nearest_centre_index(centres))
            .groupBy("segment")
            .agg(
                mean_vector.alias("mean"),
                F.count("*").alias("games"),
                F.count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        if sum(row.moved for row in segment_stats) <= _REASSIGNMENT_TOLERANCE * sum(
            row.games for row in segment_stats
        ):
            return previous_centres or centres, centres
        means = {row.segment: row.mean for row in segment_stats}
        if len(means) == len(centres):
            previous_centres, centres = centres, [
                means[segment] for segment in range(len(centres))
            ]
        else:
            distance_and_point = F.struct(
                F.array_min(_squared_distances(centres)), F.array(*_COORDINATE_COLUMNS)
            )
            squared_distance, farthest_point = scaled_df.agg(
                F.max(distance_and_point)
            ).first()[0]
            # Reinitialise empty clusters at the farthest point, or drop them if every point lies on a centre.
            new_centres = (
                [farthest_point] * (len(centres) - len(means))
                if squared_distance
                else []
            )
            previous_centres, centres = (
                None,
                [centres[segment] for segment in sorted(means)] + new_centres,
            )
    raise RuntimeError(f"the segments did not settle in {_MAX_REFINEMENTS} steps")
