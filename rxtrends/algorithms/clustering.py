"""MLlib k-means with restarts from multiple seeds.

A single run can converge to a poor local optimum, especially when a small cluster lies far from
the rest. Each restart is fitted on all points, and the one with the lowest sum of squares is kept.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    sqrt,
    zip_with,
)

from rxtrends.session import checkpointed

RESTARTS = 10
MAX_ITERATIONS = 300

# Restarts are compared after this many iterations, and only the best is run to convergence.
_ITERATIONS_PER_RESTART = 8
# A fit has converged once no centroid moves further than this.
_TOLERANCE = 1e-6


def _fit_best_model(
    points: DataFrame, k: int, restarts: int, max_iterations: int
) -> KMeansModel:
    def fit(seed: int, iterations: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, initSteps=k, maxIter=iterations, tol=_TOLERANCE
        ).fit(points)

    trial_iterations = min(_ITERATIONS_PER_RESTART, max_iterations)
    with ThreadPoolExecutor(restarts) as pool:
        models = list(pool.map(fit, range(restarts), [trial_iterations] * restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter == trial_iterations:
        best_model = fit(best_model.getSeed(), max_iterations + 1)
    if best_model.summary.numIter > max_iterations:
        raise RuntimeError(
            f"k-means has not converged after {max_iterations} iterations"
        )
    return best_model


def k_means(
    points: DataFrame,
    k: int,
    restarts: int = RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Replace each row's dense ``vector`` with its ``cluster`` and ``distance`` to the centroid.

    Clusters are numbered from 0 in descending order of size. There are fewer than ``k`` only if
    there are fewer distinct vectors. Raises ``RuntimeError`` if the best fit does not converge.
    """
    passthrough_cols = points.drop("vector").columns
    points = checkpointed(points.withColumn("features", array_to_vector("vector")))
    if points.isEmpty():
        return points.select(
            *passthrough_cols, lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    predictions = _fit_best_model(points, k, restarts, max_iterations).transform(points)
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    size_window = Window.partitionBy(lit(0)).orderBy(desc("size"), "mean")
    clusters = (
        predictions.groupBy("prediction")
        .agg(centroid, count("*").alias("size"))
        .select(
            "prediction", "mean", (row_number().over(size_window) - 1).alias("cluster")
        )
    )
    squared_diffs = zip_with("vector", "mean", lambda x, mean: F.pow(x - mean, 2))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    joined = predictions.join(broadcast(clusters), "prediction")
    return joined.select(*passthrough_cols, "cluster", distance.alias("distance"))
