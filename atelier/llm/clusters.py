"""Centroid clustering of vectors on whole numbers, with distances read from small tables.

Components are rounded down to whole numbers, so each dimension holds few different values. In every round a
task lists the squared differences between the values that occur in a dimension and each centroid; a
vector's distance is then a sum of looked-up entries. All sums are exact, so the result does not depend on how
the rows are divided among tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.batches import read_table, record_batch
from atelier.session import stored

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64
LARGEST = 2 ** 27          # up to here 64 squared differences fit a 64-bit number


def whole_vectors(vectors: DataFrame, vector: str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``whole``: each component times ``scale``, rounded down.

    Rows whose vector is null, has another length, or holds a null, infinite or undefined component are left out.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = (F.size(numbers) == dimensions) & F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter(F.coalesce(usable, F.lit(False))).withColumn("whole", F.transform(numbers, lambda x: F.floor(x * scale)))


def first_centroids(vectors: DataFrame, vec_id: str, clusters: int = CLUSTERS, seed: int = 1) -> list[list[int]]:
    """The ``whole`` vectors of the rows with the smallest hashes of seed and id; equal ids go by their vectors."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(vec_id).cast("string"), F.lit(""))), 256)
    return [list(r["whole"]) for r in vectors.select("whole", key.alias("key")).orderBy("key", "whole").limit(clusters).collect()]


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``vectors`` its nearest centroid, the first of several, and the squared distance."""
    total = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for column, centres in zip(vectors.T, centroids.T, strict=True):
        values, at = np.unique(column, return_inverse=True)
        total += ((values[:, None] - centres) ** 2)[at]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    found = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    if len(found) and max(found.max(), -found.min()) > LARGEST:
        raise ValueError(f"a component beyond {LARGEST} has no exact 64-bit distance; scale the vectors down")
    return found


def _sums(centroids: np.ndarray):
    """One row for each cluster a task has seen: how many vectors it has, and their sum."""
    schema = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))])

    def run(batches):
        counts, totals = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors = _matrix(batch.column("whole"), centroids.shape[1])
            cluster, _ = nearest_centroid(vectors, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(totals, cluster, vectors)
        seen = np.flatnonzero(counts)
        yield record_batch({"cluster": seen, "n": counts[seen], "total": totals[seen].tolist()}, schema)
    return run


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each cluster's mean, rounded down; empty clusters stay."""
    sums = vectors.select("whole").mapInArrow(_sums(centroids), "cluster int, n long, total array<long>")
    moved = centroids.copy()
    each = [F.sum(F.col("total")[d]).alias(f"d{d}") for d in range(centroids.shape[1])]
    for cluster, n, *total in sums.groupBy("cluster").agg(F.sum("n"), *each).collect():
        moved[cluster] = [t // n for t in total]
    return moved


def clustered(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
              rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Clusters the rows of ``vectors`` and returns one row for each vector that takes part (see :func:`whole_vectors`).

    Columns: the id, ``cluster``, the squared ``distance`` to its centroid, ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all), and ``centroid``. Of equally near centroids the first wins. Repeated rows count
    and are returned each; a null id takes part like any other. With fewer vectors than ``clusters`` there are fewer
    centroids; an empty table gives an empty result. Only the centroids and each cluster's sums reach the driver.
    """
    spark = vectors.sparkSession
    whole = stored(whole_vectors(vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")), "vector", dimensions, scale)
                   .select("vec_id", "whole"), "whole-vectors")
    centroids = np.array(first_centroids(whole, "vec_id", clusters, seed), dtype=np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(whole, centroids)
    schema = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])

    def assign(batches):
        for batch in batches:
            cluster, distance = nearest_centroid(_matrix(batch.column("whole"), dimensions), centroids)
            yield record_batch({"vec_id": batch.column("vec_id"), "cluster": cluster, "distance": distance}, schema)

    assigned = stored(whole.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    about = spark.createDataFrame([(k, d, sum(inertia.values()), centroids[k].tolist()) for k, d in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(about), "cluster")
            .select(F.col("vec_id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters all embeddings of 64 components around 16 centroids; a centroid is shown by its SHA-256."""
    found = clustered(read_table(spark, root, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
