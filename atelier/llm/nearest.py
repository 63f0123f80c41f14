"""Approximate nearest neighbours by inner product, with a pruned neighbour graph for each shard.

Every distinct vector is indexed in one shard, with others whose norm lies between the same two powers of two:
beside a much longer vector, the distances of short ones would vanish. Each shard is searched for every query
and the best results of all shards are kept. Scores are exact inner products of the original vectors in double precision.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm import neighbour_graph
from atelier.llm.batches import read_table
from atelier.session import stored

SHARD_VECTORS = 16_000
BLOCK_QUERIES = 20_000
_KEY = ["size", "band", "shard"]
_FOUND = "query_id long, query_key long, vec_id long, score double"


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, one dimension longer, whose order by distance from a query is that by inner product."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))
    return np.hstack([scaled, rest]).astype(np.float32)


def _index(table: pa.Table) -> pa.Table:
    table = table.sort_by([("number", "ascending")])
    graph, start = neighbour_graph.build(_lifted(_matrix(table.column("vector"))))
    return pa.table({**{c: table.column(c) for c in _KEY}, "place": pa.array(np.arange(len(table))),
                     "start": pa.array(np.full(len(table), start)), "ids": table.column("ids"), "vector": table.column("vector"),
                     "edges": pa.array(list(graph), pa.list_(pa.int64()))})


def _search(k: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "query_key": [], "vec_id": [], "score": []}
        if len(index) and len(queries):
            index = index.sort_by([("place", "ascending")])
            vectors, graph, ids = _matrix(index.column("vector")), _matrix(index.column("edges")), index.column("ids").to_pylist()
            lifted, asked = _lifted(vectors), _matrix(queries.column("vector"))
            unit = asked / np.abs(asked).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            unit = np.hstack([unit, np.zeros((len(unit), 1))]).astype(np.float32)
            names, keys = queries.column("query_id").to_pylist(), queries.column("query_key").to_pylist()
            for at in range(0, len(asked), neighbour_graph.BATCH):
                found, _ = neighbour_graph.beam_search(lifted, graph, index.column("start")[0].as_py(), unit[at:at + neighbour_graph.BATCH],
                                                       max(neighbour_graph.BEAM, 4 * k))
                for i, places in enumerate(found, at):
                    places = places[places >= 0]
                    scores = vectors[places] @ asked[i]
                    best = sorted(((-s, v) for p, s in zip(places, scores.tolist(), strict=True) for v in ids[p] if v != names[i]))[:k]
                    out["query_id"] += [names[i]] * len(best)
                    out["query_key"] += [keys[i]] * len(best)
                    out["vec_id"] += [v for _, v in best]
                    out["score"] += [-s for s, _ in best]
        return pa.table({n: pa.array(v, pa.float64() if n == "score" else pa.int64()) for n, v in out.items()})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query: ``query_id, rank, vec_id, score``, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is no result. Rows whose id or vector is null,
    or whose vector is empty, zero, or holds nulls or non-finite numbers take no part. Vectors are compared with
    those of the same length. Of equal vectors only the ``k + 1`` smallest ids can be results, so only these are kept.
    """
    def valid(df):
        fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
                .filter(F.col("vec_id").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0)).distinct())

    # By way of the largest component, so that squares neither overflow nor vanish.
    top = F.array_max(F.transform("vector", F.abs))
    squares = F.aggregate(F.transform("vector", lambda x: (x / top) * (x / top)), F.lit(0.0), lambda a, b: a + b)
    band = F.floor(F.log2(top) + F.log2(squares) / 2).cast("int").alias("band")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(valid(vectors).withColumn("n", F.row_number().over(copies)).filter(F.col("n") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .select("vector", "ids", F.size("vector").alias("size"), band, F.xxhash64("vector").alias("number")), "vectors")
    shards = distinct.groupBy("size", "band").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    index = stored(distinct.join(F.broadcast(shards), ["size", "band"]).withColumn("shard", F.pmod("number", "shards").cast("int"))
                   .select(*_KEY, "number", "ids", "vector").groupBy(*_KEY)
                   .applyInArrow(_index, "size int, band int, shard int, place long, start long, ids array<long>, vector array<double>, edges array<long>"), "index")

    asked = stored(valid(queries).select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query_key"), "vector",
                                         F.size("vector").alias("size")), "queries")
    blocks = 1 + asked.count() // BLOCK_QUERIES
    asked = (asked.join(F.broadcast(shards), "size").withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")).drop("shards"))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = index.groupBy(*_KEY, "block").cogroup(asked.groupBy(*_KEY, "block")).applyInArrow(_search(k), _FOUND)
    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one (ids divisible by 20), searched among all."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
