"""Integrity checks.  Each returns the offending rows; loads raise before writing if any exist."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import scratch_root


class IntegrityError(ValueError):
    """A load or refresh found rows that break a key, reference or required-column rule.

    ``path`` is the Parquet table (check, row as JSON) that holds all of them.
    """

    def __init__(self, message: str, path: str):
        super().__init__(message)
        self.path = path


def raise_if_any(df: DataFrame, message: str) -> None:
    """Raise :class:`IntegrityError` if ``df`` has any rows; see :func:`raise_if_any_of`."""
    raise_if_any_of([(df, message)])


def raise_if_any_of(checks) -> None:
    """Run several checks as one Spark job; raise if any finds rows.

    ``checks`` is a list of (DataFrame, message).  The checks are unioned, so
    inputs they share are computed once.  All offending rows are written to a
    table in the shared scratch space; the error names it and shows a few.
    """
    found = reduce(DataFrame.unionByName, [
        df.select(F.lit(message).alias("check"), F.to_json(F.struct(*df.columns)).alias("row")) for df, message in checks])
    if found.isEmpty():
        return
    spark = found.sparkSession
    path = scratch_root(spark, "offending-rows")
    found.write.parquet(path)
    examples = "; ".join(f"{r['check']}: {r['row']}" for r in spark.read.parquet(path).limit(5).collect())
    raise IntegrityError(f"{examples} (all rows: {path})", path)


def null_violations(df: DataFrame, table_name: str, required, id_cols) -> DataFrame:
    """One row per NULL in a required column: table_name, the id columns, column_name.

    A single narrow pass: each row emits the names of its NULL required columns.
    """
    flags = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                     lambda x: x.isNotNull())
    return (df.select(*id_cols, F.explode(flags).alias("column_name"))
            .select(F.lit(table_name).alias("table_name"), *id_cols, "column_name"))


def orphans(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, dimension: str) -> DataFrame:
    """Facts whose (source_id, ``fact_key``) has no dimension member (source_id, ``dim_key``)."""
    keys = dim.select("source_id", F.col(dim_key).alias(fact_key))
    return (fact.join(keys, ["source_id", fact_key], "left_anti")
            .select("source_id", "order_id", F.lit(dimension).alias("dimension"),
                    F.col(fact_key).alias("ext_id")))


def all_orphans(fact: DataFrame, d_customer: DataFrame, d_craftsman: DataFrame, d_product: DataFrame) -> DataFrame:
    """Orphans of the order fact against all three dimensions, matched by source and external id."""
    return reduce(DataFrame.unionByName, [
        orphans(fact, d_customer, "customer_id", "customer_ext_id", "customer"),
        orphans(fact, d_craftsman, "craftsman_id", "craftsman_ext_id", "craftsman"),
        orphans(fact, d_product, "product_id", "product_ext_id", "product"),
    ])


def missing_members(fact: DataFrame, d_customer: DataFrame, d_craftsman: DataFrame, d_product: DataFrame) -> DataFrame:
    """The (source_id, id) pairs, each once, by which facts refer to members that the dimensions lack."""
    def missing(dim, key, ext):
        known = dim.select("source_id", F.col(ext).alias("id"))
        return fact.select("source_id", F.col(key).alias("id")).distinct().join(known, ["source_id", "id"], "left_anti")

    return reduce(DataFrame.unionByName, [
        missing(d_customer, "customer_id", "customer_ext_id"), missing(d_craftsman, "craftsman_id", "craftsman_ext_id"),
        missing(d_product, "product_id", "product_ext_id")])


def blocked_deletes(candidates: DataFrame, fact: DataFrame, cand_key: str, fact_key: str) -> DataFrame:
    """Delete candidates still referenced by facts, with the number of referencing facts.

    ``candidates`` holds (source_id, ``cand_key``).  Facts are first narrowed to the
    candidates by a semi join and only then counted, so the count covers few rows.
    """
    cand = candidates.select("source_id", F.col(cand_key).alias(fact_key))
    refs = (fact.select("source_id", fact_key).join(cand, ["source_id", fact_key], "left_semi")
            .groupBy("source_id", fact_key).count())
    return refs.select("source_id", F.col(fact_key).alias(cand_key), F.col("count").alias("referencing_orders"))
