"""Mixes sources to target weights with budgets that flow down a tree.

The tree has a level for each of the given columns, such as domain, language and source. A node's
budget is shared among its children by weight. A child that holds less than its share gives the rest
to its siblings, and only what a whole family cannot use goes to the families beside it. Each leaf
then takes whole epochs of its documents, and of the last one a prefix in seeded random order, up to
and including the document in which its budget ends.

Only ids, sizes and hashes are shuffled: a document is selected by comparing its hash with its
leaf's cut, so the texts stay where they are.
"""

from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.batches import read_table
from atelier.session import stored

BYTES_PER_TOKEN = 4


def budgets(leaves: DataFrame, levels: list[str], share: float, epochs: int, weights: dict[tuple, float] | None = None,
            temperature: float = 1.0) -> DataFrame:
    """``leaves`` (``levels`` and ``tokens``) with ``budget``, which add up to ``share`` of all tokens.

    ``weights`` maps a node's path, a tuple of column values, to its weight among its siblings; others
    weigh their tokens to the power ``temperature``. A leaf supplies its tokens at most ``epochs`` times, and nothing
    if it or a node above it has no weight; what it leaves goes to its nearest relatives.
    """
    on_path = lambda names: reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(levels, names, strict=False)))
    barred = reduce(lambda a, b: a | b, (on_path(names) for names, weight in (weights or {}).items() if weight <= 0), F.lit(False))
    leaves = leaves.withColumn("supply", F.when(barred, 0.0).otherwise(F.col("tokens") * float(epochs)))
    given = F.lit(None).cast("double")
    nodes = leaves.groupBy().agg(F.sum("tokens").alias("tokens")).select((F.col("tokens") * share).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        for names, weight in (weights or {}).items():
            if len(names) == depth:
                given = F.when(on_path(names), F.lit(float(weight))).otherwise(given)
        own = (leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("supply").alias("supply"))
               .withColumn("weight", F.when(F.col("supply") > 0, F.coalesce(given, F.pow("tokens", F.lit(temperature)))).otherwise(0.0)).alias("own"))
        joined = reduce(lambda a, b: a & b, (F.col(f"own.{c}").eqNullSafe(F.col(f"up.{c}")) for c in parent), F.lit(True))
        own = own.join(nodes.alias("up"), joined).select("own.*", "up.budget")
        # Siblings in the order in which they run dry. The level to which all others can be filled is
        # the highest reached after giving those before their whole supply.
        family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        dry = family.orderBy(F.col("supply") / F.greatest("weight", F.lit(1e-300)), *path).rowsBetween(Window.unboundedPreceding, -1)
        before = lambda c: F.coalesce(F.sum(c).over(dry), F.lit(0.0))
        level = (F.col("budget") - before("supply")) / F.greatest(F.sum("weight").over(family) - before("weight"), F.lit(1e-300))
        nodes = (own.withColumn("level", level).withColumn("level", F.max("level").over(family))
                 .select(*path, "tokens", F.least("supply", F.col("level") * F.col("weight")).alias("budget")))
    return nodes


def mix(docs: DataFrame, levels: dict[str, object], share: float = 1.0, epochs: int = 2, weights: dict[tuple, float] | None = None,
        temperature: float = 0.7, seed: int = 0, text: str = "text") -> DataFrame:
    """The selected rows of ``docs`` with an ``epoch`` column, from 0; a row occurs once for each epoch.

    ``levels`` names the tree's levels, outermost first, and gives each one's column. Null values form
    nodes of their own. A text counts as a token for every four bytes, at least one; null texts too.
    Rows with equal ids and texts are taken or left together. A column named ``epoch`` is replaced; an empty table stays empty.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    tokens = F.greatest(F.lit(1), F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(1)))
    # The row travels as one column, so its own column names are free.
    docs = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "epoch")).alias("row"), *(c.alias(n) for n, c in zip(names, levels.values(), strict=True)),
                       "doc_id", F.xxhash64(text).alias("_text"), tokens.alias("tokens"))
    light = stored(docs.drop("row"), "mixing")
    leaves = budgets(light.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, share, epochs, weights, temperature)
    leaves = stored(leaves.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
                    .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens"))
                    .withColumn("rest", F.when(F.col("rest") < 0.5, 0.0).otherwise(F.col("rest")))    # less is rounding
                    .drop("tokens"), "mixing-leaves")
    same = lambda a, b: reduce(lambda x, y: x & y, (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in names))
    place = lambda key: F.xxhash64(F.lit(seed), "whole", "doc_id", key)

    # The cut of each leaf's last epoch: first the range of hashes in which its budget ends, then the row.
    # With as many ranges as rows in a range, both searches stay small, also for a leaf with most of the rows.
    ranges = max(1, isqrt(light.count()))
    ordered = (light.alias("d").join(leaves.alias("l"), same("d", "l")).select("d.*", "whole", "rest")
               .withColumn("place", place("_text")).withColumn("range", F.floor(F.col("place") / (2.0 ** 64 / ranges))))
    leaf = Window.partitionBy(*names)
    sums = (ordered.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("inside"))
            .withColumn("before", F.sum("inside").over(leaf.orderBy("range")) - F.col("inside"))
            .filter("before < rest and before + inside >= rest").drop("rest", "inside"))
    joined = same("o", "s") & (F.col("o.range") == F.col("s.range"))
    cuts = (ordered.alias("o").join(sums.alias("s"), joined).select("o.*", "s.before")
            .withColumn("upto", F.col("before") + F.sum("tokens").over(leaf.orderBy("place")))
            .groupBy(*names).agg(F.min(F.when(F.col("upto") >= F.col("rest"), F.col("place"))).alias("cut")))
    leaves = stored(leaves.alias("l").join(cuts.alias("c"), same("l", "c"), "left").select("l.*", "cut"), "mixing-cuts")
    prefix = (F.col("rest") > 0) & (place("_text") <= F.col("cut"))
    taken = F.col("whole") + F.when(prefix, 1).otherwise(0)
    return (docs.alias("d").join(leaves.alias("l"), same("d", "l"))
            .select("row", F.explode(F.when(taken > 0, F.sequence(F.lit(0), taken - 1))).alias("epoch")).select("row.*", "epoch"))


def document_levels() -> dict[str, object]:
    """Domain, language and source of the document table; the domain is the kind of text by its length."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return {"domain": F.when(size < 500, "notes").when(size < 5000, "articles").otherwise("long reads"),
            "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn at as many tokens as the corpus has, small sources raised against large ones."""
    docs = read_table(spark, root, "documents")
    levels = document_levels()
    return mix(docs, levels).select("doc_id", levels["domain"].alias("domain"), "lang", "source", "epoch")
