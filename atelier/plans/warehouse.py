"""Loading the star schema: three dimensions and the order fact.

Dimensions are keyed by (source_id, external id) and overwritten in place
(slowly changing type 1); the fact is an accumulating snapshot keyed by
(source_id, order_id) whose status and completion date change.  Every load
checks its batch first and writes nothing when a key is ambiguous or a fact
lacks a dimension member.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.dates import report_period, timestamp_literal
from atelier.operators.checks import IntegrityError, all_orphans, missing_members, raise_if_any, raise_if_any_of
from atelier.operators.keys import running_ids
from atelier.operators.report import ENRICHED_COLS, derive
from atelier.operators.upsert import upsert
from atelier.plans.storage import UNDATED, TableStore
from atelier.schemas import (D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, D_PRODUCT_PRICE, DIMENSIONS, F_ORDER, FACT_STAGING_COLS, LEDGER,
                             LOAD_LOG, MART, QUARANTINE)
from atelier.session import stored
from atelier.sources.conform import fact_rows, staged_columns
from atelier.sources.tables import SourceTables

TABLES = {
    "d_craftsman": D_CRAFTSMAN,
    "d_customer": D_CUSTOMER,
    "d_product": D_PRODUCT,
    "f_order": F_ORDER,
    "f_order_removed": F_ORDER,         # orders their source deleted; load_dttm is when they were removed
    "d_product_price": D_PRODUCT_PRICE,
    "commission_ledger": LEDGER,
    "customer_report_datamart": MART,
    "load_dates_craftsman_report_datamart": LOAD_LOG,
    "report_quarantine": QUARANTINE,
}

# What each table is stored by: orders and report rows by month, members by source system.
PART_BY = {
    "d_craftsman": "source_id",
    "d_customer": "source_id",
    "d_product": "source_id",
    "f_order": "order_created_date",
    "d_product_price": "last_date",     # prices that hold today are the undated part
    "customer_report_datamart": "report_period",
    "report_quarantine": "report_period",
}

# How a match restamps load_dttm, per dimension, in each profile.  'documented'
# restamps only changed rows; 'as_written' keeps the original scripts' choices.
TOUCH = {
    "documented": {"craftsman": "on_change", "customer": "on_change", "product": "on_change"},
    "as_written": {"craftsman": "always", "customer": "never", "product": "never"},
}

FACT_KEY = ["source_id", "order_id"]
FACT_UPDATES = ["order_completion_date", "order_status"]


class Warehouse:
    """The warehouse and mart tables of one store root."""

    def __init__(self, spark: SparkSession, root: str, at: int | None = None):
        self.spark = spark
        self.root = root
        self.store = TableStore(spark, root, at)

    def init(self, reset: bool = False) -> "Warehouse":
        """Create every warehouse and mart table, empty, in one commit.

        Tables that already exist are left alone unless ``reset`` is given; a reset
        commits new empty versions and leaves earlier versions readable by commit.
        """
        names = [n for n in TABLES if reset or self.store.version(n) is None]
        if names:
            written = {n: {} if n in PART_BY else self.store.write(n, self.spark.createDataFrame([], TABLES[n])) for n in names}
            self.store.commit(written, {"step": "init", "reset": reset})
        return self

    def at(self, seq: int) -> "Warehouse":
        """The warehouse as it was after commit ``seq`` (read only)."""
        return Warehouse(self.spark, self.root, seq)

    def fork(self, root: str) -> "Warehouse":
        self.store.fork(root)
        return Warehouse(self.spark, root)

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, TABLES[name])

    def max_id(self, name: str, id_col: str) -> int:
        """The table's largest id; 0 without running a job when the table has no version yet."""
        from atelier.operators.keys import max_id
        return max_id(self.table(name), id_col) if self.store.version(name) else 0

    def part(self, name: str):
        """The part of the table that a row belongs to."""
        by = PART_BY[name]
        return F.coalesce(report_period(by) if by.endswith("_date") else F.col(by), F.lit(UNDATED))

    def rows_of(self, name: str, parts) -> DataFrame:
        """The table's rows in ``parts``; the folders of other parts are not read."""
        return self.store.read(name, TABLES[name], self.store.parts(name, set(parts)))

    def write_changes(self, name: str, changes: DataFrame, id_col: str) -> tuple[dict, dict]:
        """Write the parts of a table that ``changes`` touch, not yet committed.

        ``changes`` is a stored table of new rows ('insert'), new values of rows ('update') and removed ones
        ('delete'), named by ``_action``.  New rows are numbered after the largest id without gaps.  Returns
        the table's next version and the parts written, whose rows keep their ``_action``.
        """
        touched = [r[0] for r in changes.select(self.part(name)).distinct().collect()]
        if not touched:
            return self.store.parts(name), {}
        rows = running_ids(changes, self.max_id(name, id_col), id_col, new=F.col("_action") == "insert")
        old = self.rows_of(name, touched).join(changes.filter("_action <> 'insert'").select(id_col), id_col, "left_anti")
        rows = rows.filter("_action <> 'delete'").unionByName(old.withColumn("_action", F.lit("kept")))
        written = self.store.write_parts(name, rows, self.part(name))
        return self.store.with_parts(name, touched, written), written

    def written(self, version, name: str) -> DataFrame:
        """Rows of written parts with their ``_action`` column (what the load did to each row)."""
        schema = T.StructType(TABLES[name].fields + [T.StructField("_action", T.StringType())])
        return self.store.read(name, schema, version)


def changed_rows(merged: DataFrame) -> DataFrame:
    """The inserted, updated and deleted rows of a merge, stored, new ones first in each partition."""
    changed = merged.filter(F.col("_action").isin("insert", "update", "delete")).sortWithinPartitions(F.col("_action") != "insert")
    return stored(changed.withColumn("_mid", F.monotonically_increasing_id()), "changes")


@dataclass(frozen=True)
class Batch:
    """The distinct rows that a staged feed has for each table of a load, by 'craftsman', 'product', 'customer' and 'order'.

    Members occur once here and on every one of their orders in the feed, so a load of these rows moves far less.
    """

    rows: dict[str, DataFrame]


def batch_of(sources: SourceTables, kinds=(*DIMENSIONS, "order")) -> Batch:
    """The batch of the staged feed of ``sources``, written to the shared scratch space table by table."""
    def rows(kind):
        columns = FACT_STAGING_COLS if kind == "order" else ["source_id", DIMENSIONS[kind][1], *DIMENSIONS[kind][2]]
        return kind, stored(staged_columns(sources, columns), f"{kind}-rows")

    with ThreadPoolExecutor(len(kinds)) as pool:        # the tables' jobs share the cluster
        return Batch(dict(pool.map(rows, kinds)))


def dimension_batch(staged: DataFrame | Batch, dimension: str) -> DataFrame:
    """Distinct members of one dimension; one row per (source_id, id) once the batch checks pass."""
    if isinstance(staged, Batch):
        return staged.rows[dimension]
    _, id_col, attrs, _ = DIMENSIONS[dimension]
    return staged.select("source_id", id_col, *attrs).distinct()


def fact_batch(staged: DataFrame | Batch) -> DataFrame:
    """Distinct fact rows; one row per (source_id, order_id) once the batch checks pass."""
    return staged.rows["order"] if isinstance(staged, Batch) else fact_rows(staged).distinct()


# Per checked table: its id column and the value columns that must agree, placed
# in a common tuple (three strings, two dates, three longs) so that one
# aggregation can compare all tables.
_KEYED = {
    "craftsman": ("craftsman_id", dict(s1="craftsman_name", s2="craftsman_address", s3="craftsman_email",
                                       d1="craftsman_birthday")),
    "customer": ("customer_id", dict(s1="customer_name", s2="customer_address", s3="customer_email",
                                     d1="customer_birthday")),
    "product": ("product_id", dict(s1="product_name", s2="product_description", s3="product_type",
                                   l1="product_price")),
    "order": ("order_id", dict(s1="order_status", d1="order_created_date", d2="order_completion_date",
                               l1="product_id", l2="craftsman_id", l3="customer_id")),
}
_TUPLE = [("s1", "string"), ("s2", "string"), ("s3", "string"), ("d1", "date"), ("d2", "date"),
          ("l1", "long"), ("l2", "long"), ("l3", "long")]


def _tuple(cols: dict):
    return F.struct(*[(F.col(cols[f]) if f in cols else F.lit(None).cast(t)).alias(f) for f, t in _TUPLE])


def batch_conflicts(staged: DataFrame | Batch, kinds=("craftsman", "customer", "product", "order")) -> DataFrame:
    """Keys of the staged feed that carry two different rows, for several tables at once.

    Each staged row emits one (kind, source_id, id, values) entry per table.
    The distinct entries are then counted per key: two or more means the key is
    ambiguous.  One pass over the feed covers all four checks, exact comparison
    included (NULLs equal), and repeated member entries collapse in the map-side
    partial aggregation before any shuffle.  Returns kind, source_id, id and
    variants (the number of distinct rows of the key, at least 2).  The rows of a :class:`Batch` are
    distinct already and only counted.
    """
    if isinstance(staged, Batch):
        counts = [staged.rows[k].groupBy("source_id", F.col(_KEYED[k][0]).alias("id")).count().filter(F.col("count") > 1)
                  .select(F.lit(k).alias("kind"), "source_id", "id", F.col("count").alias("variants")) for k in kinds]
        return reduce(DataFrame.unionByName, counts)
    entries = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(_KEYED[k][0]).alias("id"), _tuple(_KEYED[k][1]).alias("v"))
                        for k in kinds])
    e = staged.select("source_id", F.explode(entries).alias("e")).select("source_id", "e.*")
    return (e.distinct().groupBy("kind", "source_id", "id").count()
            .filter(F.col("count") > 1).select("kind", "source_id", "id", F.col("count").alias("variants")))


def batch_checks(staged: DataFrame, kinds=(*DIMENSIONS, "order")):
    """The key checks of a load of ``staged`` into the tables of ``kinds``, as (offending rows, message) pairs."""
    return [(batch_conflicts(staged, kinds), "keys with conflicting rows in the batch")]


def merge_dimension(target: DataFrame, batch: DataFrame, dimension: str, run_ts, touch: str,
                    start: int | None = None) -> DataFrame:
    table, id_col, attrs, _ = DIMENSIONS[dimension]
    ext = id_col.replace("_id", "_ext_id")
    return upsert(target, batch, ["source_id", ext], attrs, run_ts, id_col=id_col, touch=touch,
                  key_map={id_col: ext}, start=start)


def matching(target: DataFrame, batch: DataFrame, keys: dict) -> DataFrame:
    """Rows of ``target`` that ``batch`` mentions; ``keys`` maps batch columns to the target's.

    A small batch is broadcast to the table, which then is not shuffled.
    """
    return target.join(batch.select(*[F.col(k).alias(v) for k, v in keys.items()]), list(keys.values()), "left_semi")


def load_dimensions(wh: Warehouse, staged: DataFrame | Batch, run_ts, profile: str = "documented",
                    checked: bool = False, dimensions=tuple(DIMENSIONS)) -> dict:
    """Upsert the craftsman, product and customer dimensions, or some of them, from the staged feed.

    The batches of ``dimensions`` are checked before anything is written (unless
    ``checked`` says the caller already did); a key with two different member rows
    fails the whole load.  Only parts with new or changed members are written, and become current in one
    commit; a load that changes nothing writes nothing.  Returns {table: written parts}.
    """
    if not checked:
        raise_if_any_of(batch_checks(staged, dimensions))
    base = wh.store.snapshot()["seq"]

    def merge(dim):
        table, id_col, _, _ = DIMENSIONS[dim]
        rows = dimension_batch(staged, dim)
        known = matching(wh.table(table), rows, {"source_id": "source_id", id_col: id_col.replace("_id", "_ext_id")})
        return table, wh.write_changes(table, changed_rows(merge_dimension(known, rows, dim, run_ts, TOUCH[profile][dim], start=0)), id_col)

    # The dimensions don't depend on each other; their jobs share the cluster.
    with ThreadPoolExecutor(len(dimensions)) as pool:
        merged = dict(pool.map(merge, dimensions))
    version, written = ({table: result[i] for table, result in merged.items()} for i in (0, 1))
    if any(written.values()):
        wh.store.commit(version, {"step": "dimensions", "run_ts": str(run_ts)}, base=base)
    return written


def load_fact(wh: Warehouse, staged: DataFrame | Batch, run_ts, checked: bool = False, members: bool = True, progress: dict | None = None) -> dict:
    """Upsert the order fact after the dimensions.

    Checks first that the batch's order keys are unambiguous (unless ``checked`` says
    the caller ran all :func:`batch_checks` on the same feed) and, unless ``members`` is false, that
    every order finds its customer, craftsman and product by (source_id, external id).
    Only months with new or changed orders are written.  ``progress`` is committed with them.
    """
    if not checked:
        raise_if_any_of(batch_checks(staged, ("order",)))
    # With every member and order key unambiguous, each staged row is a different
    # order, so the narrowed rows are unique by key without another pass.
    rows = fact_rows(staged) if checked and not isinstance(staged, Batch) else fact_batch(staged)
    base = wh.store.snapshot()["seq"]
    dims = wh.table("d_customer"), wh.table("d_craftsman"), wh.table("d_product")
    # Members are far fewer than orders, so orders are only compared when one of their members is missing.
    if members and not missing_members(rows, *dims).isEmpty():
        raise_if_any(all_orphans(rows, *dims), "orders without a dimension member")
    known = matching(wh.table("f_order"), rows, {k: k for k in FACT_KEY})
    changes = changed_rows(upsert(known, rows, FACT_KEY, FACT_UPDATES, run_ts, id_col="id", start=0))
    version, written = wh.write_changes("f_order", changes, "id")
    if written or progress:
        wh.store.commit({"f_order": version}, {"step": "fact", "run_ts": str(run_ts)}, progress, base)
    return {"f_order": written}


def single_load_star(staged: DataFrame, as_of, extra_cols=()) -> DataFrame:
    """The star of one load of ``staged`` into an empty warehouse, without writing it.

    When every member key and order key of the feed is unambiguous, each staged
    row is exactly one fact row with its three members, so the star is the feed
    itself plus the derived columns.  The four key checks run first, in one
    job, and raise as the load would.  The feed is written to the shared scratch
    space once, for the checks and for whatever reads the star.
    """
    staged = stored(staged, "staged")
    raise_if_any_of(batch_checks(staged))
    # A fact joins its members by id, so a row without one of them never reaches the star.
    keyed = staged.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                          & F.col("craftsman_id").isNotNull() & F.col("product_id").isNotNull())
    return derive(keyed, as_of).select(*ENRICHED_COLS, *extra_cols)


__all__ = ["Warehouse", "TABLES", "load_dimensions", "load_fact", "single_load_star", "dimension_batch",
           "fact_batch", "merge_dimension", "IntegrityError"]


# -- the original scripts' merges -------------------------------------------
PRODUCT_MATCH = ["product_name", "product_description", "product_price"]
FACT_MATCH = ["product_id", "craftsman_id", "customer_id", "order_created_date"]


def merge_products_as_written(target: DataFrame, batch_members: DataFrame, run_ts) -> DataFrame:
    """Products merged the way the original load does it.

    A member matches every table row with equal name, description and price,
    whatever its source (NULLs never match); a matched row takes only the member's
    product_type.  Unmatched members are inserted with their own id and source.
    Raises when one table row is matched by two members.
    """
    from atelier.operators.keys import assign_ids, max_id

    t = target.alias("t")
    m = batch_members.select(*[F.col(c).alias(f"m_{c}") for c in batch_members.columns]).alias("m")
    cond = [F.col(f"t.{c}") == F.col(f"m.m_{c}") for c in PRODUCT_MATCH]
    pairs = t.join(m, cond, "inner")
    raise_if_any(pairs.groupBy("t.product_id").count().filter("count > 1"),
                 "a product row matched by several members")
    new_type = pairs.select(F.col("t.product_id").alias("_pid"), F.col("m.m_product_type").alias("_type"))
    updated = (target.join(new_type, target["product_id"] == new_type["_pid"], "left")
               .withColumn("product_type", F.when(F.col("_pid").isNotNull(), F.col("_type"))
                           .otherwise(F.col("product_type")))
               .select(*target.columns))
    fresh = batch_members.join(target.select(*PRODUCT_MATCH), PRODUCT_MATCH, "left_anti")
    inserted = (fresh.select(F.col("product_id").alias("product_ext_id"), "product_name", "product_description",
                             "product_type", "product_price", timestamp_literal(run_ts).alias("load_dttm"),
                             "source_id"))
    inserted = assign_ids(inserted, ["source_id", "product_ext_id", *PRODUCT_MATCH, "product_type"],
                          max_id(target, "product_id"), "product_id")
    return updated.unionByName(inserted.select(*target.columns))


def merge_fact_as_written(target: DataFrame, staged_rows: DataFrame, run_ts) -> DataFrame:
    """Orders merged the way the original load does it.

    A staged row matches every table row with equal product, craftsman, customer
    and creation date, whatever the source or order id (a NULL date never
    matches); matched rows take the staged completion date and status and are
    restamped.  Unmatched staged rows are all inserted.  Raises when one table
    row is matched by two or more staged rows.
    """
    from atelier.operators.keys import assign_ids, max_id

    ts = timestamp_literal(run_ts)
    s = staged_rows.select(*[F.col(c).alias(f"s_{c}") for c in staged_rows.columns])
    cond = [target[c] == s[f"s_{c}"] for c in FACT_MATCH]
    pairs = target.join(s, cond, "inner")
    raise_if_any(pairs.groupBy("id").count().filter("count > 1"), "an order row matched by several staged rows")
    upd = pairs.select(F.col("id").alias("_mid"), F.col("s_order_completion_date").alias("_done"),
                       F.col("s_order_status").alias("_status"))
    updated = (target.join(upd, target["id"] == upd["_mid"], "left")
               .withColumn("order_completion_date", F.when(F.col("_mid").isNotNull(), F.col("_done"))
                           .otherwise(F.col("order_completion_date")))
               .withColumn("order_status", F.when(F.col("_mid").isNotNull(), F.col("_status"))
                           .otherwise(F.col("order_status")))
               .withColumn("load_dttm", F.when(F.col("_mid").isNotNull(), ts).otherwise(F.col("load_dttm")))
               .select(*target.columns))
    matchable = target.select(*FACT_MATCH).filter(F.col("order_created_date").isNotNull()).distinct()
    fresh = staged_rows.join(matchable, FACT_MATCH, "left_anti").withColumn("load_dttm", ts)
    inserted = assign_ids(fresh, [c for c in fresh.columns if c != "load_dttm"], max_id(target, "id"), "id")
    return updated.unionByName(inserted.select(*target.columns))
