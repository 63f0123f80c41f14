"""The eight source tables of the four systems, read with their declared schemas."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from atelier.schemas import ORDER_TABLES, SOURCE_SCHEMAS


@dataclass(frozen=True)
class SourceTables:
    """One snapshot of all source tables, as DataFrames with the declared schemas."""

    craft_market_wide: DataFrame
    craft_market_orders_customers: DataFrame
    craft_market_masters_products: DataFrame
    craft_market_orders: DataFrame
    craft_market_craftsmans: DataFrame
    craft_market_customers: DataFrame
    craft_products_orders: DataFrame
    ext_customers: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **changes) -> "SourceTables":
        return SourceTables(**{**dict(self.items()), **changes})

    def map(self, fn) -> "SourceTables":
        """Apply ``fn(name, df)`` to every table."""
        return SourceTables(**{name: fn(name, df) for name, df in self.items()})


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_sources(spark: SparkSession, root: str) -> SourceTables:
    """Read the eight source tables below ``root`` (``<root>/<name>.parquet``).

    Stops when a file's schema differs from its declaration.  The declared schema
    is given to the reader, so only the columns a job uses are read from the files.
    """
    require_valid_schemas(spark, root)
    return SourceTables(**{name: spark.read.schema(schema).parquet(table_path(root, name))
                           for name, schema in SOURCE_SCHEMAS.items()})


def read_members(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The source tables below ``root`` that list members, by name, read with their declared schemas."""
    return {name: spark.read.schema(schema).parquet(table_path(root, name)) for name, schema in SOURCE_SCHEMAS.items()
            if name not in ORDER_TABLES}


def _compared(spark: SparkSession, root: str) -> list[tuple]:
    """(table, column, declared type, found type, equal) of every source column, from the file footers."""
    rows = []
    for name, declared in SOURCE_SCHEMAS.items():
        found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(table_path(root, name)).schema}
        expected = {f.name: f.dataType.simpleString() for f in declared}
        rows += [(name, c, expected.get(c), found.get(c), expected.get(c) == found.get(c)) for c in expected | found]
    return rows


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare each source table's file schema with its declared schema.

    One row per declared or found column: table_name, column_name, expected_type,
    found_type, ok.  Only file footers are read.  Extra and missing columns are not
    ok; column order is ignored.
    """
    return spark.createDataFrame(_compared(spark, root), "table_name string, column_name string, expected_type string, "
                                                         "found_type string, ok boolean")


def require_valid_schemas(spark: SparkSession, root: str) -> None:
    """Stop before staging when any source column differs from its declaration."""
    bad = [f"{table}.{column} ({expected} vs {found})"
           for table, column, expected, found, ok in _compared(spark, root) if not ok]
    if bad:
        raise ValueError(f"source schemas differ from their declarations: {', '.join(bad)}")
