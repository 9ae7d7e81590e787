"""The retail star schema: declared schemas and loading.

Six tables: four dimensions (calendar, suppliers, products, stores) and two
facts (point-of-sale lines and weekly stock counts).  Money is DECIMAL(18,2)
and fractions DECIMAL(6,3), so sums do not depend on how rows are partitioned.

Facts are read with their declared schemas (no footer-based inference over
thousands of files) and only the declared columns are exposed; a stored copy
written by :func:`shelfwise.sources.refresh.star_refresh` carries an extra
month partition column that is hidden here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column names and types of the six tables, key column first.
SCHEMAS: dict[str, str] = {
    "dim_date": (
        "date_id DATE, day INT, month INT, month_name STRING, quarter INT, year INT, "
        "day_of_week STRING, is_weekend BOOLEAN, is_festive_season BOOLEAN, "
        "is_summer BOOLEAN, is_back_to_school BOOLEAN"
    ),
    "dim_supplier": (
        "supplier_id BIGINT, supplier_name STRING, lead_time_days INT, "
        "reliability_score DECIMAL(6,3)"
    ),
    "dim_product": (
        "product_id BIGINT, product_name STRING, category STRING, unit_price DECIMAL(18,2), "
        "unit_cost DECIMAL(18,2), margin_pct DECIMAL(6,3), seasonality_type STRING, "
        "supplier_id BIGINT"
    ),
    "dim_store": (
        "store_id BIGINT, store_name STRING, region STRING, city STRING, store_type STRING, "
        "opening_date DATE, demand_multiplier DECIMAL(6,3)"
    ),
    "fact_sales": (
        "transaction_id BIGINT, date_id DATE, store_id BIGINT, product_id BIGINT, "
        "quantity_sold INT, unit_price DECIMAL(18,2), discount_pct DECIMAL(6,3), "
        "revenue DECIMAL(18,2), cost DECIMAL(18,2), recorded_at TIMESTAMP"
    ),
    "fact_inventory": (
        "inventory_id BIGINT, date_id DATE, store_id BIGINT, product_id BIGINT, "
        "stock_on_hand INT, reorder_level INT, supplier_id BIGINT, recorded_at TIMESTAMP"
    ),
}

# Purchase orders and their receipts: read where a job needs them, not part of the stored star.
ORDER_SCHEMAS: dict[str, str] = {
    "fact_delivery": (
        "delivery_id BIGINT, order_date DATE, received_date DATE, store_id BIGINT, product_id BIGINT, "
        "supplier_id BIGINT, units INT, recorded_at TIMESTAMP"
    ),
}

TABLES = tuple(SCHEMAS)
FACTS = ("fact_sales", "fact_inventory")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL((SCHEMAS | ORDER_SCHEMAS)[name])


def table_path(root: str, name: str) -> str:
    """Location of a table under a star folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one star table with its declared schema, exposing only its columns."""
    schema = schema_of(name)
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


@dataclass(frozen=True)
class Star:
    """The six star tables as lazy DataFrames."""

    dates: DataFrame
    suppliers: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    inv: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            "dim_date": self.dates,
            "dim_supplier": self.suppliers,
            "dim_product": self.products,
            "dim_store": self.stores,
            "fact_sales": self.sales,
            "fact_inventory": self.inv,
        }[name]


def load_star(spark: SparkSession, root: str) -> Star:
    """Lazily read the six tables of a star folder."""
    return Star(
        dates=read_table(spark, root, "dim_date"),
        suppliers=read_table(spark, root, "dim_supplier"),
        products=read_table(spark, root, "dim_product"),
        stores=read_table(spark, root, "dim_store"),
        sales=read_table(spark, root, "fact_sales"),
        inv=read_table(spark, root, "fact_inventory"),
    )
