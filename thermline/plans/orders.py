"""Jobs over customer orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermline.operators import rolling
from thermline.sources.tables import read_table


def customer_record_orders(
    spark: SparkSession, tables_dir: str, key: str = "o_custkey", field: str = "o_totalprice", order=("o_orderdate", "o_orderkey")
) -> DataFrame:
    """Orders worth more than any earlier order of their customer, with the order that held the record."""
    columns = dict.fromkeys(["o_orderkey", key, field])
    orders = read_table(spark, tables_dir, "orders", list(dict.fromkeys([*columns, *order])))
    record = {"record_orderkey": "o_orderkey", f"record_{field.removeprefix('o_')}": field}
    return rolling.record_breakers(orders, key, field, order, record).select(*columns, *record)


CUSTOMER_RECORD_ORDERS_SQL = """
WITH u AS (
  SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate FROM orders
  WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    AND o_totalprice IS NOT NULL AND NOT isnan(o_totalprice)
), b AS (
  SELECT *, max(o_totalprice) OVER w AS record_totalprice FROM u
  WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT b.o_orderkey, b.o_custkey, b.o_totalprice, arg_min(u.o_orderkey, (u.o_orderdate, u.o_orderkey)) AS record_orderkey,
       b.record_totalprice
FROM b JOIN u ON u.o_custkey = b.o_custkey AND u.o_totalprice = b.record_totalprice
WHERE b.o_totalprice > b.record_totalprice GROUP BY ALL
"""
