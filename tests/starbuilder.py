"""Small hand-built stars for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.functions.calendar import calendar_dim
from shelfwise.sources.star import Star, schema_of

D = Decimal
TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def sale(tid, date, store, product, qty=1, price="10.00", disc="0.000", revenue="10.00", cost="6.00", ts=TS):
    return (tid, day(date) if isinstance(date, str) else date, store, product, qty,
            None if price is None else D(price), None if disc is None else D(disc),
            None if revenue is None else D(revenue), None if cost is None else D(cost), ts)


def count(iid, date, store, product, stock, level=7, supplier=1, ts=TS):
    return (iid, day(date) if isinstance(date, str) else date, store, product, stock, level, supplier, ts)


DEFAULT_STORES = [(1, "Store One", "Central", "Town A", "Metro", day("2018-01-01"), D("1.800")),
                  (2, "Store, Two", "North", "Town B", "Rural", None, D("0.547")),
                  (3, "Store Three", "North", "Town C", "Urban", day("2019-05-01"), None)]
DEFAULT_PRODUCTS = [(10, "Widget", "Grocery", D("10.00"), D("6.00"), D("0.400"), "low", 1),
                    (11, "Gadget", "Electronics", D("100.00"), D("80.00"), D("0.200"), "low", 2),
                    (12, "Widget", "Grocery", D("12.00"), None, D("0.100"), "low", None)]
DEFAULT_SUPPLIERS = [(1, 'Acme, "Quick" Supply', 14, D("0.900")), (2, "Slowco", None, D("0.850")),
                     (3, "Fastco", 3, D("0.950"))]


def make_star(spark, sales=(), inv=(), stores=None, products=None, suppliers=None,
              start="2023-01-01", end="2025-12-31") -> Star:
    def frame(name, rows):
        return spark.createDataFrame(list(rows), schema_of(name))
    return Star(dates=calendar_dim(spark, start, end),
                suppliers=frame("dim_supplier", DEFAULT_SUPPLIERS if suppliers is None else suppliers),
                products=frame("dim_product", DEFAULT_PRODUCTS if products is None else products),
                stores=frame("dim_store", DEFAULT_STORES if stores is None else stores),
                sales=frame("fact_sales", sales), inv=frame("fact_inventory", inv))
