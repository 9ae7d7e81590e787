"""Results do not depend on partitioning, and totals agree across summaries."""

from __future__ import annotations

from dataclasses import replace

import pytest
from conftest import star_dir
from pyspark.sql import functions as F

from shelfwise.operators import exploration, inventory, reports, sales
from shelfwise.sources.star import load_star


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("build", [
    lambda s: sales.store_quartiles(s.sales),
    lambda s: sales.abc_classification(s.sales),
    lambda s: sales.product_rank_in_store(s.sales),
    lambda s: exploration.store_summary(s),
    lambda s: inventory.inventory_latest_counts(s.inv),
])
def test_repartitioning_does_not_change_results(spark, build):
    star = load_star(spark, star_dir("odd"))
    shuffled = replace(star, sales=star.sales.repartition(7, F.rand(3)), inv=star.inv.repartition(5, F.rand(4)))
    assert same(build(star), build(shuffled))


def test_store_category_and_region_totals_agree(spark):
    star = load_star(spark, star_dir("odd"))
    by_store = exploration.store_summary(star).agg(F.sum("total_revenue")).first()[0]
    by_category = exploration.category_summary(star).agg(F.sum("total_revenue")).first()[0]
    by_region = exploration.revenue_by_region(star).agg(F.sum("revenue")).first()[0]
    assert by_store == by_category == by_region


def test_kpis_equal_the_total_row(spark):
    star = load_star(spark, star_dir("sf0.01"))
    sl = reports.quarter_slice(star)
    total = reports.regional_summary(sl).where("region = 'TOTAL'").drop("region").first()
    kpis = reports.executive_kpis(sl).first()
    assert (total["total_revenue"], total["gross_profit"], total["margin"], total["total_units"],
            total["transactions"]) == (kpis["total_revenue"], kpis["total_gross_profit"], kpis["overall_margin"],
                                       kpis["total_units"], kpis["total_transactions"])
