from collections import defaultdict

from pyspark.sql import functions as F
from tessera.plans import models, staging
from tessera.plans.bronze import bronze_from_raw
from tessera.sources.tables import read_raw, read_table


def test_category_closure_matches_brute_force(spark, odd):
    raw = read_raw(spark, odd)
    cats = {r.category_id: r.category_name for r in bronze_from_raw(raw, "categories").collect()}
    links = {(r.parent_category_id, r.child_category_id)
             for r in read_table(spark, odd, "category_links").collect()}
    out = defaultdict(set)
    for a in {p for p, _ in links} | set(cats):
        frontier = {a}
        for depth in range(1, 6):
            frontier = {c for p, c in links for f in frontier if p == f}
            for d in frontier:
                out[(a, d)].add(depth)
    want = {(a, d, k) for (a, d), ks in out.items() for k in ks if a in cats and d in cats}
    want |= {(c, c, 0) for c in cats}
    got = {(r.ancestor_id, r.descendant_id, r.depth)
           for r in models.rpt_category_closure(spark, odd).collect()}
    assert got == want


def test_order_fact_line_aggregates_and_flags(spark, sf01):
    fact = models.fct_orders(spark, sf01)
    lines = staging.stg_order_items(spark, sf01)
    agg = lines.groupBy("order_id").agg(F.count("*").alias("n"), F.sum("line_total").alias("s"))
    joined = fact.join(agg, "order_id", "left")
    bad = joined.where((F.col("line_count") != F.coalesce("n", F.lit(0)))
                       | (F.col("gross_revenue") != F.coalesce("s", F.lit(0))))
    assert bad.count() == 0
    assert fact.count() == fact.select("order_id").distinct().count()
    # each customer has exactly one non-repeat order
    firsts = fact.where(~F.col("is_repeat_customer")).groupBy("customer_id").count()
    assert firsts.where(F.col("count") != 1).count() == 0
    assert fact.where((F.col("status") != "Closed") & F.col("days_to_ship").isNotNull()).count() == 0


def test_customer_totals_include_customers_without_orders(spark, sf01):
    rpt = models.rpt_customer_order_totals(spark, sf01)
    assert rpt.count() == rpt.select("customer_id").distinct().count()
    zero = rpt.where(F.col("order_count") == 0)
    assert zero.where(F.col("total_spend") != 0).count() == 0
    assert zero.where(F.col("first_order_date").isNotNull()).count() == 0


def test_incremental_fact_equals_one_pass_rebuild(spark, sf001):
    from tessera.plans import incremental
    inc = incremental.fct_orders_incremental(spark, sf001)
    full = models.fct_orders(spark, sf001).select(*inc.columns)
    assert inc.count() == full.count() > 0
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
