"""Product calls and category sales against plain loops over the same rows."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tessera.plans import categories, product_calls
from tessera.plans.bronze import bronze_from_raw
from tessera.sources.tables import read_raw, read_table


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_prices_continue_from_call_to_call(spark, request, name, tmp_path):
    tables, want = request.getfixturevalue(name), {}
    state = {p.product_id: [p.list_price, p.is_active, p.category_id] for p in
             bronze_from_raw(read_raw(spark, tables), "products").where("product_id is not null").collect()}
    money = lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    for c in read_table(spark, tables, "proc_calls").orderBy("called_at", "call_id").collect():
        before = {i: s[0] for i, s in state.items()}
        args = json.loads(c.args) if c.routine in ("update_price", "patch_products", "reprice_category") else None
        if c.routine == "update_price" and args["ProductId"] in state:
            state[args["ProductId"]][0] = money(args.get("NewPrice"))
        elif c.routine == "patch_products":
            for e in args:
                if e["ProductId"] in state:
                    s = state[e["ProductId"]]
                    s[0] = s[0] if e.get("NewPrice") is None else money(e["NewPrice"])
                    s[1] = s[1] if e.get("IsActive") is None else e["IsActive"]
        elif c.routine == "reprice_category":
            for s in state.values():
                if s[2] is not None and s[2] == args["CategoryId"] and s[1] and s[0] is not None:
                    s[0] = money(s[0] * (1 + Decimal(str(args["PctIncrease"]))))
        want |= {(c.call_id, i): (c.routine, before[i], s[0], c.called_at) for i, s in state.items()
                 if args and (s[0] != before[i] or (c.routine == "update_price" and args["ProductId"] == i))}
    got = product_calls.apply_product_calls(spark, tables, str(tmp_path)).collect()
    assert len(got) == len(want) > 10 and {(r.call_id, r.product_id): tuple(r)[2:] for r in got} == want
    after = spark.read.parquet(f"{tmp_path}/products").collect()
    assert {p.product_id: [p.list_price, p.is_active, p.category_id] for p in after} == state


def test_sales_of_subtrees_with_cycles_and_long_chains(spark, tmp_path):
    chain = [(i, i + 1) for i in range(1, 40)]
    links = chain + [(50, 51), (51, 52), (52, 50), (52, 3), (52, 3), (60, 60), (60, 99), (99, 40)]
    named = [*range(1, 41), 50, 51, 52, 60, 70]
    lines = [(40, 1, 5), (40, 1, 2), (3, 1, 1), (3, 2, None), (99, 3, 7), (50, None, 4), (98, 9, 9)]
    below = defaultdict(set)
    for c in named:
        todo = [c]
        while todo:
            at = todo.pop()
            if at not in below[c]:
                below[c].add(at)
                todo += [d for a, d in links if a == at]
    want = {c: (f"c{c}", len(below[c] & set(named)) - 1, sum(v or 0 for k, _, v in lines if k == c),
                sum(v or 0 for k, _, v in lines if k in below[c]),
                len({o for k, o, _ in lines if k in below[c] and o is not None})) for c in named}
    pairs = categories.reachable(spark.createDataFrame(links, "parent_category_id bigint, child_category_id bigint"), str(tmp_path))
    got = categories.sales_by_subtree(
        spark.createDataFrame([(c, f"c{c}") for c in named] + [(None, "x")], "category_id bigint, category_name string"), pairs,
        spark.createDataFrame(lines, "category_id bigint, order_id bigint, line_total int")).collect()
    assert len(got) == len(want) and {r.category_id: tuple(r)[1:] for r in got} == want


def test_category_rollup_covers_all_sales(spark, sf01):
    got = categories.category_sales_rollup(spark, sf01).collect()
    assert got and all(r.total_revenue >= r.own_revenue for r in got) and any(r.subcategory_count for r in got)
