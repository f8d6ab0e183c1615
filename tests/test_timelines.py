"""Each job against a plain replay of the same events, one row at a time."""

from collections import defaultdict
from decimal import Decimal

import pytest

from tessera.operators import routing
from tessera.plans import timelines
from tessera.plans.bronze import bronze_from_raw
from tessera.plans.staging import stg_payroll_lines
from tessera.sources.tables import read_raw, read_table
from tessera.specs import EVENT_ORDER, spec


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def nulls_first(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def events_by_key(spark, tables, table):
    key, found = spec(table).key, defaultdict(list)
    for r in routing.typed_events(read_raw(spark, tables), spec(table)).collect():
        if r[key] is not None:
            found[r[key]].append(r)
    for rows in found.values():
        rows.sort(key=lambda r: nulls_first(r[c] for c in EVENT_ORDER + timelines.event_payload(table)))
    return found


def last_until(events, ts):
    """The last event not after a time; without a time only those of the full load."""
    return next((e for e in reversed(events) if e._commit_ts is None or (ts is not None and e._commit_ts <= ts)), None)


def test_stock_ledger(spark, tables):
    costs, stock, want = events_by_key(spark, tables, "sku"), defaultdict(int), {}
    movements = bronze_from_raw(read_raw(spark, tables), "stock_movements").where("mov_id is not null").collect()
    for m in sorted(movements, key=lambda m: nulls_first((m.mov_date, m.mov_id))):
        stock[m.wh_id, m.sku_id] += m.qty_change or 0
        sku = last_until(costs.get(m.sku_id, []), m.mov_date)
        cost = sku.unit_cost if sku and sku._op != "D" else None
        value = None if cost is None or m.qty_change is None else cost * m.qty_change
        want[m.mov_id] = (m.mov_id, m.wh_id, m.sku_id, m.mov_date, m.qty_change, stock[m.wh_id, m.sku_id], cost, value)
    got = timelines.stock_ledger(spark, tables).collect()
    assert len(got) == len(want) > 100 and {r.mov_id: tuple(r) for r in got} == want


def test_payroll_adjustments(spark, tables):
    lines, want = events_by_key(spark, tables, "payroll_lines"), {}
    staged = stg_payroll_lines(spark, tables).where("line_id is not null").collect()
    for run in bronze_from_raw(read_raw(spark, tables), "payroll_runs").where("run_id is not null and status = 'Closed'").collect():
        sums = defaultdict(lambda: [Decimal(0)] * 4)
        for events in lines.values():
            line = last_until(events, run._commit_ts)
            if line and line._op != "D" and line.run_id == run.run_id:
                net = line.net_pay if line.net_pay is not None else round((line.gross_pay or 0) * Decimal("0.92") + Decimal("1e-9"), 4)
                s = sums[line.employee_id]
                sums[line.employee_id] = [s[0] + (line.gross_pay or 0), s[1], s[2] + net, s[3]]
        for line in staged:
            if line.run_id == run.run_id:
                s = sums[line.employee_id]
                sums[line.employee_id] = [s[0], s[1] + (line.gross_pay or 0), s[2], s[3] + (line.net_pay or 0)]
        want |= {(run.run_id, e): (run.run_month, run._commit_ts, s[0], s[1], s[1] - s[0], s[2], s[3], s[3] - s[2])
                 for e, s in sums.items() if s[0] != s[1] or s[2] != s[3]}
    got = timelines.payroll_adjustments(spark, tables).collect()
    assert len(got) == len(want) > 0 and {(r.run_id, r.employee_id): tuple(r)[2:] for r in got} == want


def test_opportunity_stage_stays(spark, tables):
    activities = defaultdict(dict)
    for a in read_table(spark, tables, "crm_activity_log").where("entity_type = 'OPPORTUNITY'").collect():
        activities[a.entity_id][a.activity_id] = a.activity_ts
    want = {}
    for opp, events in events_by_key(spark, tables, "opportunities").items():
        stays, of = [], {}
        for i, e in enumerate(events):
            before = events[i - 1] if i else None
            if before is not None and before._op != "D" and (e._op == "D" or e.stage != before.stage):
                stays[-1][2:4] = [e._commit_ts, None if e._op == "D" else e.stage]
            if e._op != "D":
                if before is None or before._op == "D" or e.stage != before.stage:
                    stays.append([e.stage, e._commit_ts, None, None, 0])
                of[i] = len(stays) - 1
        for ts in activities[opp].values():
            last = last_until(events, ts)
            at = next((i for i in reversed(range(len(events))) if events[i] is last), None)
            if at in of:
                stays[of[at]][4] += 1
        want |= {(opp, n): tuple(s) for n, s in enumerate(stays, 1)}
    got = timelines.opportunity_stage_stays(spark, tables).collect()
    assert len(got) == len(want) > 100 and {(r.opp_id, r.stay_no): tuple(r)[2:] for r in got} == want
    assert sum(s[4] for s in want.values()) > 0
