"""Approximate distinct counts and percentiles against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from conftest import folder
from freightlens.operators import sketches
from freightlens.plans import table_queries as tq


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers_within_tolerance(spark, scale):
    s = tq.shipments(spark, folder(scale))
    exact: dict = defaultdict(set)
    for r in s.select("order_region", "customer_id").collect():
        if r.customer_id is not None:
            exact[r.order_region].add(r.customer_id)
        else:
            exact.setdefault(r.order_region, set())
    got = {r.order_region: r.approx_customers for r in sketches.approx_customers_by_region(s).collect()}
    assert set(got) == set(exact)
    for region, ids in exact.items():
        n = len(ids)
        allowed = 5 if n < 100 else 0.05 * n
        assert abs(got[region] - n) <= allowed, (region, got[region], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_percentiles_within_rank_tolerance(spark, scale):
    s = tq.shipments(spark, folder(scale))
    values: dict = defaultdict(list)
    for r in s.select("department", "sales").collect():
        if r.sales is not None and not math.isnan(r.sales):
            values[r.department].append(r.sales)
    got = {r.department: (r.sales_p50, r.sales_p90) for r in sketches.approx_sales_percentiles_by_department(s).collect()}
    assert set(got) == set(values)
    for dept, xs in values.items():
        xs.sort()
        n = len(xs)
        slack = max(1, math.ceil(0.01 * n))
        for q, value in zip((0.5, 0.9), got[dept]):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert xs[lo - 1] <= value <= xs[hi - 1], (dept, q, value)
        assert got[dept][0] <= got[dept][1]
