"""Exact half-up rounding, raw date parsing and the row labels."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from freightlens.functions.dates import MalformedDateError, malformed_raw_dates, parse_raw_date, with_timestamps
from freightlens.functions.labels import delay_flags, tracking_status_labels
from freightlens.functions.measures import half_up_pct, half_up_quotient, half_up_round, mean_parts, rounded_mean
from freightlens.operators import reports
from shipment_rows import shipment_frame


def _mean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.agg(*mean_parts("x", "x")).select(rounded_mean("x").alias("m")).first()["m"]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1.005], 1.01),
        ([37.50, 37.51], 37.51),
        ([-1.005], -1.01),
        ([0.1, 0.2], 0.15),
        ([2.675], 2.68),
        ([None], None),
        ([1.0, None, 2.0], 1.5),
    ],
)
def test_rounded_mean_is_exact_half_up(spark, values, expected):
    assert _mean(spark, values) == expected


def test_percentages_round_half_up(spark):
    row = spark.range(1).select(
        half_up_pct(F.lit(1), F.lit(32)).alias("a"),
        half_up_pct(F.lit(1), F.lit(3)).alias("b"),
        half_up_pct(F.lit(2), F.lit(3)).alias("c"),
        half_up_pct(F.lit(1), F.lit(0)).alias("d"),
        half_up_round(F.lit(0.125).cast("decimal(20,6)")).alias("e"),
        half_up_quotient(F.lit(-5), F.lit(2), 0).alias("f"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f) == (3.13, 33.33, 66.67, None, 0.13, -3.0)


def test_sums_do_not_depend_on_order(spark):
    # Made-up amounts whose double sum depends on the order of addition.
    values = [0.1] * 10 + [1e12, -1e12] + [0.07] * 3
    df = spark.createDataFrame([(v, "k") for v in values], "sales double, department string")
    one = reports.sales_by_department(df.repartition(1)).first()["total_sales"]
    many = reports.sales_by_department(df.repartition(5)).first()["total_sales"]
    assert one == many == 1.21


PARSES = {
    "3/7/2016 4:05": datetime.datetime(2016, 3, 7, 4, 5),
    "12/31/2017 23:59": datetime.datetime(2017, 12, 31, 23, 59),
    "03/07/2016 04:05": datetime.datetime(2016, 3, 7, 4, 5),
    "3/8/2016 2:30": datetime.datetime(2016, 3, 8, 2, 30),
    "2/29/2016 0:00": datetime.datetime(2016, 2, 29, 0, 0),
}
REJECTS = [
    "junk",
    "",
    "2/30/2016 1:00",
    "3/7/16 4:05",
    "3/7/2016 4:05:06",
    " 3/7/2016 4:05",
    "3/7/2016 4:05 ",
    "2016-03-07 04:05",
    "13/1/2017 9:15",
    "3/7/2016 24:00",
    "3/7/2016 4:60",
    "3/7/2016 4:5",
    "2/29/2017 1:00",
    "3/7/2016 4:05\n",
    "n/a",
]


def test_raw_dates_parse_strictly_and_without_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = list(PARSES) + REJECTS + [None]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = dict((r.t, r.ts) for r in df.select("t", parse_raw_date("t").alias("ts")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for text, ts in PARSES.items():
        assert got[text] == ts, text
    for text in REJECTS:
        assert got[text] is None, repr(text)


def test_strict_run_fails_on_malformed_dates(spark):
    good = shipment_frame(spark, [{"order_item_id": 1}])
    assert with_timestamps(good, strict=True).count() == 1
    bad = shipment_frame(spark, [{"order_item_id": 2, "ship_date_raw": "2/30/2016 1:00"}])
    with pytest.raises(MalformedDateError):
        with_timestamps(bad, strict=True)
    rows = malformed_raw_dates(bad).collect()
    assert [(r.order_item_id, r.column_name, r.raw_value) for r in rows] == [(2, "ship_date_raw", "2/30/2016 1:00")]


def test_labels_follow_their_own_columns(spark):
    df = shipment_frame(
        spark,
        [
            {"order_item_id": 1, "late_risk": None, "delivery_status": "late delivery"},
            {"order_item_id": 2, "late_risk": 1, "delivery_status": "Late delivery ", "real_days": 2, "scheduled_days": 4},
            {"order_item_id": 3, "late_risk": 0, "delivery_status": "Shipping canceled", "real_days": None},
            {"order_item_id": 4, "late_risk": 1, "delivery_status": "Late delivery"},
        ],
    )
    flags = {r.order_item_id: (r.delay_flag, r.delay_days) for r in delay_flags(df).collect()}
    assert flags == {1: ("not_delayed", 0), 2: ("delayed", -2), 3: ("not_delayed", None), 4: ("delayed", 0)}
    status = {r.order_item_id: r.tracking_status for r in tracking_status_labels(df).collect()}
    assert status == {1: "moving_or_completed", 2: "moving_or_completed", 3: "cancelled", 4: "delayed"}


def test_half_up_quotient_matches_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(7)
    pairs = [(rng.randint(-10**15, 10**15), rng.randint(1, 10**9)) for _ in range(2000)]
    pairs += [(2 * k + 1, 200) for k in range(-50, 50)]  # exact half-way values
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_up_quotient("n", "d").alias("q")).collect()
    for r in got:
        exact = (Decimal(r.n) / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.q == float(exact), (r.n, r.d, r.q, exact)


def test_exact_sum_matches_decimal_sum(spark):
    import random
    from decimal import Decimal

    from freightlens.functions.measures import exact_sum

    rng = random.Random(11)
    # Made-up amounts with two decimals, positive and negative, in a few groups.
    rows = [(rng.randint(0, 3), rng.randint(-10**10, 10**10) / 100) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k int, x double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("x").alias("s")).collect()}
    for k in got:
        expected = sum(Decimal(repr(x)) for kk, x in rows if kk == k)
        assert got[k] == expected, (k, got[k], expected)
