"""Small shipment tables built inside tests, with every column of the real schema."""

from __future__ import annotations

import datetime

from freightlens.sources.tables import FUEL_SCHEMA, SHIPMENT_FIELDS, SHIPMENT_SCHEMA

# Made-up default values for columns a test does not care about.
DEFAULTS = {
    "order_item_id": 1,
    "order_id": 1,
    "customer_id": 100,
    "order_date_raw": "1/2/2016 3:04",
    "ship_date_raw": "1/4/2016 3:04",
    "shipping_mode": "Standard Class",
    "delivery_status": "Shipping on time",
    "late_risk": 0,
    "real_days": 4,
    "scheduled_days": 4,
    "product_price": 10.0,
    "quantity": 1,
    "discount": 0.0,
    "sales": 10.0,
    "benefit": 1.0,
    "profit_ratio": 0.1,
    "department": "Golf",
    "category": "Golf Balls",
    "product_name": "Ball",
    "market": "Europe",
    "order_type": "CARD",
    "customer_segment": "Retail",
    "order_region": "Western Europe",
    "order_country": "France",
    "order_city": "Lyon",
    "latitude": 45.75,
    "longitude": 4.85,
    "extract_ts": datetime.datetime(2016, 2, 1, 0, 0),
}

MISSING = object()


def shipment_frame(spark, rows: list[dict]):
    """A shipment DataFrame from partial rows; absent columns take the defaults."""
    names = [n for n, _ in SHIPMENT_FIELDS]
    data = [tuple(r.get(n, DEFAULTS[n]) for n in names) for r in rows]
    return spark.createDataFrame(data, SHIPMENT_SCHEMA)


FUEL_DEFAULTS = {
    "model_year": 2016,
    "make": "ACME",
    "model": "Runabout",
    "vehicle_class": "COMPACT",
    "engine_size": 2.0,
    "cylinders": 4,
    "transmission": "A6",
    "fuel_type": "X",
    "fuel_city": 10.0,
    "fuel_hwy": 7.0,
    "fuel_comb": 8.6,
    "mpg": 33,
    "co2": 200,
}


def fuel_frame(spark, rows: list[dict]):
    names = [f.name for f in FUEL_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n, FUEL_DEFAULTS[n]) for n in names) for r in rows], FUEL_SCHEMA)
