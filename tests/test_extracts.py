"""CSV extract ingest against an independent reader built on Python's csv module."""

from __future__ import annotations

import csv
import os
import re

import pytest
from pyspark.sql import types as T

from conftest import assert_same_rows, folder
from freightlens.plans import table_queries as tq
from freightlens.sources import extracts
from freightlens.sources.tables import EXTRACT_LINE_SCHEMA

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _number_ok(text: str, dtype: T.DataType) -> bool:
    if isinstance(dtype, T.DoubleType):
        return re.fullmatch(extracts.DOUBLE_PATTERN.strip("^$"), text) is not None
    if re.fullmatch(r"-?[0-9]+", text) is None:
        return False
    low, high = INT_RANGES[dtype.simpleString()]
    return low <= int(text) <= high


def _typed(text: str, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return text
    return float(text) if isinstance(dtype, T.DoubleType) else int(text)


def csv_module_parse(lines, prefix, encoding, header_map, fields):
    """Accepted rows and rejected rows of one extract kind, computed line by line."""
    files: dict[str, dict[int, bytes]] = {}
    for r in lines:
        if r.file_name.startswith(prefix):
            files.setdefault(r.file_name, {})[r.line_no] = r.line
    types = dict(fields)
    target = [c for c, _ in fields if c in header_map.values()]
    accepted, rejected = [], []
    for name, by_no in files.items():
        if 1 not in by_no:
            continue
        header = next(csv.reader([by_no[1].decode(encoding, errors="replace")]))
        pos = {header_map[h]: i for i, h in reversed(list(enumerate(header))) if h in header_map}
        for no, raw in by_no.items():
            if no == 1:
                continue
            text = raw.decode(encoding, errors="replace")
            values = next(csv.reader([text]), [])
            if all(v == "" for v in values):
                rejected.append((name, no, "empty_record", text))
                continue
            if len(values) != len(header):
                rejected.append((name, no, "field_count", text))
                continue
            row = {}
            bad = False
            for c in target:
                v = values[pos[c]] if c in pos else None
                if v is None or v == "":
                    row[c] = None
                elif not isinstance(types[c], T.StringType) and not _number_ok(v, types[c]):
                    bad = True
                else:
                    row[c] = _typed(v, types[c])
            if bad:
                rejected.append((name, no, "bad_value", text))
            else:
                accepted.append((name, no, *[row[c] for c in target]))
    return accepted, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shipment_and_fuel_ingest_match_csv_module(spark, scale):
    path = folder(scale)
    lines = tq.extract_lines(spark, path).collect()
    ship_ok, ship_bad = csv_module_parse(
        lines, "shipments/", "iso-8859-1", extracts.SHIPMENT_HEADERS, extracts.SHIPMENT_EXTRACT_FIELDS
    )
    fuel_ok, fuel_bad = csv_module_parse(
        lines, "fuel/", "utf-8", extracts.FUEL_HEADERS, tuple((c, t) for c, t in extracts.FUEL_FIELDS)
    )
    assert_same_rows(tq.ingest_shipment_extracts(spark, path).collect(), ship_ok, ordered=False)
    assert_same_rows(tq.ingest_fuel_extracts(spark, path).collect(), fuel_ok, ordered=False)
    assert_same_rows(tq.extract_quarantine(spark, path).collect(), ship_bad + fuel_bad, ordered=False)
    data_lines = sum(1 for r in lines if r.line_no > 1)
    assert len(ship_ok) + len(ship_bad) + len(fuel_ok) + len(fuel_bad) == data_lines


def _lines(spark, rows):
    return spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA)


def test_quotes_order_extras_and_rejections(spark):
    # Made-up extract lines: a reordered header with an extra column, quoted fields
    # holding commas and doubled quotes, Latin-1 text, and each kind of bad line.
    header = "Sales,Order City,Order Item Id,Product Name,Order Status,Late_delivery_risk"
    rows = [
        ("shipments/a.csv", 1, header.encode("latin-1")),
        ("shipments/a.csv", 2, '12.5,São Paulo,7,"Bat, ""pro"" model",DONE,1'.encode("latin-1")),
        ("shipments/a.csv", 3, b"3,Lima,8,Ball,,0"),
        ("shipments/a.csv", 4, b",,,,,"),
        ("shipments/a.csv", 5, b"3,Lima,9,Ball"),
        ("shipments/a.csv", 6, b"n/a,Lima,10,Ball,,0"),
        ("shipments/a.csv", 7, b"3,Lima,11,Ball,,99999999999"),
        ("shipments/a.csv", 8, b"1e2, Lima ,12,,,-1"),
    ]
    df = _lines(spark, rows)
    got = {r.line_no: r for r in extracts.ingest_shipment_extracts(df).collect()}
    assert set(got) == {2, 3, 8}
    assert (got[2].sales, got[2].order_city, got[2].order_item_id, got[2].product_name, got[2].late_risk) == (
        12.5,
        "São Paulo",
        7,
        'Bat, "pro" model',
        1,
    )
    assert got[2].order_id is None and got[3].late_risk == 0
    assert (got[8].sales, got[8].order_city, got[8].product_name, got[8].late_risk) == (100.0, " Lima ", None, -1)
    bad = {r.line_no: r.reason for r in extracts.extract_quarantine(df).collect()}
    assert bad == {4: "empty_record", 5: "field_count", 6: "bad_value", 7: "bad_value"}


def test_folder_of_files_reads_as_lines(spark, tmp_path):
    # Made-up files: Latin-1 bytes and a trailing newline must survive the round trip.
    (tmp_path / "shipments").mkdir()
    first = ["Order Item Id,Order City".encode("latin-1"), "1,São".encode("latin-1"), b"2,Lima"]
    (tmp_path / "shipments" / "a.csv").write_bytes(b"\n".join(first) + b"\n")
    (tmp_path / "shipments" / "b.csv").write_bytes(b"Order City,Order Item Id\r\nQuito,3")
    lines = extracts.read_extract_files(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no, bytes(r.line)) for r in lines.collect())
    assert got == [
        ("shipments/a.csv", 1, first[0]),
        ("shipments/a.csv", 2, first[1]),
        ("shipments/a.csv", 3, first[2]),
        ("shipments/b.csv", 1, b"Order City,Order Item Id"),
        ("shipments/b.csv", 2, b"Quito,3"),
    ]
    rows = {r.order_item_id: r.order_city for r in extracts.ingest_shipment_extracts(lines).collect()}
    assert rows == {1: "São", 2: "Lima", 3: "Quito"}


def test_data_root_is_named_by_environment():
    assert os.path.isdir(folder("sf0.001"))


def test_csv_folder_readers_bind_by_header(spark, tmp_path):
    # Made-up CSV files: the second file orders its columns differently.
    ship = tmp_path / "ship"
    ship.mkdir()
    (ship / "a.csv").write_bytes("Order Id,Order City,Sales\n1,São,2.5\n".encode("latin-1"))
    (ship / "b.csv").write_bytes("Sales,Order Id,Order City\n4.0,2,Lima\n".encode("latin-1"))
    got = sorted((r.order_id, r.order_city, r.sales) for r in extracts.read_shipments_csv(spark, str(ship)).collect())
    assert got == [(1, "São", 2.5), (2, "Lima", 4.0)]
    fuel = tmp_path / "fuel"
    fuel.mkdir()
    (fuel / "f.csv").write_bytes("MAKE,CO2EMISSIONS,FUELCONSUMPTION_COMB\nACME,210,9.1\n".encode("utf-8"))
    row = extracts.read_fuel_csv(spark, str(fuel)).first()
    assert (row.make, row.co2, row.fuel_comb) == ("ACME", 210, 9.1)


def test_csv_reader_encoding_can_be_overridden(spark, tmp_path):
    # Made-up file written as UTF-8 although shipment files default to ISO-8859-1.
    ship = tmp_path / "utf8"
    ship.mkdir()
    (ship / "a.csv").write_bytes("Order Id,Order City\n1,São\n".encode("utf-8"))
    assert extracts.read_shipments_csv(spark, str(ship), encoding="UTF-8").first().order_city == "São"
    assert extracts.read_shipments_csv(spark, str(ship)).first().order_city == "SÃ£o"
