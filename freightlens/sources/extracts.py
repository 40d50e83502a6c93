"""Reading raw CSV extract lines into typed shipment and fuel rows, with a quarantine.

Extracts arrive as text files whose first line is a header; files may order their
columns differently and carry extra columns, so values bind by header name, per file.
Input is the ``extract_lines`` shape: one row per line with ``file_name``, 1-based
``line_no`` and the raw ``line`` bytes (:func:`read_extract_files` builds it from a
folder of files).

Parsing stays in native column expressions: a line is decoded with its file's
encoding, split into fields by one regular expression that honours double quotes, and
each target column takes the field at the position its header name has in that
file's header. Header positions are computed once per file and joined to the data
lines on ``file_name``; the header table is broadcast when its size is checked small,
else both sides are shuffled on the file name.

A data line is rejected, with a reason, when all fields are empty
(``empty_record``), else when its field count differs from the header's
(``field_count``), else when a non-empty field of a numeric column is not a number
of that type (``bad_value``).
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.operators.joins import written_once
from freightlens.sources.tables import EXTRACT_LINE_SCHEMA, FUEL_FIELDS, SHIPMENT_FIELDS

# Source header names of the shipment extract and the columns they fill.
SHIPMENT_HEADERS: dict[str, str] = {
    "Order Item Id": "order_item_id",
    "Order Id": "order_id",
    "Customer Id": "customer_id",
    "order date (DateOrders)": "order_date_raw",
    "shipping date (DateOrders)": "ship_date_raw",
    "Shipping Mode": "shipping_mode",
    "Delivery Status": "delivery_status",
    "Late_delivery_risk": "late_risk",
    "Days for shipping (real)": "real_days",
    "Days for shipment (scheduled)": "scheduled_days",
    "Product Price": "product_price",
    "Order Item Quantity": "quantity",
    "Order Item Discount": "discount",
    "Sales": "sales",
    "Benefit per order": "benefit",
    "Order Item Profit Ratio": "profit_ratio",
    "Department Name": "department",
    "Category Name": "category",
    "Product Name": "product_name",
    "Market": "market",
    "Type": "order_type",
    "Customer Segment": "customer_segment",
    "Order Region": "order_region",
    "Order Country": "order_country",
    "Order City": "order_city",
    "Latitude": "latitude",
    "Longitude": "longitude",
}

# Source header names of the fuel extract and the columns they fill.
FUEL_HEADERS: dict[str, str] = {
    "MODELYEAR": "model_year",
    "MAKE": "make",
    "MODEL": "model",
    "VEHICLECLASS": "vehicle_class",
    "ENGINESIZE": "engine_size",
    "CYLINDERS": "cylinders",
    "TRANSMISSION": "transmission",
    "FUELTYPE": "fuel_type",
    "FUELCONSUMPTION_CITY": "fuel_city",
    "FUELCONSUMPTION_HWY": "fuel_hwy",
    "FUELCONSUMPTION_COMB": "fuel_comb",
    "FUELCONSUMPTION_COMB_MPG": "mpg",
    "CO2EMISSIONS": "co2",
}

SHIPMENT_ENCODING = "ISO-8859-1"
FUEL_ENCODING = "UTF-8"

# Numbers end where the field ends; ``$`` would let a line break follow.
INTEGER_PATTERN = r"^-?[0-9]+(?![\s\S])"
DOUBLE_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?(?![\s\S])"

# Files whose headers are read at a time.
HEADER_READS = 8

EMPTY_RECORD = "empty_record"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def decode_line(line: Column, encoding: str) -> Column:
    """Text of a raw line. UTF-8 is read without validation, so a bad byte cannot fail a job."""
    if encoding.upper().replace("-", "") == "UTF8":
        return line.cast("string")
    return F.decode(line, encoding)


# A comma outside double quotes: an even number of quotes follows it (possessive
# quantifiers keep the look-ahead linear in the rest of the line).
SEPARATOR_PATTERN = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
# A whole field wrapped in double quotes, between separators (marked as \u0001);
# possessive, so a long field costs no stack.
QUOTED_FIELD_PATTERN = '(^|\u0001)"((?:[^"]++|"")*+)"(?=\u0001|$)'
MARK = "\u0001"


def field_values(text: Column) -> Column:
    """CSV field values of one line: split at commas outside double quotes, unquoted.

    A line without quotes is split directly. Otherwise its separating commas are
    marked, surrounding quotes are removed and doubled quotes halved, and the line is
    split at the marks. Only native string functions are used, so the step compiles
    into generated code. (Doubled quotes are halved anywhere on a quoted line; a
    bare ``""`` inside an unquoted field is malformed CSV in any case.)
    """
    plain = F.split(text, ",", -1)
    marked = F.regexp_replace(text, SEPARATOR_PATTERN, MARK)
    unwrapped = F.regexp_replace(marked, QUOTED_FIELD_PATTERN, "$1$2")
    quoted = F.split(F.replace(unwrapped, F.lit('""'), F.lit('"')), MARK, -1)
    return F.when(F.instr(text, '"') == 0, plain).otherwise(quoted)


def _is_number(field: Column, dtype: T.DataType) -> Column:
    """True when a non-empty field is a number of ``dtype`` (range included)."""
    if isinstance(dtype, T.DoubleType):
        return field.rlike(DOUBLE_PATTERN) & field.try_cast("double").isNotNull()
    return field.rlike(INTEGER_PATTERN) & field.try_cast(dtype.simpleString()).isNotNull()


def _header_positions(headers: DataFrame, targets: list[str], header_map: Mapping[str, str]) -> DataFrame:
    """Per file: the header's field count and each target column's 0-based field index.

    ``_pos_<column>`` is -1 where the header lacks the column.
    """
    by_column = {col: src for src, col in header_map.items()}
    names = F.col("_header")
    return headers.select(
        "file_name",
        F.size(names).alias("_header_size"),
        *[(F.array_position(names, F.lit(by_column[c])) - 1).cast("int").alias(f"_pos_{c}") for c in targets],
    )


def _decoded(lines: DataFrame, prefix: str, encoding: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix)).select(
        "file_name", "line_no", decode_line(F.col("line"), encoding).alias("_text")
    )


def _targets(header_map: Mapping[str, str], fields: tuple[tuple[str, T.DataType], ...]) -> list[str]:
    return [c for c, _ in fields if c in set(header_map.values())]


def file_headers(
    lines: DataFrame,
    prefix: str,
    encoding: str,
    header_map: Mapping[str, str],
    fields: tuple[tuple[str, T.DataType], ...],
) -> DataFrame:
    """Per file under ``prefix``: its header's field count and each column's position."""
    headers = _decoded(lines, prefix, encoding).where(F.col("line_no") == 1)
    named = headers.select("file_name", field_values(F.col("_text")).alias("_header"))
    return _header_positions(named, _targets(header_map, fields), header_map)


def parse_extract_lines(
    lines: DataFrame,
    prefix: str,
    encoding: str,
    header_map: Mapping[str, str],
    fields: tuple[tuple[str, T.DataType], ...],
    positions: DataFrame | None = None,
) -> DataFrame:
    """Every data line of the files under ``prefix``, typed, with a rejection reason.

    Columns: ``source_file``, ``line_no``, ``reason`` (null when accepted),
    ``line_text`` and the typed target columns (null on rejected lines).

    Each line is split once; after the join with its file's header positions, each
    target column's text is cut out once into its own column, and the checks and
    casts read those columns. Every step is a plain column expression, so the whole
    line pipeline compiles into generated code. The join keeps every data line (a
    line whose file has no header is a field-count rejection), and keeping it an
    outer join leaves the accept/reject filter above the join instead of copying the
    checks into the join condition. ``positions`` may be given (from
    :func:`file_headers`) by a caller that has them already.
    """
    mine = _decoded(lines, prefix, encoding)
    targets = _targets(header_map, fields)
    types = dict(fields)
    if positions is None:
        positions = written_once(file_headers(lines, prefix, encoding, header_map, fields))
    data = mine.where(F.col("line_no") > 1).withColumn("_fields", field_values(F.col("_text")))
    joined = data.join(positions, "file_name", "left")

    def cut(c: str) -> Column:
        # ``get`` gives null for a position outside the line, and for -1 (no such column).
        return F.nullif(F.get(F.col("_fields"), F.col(f"_pos_{c}")), F.lit(""))

    cells = joined.select(
        F.col("file_name").alias("source_file"),
        "line_no",
        F.col("_text").alias("line_text"),
        (F.array_join("_fields", "") == "").alias("_empty"),
        F.coalesce(F.size("_fields") != F.col("_header_size"), F.lit(True)).alias("_short"),
        *[cut(c).alias(f"_v_{c}") for c in targets],
    )

    raw = {c: F.col(f"_v_{c}") for c in targets}
    present = {c: raw[c].isNotNull() for c in targets}
    # One flag per numeric column, gathered in an array and tested by ``exists``:
    # ``exists`` evaluates its array as ordinary compiled Java rather than inlining all
    # checks into the generated stage code, which would grow past the size the JVM
    # still compiles and then run interpreted.
    flags = [present[c] & ~_is_number(raw[c], types[c]) for c in targets if not isinstance(types[c], T.StringType)]
    any_bad = F.exists(F.array(*flags), lambda b: b) if flags else F.lit(False)
    reason = (
        F.when(F.col("_empty"), F.lit(EMPTY_RECORD))
        .when(F.col("_short"), F.lit(FIELD_COUNT))
        .when(any_bad, F.lit(BAD_VALUE))
    )

    def typed(c: str) -> Column:
        if isinstance(types[c], T.StringType):
            return raw[c].alias(c)
        return raw[c].try_cast(types[c]).alias(c)

    return cells.select("source_file", "line_no", reason.alias("reason"), "line_text", *[typed(c) for c in targets])


def _accepted(parsed: DataFrame, fields: tuple[tuple[str, T.DataType], ...]) -> DataFrame:
    cols = [c for c, _ in fields if c in parsed.columns]
    return parsed.where(F.col("reason").isNull()).select("source_file", "line_no", *cols)


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line_text")


# Shipment extract columns: every shipment column except the export time.
SHIPMENT_EXTRACT_FIELDS = tuple((c, t) for c, t in SHIPMENT_FIELDS if c != "extract_ts")


SHIPMENT_FORMAT = ("shipments/", SHIPMENT_ENCODING, SHIPMENT_HEADERS, SHIPMENT_EXTRACT_FIELDS)
FUEL_FORMAT = ("fuel/", FUEL_ENCODING, FUEL_HEADERS, FUEL_FIELDS)


def parse_shipment_extracts(lines: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Shipment extract data lines (ISO-8859-1, under ``shipments/``), typed, with reasons."""
    return parse_extract_lines(lines, *SHIPMENT_FORMAT, positions=positions)


def parse_fuel_extracts(lines: DataFrame) -> DataFrame:
    """Fuel extract data lines (UTF-8, under ``fuel/``), typed, with reasons."""
    return parse_extract_lines(lines, *FUEL_FORMAT)


def ingest_shipment_extracts(lines: DataFrame) -> DataFrame:
    """Accepted shipment extract lines: source file, line number and 27 typed columns."""
    return _accepted(parse_shipment_extracts(lines), SHIPMENT_EXTRACT_FIELDS)


def ingest_fuel_extracts(lines: DataFrame) -> DataFrame:
    """Accepted fuel extract lines: source file, line number and 13 typed columns."""
    return _accepted(parse_fuel_extracts(lines), FUEL_FIELDS)


LANDED, QUARANTINED = "landed", "quarantined"


def land(parsed: DataFrame, out_dir: str) -> None:
    """Write parsed lines in one pass: accepted ones to ``state=landed``, rejected ones to
    ``state=quarantined`` with their reason and text. Earlier output there is replaced."""
    state = F.when(F.col("reason").isNull(), LANDED).otherwise(QUARANTINED)
    text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    parsed.withColumns({"state": state, "line_text": text}).write.mode("overwrite").partitionBy("state").parquet(out_dir)


def landed_and_quarantined(parsed: DataFrame, fields: tuple[tuple[str, T.DataType], ...], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """:func:`land` the lines, then read the accepted and the rejected ones back."""
    land(parsed, out_dir)
    lines = parsed.sparkSession.read.schema(T.StructType([*parsed.schema.fields, T.StructField("state", T.StringType())])).parquet(out_dir)
    return _accepted(lines.where(F.col("state") == LANDED), fields), _rejected(lines.where(F.col("state") == QUARANTINED))


def shipment_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected shipment extract lines with their reasons."""
    return _rejected(parse_shipment_extracts(lines))


def extract_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected data lines of shipment and fuel extracts, with the reason for each."""
    return _rejected(parse_shipment_extracts(lines)).unionByName(_rejected(parse_fuel_extracts(lines)))


def read_extract_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """A folder of CSV files as extract lines: ``file_name``, ``line_no``, ``line`` bytes.

    Each file is read whole by the binary file source and split at line feeds in its
    task; files are independent, so this scales with the number of files (each file
    must fit in a task's memory, as extract files do). ``file_name`` is the path
    relative to ``path``. Bytes are split without decoding, so any encoding survives.
    """
    root = path.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("path", "content")
    )
    # ISO-8859-1 maps every byte to one character and back, so splitting the decoded
    # text and re-encoding each piece returns the original bytes of every line.
    text = F.decode(F.col("content"), "ISO-8859-1")
    lines = F.split(F.regexp_replace(text, "\n\\z", ""), "\n")
    exploded = files.select(
        F.regexp_replace(F.col("path"), "^.*?" + _escape(root), "").alias("file_name"),
        F.posexplode(lines).alias("pos", "_text"),
    )
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.encode(F.regexp_replace(F.col("_text"), "\r\\z", ""), "ISO-8859-1").alias("line"),
    )


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def _files_by_header(spark: SparkSession, path: str, encoding: str) -> dict[str, list[str]]:
    """The CSV files at ``path``, a file or a folder, grouped by their header line.

    Only the start of each file is read for it. A file without a line is left out.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").collect()]

    def header(file: str) -> str | None:
        first = spark.read.text(file).select(decode_line(F.col("value").cast("binary"), encoding)).take(1)
        return first[0][0] if first else None

    found: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_READS) as pool:
        for file, line in zip(files, pool.map(header, files)):
            if line is not None:
                found.setdefault(line, []).append(file)
    return found


def read_csv_lines(spark: SparkSession, path: str, prefix: str, encoding: str) -> tuple[DataFrame, DataFrame]:
    """The lines of the CSV files at ``path``, and their headers, as extract lines.

    Large files are shared among several tasks, which do not know how many lines stand
    before theirs: ``line_no`` is 1 for a header and 2 for every other line. ``file_name``
    is the file's name behind ``prefix``; files of one name in several folders must agree
    in their headers.
    """
    lines, headers = [], []
    for header, files in _files_by_header(spark, path, encoding).items():
        text = F.col("value").cast("binary")
        number = F.when(decode_line(text, encoding) == header, 1).otherwise(2).alias("line_no")
        lines.append(spark.read.text(files).select(F.concat(F.lit(prefix), F.col("_metadata.file_name")).alias("file_name"), number, text.alias("line")))
        headers += [(prefix + file.rsplit("/", 1)[1], 1, header.encode(encoding)) for file in files]
    found = spark.createDataFrame(sorted(set(headers)), EXTRACT_LINE_SCHEMA)
    return reduce(DataFrame.unionAll, lines, found.limit(0)), found


def _read_csv(spark: SparkSession, path: str, encoding: str, form: tuple) -> DataFrame:
    prefix, _, header_map, fields = form
    lines, headers = read_csv_lines(spark, path, prefix, encoding)
    positions = written_once(file_headers(headers, prefix, encoding, header_map, fields))
    rows = _accepted(parse_extract_lines(lines, prefix, encoding, header_map, fields, positions), fields).drop("line_no")
    return rows.withColumn("source_file", F.substring("source_file", len(prefix) + 1, 2**31 - 1))


def read_shipments_csv(spark: SparkSession, path: str, encoding: str = SHIPMENT_ENCODING) -> DataFrame:
    """Typed shipment rows from a folder of CSV files of any size (ISO-8859-1 by default).

    ``source_file`` names each row's file. Columns bind by exact header name in each
    file; rejected lines are left out, as in :func:`ingest_shipment_extracts`. The export
    time is not part of the files.
    """
    return _read_csv(spark, path, encoding, SHIPMENT_FORMAT)


def read_fuel_csv(spark: SparkSession, path: str, encoding: str = FUEL_ENCODING) -> DataFrame:
    """Typed fuel rows from a folder of CSV files of any size (UTF-8 by default), bound by header name."""
    return _read_csv(spark, path, encoding, FUEL_FORMAT)


def load_shipments_csv(spark: SparkSession, path: str, encoding: str = SHIPMENT_ENCODING) -> DataFrame:
    """Typed shipment rows of one CSV file of any size, read by several tasks.

    Columns bind by exact header name, so ``SALES`` may stand beside ``Sales``; others are
    ignored. Records end at line ends, which lets Spark split the file. An empty field, and
    a number that does not parse, is null. A folder of such files is read likewise.
    """
    source = {column: name for name, column in SHIPMENT_HEADERS.items()}
    tables = []
    for header, files in _files_by_header(spark, path, encoding).items():
        names = spark.range(1).select(field_values(F.lit(header))).first()[0]
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        lines = spark.read.schema(schema).csv(files, header=True, encoding=encoding, escape='"', maxCharsPerColumn=-1)
        tables.append(lines.select(*(F.col(f"_{names.index(source[c])}").try_cast(t).alias(c) for c, t in SHIPMENT_EXTRACT_FIELDS)))
    return reduce(DataFrame.unionAll, tables)
