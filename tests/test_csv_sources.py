"""CSV extracts in and out. The rows are made up for the tests."""

import os
import tempfile

import pytest

from fieldspark import catalog as C
from fieldspark.sources import export as E
from fieldspark.sources import extracts as X

HEADER = "customer_id,customer_name,industry,customer_region,customer_status,created_at,updated_at"


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_csv_extracts_are_text_with_numbered_records(spark):
    folder = tempfile.mkdtemp(prefix="csv-in-")
    _write(folder, "customers_20240107_f00.csv", [
        HEADER,
        'CUST-000001,"Nord, Süd GmbH",ENERGY,NORTH,ACTIVE,2024-01-01T00:00:00Z,2024-01-02T00:00:00Z',
        'CUST-000002,"two\nline name",MINING,SOUTH,ACTIVE,2024-01-01T00:00:00Z,',
        "CUST-000003,Short Ltd,ENERGY",
    ])
    _write(folder, "customers_20240114_f00.csv", [HEADER, "CUST-000004,Later,ENERGY,EAST,INACTIVE,x,y"])
    df = X.check_row_widths(X.read_csv_extracts(spark, folder, "customers"), "customers")
    rows = {(r.source_file, r.source_row): r for r in df.collect()}
    assert sorted(rows) == [("customers_20240107_f00.csv", 2), ("customers_20240107_f00.csv", 3),
                            ("customers_20240107_f00.csv", 4), ("customers_20240114_f00.csv", 2)]
    assert rows[("customers_20240107_f00.csv", 2)].customer_name == "Nord, Süd GmbH"
    assert rows[("customers_20240107_f00.csv", 3)].customer_name == "two\nline name"
    assert rows[("customers_20240107_f00.csv", 3)].updated_at == ""
    assert rows[("customers_20240107_f00.csv", 4)].customer_status == ""


def test_too_long_record_aborts(spark):
    folder = tempfile.mkdtemp(prefix="csv-long-")
    _write(folder, "customers_20240107_f00.csv", [HEADER, "CUST-000001,A,ENERGY,NORTH,ACTIVE,x,y,extra"])
    with pytest.raises(ValueError):
        X.check_row_widths(X.read_csv_extracts(spark, folder, "customers"), "customers")


def test_export_then_read_round_trip(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    raw = X.read_table(spark, sf, "parts")
    fields = list(C.dataset("parts").field_names)
    out = tempfile.mkdtemp(prefix="csv-out-")
    path = os.path.join(out, "parts_export")
    E.write_csv(raw.select(*fields), path)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    norm = [tuple("" if v is None else v for v in r) for r in raw.select(*fields).collect()]
    got = [tuple("" if v is None else v for v in r) for r in back.select(*fields).collect()]
    assert sorted(got) == sorted(norm)
    assert back.columns == fields
