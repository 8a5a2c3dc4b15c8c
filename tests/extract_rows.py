"""Builds small raw extract tables for tests. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldspark import catalog as C
from fieldspark.sources import extracts as X

GOOD = {
    "customers": dict(customer_name="Acme", industry="ENERGY", customer_region="NORTH", customer_status="ACTIVE",
                      created_at="2023-01-01T00:00:00Z", updated_at="2023-01-02T00:00:00Z"),
    "sites": dict(site_name="Plant", country_code="DE", region="NORTH", timezone="Europe/Berlin",
                  site_status="ACTIVE", created_at="2023-02-01T00:00:00Z", updated_at="2023-02-01T00:00:00Z"),
    "assets": dict(asset_name="Pump", asset_type="INDUSTRIAL_PUMP", manufacturer="M", model="X1", serial_number="",
                   installation_date="2023-01-15", criticality="HIGH", asset_status="ACTIVE",
                   created_at="2023-03-01T00:00:00Z", updated_at="2023-03-01T00:00:00Z"),
    "customer_cases": dict(asset_id="", case_type="TECHNICAL_FAULT", priority="HIGH", fault_category="BEARING",
                           case_status="OPEN", created_at="2024-01-02T00:00:00Z",
                           response_due_at="2024-01-03T00:00:00Z", resolution_due_at="2024-01-09T00:00:00Z",
                           first_response_at="", resolved_at="", closed_at="", updated_at="2024-01-02T00:00:00Z"),
    "case_status_history": dict(previous_status="", new_status="OPEN", changed_at="2024-01-02T00:00:00Z",
                                change_reason="created"),
}


def row(dataset: str, file_date: str, source_row: int, **values) -> tuple[str, dict]:
    ds = C.dataset(dataset)
    full = {f: "" for f in ds.field_names}
    full.update(GOOD.get(dataset, {}))
    full.update(values)
    full["source_file"] = f"{dataset}_{file_date}_f00.csv"
    full["source_row"] = source_row
    return dataset, full


def tables(spark: SparkSession, rows: list[tuple[str, dict]]) -> dict[str, DataFrame]:
    out = {}
    for name in C.DATASET_NAMES:
        ds = C.dataset(name)
        cols = list(ds.field_names)
        schema = ", ".join(f"{c} string" for c in cols) + ", source_file string, source_row bigint"
        data = [tuple(r[c] for c in cols) + (r["source_file"], r["source_row"]) for n, r in rows if n == name]
        df = spark.createDataFrame(data, schema)
        out[name] = df.dropDuplicates(["source_file", "source_row"]).withColumn(X.BATCH_DATE, X.batch_date())
    return out
