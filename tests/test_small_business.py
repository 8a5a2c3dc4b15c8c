"""Every dimension, fact, mart and report measure of a small service business, made up for the test, whose
numbers can be checked by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from fieldspark.plans import quality as Q
from fieldspark.plans.warehouse import ServiceWarehouse

AS_OF = "2025-03-01T00:00:00Z"


def jan(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


STAGED = {
    "customers": (
        "customer_id string, customer_name string, industry string, customer_region string, customer_status string, created_at timestamp, updated_at timestamp",
        [("K1", "One", "ENERGY", "NORTH", "ACTIVE", jan(1), jan(1)), ("K2", "Two", "MINING", "SOUTH", "ACTIVE", jan(1), jan(1)),
         ("K3", "Three", "MINING", "SOUTH", "INACTIVE", jan(1), jan(1))]),
    "sites": (
        "site_id string, customer_id string, site_name string, country_code string, region string, timezone string, site_status string",
        [("S1", "K1", "First", "DE", "EAST", "UTC", "ACTIVE"), ("S2", "K2", "Second", "FR", "WEST", "UTC", "ACTIVE"),
         ("S9", "unknown", "Lost", "FR", "WEST", "UTC", "ACTIVE")]),
    "technicians": (
        "technician_id string, technician_name string, home_region string, specialisation string, skill_level string, technician_status string",
        [("T1", "Ada", "EAST", "CONTROLS", "SENIOR", "ACTIVE")]),
    "parts": (
        "part_id string, part_name string, part_category string, unit_cost_eur decimal(18,2), standard_lead_time_days int, part_status string",
        [("P1", "Ring", "SEAL", Decimal("2.50"), 3, "ACTIVE")]),
    "customer_cases": (
        "case_id string, customer_id string, site_id string, asset_id string, case_type string, priority string, fault_category string, case_status string, "
        "created_at timestamp, response_due_at timestamp, resolution_due_at timestamp, first_response_at timestamp, resolved_at timestamp, closed_at timestamp",
        [("C1", "K1", "S1", "A1", "TECHNICAL_FAULT", "CRITICAL", "SEAL", "OPEN", jan(10), jan(11), jan(20), jan(10, 12), None, None),
         ("C2", "K2", "S2", "A2", "TECHNICAL_FAULT", "HIGH", "FLOW", "CLOSED", jan(5), jan(5, 9), jan(8), None, jan(6), jan(7)),
         ("C3", "K2", "S9", "A2", "TECHNICAL_FAULT", "HIGH", "FLOW", "OPEN", jan(5), jan(6), jan(8), None, None, None),
         ("C4", "K1", "S1", None, "GENERAL_ENQUIRY", "LOW", None, "CANCELLED", jan(5), jan(6), jan(8), None, None, None)]),
    "service_orders": (
        "service_order_id string, case_id string, asset_id string, lead_technician_id string, order_type string, order_status string, created_at timestamp, "
        "scheduled_start_at timestamp, actual_start_at timestamp, completed_at timestamp, downtime_start_at timestamp, downtime_end_at timestamp, "
        "resolution_code string, created_by_source string",
        [("O1", "C1", "A1", "T1", "EMERGENCY_REPAIR", "COMPLETED", jan(10), jan(11), jan(11), jan(11, 2), jan(10), jan(13, 8), "FIXED", "CRM_CASE"),
         ("O2", "C1", "A1", "T1", "CORRECTIVE_REPAIR", "CANCELLED", jan(11), jan(12), None, None, None, None, None, "CRM_CASE"),
         ("O3", None, "A2", "T1", "INSPECTION", "PLANNED", jan(12), jan(13), None, None, None, None, None, "PLANNED_MAINTENANCE"),
         ("O4", "C1", "A9", "T1", "INSPECTION", "PLANNED", jan(12), jan(13), None, None, None, None, None, "CRM_CASE"),
         ("O5", "C1", "A1", "unknown", "INSPECTION", "PLANNED", jan(12), jan(13), None, None, None, None, None, "CRM_CASE")]),
    "service_order_parts": (
        "service_order_id string, line_number int, part_id string, quantity int, requested_at timestamp, required_at timestamp, delivered_at timestamp, "
        "unit_cost_eur decimal(18,2)",
        [("O1", 1, "P1", 3, jan(9), jan(10), jan(10, 6), Decimal("2.50")), ("O1", 2, "P1", 1, jan(9), jan(12), None, Decimal("2.50")),
         ("O1", 3, "P1", 1, jan(9), jan(12), jan(11), Decimal("2.50")), ("O4", 1, "P1", 1, jan(9), jan(12), None, Decimal("2.50")),
         ("O1", 4, "unknown", 1, jan(9), jan(12), None, Decimal("2.50"))]),
    "service_costs": (
        "service_cost_id string, service_order_id string, cost_type string, cost_amount_eur decimal(18,2), cost_recorded_at timestamp",
        [("X1", "O1", "LABOUR", Decimal("100.00"), jan(11)), ("X2", "O1", "PART", Decimal("7.50"), jan(11)),
         ("X3", "O3", "TRAVEL", Decimal("20.00"), jan(11)), ("X4", "O4", "TRAVEL", Decimal("9.00"), jan(11))]),
    "equipment_alerts": (
        "alert_id string, asset_id string, related_case_id string, alert_type string, severity string, alert_status string, raised_at timestamp, "
        "acknowledged_at timestamp, cleared_at timestamp",
        [("E1", "A1", "C1", "FLOW", "CRITICAL", "ACKNOWLEDGED", jan(9), jan(9, 1), None),
         ("E2", "A1", None, "FLOW", "INFO", "CLEARED", jan(9), None, jan(9, 3)), ("E3", "A9", None, "FLOW", "INFO", "OPEN", jan(9), None, None)]),
    "technician_notes": (
        "note_id string, service_order_id string, technician_id string, note_type string, note_text string, created_at timestamp",
        [("N1", "O1", "T1", "REPAIR", "new ring", jan(11)), ("N2", "O4", "T1", "REPAIR", "lost", jan(11)), ("N3", "O1", "unknown", "REPAIR", "lost", jan(11))]),
}
HISTORY = [("A1", "S1", "COMPRESSOR", "LOW", "ACTIVE", jan(1), jan(2)), ("A1", "S1", "COMPRESSOR", "HIGH", "ACTIVE", jan(2), None),
           ("A2", "S2", "COMPRESSOR", "LOW", "ACTIVE", jan(1), None), ("A3", "S2", "GAS_TURBINE", "LOW", "RETIRED", jan(1), None),
           ("A9", "S9", "COMPRESSOR", "LOW", "ACTIVE", jan(1), None)]


@pytest.fixture(scope="module")
def business(spark):
    w = ServiceWarehouse(spark, "no folder is read", as_of=AS_OF)
    w.__dict__["_staged"] = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in STAGED.items()}
    w.__dict__["asset_history"] = spark.createDataFrame(
        HISTORY, "asset_id string, site_id string, asset_type string, criticality string, asset_status string, valid_from timestamp, valid_to timestamp")
    return w


def rows(df, *columns):
    def plain(value):
        return float(value) if isinstance(value, Decimal) else value
    return sorted((tuple(plain(r[c]) for c in columns) for r in df.collect()), key=str)


def test_dimensions_keep_rows_of_known_parents(business):
    assert rows(business.dim_customer, "customer_id", "customer_region") == [("K1", "NORTH"), ("K2", "SOUTH"), ("K3", "SOUTH")]
    assert rows(business.dim_site, "site_id", "customer_id", "region") == [("S1", "K1", "EAST"), ("S2", "K2", "WEST")]
    assert rows(business.dim_asset, "asset_id", "customer_id", "criticality", "is_current") == [
        ("A1", "K1", "HIGH", True), ("A1", "K1", "LOW", False), ("A2", "K2", "LOW", True), ("A3", "K2", "LOW", True)]
    assert rows(business.dim_technician, "technician_id", "skill_level") == [("T1", "SENIOR")]
    assert rows(business.dim_part, "part_id", "unit_cost_eur") == [("P1", 2.5)]
    for name, key in (("dim_customer", "customer_key"), ("dim_site", "site_key"), ("dim_asset", "asset_key")):
        keys = [r[0] for r in rows(getattr(business, name), key)]
        assert len(set(keys)) == len(keys) and all(len(k) == 32 for k in keys)


def test_facts_have_known_parents_and_durations(business):
    assert rows(business.fact_service_case, "case_id", "is_open", "response_duration_hours", "resolution_duration_hours", "response_sla_met",
                "resolution_sla_met") == [("C1", True, 12, None, True, False), ("C2", False, None, 24, False, True), ("C4", False, None, None, None, None)]
    assert rows(business.fact_service_order, "service_order_id", "is_completed", "is_emergency_repair", "service_order_duration_hours",
                "downtime_hours") == [("O1", True, True, 2, 80), ("O2", False, False, None, None), ("O3", False, False, None, None)]
    assert rows(business.fact_service_order_part, "line_number", "extended_cost_eur", "delivery_delay_hours", "is_open_overdue") == [
        (1, 7.5, 6, False), (2, 2.5, None, True), (3, 2.5, 0, False)]
    assert rows(business.fact_service_cost, "service_cost_id") == [("X1",), ("X2",), ("X3",)]
    assert rows(business.fact_equipment_alert, "alert_id", "is_critical", "converted_to_case", "acknowledgement_hours", "clearance_hours") == [
        ("E1", True, True, 1, None), ("E2", False, False, None, 3)]
    assert rows(business.fact_technician_note, "note_id", "technician_id") == [("N1", "T1")]


def test_marts(business):
    assert rows(business.order_costs, "service_order_id", "total_cost_eur", "labour_cost_eur", "part_cost_eur", "travel_cost_eur") == [
        ("O1", 107.5, 100, 7.5, 0), ("O3", 20, 0, 0, 20)]
    assert rows(business.case_service_summary, "case_id", "order_count", "completed_order_count", "downtime_hours", "cost_eur") == [("C1", 2, 1, 80, 107.5)]
    assert rows(business.mart_asset_reliability, "asset_id", "case_count", "critical_open_case_count", "order_count", "alert_count",
                "critical_alert_count", "downtime_hours", "cost_eur", "is_high_risk") == [
        ("A1", 1, 1, 2, 2, 1, 80, 107.5, True), ("A2", 1, 0, 1, 0, 0, 0, 20, False), ("A3", 0, 0, 0, 0, 0, 0, 0, False)]
    assert rows(business.mart_customer_performance, "customer_id", "case_count", "open_case_count", "downtime_hours", "cost_eur") == [
        ("K1", 2, 1, 80, 107.5), ("K2", 1, 0, 0, 20)]
    kpis = business.mart_kpi_summary.first()
    assert [float(v) for v in kpis[1:]] == [1, 1, 0.5, 0.5, 24, 24, 1, 0, 80, 6, 127.5, 0.5]
    assert tuple(business.kpi_populations.first()) == (1, 1, 1, 0, 1, 80)


def test_quality_checks_count_the_faults_of_a_table(business):
    tables = {name: getattr(business, name) for name in Q.TABLE_RULES}
    part = tables["dim_part"]
    tables["dim_part"] = part.unionByName(part.withColumns({"part_key": F.lit(None).cast("string"), "part_category": F.lit("WHEEL")}))
    tables["fact_service_cost"] = tables["fact_service_cost"].withColumn("service_order_id", F.lit("unknown"))
    results = Q.model_quality_checks(tables)
    assert rows(results.where("status = 'FAIL'"), "check_name", "table_name", "column_name", "failing_rows") == [
        ("accepted_values", "dim_part", "part_category", 1), ("not_null", "dim_part", "part_key", 1),
        ("relationships", "fact_service_cost", "service_order_id", 3), ("unique", "dim_part", "part_id", 1)]
    assert results.where("status = 'PASS' and failing_rows = 0").count() == results.count() - 4


def test_lifecycle_check_names_the_broken_rule(business):
    case = business.fact_service_case_full.withColumn("resolved_at", F.when(F.col("case_id") == "C2", F.lit(jan(1))))
    found = Q.lifecycle_order_check(case, business.fact_service_order_full.withColumn("completed_at", F.lit(None).cast("timestamp")),
                                    business.fact_equipment_alert_full, business.fact_service_order_part_full)
    assert rows(found, "row_id", "rule") == [("C2", "resolved_not_before_created"), ("O1", "completed_has_start_and_completion")]
