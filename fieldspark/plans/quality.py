"""Data-quality assertions on the built tables.

Each check counts its failing rows and passes with 0. The null and value checks
of a table share one scan; keys and references need an exchange each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc


def _result(check: str, table: str, column: str, failing: DataFrame) -> DataFrame:
    return failing.select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.when(F.col("failing_rows") == 0, "PASS").otherwise("FAIL").alias("status"),
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
    )


def not_null(column: str) -> tuple[str, str, Column]:
    return "not_null", column, F.col(column).isNull()


def accepted_values(column: str, values: tuple[str, ...]) -> tuple[str, str, Column]:
    return "accepted_values", column, ~F.col(column).isin(*values)


def value_checks(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Results of all checks that look at single rows, from one scan of the table. A null condition passes."""
    counts = df.agg(*[F.count_if(failing).alias(str(i)) for i, (_, _, failing) in enumerate(checks)])
    rows = [F.struct(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.when(F.col(str(i)) == 0, "PASS").otherwise("FAIL").alias("status"), F.col(str(i)).alias("failing_rows"))
            for i, (check, column, _) in enumerate(checks)]
    return counts.select(F.inline(F.array(*rows)))


def unique(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Repeated key values beyond the first occurrence; keys with a NULL part pass."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    counts = df.where(present).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    failing = counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("failing_rows"))
    return _result("unique", table, ",".join(columns), failing)


def relationships(child: DataFrame, table: str, column: str, parent: DataFrame, field: str) -> DataFrame:
    keys = parent.select(F.col(field).alias(column)).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return _result("relationships", table, column, orphans.agg(F.count(F.lit(1)).alias("failing_rows")))


# Table key, surrogate key, enumerated columns and foreign ids of each built table.
TABLE_RULES = {
    "dim_customer": (["customer_id"], "customer_key",
                     {"customer_region": C.REGIONS, "customer_status": C.ACTIVE_INACTIVE}, {}),
    "dim_site": (["site_id"], "site_key", {"site_status": C.ACTIVE_INACTIVE}, {"customer_id": "dim_customer"}),
    "dim_asset": (["asset_id", "valid_from"], "asset_key",
                  {"asset_type": C.ASSET_TYPES, "criticality": C.LEVELS, "asset_status": C.ASSET_STATUSES},
                  {"site_id": "dim_site"}),
    "dim_technician": (["technician_id"], "technician_key", {"technician_status": C.ACTIVE_INACTIVE}, {}),
    "dim_part": (["part_id"], "part_key", {"part_category": C.PART_CATEGORIES, "part_status": C.PART_STATUSES}, {}),
    "fact_service_case": (["case_id"], None,
                          {"case_type": C.CASE_TYPES, "priority": C.LEVELS, "case_status": C.CASE_STATUSES,
                           "fault_category": C.FAULT_CATEGORIES},
                          {"customer_id": "dim_customer", "site_id": "dim_site", "asset_id": "dim_asset"}),
    "fact_service_order": (["service_order_id"], None,
                           {"order_type": C.ORDER_TYPES, "order_status": C.ORDER_STATUSES},
                           {"asset_id": "dim_asset", "lead_technician_id": "dim_technician",
                            "case_id": "fact_service_case"}),
    "fact_service_order_part": (["service_order_id", "line_number"], None, {},
                                {"service_order_id": "fact_service_order", "part_id": "dim_part"}),
    "fact_service_cost": (["service_cost_id"], None, {"cost_type": C.COST_TYPES},
                          {"service_order_id": "fact_service_order"}),
    "fact_equipment_alert": (["alert_id"], None, {"alert_type": C.ALERT_TYPES, "severity": C.SEVERITIES},
                             {"asset_id": "dim_asset", "related_case_id": "fact_service_case"}),
    "fact_technician_note": (["note_id"], None, {"note_type": C.NOTE_TYPES},
                             {"service_order_id": "fact_service_order", "technician_id": "dim_technician"}),
    "mart_service_operations": (["case_month", "region", "priority", "fault_category"], None, {}, {}),
    "mart_asset_reliability": (["asset_id"], None, {}, {"asset_id": "dim_asset"}),
    "mart_customer_performance": (["customer_id"], None, {}, {"customer_id": "dim_customer"}),
}

PARENT_FIELD = {
    "dim_customer": "customer_id", "dim_site": "site_id", "dim_asset": "asset_id", "dim_technician": "technician_id",
    "dim_part": "part_id", "fact_service_case": "case_id", "fact_service_order": "service_order_id",
}


def model_quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    results = []
    for name, (key, skey, enums, refs) in TABLE_RULES.items():
        df = tables[name]
        present = [not_null(c) for c in key + ([skey] if skey else [])]
        results.append(value_checks(df, name, present + [accepted_values(c, values) for c, values in enums.items()]))
        results.append(unique(df, name, key))
        for c, parent in refs.items():
            results.append(relationships(df, name, c, tables[parent], PARENT_FIELD[parent]))
    return reduce(DataFrame.unionByName, results)


def _violations(df: DataFrame, table: str, row_id: Column, rules: dict[str, Column]) -> DataFrame:
    """One row per failing row and rule; a rule whose condition is NULL passes."""
    checks = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), row_id.cast("string").alias("row_id"),
                     F.explode(checks).alias("rule"))


def lifecycle_order_check(fact_case: DataFrame, fact_order: DataFrame, fact_alert: DataFrame,
                          fact_part: DataFrame) -> DataFrame:
    c = F.col
    cases = _violations(fact_case, "fact_service_case", c("case_id"), {
        "response_due_after_created": c("response_due_at") <= c("created_at"),
        "resolution_due_after_created": c("resolution_due_at") <= c("created_at"),
        "first_response_not_before_created": c("first_response_at") < c("created_at"),
        "resolved_not_before_created": c("resolved_at") < c("created_at"),
        "closed_not_before_resolved": c("closed_at") < c("resolved_at"),
    })
    alerts = _violations(fact_alert, "fact_equipment_alert", c("alert_id"), {
        "acknowledged_not_before_raised": c("acknowledged_at") < c("raised_at"),
        "cleared_not_before_raised": c("cleared_at") < c("raised_at"),
    })
    parts = _violations(fact_part, "fact_service_order_part",
                        F.concat_ws("|", c("service_order_id"), c("line_number").cast("string")), {
        "required_not_before_requested": c("required_at") < c("requested_at"),
        "delivered_not_before_requested": c("delivered_at") < c("requested_at"),
    })
    orders = _violations(fact_order, "fact_service_order", c("service_order_id"), {
        "completed_has_start_and_completion": c("is_completed")
        & (c("actual_start_at").isNull() | c("completed_at").isNull()),
    })
    return cases.unionByName(alerts).unionByName(parts).unionByName(orders)


def value_range_check(tables: dict[str, DataFrame], row_ids: dict[str, Column]) -> DataFrame:
    """Negative money or metrics, non-positive quantities, rates outside [0, 1]."""
    c = F.col
    rules = {
        "fact_service_cost": {"cost_amount_non_negative": c("cost_amount_eur") < 0},
        "fact_service_order_part": {
            "unit_cost_non_negative": c("unit_cost_eur") < 0,
            "extended_cost_non_negative": c("extended_cost_eur") < 0,
            "delivery_delay_non_negative": c("delivery_delay_hours") < 0,
            "quantity_positive": c("quantity") <= 0,
        },
        "dim_part": {"unit_cost_non_negative": c("unit_cost_eur") < 0},
        "fact_service_order": {
            "duration_non_negative": c("service_order_duration_hours") < 0,
            "downtime_non_negative": c("downtime_hours") < 0,
        },
        "fact_service_case": {
            "response_duration_non_negative": c("response_duration_hours") < 0,
            "resolution_duration_non_negative": c("resolution_duration_hours") < 0,
        },
        "mart_service_operations": {
            "response_sla_rate_in_unit_range": ~c("response_sla_rate").between(0, 1),
            "resolution_sla_rate_in_unit_range": ~c("resolution_sla_rate").between(0, 1),
            "cost_non_negative": c("cost_eur") < 0,
            "downtime_non_negative": c("downtime_hours") < 0,
        },
        "mart_asset_reliability": {
            "cost_non_negative": c("cost_eur") < 0,
            "downtime_non_negative": c("downtime_hours") < 0,
        },
        "mart_kpi_summary": {
            **{f"{r}_in_unit_range": ~c(r).between(0, 1) for r in (
                "response_sla_compliance_rate", "resolution_sla_compliance_rate", "first_time_fix_rate",
                "repeat_failure_rate", "alert_to_case_conversion_rate")},
            **{f"{m}_non_negative": c(m) < 0 for m in (
                "mean_resolution_hours", "median_resolution_hours", "total_downtime_hours",
                "average_part_delivery_delay_hours", "total_service_cost_eur")},
        },
    }
    parts = [_violations(tables[t], t, row_ids[t], r) for t, r in rules.items()]
    return reduce(DataFrame.unionByName, parts)


def row_count(df: DataFrame, table: str, expected: int, where: Column | None = None) -> DataFrame:
    """The actual row count when it differs from `expected` (no row when it matches)."""
    scoped = df if where is None else df.where(where)
    return scoped.agg(F.count(F.lit(1)).alias("actual")).where(F.col("actual") != expected).select(
        F.lit(table).alias("table_name"), F.lit(expected).cast("bigint").alias("expected"), "actual")
