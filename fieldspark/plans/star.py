"""Star schema: dimensions and facts over the staged tables.

Surrogate keys are MD5 hashes of business keys. Facts join to the current
asset version, as the service reports describe today's fleet. Inner joins
drop orphans (unknown customer, site, asset or technician); left joins keep
rows whose optional parent is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select(
        fc.surrogate_key("customer_id").alias("customer_key"), "customer_id", "customer_name", "industry",
        "customer_region", "customer_status", "created_at", "updated_at",
    )


def dim_site(sites: DataFrame, dim_cust: DataFrame) -> DataFrame:
    return sites.join(dim_cust.select("customer_id", "customer_key"), "customer_id").select(
        fc.surrogate_key("site_id").alias("site_key"), "site_id", "customer_key", "customer_id", "site_name",
        "country_code", "region", "timezone", "site_status",
    )


def dim_asset(history: DataFrame, dim_st: DataFrame) -> DataFrame:
    """One row per asset version; the key hashes the id and the version start (ISO text, UTC)."""
    valid_from_text = F.date_format("valid_from", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return history.join(dim_st.select("site_id", "site_key", "customer_id"), "site_id").select(
        fc.surrogate_key("asset_id", valid_from_text).alias("asset_key"), "asset_id", "site_key", "site_id",
        "customer_id", "asset_type", "criticality", "asset_status", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def current_assets(dim_ast: DataFrame) -> DataFrame:
    return dim_ast.where(F.col("is_current"))


def dim_service_contract(contracts: DataFrame, dim_cust: DataFrame, dim_st: DataFrame) -> DataFrame:
    """One row per contract whose customer and site are known."""
    return (contracts.join(dim_cust.select("customer_id", "customer_key"), "customer_id")
            .join(dim_st.select("site_id", "site_key"), "site_id")
            .select(fc.surrogate_key("contract_id").alias("contract_key"), "contract_id", "customer_key", "site_key",
                    "customer_id", "site_id", "contract_type", "start_date", "end_date", "response_sla_hours",
                    "resolution_sla_hours", "contract_status"))


def dim_technician(technicians: DataFrame) -> DataFrame:
    return technicians.select(
        fc.surrogate_key("technician_id").alias("technician_key"), "technician_id", "technician_name",
        "home_region", "specialisation", "skill_level", "technician_status",
    )


def dim_part(parts: DataFrame) -> DataFrame:
    return parts.select(
        fc.surrogate_key("part_id").alias("part_key"), "part_id", "part_name", "part_category", "unit_cost_eur",
        "standard_lead_time_days", "part_status",
    )


def is_open_status(status: str | Column = "case_status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return c.isin(*C.OPEN_CASE_STATUSES)


def fact_service_case(cases: DataFrame, dim_cust: DataFrame, dim_st: DataFrame, as_of: Column) -> DataFrame:
    # The left join to the current asset row adds no column and the current row is
    # unique per asset, so it changes nothing and is left out (one shuffle fewer).
    joined = cases.join(dim_cust.select("customer_id"), "customer_id").join(dim_st.select("site_id"), "site_id")
    return joined.select(
        "case_id", "customer_id", "site_id", "asset_id", "case_type", "priority", "fault_category", "case_status",
        "created_at", "response_due_at", "resolution_due_at", "first_response_at", "resolved_at", "closed_at",
        fc.hours_between("created_at", "first_response_at").alias("response_duration_hours"),
        fc.hours_between("created_at", "resolved_at").alias("resolution_duration_hours"),
        is_open_status().alias("is_open"),
        fc.sla_outcome("case_status", "first_response_at", "response_due_at", as_of).alias("response_sla_met"),
        fc.sla_outcome("case_status", "resolved_at", "resolution_due_at", as_of).alias("resolution_sla_met"),
    )


FACT_SERVICE_CASE_COLUMNS = (
    "case_id", "customer_id", "site_id", "asset_id", "case_type", "priority", "fault_category", "case_status",
    "created_at", "response_duration_hours", "resolution_duration_hours", "is_open", "response_sla_met",
    "resolution_sla_met",
)


def fact_service_order(orders: DataFrame, dim_ast: DataFrame, dim_tech: DataFrame) -> DataFrame:
    cur = current_assets(dim_ast).select("asset_id")
    # The left join to the case fact keeps every order and adds no column, so it is left out.
    joined = (
        orders.join(cur, "asset_id")
        .join(dim_tech.select(F.col("technician_id").alias("lead_technician_id")), "lead_technician_id")
    )
    return joined.select(
        "service_order_id", "case_id", "asset_id", "lead_technician_id", "order_type", "order_status",
        "created_at", "scheduled_start_at", "actual_start_at", "completed_at", "downtime_start_at",
        "downtime_end_at", "resolution_code", "created_by_source",
        (F.col("order_status") == "COMPLETED").alias("is_completed"),
        (F.col("order_type") == "EMERGENCY_REPAIR").alias("is_emergency_repair"),
        fc.hours_between("actual_start_at", "completed_at").alias("service_order_duration_hours"),
        fc.hours_between("downtime_start_at", "downtime_end_at").alias("downtime_hours"),
    )


FACT_SERVICE_ORDER_COLUMNS = (
    "service_order_id", "case_id", "asset_id", "lead_technician_id", "order_type", "order_status", "created_at",
    "actual_start_at", "completed_at", "resolution_code", "is_completed", "is_emergency_repair",
    "service_order_duration_hours", "downtime_hours",
)


def fact_service_order_part(lines: DataFrame, fact_order: DataFrame, dim_prt: DataFrame, as_of: Column) -> DataFrame:
    joined = lines.join(fact_order.select("service_order_id"), "service_order_id").join(
        dim_prt.select("part_id"), "part_id"
    )
    delay = fc.hours_between("required_at", "delivered_at")
    return joined.select(
        "service_order_id", "line_number", "part_id", "quantity", "unit_cost_eur",
        (F.col("quantity").cast("decimal(20,0)") * F.col("unit_cost_eur")).cast("decimal(38,2)")
        .alias("extended_cost_eur"),
        "requested_at", "required_at", "delivered_at",
        F.when(delay.isNotNull(), F.greatest(delay, F.lit(0.0))).alias("delivery_delay_hours"),
        (F.col("delivered_at").isNull() & (as_of > F.col("required_at"))).alias("is_open_overdue"),
    )


FACT_SERVICE_ORDER_PART_COLUMNS = (
    "service_order_id", "line_number", "part_id", "quantity", "unit_cost_eur", "extended_cost_eur", "required_at",
    "delivered_at", "delivery_delay_hours", "is_open_overdue",
)


def fact_service_cost(costs: DataFrame, fact_order: DataFrame) -> DataFrame:
    return costs.join(fact_order.select("service_order_id"), "service_order_id").select(
        "service_cost_id", "service_order_id", "cost_type", "cost_amount_eur", "cost_recorded_at",
    )


def fact_equipment_alert(alerts: DataFrame, dim_ast: DataFrame) -> DataFrame:
    cur = current_assets(dim_ast).select("asset_id")
    # Conversion counts a set related_case_id whether or not the case exists, so the
    # left join to the case fact would add nothing and is left out.
    joined = alerts.join(cur, "asset_id")
    return joined.select(
        "alert_id", "asset_id", "related_case_id", "alert_type", "severity", "alert_status", "raised_at",
        "acknowledged_at", "cleared_at",
        (F.col("severity") == "CRITICAL").alias("is_critical"),
        F.col("related_case_id").isNotNull().alias("converted_to_case"),
        fc.hours_between("raised_at", "acknowledged_at").alias("acknowledgement_hours"),
        fc.hours_between("raised_at", "cleared_at").alias("clearance_hours"),
    )


FACT_EQUIPMENT_ALERT_COLUMNS = (
    "alert_id", "asset_id", "related_case_id", "alert_type", "severity", "raised_at", "is_critical",
    "converted_to_case", "acknowledgement_hours", "clearance_hours",
)


def fact_technician_note(notes: DataFrame, fact_order: DataFrame, dim_tech: DataFrame) -> DataFrame:
    return (
        notes.join(fact_order.select("service_order_id"), "service_order_id")
        .join(dim_tech.select("technician_id"), "technician_id")
        .select("note_id", "service_order_id", "technician_id", "note_type", "note_text", "created_at")
    )
