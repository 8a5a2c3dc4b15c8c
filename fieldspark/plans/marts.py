"""Reporting marts and the headline KPI row.

Every mart aggregates its inputs per key before joining them ("aggregate,
then join"), so joins never fan out and each pre-aggregation is combined
map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark.functions import columns as fc
from fieldspark.operators.percentiles import exact_percentile
from fieldspark.plans.metrics import not_cancelled

MONEY_SUM = "decimal(38,2)"


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def order_costs(fact_cost: DataFrame) -> DataFrame:
    """Total and per-type cost of each order with at least one cost row."""
    def typed(t: str) -> Column:
        return _money_sum(F.when(F.col("cost_type") == t, F.col("cost_amount_eur")).otherwise(F.lit(0)))

    return fact_cost.groupBy("service_order_id").agg(
        _money_sum(F.col("cost_amount_eur")).alias("total_cost_eur"),
        typed("LABOUR").alias("labour_cost_eur"),
        typed("TRAVEL").alias("travel_cost_eur"),
        typed("PART").alias("part_cost_eur"),
        typed("EXTERNAL_SERVICE").alias("external_service_cost_eur"),
    )


def case_service_summary(fact_order: DataFrame, costs: DataFrame) -> DataFrame:
    """Per case: orders (cancelled included), completed orders, unmerged downtime and cost."""
    orders = fact_order.where(F.col("case_id").isNotNull()).join(
        costs.select("service_order_id", "total_cost_eur"), "service_order_id", "left"
    )
    return orders.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        fc.count_if(F.col("is_completed")).alias("completed_order_count"),
        F.coalesce(F.sum(F.coalesce(F.col("downtime_hours"), F.lit(0.0))), F.lit(0.0)).alias("downtime_hours"),
        _money_sum(F.coalesce(F.col("total_cost_eur"), F.lit(0))).alias("cost_eur"),
    )


def _rate(met: str, eligible: str) -> Column:
    return fc.safe_divide(met, eligible)


def mart_service_operations(fact_case: DataFrame, dim_st: DataFrame, summary: DataFrame) -> DataFrame:
    """Monthly service KPIs by site region, priority and fault category."""
    df = fact_case.join(dim_st.select("site_id", "region"), "site_id").join(
        summary.select("case_id", F.col("downtime_hours").alias("_dt"), F.col("cost_eur").alias("_cost")),
        "case_id", "left",
    )
    live = not_cancelled()
    resolution = F.when(live, F.col("resolution_duration_hours"))
    grouped = df.groupBy(
        fc.month_start("created_at").alias("case_month"), "region", "priority",
        F.coalesce(F.col("fault_category"), F.lit("NOT_APPLICABLE")).alias("fault_category"),
    ).agg(
        F.count(F.lit(1)).alias("case_count"),
        fc.count_if(F.col("is_open")).alias("open_case_count"),
        fc.count_if(F.col("is_open") & (F.col("priority") == "CRITICAL")).alias("critical_open_case_count"),
        fc.count_if(F.col("resolved_at").isNotNull() & live).alias("resolved_case_count"),
        F.count("response_sla_met").alias("response_sla_eligible"),
        fc.count_if(F.col("response_sla_met")).alias("response_sla_met"),
        F.count("resolution_sla_met").alias("resolution_sla_eligible"),
        fc.count_if(F.col("resolution_sla_met")).alias("resolution_sla_met"),
        F.avg("response_duration_hours").alias("mean_response_hours"),
        F.avg(resolution).alias("mean_resolution_hours"),
        F.median(resolution).cast("double").alias("median_resolution_hours"),
        F.coalesce(F.sum(F.coalesce(F.col("_dt"), F.lit(0.0))), F.lit(0.0)).alias("downtime_hours"),
        _money_sum(F.coalesce(F.col("_cost"), F.lit(0))).alias("cost_eur"),
    )
    return grouped.select(
        "case_month", "region", "priority", "fault_category", "case_count", "open_case_count",
        "critical_open_case_count", "resolved_case_count", "response_sla_eligible", "response_sla_met",
        _rate("response_sla_met", "response_sla_eligible").alias("response_sla_rate"),
        "resolution_sla_eligible", "resolution_sla_met",
        _rate("resolution_sla_met", "resolution_sla_eligible").alias("resolution_sla_rate"),
        "mean_response_hours", "mean_resolution_hours", "median_resolution_hours", "downtime_hours", "cost_eur",
    )


def mart_asset_reliability(dim_ast: DataFrame, dim_st: DataFrame, dim_cust: DataFrame, fact_case: DataFrame,
                           fact_order: DataFrame, fact_alert: DataFrame, costs: DataFrame) -> DataFrame:
    """Per current asset: zero-filled case, order and alert counts, downtime, cost and a high-risk flag."""
    assets = (
        dim_ast.where(F.col("is_current"))
        .join(dim_st.select("site_id", "region"), "site_id")
        .join(dim_cust.select("customer_id", "customer_name"), "customer_id")
    )
    case_agg = fact_case.where(F.col("asset_id").isNotNull()).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("case_count"),
        fc.count_if(F.col("is_open")).alias("open_case_count"),
        fc.count_if(F.col("is_open") & (F.col("priority") == "CRITICAL")).alias("critical_open_case_count"),
    )
    order_agg = fact_order.join(costs.select("service_order_id", "total_cost_eur"), "service_order_id", "left") \
        .groupBy("asset_id").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.coalesce(F.col("downtime_hours"), F.lit(0.0))).alias("downtime_hours"),
            _money_sum(F.coalesce(F.col("total_cost_eur"), F.lit(0))).alias("cost_eur"),
        )
    alert_agg = fact_alert.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        fc.count_if(F.col("is_critical")).alias("critical_alert_count"),
    )
    df = assets.join(case_agg, "asset_id", "left").join(order_agg, "asset_id", "left").join(alert_agg, "asset_id", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ("case_count", "open_case_count", "critical_open_case_count", "order_count", "alert_count",
          "critical_alert_count")}
    df = df.withColumns(z).withColumns({
        "downtime_hours": F.coalesce(F.col("downtime_hours"), F.lit(0.0)),
        "cost_eur": F.coalesce(F.col("cost_eur"), F.lit(0)).cast(MONEY_SUM),
    })
    risk = ((F.col("critical_alert_count") > 0) & (F.col("critical_open_case_count") > 0)) | (
        F.col("downtime_hours") > 72
    )
    return df.select(
        "asset_id", "asset_type", "criticality", "asset_status", "site_id", "region", "customer_id", "customer_name",
        "case_count", "open_case_count", "critical_open_case_count", "order_count", "alert_count",
        "critical_alert_count", "downtime_hours", "cost_eur", risk.alias("is_high_risk"),
    )


def mart_customer_performance(dim_cust: DataFrame, dim_ast: DataFrame, fact_case: DataFrame,
                              asset_mart: DataFrame) -> DataFrame:
    """Per customer with an active current asset: case counts, downtime and cost of all its assets."""
    active = dim_ast.where(F.col("is_current") & (F.col("asset_status") == "ACTIVE")).select("customer_id").distinct()
    cases = fact_case.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("case_count"),
        fc.count_if(F.col("is_open")).alias("open_case_count"),
        fc.count_if(F.col("is_open") & (F.col("priority") == "CRITICAL")).alias("critical_open_case_count"),
    )
    spend = asset_mart.groupBy("customer_id").agg(
        F.sum("downtime_hours").alias("downtime_hours"), _money_sum(F.col("cost_eur")).alias("cost_eur")
    )
    df = dim_cust.join(active, "customer_id", "left_semi").join(cases, "customer_id", "left").join(
        spend, "customer_id", "left"
    )
    return df.select(
        "customer_id", "customer_name", "customer_region",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("case_count", "open_case_count", "critical_open_case_count")],
        F.lit(None).cast("double").alias("resolution_sla_rate"),
        F.coalesce(F.col("downtime_hours"), F.lit(0.0)).alias("downtime_hours"),
        F.coalesce(F.col("cost_eur"), F.lit(0)).cast(MONEY_SUM).alias("cost_eur"),
    )


KPI_COLUMNS = (
    "reporting_as_of", "open_case_count", "critical_open_case_count", "response_sla_compliance_rate",
    "resolution_sla_compliance_rate", "mean_resolution_hours", "median_resolution_hours", "first_time_fix_rate",
    "repeat_failure_rate", "total_downtime_hours", "average_part_delivery_delay_hours", "total_service_cost_eur",
    "alert_to_case_conversion_rate",
)


def _true_share(flag: str) -> Column:
    """True rows over all rows (NULL flags count in the denominator); NULL on empty input."""
    return fc.safe_divide(fc.count_if(F.col(flag)), F.count(F.lit(1)))


def kpi_row(as_of: Column, cases: DataFrame, ftf: DataFrame, repeat: DataFrame, downtime: DataFrame,
            part_lines: DataFrame, costs: DataFrame, alerts: DataFrame, resolution_hours: Column,
            response_outcome: Column, resolution_outcome: Column) -> DataFrame:
    """The twelve KPIs as one row: one-row aggregates joined together. The median is null without a resolved case."""
    live = not_cancelled()
    c = cases.agg(
        fc.count_if(F.col("is_open") & (F.col("created_at") <= as_of)).alias("open_case_count"),
        fc.count_if(F.col("is_open") & (F.col("created_at") <= as_of) & (F.col("priority") == "CRITICAL"))
        .alias("critical_open_case_count"),
        fc.safe_divide(fc.count_if(response_outcome), F.count(response_outcome)).alias("response_sla_compliance_rate"),
        fc.safe_divide(fc.count_if(resolution_outcome), F.count(resolution_outcome))
        .alias("resolution_sla_compliance_rate"),
        F.avg(F.when(live, resolution_hours)).alias("mean_resolution_hours"),
    )
    resolved = cases.where(live).select(F.lit(1).alias("_all"), resolution_hours.alias("_hours"))
    median = exact_percentile(resolved, "_all", "_hours", 0.5, "median_resolution_hours").drop("_all")
    f = ftf.agg(_true_share("first_time_fixed").alias("first_time_fix_rate"))
    r = repeat.agg(_true_share("repeat_failure").alias("repeat_failure_rate"))
    d = downtime.agg(F.coalesce(F.sum("downtime_hours"), F.lit(0.0)).alias("total_downtime_hours"))
    p = part_lines.agg(F.avg(F.when(F.col("delivery_delay_hours") > 0, F.col("delivery_delay_hours")))
                       .alias("average_part_delivery_delay_hours"))
    k = costs.agg(_money_sum(F.col("cost_amount_eur")).alias("total_service_cost_eur"))
    a = alerts.where(F.col("raised_at") <= as_of).agg(
        fc.safe_divide(fc.count_if(F.col("converted_to_case")), F.count(F.lit(1))).alias("alert_to_case_conversion_rate")
    )
    row = c.join(median, F.lit(True), "left").crossJoin(f).crossJoin(r).crossJoin(d).crossJoin(p).crossJoin(k).crossJoin(a)
    return row.withColumn("reporting_as_of", as_of).select(*KPI_COLUMNS)


def mart_kpi_summary(as_of: Column, fact_case: DataFrame, ftf: DataFrame, repeat: DataFrame, downtime: DataFrame,
                     fact_part: DataFrame, fact_cost: DataFrame, fact_alert: DataFrame) -> DataFrame:
    return kpi_row(as_of, fact_case, ftf, repeat, downtime, fact_part, fact_cost, fact_alert,
                   F.col("resolution_duration_hours"), F.col("response_sla_met"), F.col("resolution_sla_met"))


def kpi_populations(ftf: DataFrame, repeat: DataFrame, downtime: DataFrame) -> DataFrame:
    f = ftf.agg(F.count(F.lit(1)).alias("ftf_eligible"), fc.count_if(F.col("first_time_fixed")).alias("ftf_true"))
    r = repeat.agg(F.count(F.lit(1)).alias("repeat_eligible"), fc.count_if(F.col("repeat_failure")).alias("repeat_true"))
    d = downtime.agg(F.count(F.lit(1)).alias("assets_with_downtime"),
                     F.coalesce(F.sum("downtime_hours"), F.lit(0.0)).alias("total_downtime_hours"))
    return f.crossJoin(r).crossJoin(d)
