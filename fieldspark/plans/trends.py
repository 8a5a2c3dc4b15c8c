"""The backlog over time, and the assets whose past year gives reason for concern."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc
from fieldspark.operators.percentiles import exact_percentile

PERIOD_DAYS = 365
HOURS_30_DAYS = 30 * 24.0


def month_end_backlog(fact_case: DataFrame, events: DataFrame, as_of: Column) -> DataFrame:
    """Size and age of the open-case backlog at 00:00 UTC on the first day of each past month, per priority.

    A case has the status of its last event until then, and is OPEN before its first. Each stretch of an
    open status counts at the month ends that it covers, so no case meets months it was closed in.
    """
    cases = fact_case.select("case_id", "created_at", "priority")
    begin = cases.select("case_id", F.lit("0001-01-01").cast("timestamp").alias("changed_at"),
                         F.lit("").alias("case_status_event_id"), F.lit("OPEN").alias("new_status"))
    changes = events.where(F.col("changed_at").isNotNull()).select(*begin.columns).unionByName(begin)
    by_case = Window.partitionBy("case_id").orderBy("changed_at", "case_status_event_id")
    spans = (changes.withColumn("_until", F.lead("changed_at").over(by_case))
             .where(F.col("new_status").isin(*C.OPEN_CASE_STATUSES)).join(cases, "case_id"))

    start, month = F.greatest("changed_at", "created_at"), F.expr("INTERVAL 1 MONTH")
    first = F.when(F.date_trunc("month", start) == start, start).otherwise(F.date_trunc("month", start) + month)
    last = F.date_trunc("month", F.least(F.col("_until") - F.expr("INTERVAL 1 MICROSECOND"), as_of))
    ends = F.when(first <= last, F.sequence(first, last, month))
    earliest = cases.agg(F.min("created_at").alias("_earliest"))
    counted = (spans.select("priority", "created_at", F.explode(ends).alias("_at"))
               .crossJoin(F.broadcast(earliest)).where(F.col("_at") > F.col("_earliest")))
    age = fc.hours_between("created_at", "_at")
    return counted.groupBy(F.to_date("_at").alias("month_end"), "priority").agg(
        F.count(F.lit(1)).alias("open_case_count"), F.avg(age).alias("mean_age_hours"),
        fc.count_if(age > HOURS_30_DAYS).alias("over_30_days"))


def asset_risk_signals(dim_ast: DataFrame, repeat_failure: DataFrame, alerts: DataFrame, islands: DataFrame,
                       costs: DataFrame, orders: DataFrame, fact_case: DataFrame, as_of: Column) -> DataFrame:
    """Five risk signals of each current asset over the year up to `as_of`; two or more make it high-risk."""
    since = as_of - F.expr(f"INTERVAL {PERIOD_DAYS} DAYS")

    def in_period(c: str) -> Column:
        return (F.col(c) > since) & (F.col(c) <= as_of)

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("asset_id").agg(F.count(F.lit(1)).alias(name))

    seconds = F.unix_micros(F.least("island_end", as_of)) - F.unix_micros(F.greatest("island_start", since))
    per_order = costs.where(in_period("cost_recorded_at")).groupBy("service_order_id").agg(F.sum("cost_amount_eur").alias("_cost"))
    signals = [
        count(repeat_failure.where(F.col("repeat_failure") & in_period("resolved_at")), "repeat_failures"),
        count(alerts.where(F.col("is_critical") & in_period("raised_at")), "critical_alerts"),
        islands.where(seconds > 0).groupBy("asset_id").agg((F.sum(seconds) / F.lit(3.6e9)).alias("downtime_hours")),
        per_order.join(orders.select("service_order_id", "asset_id"), "service_order_id").groupBy("asset_id").agg(
            F.sum("_cost").alias("cost_eur")),
        count(fact_case.where(F.col("is_open") & (F.col("priority") == "CRITICAL") & (F.col("created_at") <= as_of)),
              "open_critical_cases"),
    ]
    current = dim_ast.where("is_current").select("asset_id", "asset_type")
    joined = reduce(lambda left, right: left.join(right, "asset_id", "left"), signals, current)
    filled = joined.select(
        "asset_id", "asset_type", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
            ("repeat_failures", "bigint"), ("critical_alerts", "bigint"), ("downtime_hours", "double"),
            ("cost_eur", "decimal(38,2)"), ("open_critical_cases", "bigint"))])
    usual = exact_percentile(filled, "asset_type", "cost_eur", 0.9, "_usual_cost", width=100.0)
    held = [F.col("repeat_failures") >= 2, F.col("critical_alerts") >= 1, F.col("downtime_hours") > 72,
            F.col("cost_eur").cast("double") > F.col("_usual_cost"), F.col("open_critical_cases") >= 1]
    number = reduce(lambda a, b: a + b, [F.coalesce(h, F.lit(False)).cast("bigint") for h in held])
    return (filled.join(F.broadcast(usual), "asset_type", "left").withColumn("signal_count", number).drop("_usual_cost")
            .select(*filled.columns, "signal_count", (F.col("signal_count") >= 2).alias("is_high_risk")))
