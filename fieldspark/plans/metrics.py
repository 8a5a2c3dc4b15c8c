"""Case and asset reliability metrics: first-time fix, repeat failure and merged downtime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.operators.events import next_candidate_after
from fieldspark.operators.intervals import merge_intervals

WINDOW_DAYS = 30


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} DAYS")


def not_cancelled(status: str = "case_status") -> Column:
    return F.coalesce(F.col(status) != "CANCELLED", F.lit(True))


def first_time_fix(fact_case: DataFrame, orders: DataFrame, as_of: Column, days: int = WINDOW_DAYS) -> DataFrame:
    """Per eligible technical-fault case: did its first completed visit fix it for good?

    The first completed order with both times, by start then id, must complete
    at least `days` before the reporting time. It fixed the case when its code
    is a fixing code and no other corrective or emergency order of the case, of
    any status, starts within `days` after that completion; NULL code gives NULL.
    """
    cases = fact_case.where((F.col("case_type") == "TECHNICAL_FAULT") & not_cancelled()).select("case_id")
    done = orders.where(
        (F.col("order_status") == "COMPLETED") & F.col("actual_start_at").isNotNull()
        & F.col("completed_at").isNotNull() & F.col("case_id").isNotNull()
    )
    first = done.groupBy("case_id").agg(
        F.min(F.struct("actual_start_at", "service_order_id", "completed_at", "resolution_code")).alias("_f")
    ).select(
        "case_id", F.col("_f.service_order_id").alias("first_service_order_id"),
        F.col("_f.completed_at").alias("first_completed_at"), F.col("_f.resolution_code").alias("first_resolution_code"),
    )
    eligible = first.join(cases, "case_id").where(F.col("first_completed_at") <= as_of - _days(days))
    follow = orders.where(F.col("order_type").isin(*C.FOLLOW_UP_ORDER_TYPES) & F.col("actual_start_at").isNotNull())
    follow = follow.select("case_id", F.col("service_order_id").alias("_fid"), F.col("actual_start_at").alias("_fs"))
    hits = eligible.select("case_id", "first_service_order_id", "first_completed_at").join(follow, "case_id").where(
        (F.col("_fid") != F.col("first_service_order_id"))
        & (F.col("_fs") > F.col("first_completed_at"))
        & (F.col("_fs") <= F.col("first_completed_at") + _days(days))
    ).select("case_id").distinct().withColumn("_follow_up", F.lit(True))
    out = eligible.join(hits, "case_id", "left")
    code = F.col("first_resolution_code")
    fixed = F.when(code.isNull(), F.lit(None).cast("boolean")).otherwise(
        code.isin(*C.FIXING_RESOLUTION_CODES) & F.col("_follow_up").isNull()
    )
    return out.select("case_id", "first_service_order_id", "first_completed_at", "first_resolution_code",
                      fixed.alias("first_time_fixed"))


def repeat_failure(fact_case: DataFrame, as_of: Column, days: int = WINDOW_DAYS) -> DataFrame:
    """Per eligible resolved technical fault: does the same asset fail again in the same category soon after?

    The earlier case is flagged when another non-cancelled technical fault with
    the same asset and category is created within `days` after its resolution.
    """
    tech = fact_case.where(
        (F.col("case_type") == "TECHNICAL_FAULT") & not_cancelled()
        & F.col("asset_id").isNotNull() & F.col("fault_category").isNotNull()
    )
    eligible = tech.where(F.col("resolved_at").isNotNull() & (F.col("resolved_at") <= as_of - _days(days)))
    probes = eligible.select("case_id", "asset_id", "fault_category", "resolved_at")
    found = next_candidate_after(probes, tech, ["asset_id", "fault_category"], "resolved_at", "created_at", "_next")
    flag = F.coalesce(F.col("_next") <= F.col("resolved_at") + _days(days), F.lit(False))
    return found.select("case_id", "asset_id", "fault_category", "resolved_at", flag.alias("repeat_failure"))


def downtime_intervals(orders: DataFrame, as_of: Column) -> DataFrame:
    """Non-cancelled order downtime with both ends, positive length, started before the
    reporting time, and clipped to it."""
    return orders.where(
        not_cancelled("order_status") & F.col("downtime_start_at").isNotNull() & F.col("downtime_end_at").isNotNull()
        & (F.col("downtime_end_at") > F.col("downtime_start_at")) & (F.col("downtime_start_at") < as_of)
    ).select("asset_id", F.col("downtime_start_at").alias("start"),
             F.least(F.col("downtime_end_at"), as_of).alias("end"))


def merge_downtime_intervals(orders: DataFrame, as_of: Column) -> DataFrame:
    return merge_intervals(downtime_intervals(orders, as_of), "asset_id", "start", "end")


def asset_downtime(islands: DataFrame) -> DataFrame:
    return islands.groupBy("asset_id").agg(
        (F.sum(F.unix_seconds("island_end") - F.unix_seconds("island_start")).cast("double") / F.lit(3600.0))
        .alias("downtime_hours")
    )
