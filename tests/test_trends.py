"""Month-end backlog, asset risk signals and exact percentiles on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldspark.operators.percentiles import exact_percentile
from fieldspark.plans import trends

AS_OF = dt.datetime(2026, 8, 4, 12)


def _as_of():
    return F.lit("2026-08-04T12:00:00Z").cast("timestamp")


def _at(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("p", [0.0, 0.5, 0.9, 1.0])
def test_percentile_equals_sorting_the_group(spark, p):
    draw = random.Random(7)
    groups = {"one": [4.5], "zeros": [0.0] * 50 + [3.25, 900.0], "many": [draw.uniform(-20, 300) for _ in range(301)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None)]
    got = exact_percentile(spark.createDataFrame(rows, "g string, v double"), "g", "v", p, "q").collect()
    assert {r.g for r in got} == set(groups)
    for row in got:
        assert row.q == pytest.approx(np.percentile(groups[row.g], 100 * p))


def test_backlog_replays_the_status_history(spark):
    statuses = ["OPEN", "ASSIGNED", "WAITING_PARTS", "RESOLVED", "CLOSED"]
    draw = random.Random(3)
    cases = [(f"C{i}", _at("2026-01-01") + dt.timedelta(days=draw.randrange(200)), draw.choice(["LOW", "HIGH"])) for i in range(60)]
    events = [(f"E{n:04d}", case, created + dt.timedelta(days=draw.randrange(0, 90)), draw.choice(statuses))
              for n, (case, created, _) in enumerate(cases * 4) if case != "C0"]
    events.append(("E9999", "C1", _at("2026-06-01"), "RESOLVED"))  # two events at a month end: the greater id counts
    events.append(("E9998", "C1", _at("2026-06-01"), "OPEN"))
    got = trends.month_end_backlog(
        spark.createDataFrame(cases, "case_id string, created_at timestamp, priority string"),
        spark.createDataFrame(events, "case_status_event_id string, case_id string, changed_at timestamp, new_status string"),
        _as_of()).collect()

    want = {}
    for month in range(1, 9):
        t = dt.datetime(2026, month, 1)
        for case, created, priority in cases:
            past = [(at, e, s) for e, c, at, s in events if c == case and at <= t]
            if t > min(c[1] for c in cases) and created <= t and (max(past)[2] if past else "OPEN") in statuses[:3]:
                want.setdefault((t.date(), priority), []).append((t - created).total_seconds() / 3600)
    assert {(r.month_end, r.priority): (r.open_case_count, r.over_30_days) for r in got} == {
        k: (len(v), sum(a > 720 for a in v)) for k, v in want.items()}
    for r in got:
        assert r.mean_age_hours == pytest.approx(np.mean(want[r.month_end, r.priority]))


def test_two_signals_make_an_asset_high_risk(spark):
    start = AS_OF - dt.timedelta(days=365)
    just_in = start + dt.timedelta(seconds=1)
    assets = [("A", "PUMP", True), ("B", "PUMP", True), ("C", "PUMP", True), ("A", "PUMP", False)]
    out = trends.asset_risk_signals(
        spark.createDataFrame(assets, "asset_id string, asset_type string, is_current boolean"),
        spark.createDataFrame([("A", just_in, True), ("A", AS_OF, True), ("B", start, True), ("B", AS_OF, True), ("B", AS_OF, False)],
                              "asset_id string, resolved_at timestamp, repeat_failure boolean"),
        spark.createDataFrame([("A", start, True), ("B", AS_OF, True), ("C", AS_OF, False)],
                              "asset_id string, raised_at timestamp, is_critical boolean"),
        spark.createDataFrame([("A", start - dt.timedelta(hours=9), start + dt.timedelta(hours=73)),
                               ("B", start, start + dt.timedelta(hours=72))],
                              "asset_id string, island_start timestamp, island_end timestamp"),
        spark.createDataFrame([("O1", AS_OF, Decimal("10.00")), ("O1", start, Decimal("99.00")), ("O2", AS_OF, Decimal("7.50"))],
                              "service_order_id string, cost_recorded_at timestamp, cost_amount_eur decimal(18,2)"),
        spark.createDataFrame([("O1", "C"), ("O2", "B")], "service_order_id string, asset_id string"),
        spark.createDataFrame([("C", "CRITICAL", True, AS_OF), ("B", "HIGH", True, AS_OF), ("A", "CRITICAL", False, AS_OF)],
                              "asset_id string, priority string, is_open boolean, created_at timestamp"),
        _as_of()).drop("asset_type").collect()
    assert {r[0]: tuple(r)[1:] for r in out} == {
        "A": (2, 0, 73.0, Decimal("0.00"), 0, 2, True),
        "B": (1, 1, 72.0, Decimal("7.50"), 0, 1, False),
        "C": (0, 0, 0.0, Decimal("10.00"), 1, 2, True),
    }
    assert len(out) == 3
