"""Validation cascade, insert-only loading and asset history on hand-built extracts (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from extract_rows import row, tables
from fieldspark.plans import history as H
from fieldspark.plans import loading as L
from fieldspark.plans import validation
from fieldspark.plans.validation import ValidationResult, validate

W1, W2, W3 = "20240107", "20240114", "20240121"


def _rejections(result):
    out = {}
    for r in result.rejected.collect():
        dataset, week = r.source_file.rsplit("_", 2)[0], r.source_file.rsplit("_", 2)[1]
        out[(dataset, week, r.source_row)] = (r.round, sorted(i.code for i in r.issues))
    return out


def test_rejected_parent_takes_its_descendants(spark):
    rows = [
        row("customers", W1, 2, customer_id="CUST-000001"),
        row("customers", W1, 3, customer_id="CUST-000002", customer_region="NORTHWEST"),
        row("customers", W1, 4, customer_id="CUST-000001", customer_name="Acme again"),
        row("sites", W1, 2, site_id="SITE-000001", customer_id="CUST-000001"),
        row("sites", W1, 3, site_id="SITE-000002", customer_id="CUST-000002"),
        row("assets", W1, 2, asset_id="AST-000002", site_id="SITE-000002"),
        row("sites", W2, 2, site_id="SITE-000003", customer_id="CUST-000002"),
        row("sites", W2, 3, site_id="SITE-000004", customer_id="CUST-000001"),
    ]
    rej = _rejections(validate(spark, tables(spark, rows)))
    assert rej == {
        ("customers", W1, 3): (1, ["INVALID_ENUM_VALUE"]),
        ("customers", W1, 4): (1, ["DUPLICATE_BUSINESS_KEY"]),
        ("sites", W1, 3): (2, ["UNKNOWN_FOREIGN_KEY"]),
        ("assets", W1, 2): (3, ["UNKNOWN_FOREIGN_KEY"]),
        # A later batch sees the parent rows accepted earlier, never the rejected ones.
        ("sites", W2, 2): (1, ["UNKNOWN_FOREIGN_KEY"]),
    }


def test_first_status_event_peels_one_event_per_round(spark):
    base = [
        row("customers", W1, 2, customer_id="CUST-000001"),
        row("sites", W1, 2, site_id="SITE-000001", customer_id="CUST-000001"),
        row("customer_cases", W1, 2, case_id="CASE-000001", customer_id="CUST-000001", site_id="SITE-000001"),
    ]
    events = [
        row("case_status_history", W1, 2, case_status_event_id="EV-000001", case_id="CASE-000001",
            previous_status="OPEN", new_status="ASSIGNED", changed_at="2024-01-03T00:00:00Z"),
        row("case_status_history", W1, 3, case_status_event_id="EV-000002", case_id="CASE-000001",
            previous_status="ASSIGNED", new_status="IN_PROGRESS", changed_at="2024-01-04T00:00:00Z"),
        row("case_status_history", W1, 4, case_status_event_id="EV-000003", case_id="CASE-000001",
            previous_status="", new_status="OPEN", changed_at="2024-01-05T00:00:00Z"),
        row("case_status_history", W1, 5, case_status_event_id="EV-000004", case_id="CASE-000001",
            previous_status="OPEN", new_status="ASSIGNED", changed_at="2024-01-06T00:00:00Z"),
        # A later batch continues the accepted history: its events are not first events.
        row("case_status_history", W2, 2, case_status_event_id="EV-000005", case_id="CASE-000001",
            previous_status="ASSIGNED", new_status="RESOLVED", changed_at="2024-01-08T00:00:00Z"),
    ]
    rej = _rejections(validate(spark, tables(spark, base + events)))
    hist = {k[2]: v for k, v in rej.items() if k[0] == "case_status_history"}
    assert hist == {2: (1, ["INVALID_STATUS_TRANSITION"]), 3: (2, ["INVALID_STATUS_TRANSITION"])}


def test_replays_and_reverts_load_nothing(spark):
    a = dict(asset_id="AST-000001", site_id="SITE-000001", updated_at="2023-03-01T00:00:00Z")
    b = dict(a, criticality="LOW", updated_at="2023-04-01T00:00:00Z")
    rows = [
        row("customers", W1, 2, customer_id="CUST-000001"),
        row("sites", W1, 2, site_id="SITE-000001", customer_id="CUST-000001"),
        row("assets", W1, 2, **a),
        row("assets", W2, 2, **b),
        row("assets", W3, 2, **a),
        row("customers", W2, 2, customer_id="CUST-000001"),
    ]
    result = validate(spark, tables(spark, rows))
    stored = L.stored_versions(result.accepted("assets"), "assets")
    got = sorted((r.source_file[7:15], r.criticality) for r in stored.collect())
    assert got == [(W1, "HIGH"), (W2, "LOW")]
    customers = L.stored_versions(result.accepted("customers"), "customers")
    assert customers.count() == 1
    audit = {(str(r.batch_date), r.dataset): (r.received, r.rejected, r.loaded, r.skipped, r.status)
             for r in L.dataset_load_audit(result, {n: L.stored_versions(result.accepted(n), n)
                                                    for n in result.rows}).collect()}
    assert audit[("2024-01-21", "assets")] == (1, 0, 0, 1, "COMPLETED_WITH_SKIPS")
    assert audit[("2024-01-14", "customers")] == (1, 0, 0, 1, "COMPLETED_WITH_SKIPS")


def test_a_dataset_is_validated_without_reading_those_it_does_not_refer_to(spark):
    raw = tables(spark, [row("customers", W1, 2, customer_id="CUST-000001"),
                         row("sites", W1, 2, site_id="SITE-000001", customer_id="CUST-000001"),
                         row("sites", W1, 3, site_id="SITE-000002", customer_id="CUST-000002")])
    for name in set(raw) - {"customers", "sites"}:
        raw[name] = raw[name].limit(0).unionByName(raw["customers"].select(
            *[F.raise_error(F.lit(f"{name} was read")).cast(kind).alias(column) for column, kind in raw[name].dtypes]))
    assert [r.site_id for r in ValidationResult(raw).accepted("sites").collect()] == ["SITE-000001"]


def test_rows_are_judged_at_once_unless_a_parent_may_change(spark, monkeypatch):
    raw = tables(spark, [row("customers", W1, 2, customer_id="CUST-000001"),
                         row("customers", W1, 3, customer_id="CUST-000002", customer_region="NORTHWEST"),
                         row("sites", W1, 2, site_id="SITE-000001", customer_id="CUST-000001", region="NORTHWEST"),
                         row("sites", W1, 3, site_id="SITE-000002", customer_id="CUST-000002")])
    by_round, checked = validation._failures_by_round, []

    def noted(rows, name, parents):
        checked.extend(r.source_row for r in rows.collect())
        return by_round(rows, name, parents)

    monkeypatch.setattr(validation, "_failures_by_round", noted)
    got = {r.source_row: (r.round, [i.code for i in r.issues]) for r in ValidationResult(raw).rejections("sites").collect()}
    assert got == {2: (1, ["INVALID_ENUM_VALUE"]), 3: (2, ["UNKNOWN_FOREIGN_KEY"])}
    assert checked == [3]


def test_asset_history_opens_versions_only_on_later_timestamps(spark):
    v1 = dict(asset_id="AST-000001", site_id="SITE-000001", updated_at="2024-01-01T00:00:00Z")
    v2 = dict(v1, criticality="LOW", updated_at="2024-01-10T00:00:00Z")
    old = dict(v1, criticality="MEDIUM", updated_at="2023-12-01T00:00:00Z")
    same_time = dict(v2, criticality="CRITICAL")
    rows = [row("assets", W1, 2, **v1), row("assets", W2, 2, **v2), row("assets", W3, 2, **old),
            row("assets", W3, 3, **same_time)]
    stored = tables(spark, rows)["assets"]
    got = sorted((r.valid_from, r.valid_to, r.criticality) for r in H.asset_history(stored).collect())
    assert got == [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 10), "HIGH"),
        (dt.datetime(2024, 1, 10), None, "LOW"),
    ]
    summary = H.snapshot_summary(H.asset_history(stored)).first()
    assert (summary.total_rows, summary.current_rows, summary.historical_rows) == (2, 1, 1)


def test_dataset_level_issues(spark):
    from fieldspark.plans.validation import dataset_issues
    rows = [row("customers", W1, 2, customer_id="CUST-000001")]
    t = tables(spark, rows)
    t["sites"] = None
    t["parts"] = t["parts"].drop("part_status").withColumn("colour", F.lit("x"))
    got = sorted((r.dataset, r.field, r.code) for r in dataset_issues(spark, t, {"customers": 2}).collect())
    assert got == [("customers", "", "UNEXPECTED_ROW_COUNT"), ("parts", "colour", "UNEXPECTED_COLUMN"),
                   ("parts", "part_status", "MISSING_COLUMN"), ("sites", "", "MISSING_DATASET")]
