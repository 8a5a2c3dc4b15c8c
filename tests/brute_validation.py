"""A literal, single-machine re-statement of source validation, used only to test the Spark version.

Batches load in date order; within a batch every round re-checks the surviving
rows of all datasets against the rules, removes the failing ones and repeats
until a round removes nothing. Parents visible to a batch are the rows accepted
in earlier batches and the surviving rows of the batch itself.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from fieldspark import catalog as C
from fieldspark.functions.columns import DATE_SHAPE, DECIMAL_SHAPE, INTEGER_SHAPE, TIMESTAMP_SHAPE
from fieldspark.plans.validation import BOUNDS, TIME_ORDER


def _ts(v):
    if not v or not re.match(TIMESTAMP_SHAPE, v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00").replace(" ", "T"))
    except ValueError:
        return None


def _valid(v, t):
    if t == C.STRING:
        return True
    if t == C.INTEGER:
        return bool(re.match(INTEGER_SHAPE, v))
    if t in (C.MONEY, C.MEASURE):
        if not re.match(DECIMAL_SHAPE, v):
            return False
        try:
            Decimal(v.strip())
            return True
        except InvalidOperation:
            return False
    if t == C.DATE:
        if not re.match(DATE_SHAPE, v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return _ts(v) is not None


def _num(v, t):
    if not v or not _valid(v, t):
        return None
    return int(v.strip()) if t == C.INTEGER else Decimal(v.strip())


def _date(v):
    return dt.date.fromisoformat(v) if v and _valid(v, C.DATE) else None


def simulate(rows: dict[str, list[dict]]) -> dict[tuple[str, int], tuple[int, frozenset]]:
    """rows: dataset -> list of records (text fields, source_file, source_row, batch)."""
    for name in rows:
        for r in rows[name]:
            for f in C.dataset(name).field_names:
                r[f] = r[f] if r[f] is not None else ""
    batches = sorted({r["batch"] for rs in rows.values() for r in rs})
    accepted = {n: [] for n in C.DATASET_NAMES}
    rejected = {}
    for b in batches:
        in_batch = {n: sorted([r for r in rows[n] if r["batch"] == b], key=lambda r: (r["source_file"], r["source_row"]))
                    for n in C.DATASET_NAMES}
        gone = set()
        rnd = 0
        while True:
            rnd += 1
            alive = {n: [r for r in in_batch[n] if (r["source_file"], r["source_row"]) not in gone] for n in in_batch}
            found = {}
            for name in C.DATASET_NAMES:
                for r, issues in _check(name, alive, accepted, b):
                    found[(r["source_file"], r["source_row"])] = (rnd, frozenset(issues))
            if not found:
                break
            rejected.update(found)
            gone.update(found)
        for n in in_batch:
            accepted[n].extend(r for r in in_batch[n] if (r["source_file"], r["source_row"]) not in gone)
    return rejected


def _visible(parent, alive, accepted):
    key = C.dataset(parent).key[0]
    out = {}
    for r in sorted(accepted[parent] + alive[parent], key=lambda r: (r["batch"], r["source_file"], r["source_row"])):
        if r[key] != "":
            out[r[key]] = r
    return out


def _check(name, alive, accepted, batch):
    ds = C.dataset(name)
    result = {}

    def add(r, field, code):
        result.setdefault(id(r), (r, set()))[1].add((field, code))

    parents = {f.name: _visible(f.references, alive, accepted) for f in ds.foreign_keys}
    seen_keys = set()
    for r in alive[name]:
        for f in ds.fields:
            v = r[f.name]
            if f.required and v == "":
                add(r, f.name, "MISSING_REQUIRED_FIELD")
            if v != "" and f.is_enum and v not in f.allowed:
                add(r, f.name, "INVALID_ENUM_VALUE")
            if v != "" and not _valid(v, f.type):
                add(r, f.name, "INVALID_DATA_TYPE")
        key = tuple(r[k] for k in ds.key)
        if all(key):
            if key in seen_keys:
                add(r, ",".join(ds.key), "DUPLICATE_BUSINESS_KEY")
            seen_keys.add(key)
        for earlier, later, field in TIME_ORDER.get(name, ()):
            a, c = _ts(r[earlier]), _ts(r[later])
            if a is not None and c is not None and c < a:
                add(r, field, "INVALID_TIMESTAMP_ORDER")
        for field, code, rule in BOUNDS.get(name, ()):
            v = _num(r[field], ds.field(field).type)
            if v is not None and (v < 0 if rule == "negative" else v <= 0):
                add(r, field, code)
        for f in ds.foreign_keys:
            if r[f.name] != "" and r[f.name] not in parents[f.name]:
                add(r, f.name, "UNKNOWN_FOREIGN_KEY")

        def par(fk):
            return parents[fk].get(r[fk]) if r[fk] != "" else None

        if name == "assets":
            inst, cr = _date(r["installation_date"]), _ts(r["created_at"])
            if inst is not None and cr is not None and inst > cr.date():
                add(r, "installation_date", "INVALID_TIMESTAMP_ORDER")
        if name == "sites" and par("customer_id"):
            a, c = _ts(par("customer_id")["created_at"]), _ts(r["created_at"])
            if a is not None and c is not None and c < a:
                add(r, "created_at", "INVALID_TIMESTAMP_ORDER")
        if name == "customer_cases":
            if r["case_status"] in ("RESOLVED", "CLOSED") and _ts(r["resolved_at"]) is None:
                add(r, "resolved_at", "MISSING_REQUIRED_FIELD")
            if r["case_status"] == "CLOSED" and _ts(r["closed_at"]) is None:
                add(r, "closed_at", "MISSING_REQUIRED_FIELD")
            if par("site_id") and par("site_id")["customer_id"] != r["customer_id"]:
                add(r, "customer_id", "INCONSISTENT_RELATIONSHIP")
            if par("asset_id") and par("asset_id")["site_id"] != r["site_id"]:
                add(r, "asset_id", "INCONSISTENT_RELATIONSHIP")
        if name == "case_status_history" and par("case_id"):
            a, c = _ts(par("case_id")["created_at"]), _ts(r["changed_at"])
            if a is not None and c is not None and c < a:
                add(r, "changed_at", "INVALID_TIMESTAMP_ORDER")
        if name == "service_orders":
            if r["order_status"] == "COMPLETED" and (_ts(r["actual_start_at"]) is None or _ts(r["completed_at"]) is None):
                add(r, "completed_at", "MISSING_REQUIRED_FIELD")
            case = par("case_id")
            if case and case["asset_id"] != "" and case["asset_id"] != r["asset_id"]:
                add(r, "asset_id", "INCONSISTENT_RELATIONSHIP")
        if name == "equipment_alerts" and par("related_case_id"):
            if par("related_case_id")["asset_id"] != r["asset_id"]:
                add(r, "related_case_id", "INCONSISTENT_RELATIONSHIP")
        if name == "technician_notes":
            if r["note_text"].strip() == "":
                add(r, "note_text", "MALFORMED_TEXT")
            if par("service_order_id"):
                a, c = _ts(par("service_order_id")["created_at"]), _ts(r["created_at"])
                if a is not None and c is not None and c < a:
                    add(r, "created_at", "INVALID_TIMESTAMP_ORDER")
    if name == "assets":
        holders = set()
        sites = _visible("sites", alive, accepted)
        for r in alive[name]:
            if r["serial_number"] != "" and r["asset_status"] == "ACTIVE" and r["site_id"] in sites:
                if r["serial_number"] in holders:
                    add(r, "serial_number", "DUPLICATE_ACTIVE_SERIAL_NUMBER")
                holders.add(r["serial_number"])
    if name == "case_status_history":
        by_case = {}
        for r in accepted[name]:
            by_case.setdefault(r["case_id"], []).append((r["changed_at"], r["batch"], r["source_file"], r["source_row"], r))
        for r in alive[name]:
            by_case.setdefault(r["case_id"], []).append((r["changed_at"], r["batch"], r["source_file"], r["source_row"], r))
        for events in by_case.values():
            first = min(events, key=lambda e: e[:4])[4]
            if first["batch"] == batch and (first["previous_status"] != "" or first["new_status"] != "OPEN"):
                add(first, "new_status", "INVALID_STATUS_TRANSITION")
    return list(result.values())
