"""Asset history against a literal replay of a timestamp snapshot after every batch."""

import datetime as dt
import os
import re

from fieldspark.functions.columns import TIMESTAMP_SHAPE
from fieldspark.plans import history as H
from fieldspark.plans.warehouse import warehouse


def _ts(v):
    v = (v or "").strip()
    if not re.match(TIMESTAMP_SHAPE, v):
        return None
    return dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _replay(rows):
    batches = sorted({r["batch_date"] for r in rows})
    history, open_ = [], {}
    for b in batches:
        staged = {}
        for r in rows:
            if r["batch_date"] <= b:
                u = _ts(r["updated_at"])
                rank = (u is not None, u or dt.datetime.min, r["batch_date"], r["source_file"], r["source_row"])
                if r["asset_id"] not in staged or rank > staged[r["asset_id"]][0]:
                    staged[r["asset_id"]] = (rank, r, u)
        for key, (_, r, u) in staged.items():
            if u is None:
                continue
            if key not in open_:
                open_[key] = [u, None, r]
            elif u > open_[key][0]:
                open_[key][1] = u
                history.append(open_[key])
                open_[key] = [u, None, r]
        for key in [k for k in open_ if k not in staged]:
            open_[key][1] = dt.datetime.combine(b, dt.time())
            history.append(open_.pop(key))
    history.extend(open_.values())
    return sorted((r["asset_id"].strip(), f, t, (r["criticality"] or "").strip().upper()) for f, t, r in history)


def test_history_equals_snapshot_replay(spark, data_dir):
    w = warehouse(spark, os.path.join(data_dir, "sf0.001"))
    stored = w.stored("assets")
    rows = [r.asDict() for r in stored.collect()]
    got = sorted((r.asset_id, r.valid_from, r.valid_to, r.criticality)
                 for r in H.asset_history(stored).collect())
    want = _replay(rows)
    assert len(want) > 0
    assert got == want
