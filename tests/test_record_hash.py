"""Record hashes equal SHA-256 of the sorted-key compact JSON that Python's json module writes."""

import hashlib
import json
import os

import pytest

from fieldspark import catalog as C
from fieldspark.plans import loading as L
from fieldspark.sources import extracts as X


def _python_hash(row, fields):
    doc = {f: ("" if row[f] is None else row[f]) for f in fields}
    text = json.dumps(doc, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_record_hash_matches_python_json(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    if not os.path.isdir(sf):
        pytest.skip(f"no {folder} sample")
    for name in ("customers", "customer_cases", "technician_notes"):
        raw = X.read_table(spark, sf, name)
        fields = C.dataset(name).field_names
        got = {(r.source_file, r.source_row): r.record_hash for r in L.record_hashes(raw, name).collect()}
        for r in raw.collect():
            assert got[(r.source_file, r.source_row)] == _python_hash(r.asDict(), fields)
