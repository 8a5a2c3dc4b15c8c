"""The Spark validation against a literal batch-by-batch, round-by-round simulation on sample extracts."""

import os

import pyarrow.parquet as pq
import pytest

from brute_validation import simulate
from fieldspark import catalog as C
from fieldspark.plans.validation import validate
from fieldspark.sources import extracts as X


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_matches_simulation(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    if not os.path.isdir(sf):
        pytest.skip(f"no {folder} sample")
    rows = {}
    for n in C.DATASET_NAMES:
        records = pq.read_table(os.path.join(sf, f"{n}.parquet")).to_pylist()
        unique = {}
        for r in records:
            unique.setdefault((r["source_file"], r["source_row"]), r)
        for r in unique.values():
            r["batch"] = r["source_file"].rsplit("_", 2)[1]
        rows[n] = list(unique.values())
    want = {k: (rnd, frozenset(issues)) for k, (rnd, issues) in simulate(rows).items()}
    result = validate(spark, {n: X.read_extract(spark, sf, n) for n in C.DATASET_NAMES})
    got = {(r.source_file, r.source_row): (r.round, frozenset((i.field, i.code) for i in r.issues))
           for r in result.rejected.collect()}
    assert want, "the sample should contain rejected rows"
    assert set(got) == set(want)
    diffs = {k: (got[k], want[k]) for k in got if got[k] != want[k]}
    assert not diffs
