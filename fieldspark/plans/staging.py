"""Typed, cleaned latest version of every business key, from the stored raw versions.

Tables with `updated_at` keep the version with the greatest parsed `updated_at`
(NULLs last); ties, and tables without it, go to the later delivery (extract
week, then file and row). The key is the raw, untrimmed text. Then each field is
cleaned: outer white space removed, empty becomes NULL, enumerations and
`country_code` upper-cased, and typed values cast with NULL on failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc
from fieldspark.operators.latest import latest_per_key
from fieldspark.operators.repeats import split_repeated
from fieldspark.sources import extracts as X


def latest_stored(stored: DataFrame, name: str) -> DataFrame:
    """The stored version that wins per raw business key."""
    ds = C.dataset(name)
    order = []
    if "updated_at" in ds.field_names:
        upd = fc.parse("updated_at", C.TIMESTAMP)
        order += [upd.isNotNull(), upd]
    order += [F.col(X.BATCH_DATE), F.col(C.SOURCE_FILE), F.col(C.SOURCE_ROW)]
    payload = [c for c in (*ds.field_names, *C.LINEAGE, X.BATCH_DATE) if c not in ds.key]
    if ds.versioned:
        return latest_per_key(stored, list(ds.key), order, payload)
    # Events are rarely sent again, so most of them are the only version of their key.
    alone, repeated = split_repeated(stored, [F.col(k) for k in ds.key])
    return alone.select(*ds.key, *payload).unionByName(latest_per_key(repeated, list(ds.key), order, payload))


def typed_fields(df: DataFrame, name: str) -> DataFrame:
    """Clean and cast every business field; lineage is kept.

    A cast reads its text several times, so all text is cleaned in a step before.
    """
    ds = C.dataset(name)
    clean = df.select(*[fc.clean_text(f.name, upper=f.upper).alias(f.name) for f in ds.fields], *C.LINEAGE, X.BATCH_DATE)
    return clean.select(*[fc.cast_clean(f.name, f.type).alias(f.name) for f in ds.fields], *C.LINEAGE, X.BATCH_DATE)


def stage(stored: DataFrame, name: str) -> DataFrame:
    return typed_fields(latest_stored(stored, name), name)
