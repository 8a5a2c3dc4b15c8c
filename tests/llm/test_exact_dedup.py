import hashlib
import re

from pyspark.sql import functions as F

from fieldspark.llm.exact_dedup import equal_texts
from tests.llm.conftest import ODD

COPIES = [(30 - n, "copy of  one\ttext") for n in range(9)] + [(50, "copy of one text"), (51, "copy of one text "), (52, "Copy of one text")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def found(frame):
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in frame.collect())


def test_groups_equal_texts(documents):
    rows = COPIES + ODD
    result = equal_texts(documents(rows).repartition(4))
    assert found(result) == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in result.collect())


def test_texts_with_the_same_digest_stay_apart(documents):
    rows = COPIES + ODD
    assert found(equal_texts(documents(rows), digest=lambda text: F.length(text) % 2)) == expected(rows)


def test_empty_table(documents):
    assert equal_texts(documents([])).collect() == []
