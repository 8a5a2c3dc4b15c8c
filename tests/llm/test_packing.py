import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldspark.llm.packing import WordIds, best_fit, pack_documents, tokenizer_json
from tests.llm.conftest import ODD


def test_word_ids_equal_those_of_whole_texts():
    ids = WordIds(tokenizer_json())
    rng = random.Random(1)
    letters = "aAbzÅßİΣσςéÉ ,.'’s1٣²ªǅ<|>\x1f\x85 ́̌JÅﬁ中💡-"
    for text in ["".join(rng.choices(letters, k=40)) for _ in range(1500)] + ["it's, <|endoftext|> ΟΔΟΣ. J̌, ok."]:
        words = text.split(" ")
        ids.learn(set(words))
        whole = np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert b"".join(map(ids.__getitem__, words)) == whole, text


def test_best_fit_fills_the_tightest_bin():
    bins, offsets, fills = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert fills.tolist() == [10, 10]
    assert sorted(zip(bins.tolist(), offsets.tolist())) == [(0, 0), (0, 6), (1, 0), (1, 5), (1, 8)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_document_is_packed_without_gaps(documents, name):
    file = tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(3)
    rows = ODD + [(100 + n, " ".join(rng.choices(["alpha", "beta", "gamma,"], k=rng.randint(0, 90)))) for n in range(200)]
    packed = pack_documents(documents(rows).repartition(5), file, capacity=64).collect()

    tokenizer = Tokenizer.from_str(file)
    wanted = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted += [(str(doc_id), n, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes()))
                   for n, at in enumerate(range(0, len(ids), 64))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in packed) == sorted(wanted)

    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    # Five tasks with 40 documents each leave some gaps.
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 64


def test_empty_table(documents):
    assert pack_documents(documents([]), tokenizer_json()).collect() == []


def test_words_are_encoded_once_when_many_are_known(monkeypatch):
    monkeypatch.setattr(WordIds, "LIMIT", 1)
    ids, encoded = WordIds(tokenizer_json()), []
    encode = ids.encoded
    monkeypatch.setattr(ids, "encoded", lambda word: encoded.append(word) or encode(word))
    first, again = (list(ids.of_texts(["x1 y2 x1"])) for _ in range(2))
    assert first == again == [encode("x1 y2 x1")]
    assert sorted(encoded) == ["x1", "y2"]
