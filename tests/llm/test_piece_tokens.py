"""Ids and decoded texts against the sentencepiece library on each whole text."""

import os
import random

import numpy as np
import pytest

from aulametrics.llm import queries
from aulametrics.llm.piece_tokens import VOCABULARY, PieceVocabulary, decode, encode
from aulametrics.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, Pair, read

#: Made-up parts of texts: repeated blanks, signs beside letters, rare letters, marks and control characters.
PARTS = ["a", "b", " ", "  ", "\n", "\r", ";", ")", "é", "你", "好", "\t", "▁", "(", "the", "ing", "́", "\U0001f600", "1", "23",
         "\x00", "　", "X", "ß", "²", ".", "<s>", "</s>", "<0x0A>", "'s"]


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_equals_the_library_on_random_texts_and_ids(vocabulary):
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(14)))
        ids = vocabulary.library.encode(text)
        assert np.frombuffer(vocabulary.encode(text), "<u4").tolist() == ids
        for some in (ids, rng.choices(range(300), k=5), rng.choices(range(32_000), k=5)):
            assert vocabulary.decode(np.array(some, "<u4").tobytes()) == vocabulary.library.decode(some)
    vocabulary.check()


def test_both_agendas_merge_alike(vocabulary):
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices("aeinrst▁▁(;", k=rng.randrange(40)))
        assert vocabulary.merge(text) == vocabulary.merge_long(text)


def test_a_unit_that_the_library_encodes_otherwise_is_reported(vocabulary):
    vocabulary[" word"] = b""
    vocabulary.unchecked.append(" word")
    with pytest.raises(ValueError, match="word"):
        vocabulary.check()
    vocabulary.unchecked.clear()
    del vocabulary[" word"]


def test_odd_rows(spark, vocabulary):
    texts = [None, "", " ", "One two  three", "One two  three", "x" * 200_000, "word " * 300_000, "你好世界" * 20_000]
    docs = spark.createDataFrame([(i, t, 1, b"") for i, t in enumerate(texts)] + [(None, "no id", 1, b"")],
                                 "doc_id long, text string, part int, ids binary")
    folder = os.environ["TOKENIZER_DIR"]
    found = {r.doc_id: r for r in decode(encode(docs, folder), folder).collect()}
    assert len(found) == len(texts) + 1
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = vocabulary.library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == vocabulary.library.decode(ids)
    assert encode(docs.limit(0), folder).count() == 0


def test_digests(spark, tmp_path, vocabulary):
    from hashlib import sha256

    spark.createDataFrame([(1, "Hello world"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = vocabulary.library.encode("Hello world", add_bos=True, add_eos=True)
    found = {r.doc_id: r[1:] for r in queries.piece_digests(spark, str(tmp_path)).collect()}
    assert found == {1: (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(b"Hello world").hexdigest()),
                     2: (2, sha256(np.array([1, 2], "<u4").tobytes()).hexdigest(), sha256(b"").hexdigest())}


def test_alignment_leaves_words_after_blanks_to_the_library(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    pair = Pair(*(os.path.join(folder, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)))
    merged, merge = [], PieceVocabulary.merge
    monkeypatch.setattr(PieceVocabulary, "merge", lambda self, text: merged.append(text) or merge(self, text))
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(1, 14))) for _ in range(2000)] + ["", "long" * 1000, " "]
    found = pair.b.encode_parts([f" {t}" if t else "" for t in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == pair.b.library.encode(texts)
    merged.clear()
    read([(" quite new words", " quite new words", 0, 0)], pair)
    assert not merged
