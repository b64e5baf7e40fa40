"""Ids and decoded texts against the tokenizer run on each whole text."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aulametrics.llm import word_tokens
from aulametrics.llm.word_tokens import VOCABULARY, decode, encode

#: Made-up texts with contractions, signs, special tokens, unusual white space and combining marks.
TEXTS = [None, "", " \n\t", "Hello, WORLD! it's 2024...", "a<|endoftext|>B <|ENDOFTEXT|> C", "été ÉTÉ",
         "a b c​d\x1fe\x0bf", "ΣΑΣ İstanbul ß \U0001f600\U0001f600 你好", "word " * 5000,
         "x" * 3000, "'s'S ,'s !'ll", "<|startoftext|>", "tab\tand\r\nline",
         "H\u0331amas T\u0308a J\u030ca W\u030aa Y\u030aa Plain"] * 3


@pytest.mark.parametrize("block_bytes", [1 << 12, 8 << 20])
def test_equals_the_tokenizer_on_whole_texts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(word_tokens, "BLOCK_BYTES", block_bytes)
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    docs = spark.createDataFrame([(i, t, 1, b"") for i, t in enumerate(TEXTS)] + [(None, "no id", 1, b"")],
                                 "doc_id long, text string, block int, ids binary")
    found = {r.doc_id: r for r in decode(encode(docs, folder), folder).collect()}
    assert len(found) == len(TEXTS) + 1
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == whole.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode(docs, os.environ["TOKENIZER_DIR"]).count() == 0


def test_repeated_words_are_not_held_all_at_once():
    texts = [b"some words again and again " * 4000] * 40
    block = pa.RecordBatch.from_pydict({"block": [0], "sizes": [list(map(len, texts))],
                                        "texts": [pa.compress(b"".join(texts), "zstd", asbytes=True)]})
    tracemalloc.start()
    try:
        lists = list(word_tokens._word_lists(2)([block]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert lists[0].num_rows and peak < 4 * sum(map(len, texts))
