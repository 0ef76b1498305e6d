import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftwatch.llm import tokens

SCHEMA = "doc_id long, text string, start int, ids string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = tokens.pack(ids, bits)
    assert len(packed) == 16 * bits * 8
    assert (tokens.unpack(packed, bits, 0, 1000) == ids).all()
    assert (tokens.unpack(packed, bits, 130, 777) == ids[130:777]).all()
    assert tokens.pack(ids[:0], bits) == b""


def test_table_round_trip(spark, scratch, tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_IDS", 40)
    texts = ["The House, the house.", None, "", "  ", "Don't I'll 'S it's", "ΑΣ ΑΣ. İstanbul", "é cafe\u0301 \u0301x É, ß.",
             "x<|endoftext|>y z", "1 234,5 _a_ \t\r\n z \x1c \x85c", "\u3000日本語 テスト", "word " * 500]
    rows = [(100 - i, t, 1, "i") for i, t in enumerate(texts)] + [(100, texts[0], 1, "i"), (None, "none", 1, "i")]
    path = tokens.fresh_path(f"{scratch}/packed")
    assert tokens.write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_file, path, end_id=2) == 16
    found = tokens.read_tokens(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer_file)
    want = [(k, [*plain.encode(t or "", add_special_tokens=False).ids, 2])
            for k, t, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0]))]
    assert [(r.doc_id, list(r.ids)) for r in found] == want
    assert [r.start for r in found] == np.cumsum([0, *[len(i) for _, i in want[:-1]]]).tolist()
    sums = {r.summary for r in tokens.read_tokens(spark, path, tokens.ids_crc32).where("doc_id = 90").collect()}
    assert sums == {tokens.ids_crc32(np.array(want[[k for k, _ in want].index(90)][1]))}


def test_no_documents(spark, scratch, tokenizer_file):
    path = tokens.fresh_path(f"{scratch}/packed")
    tokens.write_tokens(spark.createDataFrame([], SCHEMA), tokenizer_file, path, end_id=2)
    assert tokens.read_tokens(spark, path).collect() == []
