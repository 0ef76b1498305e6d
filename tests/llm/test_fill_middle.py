import hashlib
import random

import pytest
from pyspark.sql import functions as F

from driftwatch.llm import fill_middle as M


def cut_text(text, doc_id, seed=1):
    """The same by slicing code points."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    parts = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    return n, "psm", a, b - a, f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"


def test_equals_slicing_and_restores_every_text(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "<P", "x<S>y", "ends with <", ">starts", "é", "𝄞" * 9000, "long é𝄞 text\n" * 40_000]
    texts += ["".join(rng.choices("ab <>PSMé𝄞\n", k=rng.randrange(60))) for _ in range(200)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(5, "again", 7), (5, "again", 7), (None, "without id", 7)]
    found = M.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3))
    found = found.withColumn("restored", M.restore(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert sorted(map(repr, ((r[0], *r[1:6]) for r in found))) == sorted(repr((i, *cut_text(t or "", i))) for i, t, _ in rows)
    assert sorted(repr((r.doc_id, r.restored)) for r in found) == sorted(repr((i, t or "")) for i, t, _ in rows)


@pytest.mark.parametrize("block", [1, 3, 64])
def test_cuts_equal_counting_from_the_start(block):
    text = "  wörter und  noch\n𝄞 mehr ".encode() * 5
    starts = [i for i in range(len(text)) if not text[i:i + 1].isspace() and (i == 0 or text[i - 1:i].isspace())]
    index = M.TextIndex(text, "word", block)
    assert index.units == len(starts)
    for k in range(len(starts) + 1):
        place = 0 if k == 0 else len(text) if k == len(starts) else starts[k]
        assert index.cut(k) == (place, len(text[:place].decode()))


def test_no_rows_and_marks_that_overlap(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert M.fill_in_middle(empty).collect() == []
    for marks in (("<P>", "<P>x", "<M>"), ("aba", "c", "d"), ("ab", "bc", "d")):
        with pytest.raises(ValueError, match="overlap"):
            M.fill_in_middle(empty, marks=marks)
