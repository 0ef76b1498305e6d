import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from driftwatch.llm import resample as R


def runs(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, longest, least, buckets=10_000):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    s = Counter(bucket(f) for _, t in docs for f in runs(t, longest)[1])
    t = Counter(bucket(f) for x in target for f in runs(x, longest)[1])
    out = []
    for i, text in docs:
        words, found = runs(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
                     for b in map(bucket, found))
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    enough = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(enough[:len(enough) * percent // 100], 1):
        row[4] = rank
    return sorted(map(repr, (tuple(r[:5]) for r in out)))


@pytest.mark.parametrize(("longest", "block"), [(1, 500_000), (3, 500_000), (3, 20)])
def test_equals_brute_force(spark, monkeypatch, longest, block):
    monkeypatch.setattr(R, "BLOCK_BYTES", block)
    rng = random.Random(longest)
    words = ["the", "The", "ÉTÉ", "été", "x1", "a-b", "river", "stone,", "日本", "\x00", "it's"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 19, 20, 21, 90])))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "river " * 3000), (None, "stone " * 30), (7, docs[7][1])]
    target = ["river stone river " * 4, None, "été"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = R.resample(frame, wanted, percent=35, longest=longest).collect()
    assert sorted(repr(tuple(r)) for r in found) == brute_force(docs, target, 35, longest, 20)


def test_no_documents_and_no_target(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two " * 20)], "doc_id long, text string")
    assert R.resample(empty, some).collect() == []
    assert [r["rank"] for r in R.resample(some, empty, percent=100).collect()] == [1]
