import hashlib
import random

import pytest

from driftwatch.llm import repeats

SCHEMA = "doc_id long, text string, data string, piece int"


def brute_force(rows, window):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows if i is not None]
    for i, t in texts:
        for a in range(len(t) - window + 1):
            first[t[a:a + window]] = min(i, first.get(t[a:a + window], i))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for a in range(len(t) - window + 1):
            if first[t[a:a + window]] < i:
                gone[a:a + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return sorted(out)


@pytest.mark.parametrize(("window", "seed"), [(50, 1), (50, 2), (9, 3), (4, 4)])
def test_equals_comparing_every_window(spark, monkeypatch, window, seed):
    rng = random.Random(seed)
    alphabet = "aéb ß" if seed % 2 else "ab"
    passages = ["".join(rng.choices(alphabet, k=rng.choice([5, window - 1, window, window + 1, 3 * window]))) for _ in range(9)]
    rows = [(500, None), (501, ""), (None, passages[-1] * 3), (502, "a" * 400), (7, "a" * 300), (7, "a" * 310)]
    for i in rng.sample(range(10, 400), 60):
        rows.append((i, "".join(rng.choice([rng.choice(passages), "".join(rng.choices("xyzäabc", k=rng.randrange(2 * window)))])
                                for _ in range(rng.randrange(9)))))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "d", 3) for i, t in rows], SCHEMA).repartition(5)
    found = sorted(tuple(r) for r in repeats.drop_repeats(docs, window, with_text=True).collect())
    assert [(*r[:5], bytes(r[5])) for r in found] == brute_force(rows, window)


def test_digits_with_many_runs_are_dealt_out_by_window(spark, monkeypatch):
    rng = random.Random(6)
    shared = "".join(rng.choices("abcdefgh", k=120))
    # the bytes next to the passage differ in every document
    rows = [(i, "".join(rng.choices("xyz", k=40)) + chr(0x4E00 + i) + shared + chr(0x4E00 + i) + "".join(rng.choices("xyz", k=40)))
            for i in range(60)]
    docs = spark.createDataFrame([(i, t, "d", 3) for i, t in rows], SCHEMA).repartition(5)
    sizes, whole = spark.sparkContext.accumulator(0), repeats._repeated

    def counted(window):
        find = whole(window)

        def run(group):
            sizes.add(sum(len(x.as_py()) // 4 for x in group["sizes"]))
            return find(group)

        return run

    monkeypatch.setattr(repeats, "_repeated", counted)
    monkeypatch.setattr(repeats, "HOT_RUNS", 20, raising=False)
    found = sorted(tuple(r) for r in repeats.drop_repeats(docs, with_text=True).collect())
    assert [(*r[:5], bytes(r[5])) for r in found] == brute_force(rows, 50)
    assert sizes.value < 20  # runs that had to meet in one task


def test_long_texts_are_read_in_segments(monkeypatch):
    rng = random.Random(9)
    text = bytes(rng.choices(b"abcd", k=1000))
    whole = repeats.Runs([b"", text, text[:49]], 50)
    monkeypatch.setattr(repeats, "SEGMENT_BYTES", 130)
    cut = repeats.Runs([b"", text, text[:49]], 50)

    def windows(runs):
        return [(int(s), int(d)) for a, b, d in zip(runs.starts, runs.ends, runs.digits) for s in range(a, b - 49)]

    assert len(cut.starts) > len(whole.starts)
    assert sorted(windows(cut)) == sorted(windows(whole)) and len(windows(whole)) == 951


def test_no_documents(spark):
    assert repeats.drop_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
