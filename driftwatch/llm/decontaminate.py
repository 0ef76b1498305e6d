"""Find benchmark questions in a corpus, also with other numbers and names.

Words become templates: numbers, names and units turn into typed placeholders, so a
question asked again about other people and amounts keeps its template. Windows of
template words are joined by hash. Names must then stand for each other one to one,
or the likeness is by chance. Windows of the plain words are joined as well: they find
copies whose numbers or changed capitals leave too little of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.words import BASE, LOWER, RangeHash, mix, pieces, split_words
from driftwatch.session import checkpoint_dir

WINDOW = 8
LEAST_SHARE = 0.5
UNITS = """% cm mm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons ml l
litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year
years cent cents dollar dollars euro euros usd eur degree degrees percent""".split()
NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
FILTER_BITS = 25

_BYTE = np.arange(256)
MARK = np.isin(_BYTE, list(b"!\"#$&'()*+,-./:;<=>?@[\\]^_`{|}~"))
DIGIT = np.isin(_BYTE, list(b"0123456789"))
CAPITAL = np.isin(_BYTE, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
STOP = np.isin(_BYTE, list(b".!?:"))


def _lowered(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes, and where a capital letter (A-Z, À-Þ) starts."""
    capital = CAPITAL[data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    capital[:-1] |= accented[1:]
    return LOWER[data] + 32 * accented.astype(np.uint8), capital


def templates(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hash, name (0 if none) and lower-cased hash of each word, and the words per text.

    Marks around words are dropped, and so are words of marks only. A word with a digit
    is a number; a unit counts only after a number; a name is a capitalised word that
    does not start a sentence or line.
    """
    found = split_words(texts)
    data, starts, ends = found.data, found.starts.copy(), found.ends.copy()
    stops = STOP[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    lines = np.cumsum(data == 0x0A)
    while len(starts):
        first = (starts < ends) & MARK[data[np.minimum(starts, len(data) - 1)]]
        last = (starts + first < ends) & MARK[data[ends - 1]]
        if not (first.any() or last.any()):
            break
        starts, ends = starts + first, ends - last
    lowered, capital = _lowered(data)
    hashes = RangeHash(lowered)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    value = hashes(starts, ends)
    number = digits[ends] > digits[starts]
    opening = np.ones(len(starts), bool)
    opening[1:] = stops[:-1] | (lines[starts[1:]] != lines[starts[:-1]])
    second = np.minimum(starts + 1 + (data[starts] == 0xC3), len(data) - 1) if len(starts) else starts
    name = ~number & ~opening & capital[starts] & ~capital[second] & (ends - starts > 1)
    units = np.frombuffer((" ".join(UNITS)).encode(), np.uint8)
    cuts = np.flatnonzero(units == 0x20)
    known = RangeHash(units)(np.concatenate([[0], cuts + 1]), np.concatenate([cuts, [len(units)]]))
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & ~number[1:] & np.isin(value[1:], known)
    template = np.select([number, name, unit], [NUMBER, NAME, UNIT], value)
    kept = ends > starts
    counts = np.bincount(found.text[kept], minlength=len(texts))
    return template[kept], np.where(name, value, np.uint64(0))[kept], value[kept], counts


def _windows(ids: list, texts: list[bytes], sizes: list[int] | None, size: int, id_type: pa.DataType,
             known: np.ndarray | None) -> pa.RecordBatch:
    """Template windows with at least half their words literal, and all plain ones.
    ``sizes``: of texts to search; None for questions, of which a short one is a window
    of its own length."""
    template, names, value, counts = templates(texts)
    literal = np.concatenate([[0], np.cumsum(template > UNIT)])
    first = np.cumsum(counts) - counts
    rows: list[tuple] = []
    for width in sizes or range(1, size + 1):
        wide = np.maximum(counts - width + 1, 0)
        if sizes is None and width < size:
            wide = np.where(counts == width, 1, 0)
        text = np.repeat(np.arange(len(texts)), wide)
        at = np.arange(len(text)) - np.repeat(np.cumsum(wide) - wide, wide)
        begin = first[text] + at
        for plain, words in ((False, template), (True, value)):
            total = np.full(len(begin), width + (plain << 32), np.uint64)
            with np.errstate(over="ignore"):
                for i in range(width):
                    total = total * BASE + words[begin + i]
            total = mix(total)
            good = plain | (2 * (literal[begin + width] - literal[begin]) >= width)
            if known is not None:
                good &= (known[total >> np.uint64(70 - FILTER_BITS)] >> (total >> np.uint64(64 - FILTER_BITS) & np.uint64(63)) & np.uint64(1)).astype(bool)
            rows.append((text[good], at[good], total[good], np.full(good.sum(), width), begin[good], np.full(good.sum(), plain)))
    text, at, total, width, begin, plain = (np.concatenate(c) for c in zip(*rows, strict=True))
    return pa.RecordBatch.from_pydict({
        "id": pa.array(ids, id_type).take(pa.array(text)), "at": pa.array(at, pa.int64()),
        "window": pa.array(total.view(np.int64)), "width": pa.array(width, pa.int32()), "plain": pa.array(plain, pa.bool_()),
        "names": pa.array([names[b:b + w * ~p].view(np.int64) for b, w, p in zip(begin, width, plain, strict=True)],
                          pa.list_(pa.int64()))})


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = LEAST_SHARE,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """Return ``id_col, item_col, share`` for each document that holds a question.

    ``share`` is the part of the question's windows that the document has, ``least_share``
    at least: of its template windows, or of all its windows as templates or word for
    word, whichever is more. A question shorter than ``window`` words counts as one
    window. One mostly of placeholders matches only word for word, capitals aside.
    Questions without words match nothing; so do null and empty texts. Rows without an id take no part; repeated rows count once.
    Other columns are not read.

    A filter of fixed size (4 MB), made from all questions, travels to the documents;
    only windows that pass it are joined, by a join that Spark may broadcast or shuffle.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    checkpoint_dir(docs.sparkSession)

    def windows(frame: DataFrame, key: str, text: str, sizes: list[int] | None, known=None) -> DataFrame:
        source = frame.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
        id_type = to_arrow_type(source.schema["id"].dataType)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, texts in pieces(batches):
                yield _windows(ids, texts, sizes, window, id_type, known and known.value)

        return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, at long, window long, "
                                      "width int, plain boolean, names array<long>")

    questions = windows(benchmark, item_col, item_text_col, None).distinct().checkpoint()
    sizes = sorted(r.width for r in questions.select("width").distinct().collect()) or [window]
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    word = F.shiftrightunsigned("window", 70 - FILTER_BITS)
    for row in (questions.groupBy(word.alias("word")).agg(F.bit_or(F.expr(
            f"shiftleft(1L, int(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63))")).alias("bits")).collect()):
        bits[row.word] = np.uint64(row.bits & 0xFFFFFFFFFFFFFFFF)
    known = docs.sparkSession.sparkContext.broadcast(bits)

    hits = windows(docs, id_col, text_col, sizes, known).alias("d").join(
        questions.alias("q"), ["window", "width", "plain"]).select(
            F.col("d.id").alias("id"), F.col("q.id").alias("item"), F.col("q.at").alias("at"), "plain",
            (F.col("d.at") - F.col("q.at")).alias("shift"),
            F.filter(F.arrays_zip(F.col("q.names").alias("asked"), F.col("d.names").alias("found")),
                     lambda n: n["asked"] != 0).alias("names"))
    # one passage: windows at one distance from the question's
    passages = hits.groupBy("id", "item", "shift", "plain").agg(
        F.collect_set("at").alias("at"), F.array_distinct(F.flatten(F.collect_set("names"))).alias("names"))
    one_to_one = ((F.size(F.array_distinct(F.col("names.asked"))) == F.size("names"))
                  & (F.size(F.array_distinct(F.col("names.found"))) == F.size("names")))
    template_at = F.when(~F.col("plain"), F.col("at"))

    def places(at: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(at))))

    covered = (passages.where(one_to_one).groupBy("id", "item")
               .agg(places(F.col("at")).alias("covered"), places(template_at).alias("alike")))
    total = questions.groupBy(F.col("id").alias("item")).agg(
        F.countDistinct("at").alias("total"), F.countDistinct(template_at).alias("templates"))
    return (covered.join(total, "item")
            .withColumn("share", F.greatest(F.col("covered") / F.col("total"), F.try_divide("alike", "templates")))
            .where(F.col("share") >= least_share)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share"))
