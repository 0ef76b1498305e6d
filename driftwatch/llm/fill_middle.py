"""Rearrange texts so that a model learns to fill in a missing middle.

Each text is cut into prefix, middle and suffix at two units (characters or words)
that follow from its id. To find them in a text of any length, fixed blocks of its
UTF-8 bytes are counted once into a Fenwick tree. A descent by powers of two gives
the block of a cut, and only that block is looked at again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.words import SPACE, pieces

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def character_starts(data: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Whether each byte from ``begin`` to ``end`` starts a code point."""
    return (data[begin:end] & 0xC0) != 0x80


def word_starts(data: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Whether each byte starts a run of bytes other than ASCII white space."""
    before = SPACE[data[begin - 1:end - 1]] if begin else np.concatenate([[True], SPACE[data[:end - 1]]])
    return before[:end - begin] & ~SPACE[data[begin:end]]


UNITS: dict[str, Callable[[np.ndarray, int, int], np.ndarray]] = {
    "character": character_starts, "word": word_starts}


class TextIndex:
    """Finds where any unit of a text starts, and how many code points come before."""

    def __init__(self, text: bytes, unit: str = "character", block: int = BLOCK_BYTES):
        self.data, self.starts, self.block = np.frombuffer(text, np.uint8), UNITS[unit], block
        self.tree = np.zeros((-(-len(text) // block) + 1, 2), np.int64)  # units, code points
        for i in range(1, len(self.tree)):
            begin, end = (i - 1) * block, min(i * block, len(text))
            self.tree[i] += [np.count_nonzero(f(self.data, begin, end)) for f in (self.starts, character_starts)]
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] += self.tree[i]
        self.units, self.points = self._sum(len(self.tree) - 1)

    def _sum(self, blocks: int) -> tuple[int, int]:
        total = np.zeros(2, np.int64)
        while blocks:
            total += self.tree[blocks]
            blocks &= blocks - 1
        return int(total[0]), int(total[1])

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before the cut that follows ``units`` units. What
        stands before the first unit is behind cut 0; the last cut is the end."""
        if units <= 0:
            return 0, 0
        if units >= self.units:
            return len(self.data), self.points
        at, before = 0, np.zeros(2, np.int64)
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if at + step < len(self.tree) and before[0] + self.tree[at + step, 0] <= units:
                at += step
                before = before + self.tree[at]
        begin, end = at * self.block, min((at + 1) * self.block, len(self.data))
        place = begin + int(np.flatnonzero(self.starts(self.data, begin, end))[units - before[0]])
        return place, int(before[1]) + int(np.count_nonzero(character_starts(self.data, begin, place)))


def restore(output: Column, form: Column, marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that ``output`` was made from."""
    prefix, suffix, middle = marks
    head, last = F.substring_index(output, middle, 1), F.substring_index(output, middle, -1)
    first = F.when(form == "psm", F.substring_index(F.substring_index(head, suffix, 1), prefix, -1)).otherwise(
        F.substring_index(head, prefix, -1))
    rest = F.when(form == "psm", F.substring_index(head, suffix, -1)).otherwise(
        F.substring_index(F.substring_index(head, prefix, 1), suffix, -1))
    return F.when(form == "plain", output).otherwise(F.concat(first, last, rest))


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "character", cut_percent: int = 90, spm_percent: int = 20,
                   marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Return ``id_col, n, form, prefix_chars, middle_chars, output`` for every row.

    ``n`` counts the text's units. Of all texts, ``cut_percent`` are cut: into ``psm``,
    which is the marks for prefix, suffix and middle, each before its part, or, for
    ``spm_percent`` of them, into ``spm``, with the suffix first. The others stay
    ``plain``, as do empty texts and those that contain a mark; they have no
    ``prefix_chars`` and ``middle_chars`` (code points). The SHA-256 of the seed and the
    id decides, so a row gets the same form in every run.

    A null text counts as empty, a null id as an empty one; repeated rows give repeated
    results. Besides a few copies of a very long text, memory does not grow with its
    length. Other columns are not read. Marks must not overlap one another or themselves,
    or texts could not be restored.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    prefix, suffix, middle = (m.encode() for m in marks)
    if any(a != b and b in a or a.startswith(tuple(b[i:] for i in range(1, len(b)))) for a in marks for b in marks):
        raise ValueError(f"marks overlap: {marks}")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct(F.col(id_col).alias("id"), chance.alias("chance")).alias("key"), F.col(text_col).alias("text"))
    kind, id_type = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)

    def arrange(text: bytes, chance: str) -> tuple[int, str, int | None, int | None, bytes]:
        index = TextIndex(text, unit)
        h1, h2, h3, h4 = (int(chance[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or h3 % 100 >= cut_percent or any(m in text for m in (prefix, suffix, middle)):
            return index.units, "plain", None, None, text
        cuts = sorted((h1 % (index.units + 1), h2 % (index.units + 1)))
        (a, chars), (b, more) = map(index.cut, cuts)
        if h4 % 100 < spm_percent:
            parts = suffix, text[b:], prefix, text[:a], middle, text[a:b]
        else:
            parts = prefix, text[:a], suffix, text[b:], middle, text[a:b]
        return index.units, "spm" if h4 % 100 < spm_percent else "psm", chars, more - chars, b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in pieces(batches):
            n, form, chars, more, output = zip(*[arrange(t, k["chance"]) for k, t in zip(keys, texts, strict=True)], strict=True)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([k["id"] for k in keys], id_type), "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
                "prefix_chars": pa.array(chars, pa.int64()), "middle_chars": pa.array(more, pa.int64()),
                "output": pa.array(output, pa.binary())})

    return (rows.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
            .select(F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output")))
