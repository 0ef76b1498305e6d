"""Remove passages that an earlier document already has, byte for byte.

Sorting all suffixes of a corpus to the depth of a window would show the repeated
windows as groups of equals. A radix sort does so digit by digit and goes on only with
groups of two or more. Here a window's first digit is the part of it with the lowest
hash. Neighbouring windows mostly have the same one, so a pass over the digits moves a
small part of the data, and only windows whose digit recurs are sorted to full depth.
Windows of a digit with very many runs, as at the edges of a passage that many documents
share, are dealt out one by one, so that no task has to hold them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.words import RangeHash, pieces
from driftwatch.session import checkpoint_dir

WINDOW = 50
PIECE_BYTES = 3_000_000
SEGMENT_BYTES = 500_000
BUCKET_BYTES = 4_000_000
HOT_RUNS = 50_000
LOW_48 = np.uint64((1 << 48) - 1)


class Runs:
    """Neighbouring windows with the same first digit, over the texts of a piece.

    For each run: the text, its bytes in it (``starts`` to ``ends``), the digit's hash
    and the hash of all the run's bytes.
    """

    def __init__(self, texts: list[bytes], window: int):
        self.texts, found, batch, size = texts, [], [], 0
        for number, text in enumerate(texts):
            # a long text is read in segments that share all but one byte of a window
            for begin in range(0, max(len(text) - window + 1, 0), SEGMENT_BYTES):
                batch.append((number, begin, text[begin:begin + SEGMENT_BYTES + window - 1]))
                size += len(batch[-1][2])
                if size >= SEGMENT_BYTES:
                    found.append(self._read(batch, window))
                    batch, size = [], 0
        if batch:
            found.append(self._read(batch, window))
        empty = np.empty(0, np.int64)
        self.text, self.starts, self.ends, self.digits, self.hashes = (
            (np.concatenate(c) for c in zip(*found, strict=True)) if found
            else (empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)))

    @staticmethod
    def _read(batch: list[tuple[int, int, bytes]], window: int) -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(s for *_, s in batch), np.uint8)
        lengths = np.array([len(s) for *_, s in batch])
        hashes, digit = RangeHash(data), window // 2 + 1
        places = np.arange(len(data) - digit + 1)
        digits = hashes(places, places + digit)
        # the lowest digit of each window, the leftmost of equals: minima over doubled widths
        lowest, width, among = (digits & ~np.uint64(0xFFFFFF)) | places.astype(np.uint64), 1, window - digit + 1
        while 2 * width <= among:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        lowest = np.minimum(lowest[:len(lowest) - (among - width)], lowest[among - width:])
        at = (lowest & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.cumsum(lengths) - lengths
        valid = np.zeros(len(data) + 1, np.int32)  # windows that lie in one segment
        np.add.at(valid, first, 1)
        np.add.at(valid, first + lengths - window + 1, -1)
        windows = np.flatnonzero(np.cumsum(valid[:len(at)]) > 0)
        cut = np.flatnonzero((np.diff(at[windows], prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
        begin, end = windows[cut], windows[np.append(cut[1:], len(windows)) - 1] + window
        segment = np.searchsorted(first, begin, side="right") - 1
        shift = np.array([b for _, b, _ in batch])[segment] - first[segment]
        return (np.array([n for n, *_ in batch])[segment], begin + shift, end + shift, digits[at[begin]], hashes(begin, end))


def _bucket(digits: np.ndarray, buckets: int) -> np.ndarray:
    return (digits >> np.uint64(32)) % np.uint64(buckets)


def _recurring(hot_runs: int):
    """For each piece, which of its digits another piece has too, and which of them
    have about ``hot_runs`` runs or more over all pieces."""

    def find(group: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint8).reshape(-1, 6) for k in group["keys"]]
        wide = np.zeros((sum(map(len, keys)), 8), np.uint8)
        wide[:, :6] = np.concatenate(keys)
        _, inverse, counts = np.unique(wide.view("<u8").ravel(), return_inverse=True, return_counts=True)
        runs = np.bincount(inverse, 2.0 ** np.frombuffer(b"".join(r.as_py() for r in group["runs"]), np.uint8))
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        hot = [np.packbits(h).tobytes() if h.any() else None for h in np.split(runs[inverse] >= hot_runs, cuts)]
        return pa.table({"piece": group["piece"], "bucket": group["bucket"],
                         "flags": pa.array([np.packbits(f).tobytes() for f in np.split(counts[inverse] > 1, cuts)], pa.binary()),
                         "hot": pa.array(hot, pa.binary())})

    return find


def _windows(data: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run, the place in it and the hash of each window of runs laid end to end."""
    wide = sizes - window + 1
    run = np.repeat(np.arange(len(sizes)), wide)
    at = np.arange(len(run)) - np.repeat(np.cumsum(wide) - wide, wide)
    first = np.cumsum(sizes, dtype=np.int64) - sizes
    values = np.empty(len(run), np.uint64)
    bounds = np.unique([*np.searchsorted(first, np.arange(0, len(data), SEGMENT_BYTES)), len(sizes)])
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):  # in parts, for less memory
        part = slice(*np.searchsorted(run, [low, high]))
        begin = first[run[part]] + at[part] - first[low]
        values[part] = RangeHash(data[first[low]:first[high - 1] + sizes[high - 1]])(begin, begin + window)
    return run, at, values


def _packed(group: pa.Table) -> pa.Table:
    """One row for all of a piece's runs."""
    return pa.table({"piece": group["piece"][:1], **{
        c: pa.array([group[c].to_numpy().tobytes()], pa.binary()) for c in ("hashes", "bits")}})


def _repeated(window: int):
    """For each piece, its runs with windows that a smaller document has, and which."""

    def find(group: pa.Table) -> pa.Table:
        data = np.frombuffer(b"".join(r.as_py() for r in group["data"]), np.uint8)
        sizes, docs, hashes = (np.concatenate([np.frombuffer(x.as_py(), t) for x in group[c]])
                               for c, t in (("sizes", np.int32), ("docs", np.int64), ("hashes", np.uint64)))
        piece = np.repeat(np.arange(len(group)), [len(x.as_py()) // 4 for x in group["sizes"]])
        run, at, values = _windows(data, sizes, window)
        owners = docs[run]
        order = np.argsort(owners, kind="stable")
        order = order[np.argsort(values[order], kind="stable")]
        new = np.diff(values[order], prepend=~values[order[:1]]) != 0
        smallest = np.empty(len(order), np.int64)
        smallest[order] = owners[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        hit = smallest < owners
        bits = np.zeros(len(sizes), np.uint64)
        np.bitwise_or.at(bits, run[hit], np.uint64(1) << at[hit].astype(np.uint64))
        found = [np.flatnonzero((piece == p) & (bits > 0)) for p in range(len(group))]
        return pa.table({"piece": group["piece"], "hashes": pa.array([hashes[f].tobytes() for f in found], pa.binary()),
                         "bits": pa.array([bits[f].tobytes() for f in found], pa.binary())})

    return find


def _smallest_owner(runs: Runs, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs by their bytes: an occurrence in the piece's smallest document, the
    number of the distinct run for each run, and that document for each run."""
    order = np.argsort(ids[runs.text], kind="stable")
    _, first, inverse = np.unique(runs.hashes[order], return_index=True, return_inverse=True)
    back = np.empty_like(inverse)
    back[order] = inverse
    first = order[first]
    return first, back, ids[runs.text[first]][back]


def drop_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                 with_text: bool = False) -> DataFrame:
    """Remove every byte that lies in a run of ``window`` bytes which a document with a
    smaller id has too. Return ``id_col, n_bytes, n_removed, n_spans, kept_sha256``
    per row, and with ``with_text`` the bytes that are left, as ``kept``.

    Texts are compared as given, in UTF-8: matches may overlap, do not cross documents
    and do not depend on what is removed elsewhere. ``n_spans`` counts the maximal
    removed runs. Null text counts as empty; texts shorter than ``window`` stay. Rows
    with one id are one document's: none removes from another. Ids are integers; rows
    without an id are left out. Other columns are not read. Hashes of 64 bits stand for
    windows, compared only where 32 bits of another hash agree on the bucket.

    Texts are stored once in compressed pieces; each pass joins what it learns to them.
    """
    if not 4 <= window <= 100:
        raise ValueError("window must be from 4 to 100 bytes")
    spark = docs.sparkSession
    checkpoint_dir(spark)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, compressor = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=9)
        for ids, texts in pieces(batches, PIECE_BYTES):
            yield pa.RecordBatch.from_pylist([{
                "piece": piece, "ids": ids, "sizes": [len(t) for t in texts], "data": compressor.compress(b"".join(texts))}],
                schema=pa.schema([("piece", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                                  ("data", pa.binary())]))
            piece += 1

    stored = source.mapInArrow(gather, "piece long, ids array<long>, sizes array<long>, data binary").checkpoint()
    total = stored.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, Runs]]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data = zstandard.ZstdDecompressor().decompress(row["data"]) if sum(row["sizes"]) else b""
                ends = np.cumsum(row["sizes"]).tolist()
                yield row, np.array(row["ids"], np.int64), Runs([data[a:b] for a, b in zip([0, *ends], ends, strict=False)], window)

    def by_bucket(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order = np.argsort(at := _bucket(values, buckets), kind="stable")
        cuts = np.flatnonzero(np.diff(at[order], prepend=at[order[:1]])) if len(order) else []
        for part in np.split(order, cuts):
            if len(part):
                yield int(at[part[0]]), part

    def first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, runs in opened(batches):
            digits, count = np.unique(runs.digits, return_counts=True)
            rows = [(row["piece"], b, np.ascontiguousarray(digits[p, None].view(np.uint8)[:, :6]).tobytes(),
                     np.ceil(np.log2(count[p])).astype(np.uint8).tobytes())
                    for b, p in by_bucket(digits)]
            yield pa.RecordBatch.from_pydict({"piece": pa.array([r[0] for r in rows], pa.int64()),
                                              "bucket": pa.array([r[1] for r in rows], pa.int64()),
                                              "keys": pa.array([r[2] for r in rows], pa.binary()),
                                              "runs": pa.array([r[3] for r in rows], pa.binary())})

    def flagged(row: dict, digits: np.ndarray, name: str) -> np.ndarray:
        found, flags = np.zeros(len(digits), bool), {f["bucket"]: f[name] for f in row["found"] or []}
        for bucket, part in by_bucket(digits):
            if flags[bucket]:
                found[part] = np.unpackbits(np.frombuffer(flags[bucket], np.uint8), count=len(part)).astype(bool)
        return found

    def hot_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, runs in opened(batches):
            digits, inverse = np.unique(runs.digits, return_inverse=True)
            first, _, _ = _smallest_owner(runs, ids)
            sent = first[flagged(row, digits, "hot")[inverse[first]]]
            for part in np.array_split(sent, len(sent) // 5_000 + 1):
                data = b"".join([runs.texts[t][a:b] for t, a, b in zip(
                    runs.text[part].tolist(), runs.starts[part].tolist(), runs.ends[part].tolist(), strict=True)])
                run, at, values = _windows(np.frombuffer(data, np.uint8), (runs.ends - runs.starts)[part], window)
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array(np.full(len(run), row["piece"]), pa.int64()), "window": pa.array(values.view(np.int64)),
                    "doc": pa.array(ids[runs.text[part]][run]), "hashes": pa.array(runs.hashes[part][run].view(np.int64)),
                    "at": pa.array(at, pa.int32())})

    def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, runs in opened(batches):
            digits, inverse = np.unique(runs.digits, return_inverse=True)
            recurs, hot = flagged(row, digits, "flags"), flagged(row, digits, "hot")
            # or two documents of this piece have it
            low, high = np.full(len(digits), np.iinfo(np.int64).max), np.full(len(digits), np.iinfo(np.int64).min)
            np.minimum.at(low, inverse, ids[runs.text])
            np.maximum.at(high, inverse, ids[runs.text])
            first, _, _ = _smallest_owner(runs, ids)
            sent = first[((recurs | (low < high)) & ~hot)[inverse[first]]]
            rows = []
            for bucket, part in by_bucket(runs.digits[sent]):
                part = sent[part]
                rows.append({"piece": row["piece"], "bucket": bucket,
                             "data": b"".join([runs.texts[t][a:b] for t, a, b in zip(
                                 runs.text[part].tolist(), runs.starts[part].tolist(), runs.ends[part].tolist(), strict=True)]),
                             "sizes": (runs.ends - runs.starts)[part].astype(np.int32).tobytes(),
                             "docs": ids[runs.text[part]].tobytes(), "hashes": runs.hashes[part].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("piece", pa.int64()), ("bucket", pa.int64()), *[(c, pa.binary()) for c in ("data", "sizes", "docs", "hashes")]]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, runs in opened(batches):
            found = row["found"] or []
            hashes, bits = (np.frombuffer(b"".join(f[c] for f in found), np.uint64) for c in ("hashes", "bits"))
            order = np.argsort(hashes)
            hashes, bits = hashes[order], bits[order]
            _, _, owner = _smallest_owner(runs, ids)
            wide = runs.ends - runs.starts - window + 1
            every = (np.uint64(1) << wide.astype(np.uint64)) - np.uint64(1)
            at = np.minimum(np.searchsorted(hashes, runs.hashes), max(len(hashes) - 1, 0))
            told = np.where(hashes[at] == runs.hashes, bits[at], np.uint64(0)) if len(hashes) else np.zeros(len(at), np.uint64)
            gone = np.where(owner < ids[runs.text], every, told)
            hit = np.flatnonzero(gone)
            results = []
            bounds = np.searchsorted(runs.text[hit], np.arange(len(ids) + 1))
            for number, text in enumerate(runs.texts):
                own = hit[bounds[number]:bounds[number + 1]]
                edges = np.zeros(len(text) + 1, np.int32)
                for bit in range(int(wide[own].max()) if len(own) else 0):
                    starts = runs.starts[own[(gone[own] >> np.uint64(bit) & np.uint64(1)).astype(bool)]] + bit
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                removed = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~removed].tobytes() if len(own) else text
                results.append((len(text), len(text) - len(kept), int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)),
                                hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(ids), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def told(replies: DataFrame, *columns: str) -> DataFrame:
        return stored.join(replies.groupBy("piece").agg(F.collect_list(F.struct(*columns)).alias("found")), "piece", "left")

    recurring = (stored.mapInArrow(first_digits, "piece long, bucket long, keys binary, runs binary")
                 .groupBy("bucket").applyInArrow(_recurring(HOT_RUNS), "piece long, bucket long, flags binary, hot binary").checkpoint())
    repeated = (told(recurring, "bucket", "flags", "hot")
                .mapInArrow(whole_runs, "piece long, bucket long, data binary, sizes binary, docs binary, hashes binary")
                .groupBy("bucket").applyInArrow(_repeated(window), "piece long, hashes binary, bits binary"))
    hot_pieces = recurring.where("hot is not null").select("piece").distinct()
    if not hot_pieces.isEmpty():
        spots = (told(recurring, "bucket", "flags", "hot").join(hot_pieces, "piece", "left_semi")
                 .mapInArrow(hot_windows, "piece long, window long, doc long, hashes long, at int").checkpoint())
        smallest = spots.groupBy("window").agg(F.min("doc").alias("owner"))
        # a piece asks once for a window, however many of its documents have it
        owners = spots.select("piece", "window").distinct().join(smallest, "window")
        repeated = repeated.union(
            spots.join(owners, ["piece", "window"]).where("owner < doc")
            .groupBy("piece", "hashes").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits"))
            .groupBy("piece").applyInArrow(_packed, "piece long, hashes binary, bits binary"))
    result = told(repeated, "hashes", "bits").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return (result if with_text else result.drop("kept")).withColumnRenamed("id", id_col)
