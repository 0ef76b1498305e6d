"""Encode a corpus as token ids and store them in the fewest bits.

An id takes as many bits as the vocabulary needs. 64 ids fill exactly ``bits``
64-bit words, so numpy packs and unpacks whole columns at once. Documents lie in
blocks; a block is one row of a Parquet table, with the offsets of its documents,
so any document can be read without unpacking what precedes its block. Spark's
writer commits the table, on any file system and despite lost executors.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.words import RangeHash, pieces, split_words

BLOCK_IDS = 1 << 16
CACHED_WORDS = 500_000
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Fixed-width packing, lowest bits first; the last 64 ids are padded with zeros."""
    table = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    table.ravel()[:len(ids)] = ids
    words = np.zeros((len(table), bits), "<u8")
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= table[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= table[:, i] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a payload; reads only the 64-id rows they lie in."""
    first, last = start // 64, -(-stop // 64)
    words = np.frombuffer(payload, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits)
    table = np.empty((last - first, 64), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        table[:, i] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            table[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    table &= np.uint64((1 << bits) - 1)
    return table.ravel()[start - first * 64:stop - first * 64].astype(np.uint32)


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space, nor
    letters and punctuation, and that ignores case.

    Such a tokenizer gives a text the ids of its words in turn, so each distinct
    word is encoded once and then known by a 64-bit hash of its bytes. A plain word
    shares its ids with its other spellings (``Word``, ``word,``). About
    ``CACHED_WORDS`` stay.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # plain words go straight to the model, spelt as its byte-level letters
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.bytes = {ord(c): spell(c)[0][0] for c in map(chr, range(0xC0, 0x100)) if c.isalpha()}
        self._clear_words()
        self._clear_stems()

    def _clear_words(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # ascending
        self.parts = np.zeros((0, 2), np.int64)  # the stem and the mark after it

    def _clear_stems(self) -> None:
        self.stems: dict[str, int] = {"": 0}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(2, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        split = [(w.rstrip(",.").lower(), w[-1] if w[-1] in ",." else "") if PLAIN_WORD.fullmatch(w) else (w, "")
                 for w in words]
        self._encode_stems(list({s for pair in split for s in pair}.difference(self.stems)))
        parts = np.array([(self.stems[a], self.stems[b]) for a, b in split], np.int64)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.parts = np.insert(self.hashes, at, hashes), np.insert(self.parts, at, parts, axis=0)

    def _encode_stems(self, stems: list[str]) -> None:
        model = self.tokenizer.model
        found = [[t.id for t in model.tokenize(s.translate(self.bytes))] if PLAIN_WORD.fullmatch(s)
                 else self.tokenizer.encode(s, add_special_tokens=False).ids for s in stems]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, lengths.sum())])
        self.ends = np.concatenate([self.ends, np.cumsum(lengths) + self.ends[-1]])
        self.stems.update(zip(stems, range(len(self.stems), len(self.stems) + len(stems)), strict=True))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(self.hashes) > CACHED_WORDS:
            self._clear_words()
            if len(self.stems) > CACHED_WORDS:
                self._clear_stems()
        found = split_words(texts)
        distinct, first, inverse = np.unique(
            RangeHash(found.data)(found.starts, found.ends), return_index=True, return_inverse=True)
        unknown = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(unknown):
            data, places = found.data.tobytes(), first[unknown]
            self._learn(distinct[unknown], [data[a:b].decode("utf-8", "replace") for a, b in zip(
                found.starts[places].tolist(), found.ends[places].tolist(), strict=True)])
        at = self.parts[np.searchsorted(self.hashes, distinct)][inverse].ravel()
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.ids[np.arange(total[-1]) + np.repeat(starts - total[:-1], lengths)]
        return flat, np.diff(total[np.concatenate([[0], np.cumsum(2 * found.counts)])])


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that its words are kept."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> int:
    """Encode every document, append ``end_id`` and write the token table to ``path``
    in ascending ``id_col`` order. Returns the bits per id.

    The tokenizer must drop white space between tokens. Null text counts as empty:
    such a document holds the end id only. Null ids come first; repeated ids stay
    next to each other, each with its row. No documents give an empty table. Other
    columns are not read, whatever their names.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    bits = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id, 1).bit_length()
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary, a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(shared.value), TaskContext.get().partitionId()
        state = {"start": 0, "block": 0}

        def block(keys: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([len(i) for i in ids]).tolist()
            row = {"shard": shard, "block": state["block"], "start": state["start"], "bits": bits,
                   "doc_ids": keys, "ends": ends, "payload": pack(np.concatenate(ids), bits)}
            state["start"] += ends[-1]
            state["block"] += 1
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        keys, ids, size = [], [], 0
        for piece_keys, texts in pieces(batches):
            flat, lengths = encoder.encode(texts)
            for key, one in zip(piece_keys, np.split(flat, np.cumsum(lengths)[:-1]), strict=True):
                keys.append(key)
                ids.append(np.append(one, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield block(keys, ids)
                    keys, ids, size = [], [], 0
        if keys:
            yield block(keys, ids)

    arrow = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("start", pa.int64()), ("bits", pa.int32()),
                       ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary())])
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, "shard int, block long, start long, bits int, doc_ids array<long>, ends array<long>, payload binary")
     .write.parquet(path))
    return bits


def read_tokens(spark: SparkSession, path: str, summarise: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """Read a token table: ``doc_id, start, n_tokens`` and ``ids`` per document.

    ``start`` counts the ids of all documents before it. With ``summarise``, the ids
    are passed to that function and its result comes as ``summary`` in their place.
    """
    blocks = spark.read.parquet(path)
    # one row per shard, of which there are as many as the writing job had tasks
    shards = (blocks.groupBy("shard").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("n"))
              .withColumn("base", F.sum("n").over(Window.orderBy("shard")) - F.col("n")).select("shard", "base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"], row["bits"], 0, row["ends"][-1])
                starts = [0, *row["ends"][:-1]]
                each = [ids[a:b] for a, b in zip(starts, row["ends"], strict=True)]
                last = (pa.array([summarise(i) for i in each], pa.int64()) if summarise
                        else pa.array([i.astype(np.int64) for i in each], pa.list_(pa.int64())))
                first = row["base"] + row["start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([first + a for a in starts], pa.int64()),
                     pa.array([len(i) for i in each], pa.int64()), last],
                    ["doc_id", "start", "n_tokens", "summary" if summarise else "ids"])

    return blocks.join(F.broadcast(shards), "shard").select("base", "start", "bits", "doc_ids", "ends", "payload").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, " + ("summary long" if summarise else "ids array<long>"))


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())


def fresh_path(folder: str) -> str:
    """A path for a new token table under ``folder``."""
    return f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"
