"""Find credentials in text.

Three patterns find the usual forms. Beyond them, a string near a sensitive word
is reported when zstandard needs about as much for it as for a random string of the
same length and alphabet, although the compressor has just read the surrounding text
and a dictionary of common identifiers: what neither explains is likely to be random,
as keys are. Other copies of the string do not count as surrounding text.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE_WORDS = ("secret", "token", "passw", "passphrase", "apikey", "api_key", "api-key", "access_key", "private",
                   "credential", "bearer", "authorization", "signature")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LINE_BREAK = re.compile(r"\r?\n[\x20\t]*|\\")  # also one written as \n, whose n the next line takes
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/_=-")
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 account address application argument array "
    "attribute authorization bearer boolean buffer callback certificate class client collection column component "
    "config configuration connection constant container context controller credential database default description "
    "development directory document element endpoint environment exception export factory function generator "
    "getElementById handler header identifier implementation import index initialize instance integer interface "
    "listener localhost manager message method middleware module namespace object operation option package parameter "
    "password permission private production property protected provider public readonly reference registry repository "
    "request resource response return schema secret sequence serializer service session signature static string "
    "template timestamp token transaction undefined username validate value variable version")
NEAR_CHARS = 80
CONTEXT_CHARS = 200
NOVEL_SHARE = 0.85

SCHEMA = ("n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")


def _sensitive(text: str) -> bool:
    lowered = text.lower()
    return any(word in lowered for word in SENSITIVE_WORDS)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the three patterns; a pattern's matches do not overlap."""
    found = []
    if _sensitive(text):  # a plain search for the words is much faster than the pattern
        found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), m.end(), kind) for kind, p in (("access", ACCESS), ("hex", HEX)) for m in p.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def marginal_bytes(candidate: str, context: str, compressor: zstandard.ZstdCompressor) -> int:
    """How many compressed bytes the candidate adds to what surrounds it."""
    before = context.encode("utf-8", "surrogatepass")
    return len(compressor.compress(before + candidate.encode())) - len(compressor.compress(before))


@lru_cache(maxsize=1000)
def _random_string(length: int, alphabet: str) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


def like_random(candidate: str, context: str, compressor: zstandard.ZstdCompressor, share: float) -> bool:
    """Whether the candidate adds at least ``share`` of what a random string would."""
    added = marginal_bytes(candidate, context, compressor)
    if added >= share * len(candidate):  # a random string needs hardly more than its length
        return True
    alphabet = "".join(a for a in ALPHABETS if not set(a).isdisjoint(candidate))
    if set(candidate) <= set(string.hexdigits):
        alphabet = "".join(c for c in alphabet if c in string.hexdigits)
    return added >= share * marginal_bytes(_random_string(len(candidate), alphabet), context, compressor)


def _context(text: str, start: int, end: int) -> str:
    """The text around a string, with its other copies blank, also those cut off."""
    candidate, reach = text[start:end], CONTEXT_CHARS + end - start
    blank = " " * len(candidate)
    return (text[max(0, start - reach):start].replace(candidate, blank)[-CONTEXT_CHARS:]
            + text[end:end + reach].replace(candidate, blank)[:CONTEXT_CHARS])


def novel_spans(text: str, known: list[tuple[int, int, str]], compressor: zstandard.ZstdCompressor,
                share: float = NOVEL_SHARE) -> list[tuple[int, int, str]]:
    """Random-looking strings near a sensitive word, outside the ``known`` spans. The
    lines after such a string belong to it, as in a key file."""
    found = []
    if not _sensitive(text):
        return found
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        continues = found and LINE_BREAK.fullmatch(text, found[-1][1], start)
        if (not (continues or _sensitive(text[max(0, start - NEAR_CHARS):end + NEAR_CHARS]))
                or any(s < end and start < e for s, e, _ in known)):
            continue
        if like_random(m[0], _context(text, start, end), compressor, share):
            found.append((start, end, "novel"))
    return found


def _join(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identifiers: str = IDENTIFIERS, novel_share: float = NOVEL_SHARE) -> DataFrame:
    """Return ``id_col``, counts per kind, ``base_sha256`` and ``spans`` per document.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start and
    then kind; ``base_sha256`` is the hash of the same list with the patterns' spans
    only. Null text counts as empty, and empty text has no spans. Every row gives one
    row, repeated or not. Other columns are not read, whatever their names.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
        for batch in batches:
            counts, hashes, spans = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                novel = novel_spans(text, base, compressor, novel_share)
                counts.append([sum(s[2] == k for s in base + novel) for k in KINDS])
                hashes.append(hashlib.sha256(_join(base).encode()).hexdigest())
                spans.append(_join(sorted(base + novel, key=lambda s: (s[0], KINDS.index(s[2])))))
            columns = [batch.column(0), *[pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))],
                       pa.array(hashes, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_col))
