"""Group texts whose word n-gram sets are similar, without comparing all pairs.

Similar sets differ in few elements. So the range of n-gram hashes is cut into more
parts than that, and any two similar sets agree on a whole part. Each text shows one
signature for each part; texts without a common signature are never compared. The
others meet around them. There, their complete sets go into a prefix tree one by one:
sets with the same beginning share its nodes, and a branch is left as soon as the
lengths that remain cannot reach the similarity.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.components import connected_components
from driftwatch.llm.joins import split_by_keys
from driftwatch.llm.words import LOWER, RangeHash, mix, pieces, shingles, split_words
from driftwatch.session import checkpoint_dir

BLOCK = 500
AREA_BLOCKS = 16
PARTS_FROM = 85


def ngram_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending."""
    found = split_words(texts)
    hashes = RangeHash(LOWER[found.data])(found.starts, found.ends)
    grams, counts = shingles(hashes, found.counts, words)
    for part in np.split(grams, np.cumsum(counts)[:-1]):
        yield np.unique(part)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _fingerprint(grams: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    total = np.add.reduce(mix(grams ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64) if len(grams) else np.uint64(0)
    return int(_signed(mix(np.array([total], np.uint64)))[0])


def _must_share(n, percent: int):
    """The least overlap of a set of ``n`` with any set similar to it."""
    return -(-n * percent // 100)


@lru_cache(maxsize=8)
def _size_bounds(percent: int) -> list[int]:
    """Starts of size ranges such that similar sets are in one range or in neighbours."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return bounds


def signatures(grams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of a set, and how many of them it shares at least with a similar one.

    Below ``PARTS_FROM`` percent parts would be too small to tell texts apart. There
    the hashes are the set's first n-grams: whichever of two similar sets' first parts
    ends earlier, all but the elements that it may lack lie in the other one.

    Otherwise, a set shows its parts twice, as cut for its own range of sizes and for the next.
    With ``spare`` more parts than sets can differ in, sets agree on a part that is not
    empty, unless both have too many empty ones. Such sets also show their first
    n-grams, of which similar ones share at least one.
    """
    n, found = len(grams), [np.empty(0, np.uint64)]
    if not n or percent == 100:
        return found[0], 1
    if percent < PARTS_FROM:
        lacking = n - _must_share(n, percent)
        smallest = _must_share(n, percent)  # size of a similar set
        spare = smallest - _must_share(smallest, percent)
        return grams[:lacking + (lacking + 3) // 4 + 1], min(smallest - spare, (spare + 3) // 4 + 1)
    bounds = _size_bounds(percent)
    own = bisect_right(bounds, n) - 1
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams), dtype=np.uint64)])
        for level in (own, own + 1):
            differ = 2 * (bounds[level + 1] - 1) * (100 - percent) // (100 + percent)
            if not differ:
                continue
            spare = 2 + differ // 8
            parts = differ + 1 + spare
            edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            cuts = np.concatenate([[0], np.searchsorted(grams, edges), [n]])
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            found.append(mix((sums[cuts[full + 1]] - sums[cuts[full]]) ^ mix(full.astype(np.uint64) + np.uint64(level << 40))))
            if parts - len(full) > spare:
                found.append(mix(grams[:n - _must_share(n, percent) + 1] ^ np.uint64(level + 1)))
    return np.concatenate(found), 1


def _pack(grams: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, which keep the order."""
    return np.ascontiguousarray(grams.astype("<u8")[:, None].view(np.uint8)[:, 2:]).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


class Trie:
    """Sets in one global order, joined while they are inserted.

    ``add`` links a set to the earlier ones, one link for each component that it
    joins. Branches whose members are all in the set's own component are skipped.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.parent: list[int] = []
        self.sizes: list[int] = []
        self.root: dict[int, list] = {}
        self.leading: dict[int, array] = {}
        self.branch: list[int] = []
        self.least: list[int] = []

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def add(self, grams: np.ndarray) -> list[int]:
        me = len(self.parent)
        self.parent.append(me)
        self.sizes.append(len(grams))
        links: list[int] = []
        # similar sets share many of their first elements: only branches with such a set matter
        spare = len(grams) - _must_share(len(grams), self.percent)
        first = grams[:2 * spare + 1].tolist()
        least = len(first) - spare
        found = [np.frombuffer(self.leading[g], np.int64) for g in first if g in self.leading]
        shared = np.bincount(np.concatenate([np.empty(0, np.int64), *found]), minlength=me)
        del found  # the arrays can grow again
        enough = np.flatnonzero(shared >= np.minimum(self.least, least)) if me else []
        self._probe(grams, me, links, {self.branch[m] for m in enough})
        self._insert(grams, me)
        self.branch.append(first[0])
        self.least.append(least)
        for gram in first:
            self.leading.setdefault(gram, array("q")).append(me)
        return links

    # a node: [segment, children, ends here, one member, several components?, least size, largest size]
    def _probe(self, grams: np.ndarray, me: int, links: list[int], branches: set[int]) -> None:
        size, percent = len(grams), self.percent
        stack = [(node, 0, 0) for node in map(self.root.__getitem__, branches)]
        while stack:
            node, shared, before = stack.pop()
            segment, children, ends, member, mixed, least, largest = node
            if not mixed and self.find(member) == self.find(me):
                continue
            at = np.searchsorted(grams, segment)
            shared += int(np.count_nonzero(grams[np.minimum(at, size - 1)] == segment))
            before += len(segment)
            used = int(np.searchsorted(grams, segment[-1], side="right"))
            # of two sets of sizes a and b, similar ones share percent * (a + b) / (100 + percent)
            possible = shared + min(size - used, largest - before)
            if possible * (100 + percent) < percent * (size + max(least, possible)):
                continue
            for other in ends:
                if (shared * (100 + percent) >= percent * (size + self.sizes[other])
                        and self.find(other) != self.find(me)):
                    self.parent[self.find(me)] = self.find(other)
                    links.append(other)
            following = int(grams[used]) if used < size else None
            stack += [(c, shared, before) for first, c in children.items() if first != following]
            if following in children:  # the likeliest branch comes next
                stack.append((children[following], shared, before))

    def _insert(self, grams: np.ndarray, me: int) -> None:
        level, size = self.root, len(grams)
        while True:
            node = level.get(int(grams[0]))
            if node is None:
                level[int(grams[0])] = [grams, {}, [me], me, False, size, size]
                return
            segment = node[0]
            common = min(len(segment), len(grams))
            differ = np.flatnonzero(segment[:common] != grams[:common])
            common = int(differ[0]) if len(differ) else common
            if common < len(segment):  # split the node where the sets part
                rest = [segment[common:], *node[1:]]
                node[:3] = [segment[:common], {int(rest[0][0]): rest}, []]
            node[4] = node[4] or self.find(node[3]) != self.find(me)
            node[5], node[6] = min(node[5], size), max(node[6], size)
            grams, level = grams[common:], node[1]
            if not len(grams):
                node[2] = [*node[2], me]
                return


def _links_within(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the similar sets of each group of ``keys``."""

    def join(group: pa.Table) -> pa.Table:
        trie, nodes, a, b = Trie(percent), [], [], []
        order = np.lexsort([group["node"].to_numpy(), group["n"].to_numpy()])
        for i in order.tolist():
            node = group["node"][i].as_py()
            if nodes and node == nodes[-1]:
                continue
            nodes.append(node)
            for other in trie.add(_unpack(group["grams"][i].as_py())):
                a.append(node)
                b.append(nodes[other])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.select(*keys, "node", "n", "grams").groupBy(*keys).applyInArrow(join, "a long, b long")


def _in_pairs(groups: DataFrame, block: int) -> DataFrame:
    """Deal out the sets (``node``) of each group (``mark``, with its ``members``) in blocks,
    of which any two meet in one place."""
    dealt = groups.withColumn("blocks", F.expr(f"int(ceil(members / {block}))")).withColumn(
        "own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    return dealt.select("mark", "node", "own", F.explode(others).alias("other")).select(
        "mark", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _links_in_large_areas(sets: DataFrame, meeting: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between sets of which too many are connected for one group.

    First each set meets the leader that it shares most signatures with, which joins
    most copies of one text. Then those signatures are compared whose sets are still
    apart. Groups beyond ``block`` are dealt out to several tasks in both steps."""
    nearest = (meeting.groupBy("node", "leader").agg(F.count("*").alias("marks"))
               .groupBy("node").agg(F.max(F.struct("marks", "leader")).getField("leader").alias("leader")))
    around = nearest.unionByName(nearest.select(F.col("leader").alias("node"), "leader")).distinct().checkpoint()
    parts = around.groupBy("leader").agg(F.expr(f"int(ceil(count(*) / {block}))").alias("parts"))
    places = around.join(parts, "leader").withColumn("part", F.explode(  # each part has the leader
        F.when(F.col("node") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("node"), "parts").cast("int"))))).select("node", "leader", "part")
    links = _links_within(sets.join(places, "node"), ["leader", "part"], percent).checkpoint()

    labelled = (meeting.select("mark", "node").join(connected_components(links), "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    undecided = (labelled.groupBy("mark").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                              F.count("*").alias("members"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
                 .where("low != high").groupBy("members", "who").agg(F.min("mark").alias("mark")).select("mark", "members"))  # equal groups once
    places = _in_pairs(meeting.select("mark", "node").join(undecided, "mark"), block)
    late = _links_within(sets.join(places, "node"), ["mark", "i", "j"], percent)
    return links.unionByName(late).checkpoint()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Return ``id_col, n_shingles, component_id`` for every row.

    Texts are lower-cased (A-Z) and split at ASCII white space. A text's set holds its
    distinct runs of ``words`` words, or the whole sequence if it has fewer. Two texts
    are linked when ``100 * intersection >= percent * union``; ``component_id`` is the
    smallest id that links reach, the row's own included. The result is exact but for
    hashes standing for n-grams (48 bits) and sets (64 bits).

    Null, empty and blank texts have no n-grams and no link. Equal sets are one class,
    however many rows it has, and are compared once. Repeated rows are all returned.
    Rows without an id take no part. Other columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind, id_type = source.schema["id"].dataType.simpleString(), to_arrow_type(source.schema["id"].dataType)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for ids, texts in pieces(batches):
            sets = list(ngram_sets(texts, words))
            nodes = [_fingerprint(s) for s in sets]
            shown, least = [], []
            for node, grams in zip(nodes, sets, strict=True):  # of equal sets in a task, one shows its signatures
                marks, enough = signatures(grams[:0] if node in seen else grams, percent)
                shown.append(_signed(marks >> np.uint64(16)))  # 48 bits tell them apart and take less room
                least.append(enough)
                seen.add(node)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, id_type), "n": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array(nodes, pa.int64()), "least": pa.array(least, pa.int64()), "shown": pa.array(shown, pa.list_(pa.int64()))})

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in pieces(batches):
            sets = list(ngram_sets(texts, words))
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([_fingerprint(s) for s in sets], pa.int64()),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "grams": pa.array([_pack(s) for s in sets], pa.binary())})

    rows = source.mapInArrow(sketch, f"id {kind}, n long, node long, least long, shown array<long>").checkpoint()

    # signatures that different sets show, and the sets that share enough of them. Without
    # its commonest ones but for ``least`` - 1, a set still has one in common with similar sets
    # (one shuffle by signature serves the counts and the join, if both read equal rows: hence the filter)
    shown = rows.where("node is not null").select("node", F.explode("shown").alias("mark")).repartition("mark")
    shared = (shown.groupBy("mark").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("sets"))
              .where("low != high").select("mark", "sets"))
    rare_first = F.sort_array(F.collect_set(F.struct("sets", "mark")))
    needs = rows.groupBy("node").agg(F.max("n").alias("n"), F.max("least").alias("least"))
    marked = (shown.join(shared, "mark").groupBy("node").agg(rare_first.alias("marks")).join(needs, "node").where(F.size("marks") >= F.col("least"))
              .select("node", "n", F.explode(F.slice("marks", F.lit(1), (F.size("marks") - F.col("least") + 1).cast("int"))["mark"]).alias("mark")))
    if percent < PARTS_FROM:  # single n-grams tie many texts: keep those of unlike sizes apart
        size = F.floor(F.log("n") * (0.999999 / -math.log(percent / 100)))
        marked = marked.withColumn("size", F.explode(F.array(size, size + 1))).withColumn("mark", F.xxhash64("mark", "size"))
    marked = marked.select("node", "mark").checkpoint()
    leaders = (marked.groupBy("mark").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader != last").select("mark", "leader"))
    meeting = marked.join(leaders, "mark").checkpoint()  # all sets with a signature meet the smallest one

    # sets that signatures connect, however indirectly, are an area; most areas are one group
    areas = connected_components(meeting.select("node", "leader")).withColumnRenamed("component", "area")
    members = areas.groupBy("area").agg(F.count("*").alias("members"))
    areas = areas.join(members, "area").checkpoint()
    small = _in_pairs(areas.where(F.col("members") <= block * AREA_BLOCKS).withColumnRenamed("area", "mark"), block)
    large = areas.where(F.col("members") > block * AREA_BLOCKS).select("node")

    # complete sets of those texts only, from one text for each set
    wanted = rows.select("id", "node").join(areas.select("node"), "node").groupBy("node").agg(F.min("id").alias("id"))
    wanted = wanted.select("id").distinct().checkpoint()
    sets = (split_by_keys(source, "id", wanted)[0].join(wanted, "id").select(F.lit(0), "text")
            .mapInArrow(complete, "node long, n long, grams binary").checkpoint())
    links = _links_within(sets.join(small, "node"), ["mark", "i", "j"], percent).checkpoint()
    if not large.isEmpty():
        links = links.unionByName(_links_in_large_areas(sets, meeting.join(large, "node", "left_semi"), percent, block))

    component = connected_components(links)
    named = (rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id")).join(component, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    by_class = named.join(smallest, "component").select("node", "component_id")
    return rows.select("id", "n", "node").join(by_class, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
