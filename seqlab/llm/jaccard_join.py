"""Exact similarity join of documents on their word shingles, with signature trees.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; links make components.  The work runs in steps:

1. Documents with the same set count once.
2. Two linked sets share at least one of their rarest shingles (prefix
   filtering), so every such shingle makes a bucket.  A document with too many
   shingles of its own can't link and drops out.  The members of a bucket join the
   group of its smallest set; members of many common buckets meet in one group,
   and no pairs are written out.  Frequent shingles are known from a count over all
   documents and come last; any fixed order gives the same links.
3. Each group is joined with a signature tree.  Its nodes hold OR-combined token
   bitmaps and size ranges; a dual traversal drops node pairs whose largest
   possible overlap cannot make a link, and pairs already connected.
4. A group too large for one task lies in several blocks.  A few members stand
   in all of them, which connects most of the group; members still outside its main
   component are then compared with every block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.llm.textarrays import LOWER, WHITESPACE, distinct, run_hashes, slices, utf8, word_bounds, word_hashes
from seqlab.operators.graph import connected_components
from seqlab.session import checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 75
BLOCK_ROWS = 64

#: At most this many shingles can be listed as frequent, as each must make up its share of all.
_MOST_FREQUENT = 2_000_000
_LEAST_FREQUENT = 32
_COUNTED_AT_ONCE = 4_000_000
_SMALL_LIST = 1_000_000


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text of fewer words is one shingle, one without words none."""
    data, offsets = utf8(column)
    for a, b in slices(offsets):
        part = LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, first = word_bounds(part, offsets[a:b + 1] - offsets[a], WHITESPACE)
        words = word_hashes(part, starts, ends)
        runs = run_hashes(words, size)
        for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield distinct(runs[i:j - size + 1]) if j - i >= size else run_hashes(words[i:j], j - i) if j > i else words[:0]


def _frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand in many documents, and their counts by powers of two.

    Tasks leave out shingles they meet once or twice, so counts are a little low.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        total = room = 0

        def repeated() -> pa.RecordBatch:
            values = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
            begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
            times = np.diff(begins, append=len(values))
            return pa.RecordBatch.from_arrays([pa.array(values[begins[times > 2]].view(np.int64)), pa.array(times[times > 2])], names=["shingle", "times"])

        for batch in batches:
            for own in shingle_sets(batch.column(0), size):
                held.append(own)
                total, room = total + len(own), room + len(own)
                if room >= _COUNTED_AT_ONCE:
                    yield repeated()
                    held.clear()
                    room = 0
        yield repeated()
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total])], names=["shingle", "times"])

    counts = texts.mapInArrow(count, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times"))
    counts = counts.where(F.col("shingle").isNull() | (F.col("times") >= _LEAST_FREQUENT)).checkpoint()
    total = counts.where(F.col("shingle").isNull()).agg(F.max("times")).first()[0] or 0
    found = counts.where(F.col("shingle").isNotNull() & (F.col("times") >= total // _MOST_FREQUENT)).orderBy("shingle").toArrow()
    keys = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.floor(np.log2(found["times"].to_numpy()[order] + 1.0)).astype(np.uint64)


def _sketches(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray], size: int, percent: int) -> DataFrame:
    """Per document the size and a digest of its set, and its rarest shingles; linked sets share one up to ``edge``."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        maybe = np.zeros(1 << 20, bool)
        maybe[known >> np.uint64(44)] = True
        for batch in batches:
            sizes, digests, prefixes, edges = [], [], [], []
            for own in shingle_sets(batch.column(1), size):
                sizes.append(len(own))
                digests.append(blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                rank = own >> np.uint64(6)  # the upper bits are free for the frequency
                if len(known):
                    at = np.flatnonzero(maybe[own >> np.uint64(44)])
                    place = np.minimum(np.searchsorted(known, own[at]), len(known) - 1)
                    hit = known[place] == own[at]
                    rank[at[hit]] |= weights[place[hit]] << np.uint64(58)
                #: Linked sets share one of ``needed``; a quarter more tells which documents can't link.
                needed = len(own) - -(-percent * len(own) // 100) + 1
                count = min(len(own), 5 * needed // 4 + 2)
                prefixes.append(np.partition(rank, [needed - 1, count - 1])[:count] if count else rank)
                edges.append(int(prefixes[-1][needed - 1]) if count else None)
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
            keys = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys)), pa.array(edges, pa.int64())],
                                             names=["doc_id", "n_shingles", "digest", "keys", "edge"])

    return documents.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, edge bigint")


def _short_list(ids: DataFrame) -> DataFrame:
    """Marks distinct ids for broadcasting if they are few enough; else joins shuffle."""
    return F.broadcast(ids) if ids.count() <= _SMALL_LIST else ids


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key those whose key comes again; the last row of a batch waits for the next."""
    keys, docs, follows = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        keys, docs = np.concatenate([keys, batch.column(0).to_numpy()]), np.concatenate([docs, batch.column(1).to_numpy()])
        if len(keys) < 2:
            continue
        same = np.concatenate([[follows], keys[1:] == keys[:-1]])
        kept = same[:-1] | same[1:]
        yield pa.RecordBatch.from_arrays([pa.array(keys[:-1][kept]), pa.array(docs[:-1][kept])], names=["key", "doc_id"])
        keys, docs, follows = keys[-1:], docs[-1:], bool(same[-1])
    if follows:
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], names=["key", "doc_id"])


def _group_members(sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups, named by their ``leader``, with ``doc_id`` and ``n_shingles`` of all members; linked documents share one."""
    single = sketches.join(_short_list(sets.select(F.col("first_id").alias("doc_id")).distinct()), "doc_id", "left_semi")
    postings = single.select(F.explode("keys").alias("key"), "doc_id")
    shared = postings.repartition("key").sortWithinPartitions("key").mapInArrow(_repeated, "key bigint, doc_id bigint").checkpoint()
    #: A linked set has this many shingles in common with another; those of its own leave too few.
    own = F.max(F.size("keys")) - F.max("repeated")
    spare = F.max(F.col("n_shingles") - F.floor((percent * F.col("n_shingles") + 99) / 100))
    counts = shared.groupBy("doc_id").agg(F.count("*").alias("repeated"))
    able = single.join(counts, "doc_id").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("edge").alias("edge"), own.alias("own"), spare.alias("spare")).where("own <= spare")
    able = able.select("doc_id", "n_shingles", "edge").checkpoint()

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # key, size and leader of the row before
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, sizes, docs = (batch.column(k).to_numpy() for k in range(3))
            #: No link reaches over a gap in sizes.
            new = np.concatenate([[last is None or keys[0] != last[0] or 100 * last[1] < percent * sizes[0]],
                                  (keys[1:] != keys[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])])
            first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            lead = np.where(first >= 0, docs[first], last[2] if last else 0)
            last = keys[-1], sizes[-1], lead[-1]
            pairs = np.unique(np.stack([lead, docs], 1)[lead != docs], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["leader", "doc_id"])

    pairs = shared.join(able, "doc_id").where("key <= edge").select("key", "n_shingles", "doc_id").repartition("key").sortWithinPartitions(
        "key", "n_shingles", "doc_id").mapInArrow(leaders, "leader bigint, doc_id bigint").distinct().checkpoint()
    return pairs.unionByName(pairs.select("leader", F.col("leader").alias("doc_id")).distinct()).join(able.drop("edge"), "doc_id").checkpoint()


class _Joined:
    """Which members of a block are known to be connected (union-find)."""

    def __init__(self, labels: list) -> None:
        first: dict = {}
        self.parent = [first.setdefault(label, k) for k, label in enumerate(labels)]

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return k


class SignatureTree:
    """Sets in order of size under nodes with a bitmap of all tokens below, and the range of sizes.

    ``excess`` is how many tokens a set below has more than bits, because tokens share bits.
    """

    FANOUT = 8

    def __init__(self, sets: list[np.ndarray], names: list[int], bits: int) -> None:
        order = sorted(range(len(sets)), key=lambda k: (len(sets[k]), names[k]))
        self.sets, self.names = [sets[k] for k in order], [names[k] for k in order]
        sizes = np.array([len(s) for s in self.sets])
        maps = np.zeros((len(sets), bits), bool)
        for row, own in zip(maps, self.sets, strict=True):
            row[(own & np.uint64(bits - 1)).astype(np.int64)] = True
        packed = np.packbits(maps, axis=1).view(np.uint64)
        self.levels = [(packed, sizes, sizes, sizes - maps.sum(1))]
        while len(self.levels[-1][1]) > 1:
            self.grow()

    def grow(self) -> None:
        tokens, low, high, excess = self.levels[-1]
        begins = np.arange(0, len(low), self.FANOUT)
        self.levels.append((np.bitwise_or.reduceat(tokens, begins, axis=0), np.minimum.reduceat(low, begins),
                            np.maximum.reduceat(high, begins), np.maximum.reduceat(excess, begins)))

    def candidates(self, other: SignatureTree, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of sets whose bounds allow a link; with itself each pair comes once."""
        while len(self.levels) < len(other.levels):
            self.grow()
        while len(other.levels) < len(self.levels):
            other.grow()
        open_ = [(len(self.levels) - 1, 0, 0)]
        while open_:
            level, i, j = open_.pop()
            if level == 0:
                yield i, j
                continue
            mine, theirs = ([x[k * self.FANOUT:(k + 1) * self.FANOUT] for x in tree.levels[level - 1]] for tree, k in ((self, i), (other, j)))
            common = np.bitwise_count(mine[0][:, None] & theirs[0][None]).sum(2, dtype=np.int64)
            most = np.minimum(common + np.minimum.outer(mine[3], theirs[3]), np.minimum.outer(mine[2], theirs[2]))
            for a, b in np.argwhere(most * (100 + percent) >= percent * np.add.outer(mine[1], theirs[1])).tolist():
                a, b = i * self.FANOUT + a, j * self.FANOUT + b
                if self is not other or a < b or a == b and level > 1:
                    open_.append((level - 1, a, b))


def join_sets(sets: list[np.ndarray], labels: list, percent: int, probes: list[bool] | None = None) -> list[tuple[int, int]]:
    """Links that connect the sets as all their links would; with ``probes``, only links between probes and the others.

    Sets with equal labels are taken as connected already.
    """
    names = list(range(len(sets)))
    bits = 1 << max(9, (8 * max(map(len, sets))).bit_length() if sets else 9)
    bits = min(bits, 1 << 17)
    if probes is None:
        left = right = SignatureTree(sets, names, bits)
    else:
        left, right = (SignatureTree([sets[k] for k in part], part, bits) for part in ([k for k in names if probes[k]], [k for k in names if not probes[k]]))
        if not left.sets or not right.sets:
            return []
    joined, links = _Joined(labels), []
    for i, j in left.candidates(right, percent):
        a, b = joined.root(left.names[i]), joined.root(right.names[j])
        if a != b:
            x, y = left.sets[i], right.sets[j]
            place = np.minimum(np.searchsorted(y, x), len(y) - 1)
            both = int(np.count_nonzero(y[place] == x))
            if 100 * both >= percent * (len(x) + len(y) - both):
                joined.parent[b] = a
                links.append((left.names[i], right.names[j]))
    return links


def _join_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Links within every (``leader``, ``block``) of rows with ``doc_id``, ``shingles``, ``label`` and ``probe``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def links() -> pa.RecordBatch:
            found = join_sets([np.frombuffer(r[3], np.uint64) for r in held], [r[4] for r in held], percent,
                              [r[5] for r in held] if held[0][5] is not None else None)
            return pa.RecordBatch.from_arrays([pa.array([held[p[k]][2] for p in found], pa.int64()) for k in range(2)], names=["u", "v"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0][:2] != row[:2]:
                    yield links()
                    held.clear()
                held.append(row)
        if held:
            yield links()

    return rows.select("leader", "block", "doc_id", "shingles", "label", "probe").repartition("leader", "block").sortWithinPartitions(
        "leader", "block", "doc_id").mapInArrow(run, "u bigint, v bigint")


def _in_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Members with their block and their group's number of blocks; ``anchor`` marks those that stand in every block."""
    by_hash: list[Callable] = [lambda k=k: F.min(F.struct(F.xxhash64("doc_id", F.lit(k)), "doc_id"))["doc_id"] for k in range(4)]
    #: Very long documents fill a block sooner.
    groups = members.groupBy("leader").agg(
        F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum("n_shingles") / (block_rows * 50_000))).cast("int").alias("blocks"),
        F.array(F.first("leader"), *(f() for f in by_hash)).alias("anchors"))
    return members.join(groups, "leader").withColumns({
        "block": F.pmod(F.xxhash64("doc_id", F.lit(99)), F.col("blocks")).cast("int"), "anchor": F.array_contains("anchors", F.col("doc_id"))}).drop("anchors")


def _with_sets(rows: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """``rows`` with the shingles of their documents.  Few rows are broadcast, so that no sets are shuffled for it."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):  # sets take more room than texts
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), size)], pa.binary())], names=["doc_id", "shingles"])

    rows = rows.checkpoint()
    wanted = documents.join(_short_list(rows.select("doc_id").distinct()), "doc_id", "left_semi")
    return wanted.mapInArrow(hashed, "doc_id bigint, shingles binary").where(F.octet_length("shingles") > 0).join(_short_list(rows), "doc_id")


def _links(documents: DataFrame, sketches: DataFrame, sets: DataFrame, size: int, percent: int, block_rows: int) -> DataFrame:
    """Enough links (``u``, ``v``) between documents of different sets to connect all that are linked."""
    members = _in_blocks(_group_members(sketches, sets, percent), block_rows).checkpoint()
    everywhere = F.when(F.col("anchor"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    placed = members.withColumns({"block": F.explode(everywhere), "label": F.col("doc_id"), "probe": F.lit(None).cast("boolean")})
    links = _join_blocks(_with_sets(placed, documents, size), percent).checkpoint()

    crowded = members.where("blocks > 1")
    if crowded.isEmpty():
        return links
    labels = connected_components(links).withColumnRenamed("node", "doc_id").checkpoint()
    crowded = crowded.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")).checkpoint()
    main = crowded.groupBy("leader", "label").count().groupBy("leader").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    crowded = crowded.join(main, "leader")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block"))
    probes = crowded.where("label <> main").withColumns({"block": F.explode(others), "probe": F.lit(True)})
    known = labels.select(F.col("label").alias("u"), F.col("doc_id").alias("v"))
    return known.unionByName(_join_blocks(_with_sets(crowded.withColumn("probe", F.lit(False)).unionByName(probes), documents, size), percent))


def near_duplicate_components(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS, block_rows: int = BLOCK_ROWS,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it reaches by links.

    Texts without words, null ones too, link with nothing.  Rows with the same id are one document with several texts.
    A row without an id joins its exact copies only, and else has no component.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = _sketches(texts, _frequent_shingles(texts.select("text"), size), size, percent).checkpoint()
    rows = sketches.drop("keys", "edge")
    sets = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(_links(texts, sketches, sets, size, percent, block_rows))
    classes = sets.join(labels, F.col("first_id") == F.col("node"), "left").select("digest", F.coalesce("label", "first_id").alias("component_id"))
    return rows.where("n_shingles > 0").join(classes, "digest").select("doc_id", "n_shingles", "component_id").unionByName(
        rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row of every component; all columns stay.

    Rows are told apart by their own number, which is written to the checkpoint
    folder first.  So different texts with one id both stay, and copies without
    an id are reduced to one.  Rows without words all stay.
    """
    spark, number = documents.sparkSession, "_row_number"
    folder = f"{checkpoint_dir(spark)}/numbered-{uuid4().hex}"
    documents.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    components = near_duplicate_components(numbered, percent, size, id_col=number)
    later = components.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(number))
    return numbered.join(later, number, "left_anti").select(*documents.columns)
