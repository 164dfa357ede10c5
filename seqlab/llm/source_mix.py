"""Mixes sources in given proportions by repeating or leaving out whole documents.

Each source gets a budget of words: its weight's share of the whole, but at most
``MOST_REPEATS`` times what it holds.  As many whole passes over the source as
fit are taken; what is left of the budget is a subset-sum problem over document
lengths.  Documents are counted by exact length.  Most of the rest is spread
over all lengths alike, so the mix keeps their distribution, and the last
``FITTED_WORDS`` words or so are fitted by bounded-knapsack dynamic programming
over the lengths still available.  Which documents of a length are taken
depends on a seeded hash of their ids.

Only counts by length reach the fitting tasks.  A source with N words has at
most the square root of 2N different lengths, so these counts stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.operators.ordering import number_rows
from seqlab.session import checkpoint_dir

MOST_REPEATS = 3
#: Words of each budget that are left to the dynamic programme.
FITTED_WORDS = 1 << 14
#: Documents of one length are joined with their number in groups of this many.
_GROUP_ROWS = 10_000


def fit_lengths(lengths: Sequence[int], available: Sequence[int], budget: int) -> dict[int, int]:
    """How many documents of each length to take, so that their words come closest to ``budget``.

    Sums up to twice the budget are tried; of two equally close ones the smaller is taken.
    ``reached`` has a bit for every sum, ``by`` the length that reached it first.
    """
    mask = (1 << 2 * budget + 1) - 1
    reached = 1
    by = np.zeros(2 * budget + 1, np.int64)
    for length, count in sorted(zip(lengths, available, strict=True)):
        if reached >> budget & 1 or length > 2 * budget:
            break
        before = step = reached
        for _ in range(count):
            step = step << length & mask & ~reached
            if not step:
                break
            reached |= step
        bits = np.frombuffer((reached & ~before).to_bytes(2 * budget // 8 + 1, "little"), np.uint8)
        by[np.flatnonzero(np.unpackbits(bits, bitorder="little")[:len(by)])] = length
    sums = np.flatnonzero(np.append(0, by[1:]) > 0)
    total = min([0, *sums.tolist()], key=lambda s: (abs(s - budget), s))
    taken: dict[int, int] = {}
    while total:
        length = int(by[total])
        taken[length] = taken.get(length, 0) + 1
        total -= length
    return taken


def plan_lengths(lengths: Sequence[int], documents: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take for a budget below the sum of all.

    From the longest down, each length takes the part of its words that the
    budget is of all words, rounded so that the words taken so far keep up with it.
    """
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    whole = sum(n * d for n, d in zip(lengths, documents, strict=True))
    spread = max(0, budget - FITTED_WORDS)
    taken = [0] * len(lengths)
    passed = words = 0
    for i in order:
        passed += lengths[i] * documents[i]
        taken[i] = min(documents[i], max(0, (spread * passed // whole - words) // lengths[i]))
        words += taken[i] * lengths[i]
    for i in order:  # what whole documents left over, while it is too much to fit
        if budget - words > 2 * FITTED_WORDS:
            more = min(documents[i] - taken[i], (budget - words) // lengths[i])
            taken[i] += more
            words += more * lengths[i]
    rest = min(budget - words, 2 * FITTED_WORDS)
    fitted = fit_lengths(lengths, [d - t for d, t in zip(documents, taken, strict=True)], rest)
    return [t + fitted.get(n, 0) for n, t in zip(lengths, taken, strict=True)]


def source_targets(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Add ``target`` to the sources (``source``, ``source_size``).

    Sources take the weights in turn, in order of their bytes with null last.
    Together the targets make up all words.  A target stops at ``MOST_REPEATS``
    times its source's size; the others share the excess by weight, until none is above.
    """
    keyed = sources.withColumn("_all", F.lit(0)).withColumn("_null", F.col("source").isNull())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("_number") - 1) % len(weights) + 1).cast("int"))
    weighted = number_rows(keyed, ["_all"], ["_null", "source"], out="_number").withColumn("_weight", weight.cast("bigint"))
    limit = F.col("source_size") * MOST_REPEATS
    words, shares, rate = None, None, 0.0
    while True:  # the rate per weight rises until it leaves no further source above its limit
        full = limit <= F.col("_weight") * rate
        left = weighted.agg(F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
                            F.sum(F.when(~full, F.col("_weight")))).first()
        if (words, shares) == tuple(left) or not left[1]:
            return weighted.withColumn("target", F.when(full, limit).otherwise(F.col("_weight") * rate).cast("double")) \
                .select("source", "source_size", "target")
        words, shares = left
        rate = words / shares


def _plan_source(table: pa.Table) -> pa.Table:
    """Copies of every document (``each``) and number of documents with one more (``extra``), by length."""
    lengths, documents = table["size"].to_pylist(), table["documents"].to_pylist()
    whole, target = table["source_size"][0].as_py(), table["target"][0].as_py()
    each = min(MOST_REPEATS, int(target // whole)) if whole else 0
    budget = round(target) - each * whole
    used = [i for i, n in enumerate(lengths) if n]
    extra = [0] * len(lengths)
    if each < MOST_REPEATS and budget > 0:
        planned = plan_lengths([lengths[i] for i in used], [documents[i] for i in used], budget)
        for i, n in zip(used, planned, strict=True):
            extra[i] = n
    return table.append_column("each", pa.repeat(pa.scalar(each, pa.int64()), len(table))).append_column("extra", pa.array(extra, pa.int64()))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 1) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``size`` counts words between white space (null and empty texts: 0) and
    ``taken`` the words that the mix takes from the document: 0 to ``MOST_REPEATS``
    times its size.  The same documents and seed always give the same mix.
    Repeated rows count as documents of their own; null is a source of its own.
    """
    checkpoint_dir(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = documents.select("doc_id", "source", size.alias("size")) \
        .withColumn("_pick", F.xxhash64("doc_id", F.lit(seed)))
    numbered = number_rows(sized, ["source", "size"], ["_pick", "doc_id"], out="_number")
    lengths = numbered.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")).checkpoint(eager=True)
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = source_targets(sources, weights).withColumnRenamed("source", "_source")
    known = lengths.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    planned = known.groupBy("source").applyInArrow(
        _plan_source, "source string, size bigint, documents bigint, source_size bigint, target double, each bigint, extra bigint")
    # Documents of one length may be a third of all: they meet their plan in groups.
    group = F.expr(f"_number div {_GROUP_ROWS}")
    plan = planned.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", "each", "extra",
                          F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"documents div {_GROUP_ROWS}"))).alias("_of"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (group == F.col("_of"))
    copies = F.col("each") + (F.col("_number") <= F.col("extra")).cast("bigint")
    return numbered.join(plan, same).select("doc_id", "source", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))
