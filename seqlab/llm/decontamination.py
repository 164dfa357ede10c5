"""Finds benchmark passages in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case ASCII letters, digits and longer characters
with single spaces between words.  The automaton holds every run of
``window`` consecutive words of every benchmark item (an item of fewer words
is one run), reads each document once, and its matches are mapped back to
word numbers and character offsets of the original text.

The benchmark is small next to the corpus, but that is checked: items are
dealt to as many automata of at most ``automaton_chars`` characters as they
need, and the documents are read once for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqlab.llm.textarrays import LOWER, NOT_ALPHANUMERIC, slices, utf8, word_bounds
from seqlab.session import checkpoint_dir

WINDOW = 13
AUTOMATON_CHARS = 4_000_000

_SPAN = "array<struct<start:bigint,end:bigint>>"
_MATCH = f"n_words bigint, hits array<struct<first:bigint,last:bigint>>, spans {_SPAN}, items array<string>"


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all rows joined by single spaces, a line end round each row.

    One character stands for one UTF-8 byte.  Also returns each word's place in
    that string, its start and end in ``data``, and the first word of each row.
    """
    starts, ends, first = word_bounds(data, offsets, NOT_ALPHANUMERIC)
    rows = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    widths = ends - starts
    #: A row opens with " " and closes with " \n"; each word but the first follows a space.
    place = np.cumsum(widths + 1) - widths + 2 * rows
    out = np.full(int(widths.sum()) + len(starts) + 2 * len(offsets), 0x20, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    letters = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    out[np.arange(len(letters)) + np.repeat(place - (np.cumsum(widths) - widths), widths)] = LOWER[data[letters]]
    turns = np.flatnonzero(np.diff(rows)) + 1
    out[place[turns] - 2] = 0x0A
    return out.tobytes().decode("latin-1"), place, starts, ends, first


def item_windows(items: list[tuple[object, str | None]], window: int = WINDOW) -> dict[str, tuple[int, tuple[str, ...]]]:
    """Each distinct run of words, as the automaton reads it, with its length and the items that hold it."""
    found: dict[str, set[str]] = defaultdict(set)
    lengths: dict[str, int] = {}
    for item_id, text in items:
        data = np.frombuffer((text or "").encode(), np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)
        words = [LOWER[data[a:b]].tobytes().decode("latin-1") for a, b in zip(starts, ends, strict=True)]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i:i + window]
            key = f" {' '.join(run)} "
            found[key].add(str(item_id))
            lengths[key] = len(run)
    return {key: (lengths[key], tuple(sorted(ids))) for key, ids in found.items()}


@lru_cache(maxsize=1)
def _automaton(windows: tuple[tuple[str, tuple[int, tuple[str, ...]]], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for key, value in windows:
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def _scan(data: np.ndarray, offsets: np.ndarray, automaton: ahocorasick.Automaton) -> Iterator[dict]:
    """For each row the merged runs of hit words, their character spans and the items found."""
    base, offsets = offsets[0], offsets - offsets[0]
    data = data[base:base + offsets[-1]]
    text, place, starts, ends, first = normalise(data, offsets)
    hits: dict[int, list[tuple[int, int, tuple[str, ...]]]] = defaultdict(list)
    found = list(automaton.iter(text)) if len(automaton) else []
    last_words = np.searchsorted(place, [end for end, _ in found], side="left") - 1
    rows = np.searchsorted(first, last_words, side="right") - 1
    for row, last, (_, (length, ids)) in zip(rows.tolist(), last_words.tolist(), found, strict=True):
        hits[row].append((last - length + 1, last, ids))
    for row in range(len(offsets) - 1):
        runs: list[list[int]] = []
        for a, b, _ in sorted(hits[row]) if row in hits else ():
            if runs and a <= runs[-1][1] + 1:
                runs[-1][1] = max(runs[-1][1], b)
            else:
                runs.append([a, b])
        spans = []
        if runs:
            begun = (data[offsets[row]:offsets[row + 1]] & 0xC0) != 0x80  # first bytes of characters
            chars = np.concatenate([[0], np.cumsum(begun)])
            spans = [{"start": int(chars[starts[a] - offsets[row]]), "end": int(chars[ends[b] - offsets[row]])} for a, b in runs]
        yield {"n_words": int(first[row + 1] - first[row]), "spans": spans,
               "hits": [{"first": int(a - first[row]), "last": int(b - first[row])} for a, b in runs],
               "items": sorted({i for *_, ids in hits.get(row, ()) for i in ids})}


def _shards(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list[tuple[object, str | None]]]:
    """Items in groups whose windows hold at most about ``limit`` characters."""
    size = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    count = -(-size * WINDOW // limit) or 1
    for k in range(count):
        part = benchmark.where(F.pmod(F.xxhash64(item_col, text_col), F.lit(count)) == k)
        yield [tuple(row) for row in part.select(item_col, text_col).collect()]


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       automaton_chars: int = AUTOMATON_CHARS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    ``n_words`` counts its words, ``hits`` are merged runs of hit word numbers,
    ``spans`` the same as character offsets of the original text (ends
    excluded), ``items`` the sorted ids of the items found.  ``keep`` names
    further columns to carry along.  A null text has no words; repeated
    documents are reported each; an empty benchmark hits nothing.
    """
    carried = [id_col, *keep]
    frame = documents.select(*carried, F.col(text_col).alias("_text"))
    schema = frame.drop("_text").schema
    for field in documents.sparkSession.createDataFrame([], _MATCH).schema:
        schema = schema.add(field)
    scans = []
    for items in _shards(benchmark, item_col, item_text_col, automaton_chars):
        windows = tuple(sorted(item_windows(items, window).items()))
        shared = documents.sparkSession.sparkContext.broadcast(windows)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared.value)
            kind = pa.schema([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                              ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
            for batch in batches:
                data, offsets = utf8(batch.column(batch.num_columns - 1))
                for a, b in slices(offsets):
                    found = pa.Table.from_pylist(list(_scan(data, offsets[a:b + 1], automaton)), kind).combine_chunks().to_batches()[0]
                    rows = batch.slice(a, b - a)
                    yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *found.columns], names=[*rows.schema.names[:-1], *kind.names])

        scans.append(scan)
    if len(scans) == 1:
        return frame.mapInArrow(scans[0], schema)
    return _combined(frame, scans, schema)


def _combined(frame: DataFrame, scans: list, schema: StructType) -> DataFrame:
    """The results of several automata, put together for each document."""
    checkpoint_dir(frame.sparkSession)
    frame = frame.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    found = None
    for scan in scans:
        one = frame.select("_row", "_text").mapInArrow(
            scan, "_row bigint, " + _MATCH)
        found = one if found is None else found.unionByName(one)
    run = F.zip_with("hits", "spans", lambda hit, span: F.struct(*(hit[c].alias(c) for c in ("first", "last")), *(span[c].alias(c) for c in ("start", "end"))))
    merged = found.withColumn("runs", run).groupBy("_row").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("runs")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    ends = lambda low, high: F.transform("runs", lambda r: F.struct(r[low].alias(low), r[high].alias(high)))
    merged = merged.withColumn("runs", _merge_runs("runs")).withColumns({"hits": ends("first", "last"), "spans": ends("start", "end")})
    return frame.drop("_text").join(merged, "_row").select(*schema.names)


def _merge_runs(name: str):
    """Runs of an array column whose words overlap or adjoin joined into one each, with their characters."""
    def step(done, run):
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (run["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(run)))
    ordered = F.array_sort(F.col(name))
    return F.aggregate(ordered, F.slice(ordered, 1, 0), step)


def hit_words(hits: str = "hits"):
    """Number of words inside the runs of ``hits``."""
    return F.aggregate(hits, F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"] + 1)


def is_contaminated(n_hit: str, n_words: str):
    """Whether hit words make up at least a twentieth of the document."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which benchmark passages make up less than a twentieth; all columns stay."""
    columns = documents.columns
    packed = documents.select(F.struct("*").alias("_document"), F.col("text").alias("text"))
    found = find_contamination(packed, benchmark, id_col="_document").withColumn("_hit", hit_words())
    return found.where(~is_contaminated("_hit", "n_words")).select(*(F.col("_document")[c].alias(c) for c in columns))
