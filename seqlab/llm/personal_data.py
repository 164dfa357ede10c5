"""Finds personal data in texts: fixed kinds by form, further identifiers by context.

E-mail and IP addresses, card and phone numbers are found by their form.  These
seeds, and long random strings such as keys and hashes, teach the contexts in
which identifiers stand: the one or two words before a seed form a lexical
pattern.  Patterns and the strings that follow them make a bipartite graph,
scored in turns: a pattern is as sure as the share of its occurrences that lead
to sure instances, an instance as sure as the patterns learnt so far that lead
to it.  The turns go on until no further pattern passes the threshold.  The
patterns then find identifiers of no known form.  A random string is reported
only after a learnt pattern: alone it may be a harmless checksum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.llm.textarrays import LOWER, NOT_ALPHANUMERIC, run_hashes, slices, utf8, word_bounds, word_hashes
from seqlab.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "id")
CONFIDENCE = 0.8
#: A pattern needs this many occurrences before identifiers.
LEAST_SUPPORT = 5
#: So many patterns are counted in one reading of the texts; more take further readings.
COUNTED_AT_ONCE = 1_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Possessive repeats and look-behinds keep every search linear; they match the same as the plain forms.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9._/-]*[A-Za-z0-9])?")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_CONTEXT = 60
#: Joins deal the rows of one pattern or string over this many keys.
_SALTS = 16

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Kind, start and end of all seeds, by kind and then by start; spans of different kinds may overlap."""
    out: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            out.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    if not _DIGITS.search(text):
        return out
    out += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m.group().replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            out.append(("card", m.start(), m.end()))
    if "+" in text:
        out += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m.group())) <= 15]
    return out


def _contexts(text: str, start: int) -> list[str]:
    """The last word and the last two words before ``start`` in the same line, in lower case."""
    width = _CONTEXT
    while True:
        before = text[max(0, start - width):start]
        line = before[before.rfind("\n") + 1:]
        words = list(_WORD.finditer(line))[-2:]
        # Words are whole if the line begins here or something stands before them.
        if len(line) < len(before) or start <= width or len(words) == 2 and words[0].start():
            break
        width *= 4
    found = [w.group().translate(_FOLD) for w in words]
    return [" ".join(found[k:]) for k in range(len(found))]


def _is_random(string: str) -> bool:
    """Whether a string looks like a key or hash: 20 letters and digits or more, well mixed."""
    plain = string.replace("-", "")
    digits = len(_DIGITS.findall(plain))
    return len(plain) >= 20 and plain.isalnum() and digits >= 5 and len(plain) - digits >= 5 and len(set(plain.lower())) >= 10


def _identifiers(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Strings of six or more characters with four digits or more that touch no span."""
    taken = sorted((a, b) for _, a, b in spans)
    k = end = 0
    while digit := _DIGITS.search(text, end):
        start = digit.start()
        while start > end and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._/-"):
            start -= 1
        while start < digit.start() and not text[start].isalnum():
            start += 1
        found = _IDENTIFIER.match(text, start)
        end = found.end()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            end = max(end, taken[k][1])
        elif end - start >= 6 and len(_DIGITS.findall(found.group())) >= 4:
            yield start, end


def _edges(texts: DataFrame) -> DataFrame:
    """How often each context leads to each string, known by its digest, and whether the string is a seed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                text = value.as_py() or ""
                spans = base_spans(text)
                found = [(a, b, True) for _, a, b in spans] + [(a, b, _is_random(text[a:b])) for a, b in _identifiers(text, spans)]
                for a, b, seed in found:
                    instance = blake2b(text[a:b].encode(), digest_size=16).digest()
                    rows += [(pattern, instance, seed) for pattern in _contexts(text, a)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.binary(), pa.bool_()))],
                                             names=["pattern", "instance", "seed"])

    found = texts.mapInArrow(run, "pattern string, instance binary, seed boolean")
    return found.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"), F.count("*").alias("times"))


def _pattern_keys(patterns: pa.ChunkedArray) -> np.ndarray:
    """The hashes that ``_occurrences`` gives to the same one or two words."""
    data, offsets = utf8(patterns)
    keys = [np.zeros(0, np.uint64)]
    for a, b in slices(offsets):
        part = data[offsets[a]:offsets[b]]
        starts, ends, first = word_bounds(part, offsets[a:b + 1] - offsets[a], NOT_ALPHANUMERIC)
        words = word_hashes(part, starts, ends)
        single, double = run_hashes(words, 1), np.append(run_hashes(words, 2), np.uint64(0))
        keys.append(np.where(np.diff(first) == 1, single[first[:-1]], double[first[:-1]]))
    return np.concatenate(keys)


def _occurrences(texts: DataFrame, patterns: pa.ChunkedArray) -> DataFrame:
    """How often the words of each pattern occur at all; patterns that never do are left out."""
    keys = _pattern_keys(patterns)
    order = np.argsort(keys)
    shared = texts.sparkSession.sparkContext.broadcast((keys[order], patterns.combine_chunks().take(pa.array(order))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, names = shared.value
        counts = np.zeros(len(keys), np.int64)
        #: Most words are no pattern; their low bits already tell.
        low = np.uint64((1 << max(16, (8 * len(keys)).bit_length())) - 1)
        maybe = np.zeros(int(low) + 1, bool)
        maybe[keys & low] = True
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in slices(offsets):
                part = LOWER[data[offsets[a]:offsets[b]]]
                starts, ends, first = word_bounds(part, offsets[a:b + 1] - offsets[a], NOT_ALPHANUMERIC)
                words = word_hashes(part, starts, ends)
                for length in (1, 2):
                    runs = run_hashes(words, length)
                    runs = runs[maybe[runs & low]]
                    at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
                    found, times = np.unique(at[keys[at] == runs], return_counts=True)
                    counts[found] += times
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(found)).cast(pa.string()), pa.array(counts[found])], names=["pattern", "occurrences"])

    counted = texts.mapInArrow(run, "pattern string, occurrences bigint").groupBy("pattern").agg(F.sum("occurrences").alias("occurrences")).checkpoint()
    shared.destroy()
    return counted


def _reliable(texts: DataFrame, edges: DataFrame, confidence: float, at_once: int) -> DataFrame:
    """Patterns with enough support that lead to identifiers often enough to become sure, with their ``occurrences``."""
    support = edges.groupBy("pattern").agg(F.sum("times").alias("support")).where(F.col("support") >= LEAST_SUPPORT).checkpoint()
    blocks = -(-support.count() // at_once)
    reliable = support.select("pattern", F.col("support").alias("occurrences")).limit(0)
    for k in range(blocks):
        part = support.where(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == k)
        patterns = part.select("pattern").toArrow()["pattern"]
        if len(patterns):
            counted = part.join(_occurrences(texts, patterns), "pattern")
            reliable = reliable.unionByName(counted.where(F.col("support") >= confidence * F.col("occurrences")).select("pattern", "occurrences"))
    return reliable.checkpoint()


def _meet(graph: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """Join edges with the scores of one of their ends, which a large share of them may have in common."""
    salts = scores.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return graph.withColumn("salt", F.pmod(F.xxhash64("pattern", "instance"), F.lit(_SALTS)).cast("int")).join(salts, [key, "salt"])


def learn_patterns(documents: DataFrame, text_col: str = "text", confidence: float = CONFIDENCE, at_once: int = COUNTED_AT_ONCE) -> list[str]:
    """Contexts that lead to identifiers at least ``confidence`` of the time, learnt from all documents."""
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(text_col)
    edges = _edges(texts).checkpoint()
    graph = edges.join(_reliable(texts, edges, confidence, at_once), "pattern").checkpoint()
    seeds = graph.where("seed").select("instance").distinct().withColumn("sureness", F.lit(1.0))
    instances, before = seeds, None
    while True:
        patterns = _meet(graph, instances, "instance").groupBy("pattern").agg(
            F.least(F.lit(1.0), F.sum(F.col("times") * F.col("sureness")) / F.max("occurrences")).alias("sureness")) \
            .where(F.col("sureness") >= confidence).checkpoint()
        # Scores only rise, towards 1 at most; a turn without a change in thousandths is the last.
        now = patterns.agg(F.count("*"), F.sum(F.floor(F.col("sureness") * 1000))).first()
        if now == before:
            break
        before = now
        learnt = _meet(graph, patterns, "pattern").groupBy("instance").agg((1 - F.exp(F.sum(F.log(1.000001 - F.col("sureness"))))).alias("sureness"))
        instances = learnt.unionByName(seeds).groupBy("instance").agg(F.max("sureness").alias("sureness")).checkpoint()
    return sorted(r.pattern for r in patterns.select("pattern").collect())


def all_spans(text: str, patterns: frozenset[str]) -> list[Span]:
    """The seeds, and the identifiers that follow one of the patterns."""
    spans = base_spans(text)
    if patterns:
        spans += [("id", a, b) for a, b in _identifiers(text, spans) if not patterns.isdisjoint(_contexts(text, a))]
    return spans


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(documents: DataFrame, patterns: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``spans`` of ``kind``, ``start`` and ``end`` in characters, by kind and start.

    Kinds are those of ``KINDS``; a null text has no spans, repeated documents are reported each.
    """
    frame = documents.select(id_col, F.col(text_col).alias("_text"))
    schema = frame.drop("_text").schema
    schema = schema.add(documents.sparkSession.createDataFrame([], "spans array<struct<kind:string,start:bigint,end:bigint>>").schema[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frozenset(patterns)
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in all_spans(t.as_py() or "", known)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], names=schema.names)

    return frame.mapInArrow(run, schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(documents: DataFrame, patterns: list[str]) -> DataFrame:
    """``documents`` with personal data in ``text`` masked and, if there is such a column, ``n_chars`` counted anew."""
    columns, schema = documents.columns, documents.schema
    place = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frozenset(patterns)
        for batch in batches:
            texts = [None if (t := v.as_py()) is None else mask(t, all_spans(t, known)) for v in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], pa.array(texts, batch.column(place).type), *batch.columns[place + 1:]], names=columns)

    masked = documents.mapInArrow(run, schema)
    return masked.withColumn("n_chars", F.char_length("text").cast(schema["n_chars"].dataType)) if "n_chars" in columns else masked
