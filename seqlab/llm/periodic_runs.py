"""Finds stretches of text that repeat with a short period, and collapses them.

A run is a stretch of consecutive words with smallest period q, at least four
periods and six words long, that no neighbouring word extends with that period.

The words are read into a suffix automaton.  Its suffix links form a tree in
which the path from the root to a prefix's state holds all suffixes of that
prefix.  Each appended word accesses this path as a link-cut tree does: the path
falls into segments last seen at the same earlier place, and all of it takes the
new place.  If a segment's longest string, of length L, was last seen d words
ago and d <= L, both occurrences touch or overlap: a square of period d.  The
squares with one start and period form a run, which ends where the last one does.

Every sequence of five words that begins inside a run occurs in it a second
time, so only stretches of words covered by repeated five-word sequences are
read into an automaton.  No run can reach beyond such a stretch.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seqlab.llm.textarrays import WHITESPACE, mix, run_hashes, slices, utf8, word_bounds, word_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Longest sequence of words that repeats inside every run from each of its starts.
_SEED = 5

Run = tuple[int, int, int]


class SuffixAutomaton:
    """States of all substrings of the appended words, by the places where they end.

    Most states have one way on, which lies in two arrays; only states with more have a dict.
    """

    def __init__(self) -> None:
        self.length = array("q", [0])
        self.link = array("q", [-1])
        self._word = array("q", [-1])
        self._next = array("q", [0])
        self._more: dict[int, dict[int, int]] = {}
        self.last = 0

    def _new(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self._word.append(-1)
        self._next.append(0)
        return len(self.length) - 1

    def _follow(self, state: int, word: int) -> int:
        """The state reached with ``word``, or 0 (no word leads back to the root)."""
        if self._word[state] == word:
            return self._next[state]
        more = self._more.get(state)
        return more.get(word, 0) if more else 0

    def _lead(self, state: int, word: int, to: int) -> None:
        if self._word[state] in (-1, word):
            self._word[state], self._next[state] = word, to
        else:
            self._more.setdefault(state, {})[word] = to

    def append(self, word: int) -> int:
        """Add a word (a number from 0) and return the state of the whole prefix."""
        new = self._new(self.length[self.last] + 1, 0)
        state = self.last
        while state >= 0 and not (found := self._follow(state, word)):
            self._lead(state, word, new)
            state = self.link[state]
        if state >= 0:
            if self.length[found] != self.length[state] + 1:
                copy = self._new(self.length[state] + 1, self.link[found])
                self._word[copy], self._next[copy] = self._word[found], self._next[found]
                if found in self._more:
                    self._more[copy] = dict(self._more[found])
                self.link[found] = copy
                while state >= 0 and self._follow(state, word) == found:
                    self._lead(state, word, copy)
                    state = self.link[state]
                found = copy
            self.link[new] = found
        self.last = new
        return new


class LastPlaces:
    """For every state of a finished automaton, the last place where it was accessed.

    The link tree is cut into chains, each going on with its child of most
    descendants, so a path crosses few of them.  A chain keeps its colours as a
    stack of (last state, place), the part nearest the root on top; an access
    takes off what it covers and puts one entry in its stead.
    """

    def __init__(self, automaton: SuffixAutomaton) -> None:
        self._length, self._link = automaton.length.tolist(), automaton.link.tolist()
        order = np.argsort(np.frombuffer(automaton.length, np.int64), kind="stable")[:0:-1].tolist()  # children before parents
        below = [1] * len(self._link)
        heavy = [0] * len(self._link)
        for state in order:
            parent = self._link[state]
            below[parent] += below[state]
            if not heavy[parent] or below[state] > below[heavy[parent]]:
                heavy[parent] = state
        self._top = list(range(len(self._link)))
        for state in reversed(order):
            if heavy[parent := self._link[state]] == state and parent:  # the root stays alone
                self._top[state] = self._top[parent]
        self._colours: dict[int, list[tuple[int, int]]] = {}

    def access(self, state: int, place: int) -> list[tuple[int, int]]:
        """(longest string, earlier place) of each segment from ``state`` to the root; the path then belongs to ``place``."""
        length, top, colours = self._length, self._top, self._colours
        segments: list[tuple[int, int]] = []
        while state:
            first = top[state]
            stack = colours.setdefault(first, [])
            reach = length[state]
            passed = []
            while stack and stack[-1][0] <= reach:
                passed.append(stack.pop())
            if stack and (not passed or passed[-1][0] < reach):
                passed.append((reach, stack[-1][1]))
            stack.append((reach, place))
            if passed and segments and passed[-1][1] == segments[-1][1]:
                passed.pop()  # the segment goes on from the chain below
            segments += reversed(passed)
            state = self._link[first]
        return segments


def find_runs(words: Sequence[int]) -> list[Run]:
    """All runs as (start, length, period), by start and then period; ``words`` are numbers from 0."""
    automaton = SuffixAutomaton()
    states = [automaton.append(word) for word in words]
    places = LastPlaces(automaton)
    ends: dict[tuple[int, int], int] = {}
    for place, state in enumerate(states):
        for longest, earlier in places.access(state, place):
            if place - earlier <= longest:
                ends[earlier - longest + 1, place - earlier] = place + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items()
                  if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period))


def _repetitive(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bounds of the stretches covered by five-word sequences that their text holds twice, one row each."""
    seeds = run_hashes(words, _SEED)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if not len(seeds):
        return np.zeros((0, 2), int)
    whole = np.flatnonzero(text[:len(seeds)] == text[_SEED - 1:])
    keys = mix(seeds[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(words) + 1, bool)
    again[whole[order[1:][same]]] = again[whole[order[:-1][same]]] = True
    # Starts in a row form one stretch: a run's sequences begin at consecutive words.
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=np.int8(0)))
    return edges.reshape(-1, 2) + [0, _SEED - 1]


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, dropped: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The kept words of each text, joined by one space, and the texts' offsets."""
    kept = np.flatnonzero(~dropped)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    spaced = np.zeros(len(kept), np.int64)  # a space before every kept word but a text's first
    spaced[1:] = text[1:] == text[:-1]
    lengths = ends[kept] - starts[kept]
    at = np.cumsum(spaced + lengths) - lengths
    size = int(at[-1] + lengths[-1]) if len(kept) else 0
    out = np.full(size, 0x20, np.uint8)
    inside = np.repeat(at - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    out[inside] = data[np.repeat(starts[kept] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
    sizes = np.bincount(text, spaced + lengths, len(first) - 1).astype(np.int64)
    return out.tobytes(), np.concatenate([[0], np.cumsum(sizes)])


def _slice_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[list[list[Run]], bytes, np.ndarray]:
    starts, ends, first = word_bounds(data, offsets, WHITESPACE)
    runs: list[list[Run]] = [[] for _ in offsets[1:]]
    dropped = np.zeros(len(starts), bool)
    if len(starts):
        words = word_hashes(data, starts, ends)
        for a, b in _repetitive(words, first):
            text = int(np.searchsorted(first, a, side="right")) - 1
            number: dict[bytes, int] = {}
            spelled = [data[i:j].tobytes() for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
            for start, length, period in find_runs([number.setdefault(w, len(number)) for w in spelled]):
                runs[text].append((int(a - first[text]) + start, length, period))
                dropped[a + start + period:a + start + length] = True
    return runs, *_collapse(data, starts, ends, first, dropped)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of every text and the text ``collapsed`` to each run's first period.

    Words are separated by spaces and the control characters tab to carriage
    return.  ``runs`` holds (start, length, period) in words, by start and then
    period; runs may overlap.  ``collapsed`` drops every word that lies in a run
    beyond its first period and joins the rest by one space.  Null and empty
    texts have no runs and collapse to an empty text.  Repeated rows each give a row.
    """
    frame = documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets):
                runs, text, bounds = _slice_runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                listed = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs], kind)
                collapsed = pa.LargeStringArray.from_buffers(b - a, pa.py_buffer(bounds), pa.py_buffer(text)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), listed, collapsed], names=["doc_id", "runs", "collapsed"])

    added = StructType.fromDDL("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return frame.mapInArrow(run, StructType([frame.schema["doc_id"], *added]))
