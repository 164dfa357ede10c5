"""Judges urls by glob rules over host and path.

All rules run at once as one bit-parallel automaton: the patterns lie side by
side in the bits of a few 64-bit words, and one shift, one mask and one
carry per character move every pattern forward for every url of the batch.

A rule ``host/path`` fits the host itself and its subdomains, and every path
that starts with the rule's.  ``*`` stands for any characters but ``/`` and
``?`` for one of them.  The longest fitting rule decides; of two equally long
rules that with the longer host wins, then the blocking one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqlab.llm.textarrays import slices, utf8

_WORD = 64


@dataclass(frozen=True)
class Rule:
    """``verdict`` (``allow`` or ``block``) for urls that fit ``pattern``, such as ``example.org/news/``."""

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or "/" not in self.pattern or self.pattern.startswith("/"):
            raise ValueError(f"not a rule: {self.verdict} {self.pattern}")


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class GlobAutomaton:
    """Shift-And masks of all rules, over the bytes of ``.host/path``.

    Each rule becomes the glob ``*.host/path`` followed by anything.  Bit i of
    the state says that the pattern elements up to i have been matched.
    ``take[c]`` holds the elements that character c matches, ``stay[c]`` the
    stars that c may extend, ``skip`` the elements reachable for free because
    a star may be empty.
    """

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = sorted(set(rules), key=lambda r: (-len(r.pattern), -r.pattern.index("/"), r.verdict != "block", r.pattern))
        elements: list[tuple[int | None, bool]] = []  # (byte or None for any but a slash, is a star)
        first, last = [], []
        for rule in self.rules:
            first.append(len(elements))
            elements.append((None, True))
            elements += [(None, c in b"*") if c in b"*?" else (c, False) for c in b"." + rule.pattern.encode()]
            last.append(len(elements) - 1)
        words = len(elements) // _WORD + 1
        self.take = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        self.stars = np.zeros(words, np.uint64)
        self.final = last
        for i, (byte, star) in enumerate(elements):
            word, bit = i // _WORD, np.uint64(1 << i % _WORD)
            bytes_ = [c for c in range(256) if c != 0x2F] if byte is None else [byte]
            (self.stay if star else self.take)[bytes_, word] |= bit
            if star:
                self.stars[word] |= bit
        for i in first:
            self.start[i // _WORD] |= np.uint64(1 << i % _WORD)
        self.ends = np.zeros(words, np.uint64)
        for i in last:
            self.ends[i // _WORD] |= np.uint64(1 << i % _WORD)
        run = longest = 0  # consecutive stars are crossed one by one
        for _, star in elements:
            run = run + 1 if star else 0
            longest = max(longest, run)
        self.star_run = longest

    def _shift(self, state: np.ndarray) -> np.ndarray:
        out = state << np.uint64(1)
        out[:, 1:] |= state[:, :-1] >> np.uint64(_WORD - 1)
        return out

    def _cross_stars(self, state: np.ndarray) -> np.ndarray:
        for _ in range(self.star_run):
            state = state | (self._shift(state & ~self.ends) & self.stars)
        return state

    def best(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text the index of the first fitting rule, or -1."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")  # texts still running are a prefix
        begin, lengths = offsets[:-1][order], lengths[order]
        state = self._cross_stars(np.repeat(self.start[None, :], len(order), axis=0))
        seen = state & self.ends
        step, running = 0, int(np.count_nonzero(lengths))
        while running:
            now, chars = state[:running], data[begin[:running] + step]
            now = (self._shift(now & ~self.ends) & self.take[chars]) | (now & self.stay[chars])
            state[:running] = now = self._cross_stars(now)
            seen[:running] |= now & self.ends
            step += 1
            running = int(np.searchsorted(-lengths, -step, side="left"))
        found = np.full(len(order), -1)
        for k in reversed(range(len(self.rules))):
            i = self.final[k]
            found[order[(seen[:, i // _WORD] >> np.uint64(i % _WORD) & np.uint64(1)).astype(bool)]] = k
        return found


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is null and ``verdict`` is ``default`` where no rule fits, so also
    for null urls and urls without ``://``.  Repeated rows are judged alike.
    """
    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    schema = urls.schema.add("rule", "string").add("verdict", "string")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton(rules)
        patterns = pa.array([r.pattern for r in automaton.rules], pa.string())
        verdicts = pa.array([r.verdict for r in automaton.rules] + [default], pa.string())
        for batch in batches:
            data, offsets = utf8(batch["canonical"])
            found = np.concatenate([np.zeros(0, np.int64), *(automaton.best(data, offsets[a:b + 1]) for a, b in slices(offsets))])
            rule = patterns.take(pa.array(found, mask=found < 0))
            verdict = verdicts.take(pa.array(np.where(found < 0, len(patterns), found)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], rule, verdict], names=schema.names)

    return urls.withColumn("canonical", F.concat(F.lit("."), "host", "path")).mapInArrow(judge, schema)
