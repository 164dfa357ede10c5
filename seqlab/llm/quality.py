"""Quality scores from naive Bayes support vectors over word n-grams.

A text is read as words and runs of punctuation.  Features are single tokens,
pairs and triples of them, of the tokens as written and of their shapes
(capitals, small letters, digits, marks, or the same as the token before).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from seqlab.llm import ratio_classifier
from seqlab.llm.textarrays import NOT_ALPHANUMERIC, WHITESPACE, mix, run_hashes, word_hashes

THRESHOLD = 0.7

_SHAPE = np.full(256, 0x2E, np.uint8)  # marks
_SHAPE[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = 0x61
_SHAPE[0x41:0x5B] = 0x41
_SHAPE[0x30:0x3A] = 0x30


def token_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single tokens, pairs and triples of tokens and of token shapes."""
    group = np.where(WHITESPACE[data], 0, np.where(NOT_ALPHANUMERIC[data], 1, 2)).astype(np.int8)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = group[1:] != group[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    solid = group[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[solid], ends[solid]
    words = word_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    lengths = ends - starts
    #: Shape: first two characters' kinds, and whether the token is long.
    second = np.minimum(starts + 1, ends - 1)
    shapes = (_SHAPE[data[starts]].astype(np.uint64) << np.uint64(16) | _SHAPE[data[second]].astype(np.uint64) << np.uint64(8)
              | np.minimum(lengths, 1 + (_SHAPE[data[starts]] == 0x2E)).astype(np.uint64)) if len(starts) else words
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[first < len(words)]] = False
    shapes = mix(np.where(again, np.uint64(1), shapes))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    out = np.empty((6, len(words)), np.uint32)
    for kind, (tokens, length) in enumerate([(words, 1), (words, 2), (words, 3), (shapes, 1), (shapes, 2), (shapes, 3)]):
        runs = np.zeros(len(words), np.uint64)
        whole = run_hashes(tokens, length)
        runs[:len(whole)] = whole
        over = np.zeros(len(words), bool)  # runs that would reach into the next row
        if length > 1:
            over[len(words) - length + 1:] = True
            over[:len(words) - length + 1] |= row[:len(words) - length + 1] != row[length - 1:]
        out[kind] = np.where(over, np.uint64(0), mix(runs + np.uint64(kind))) >> np.uint64(64 - ratio_classifier.FEATURE_BITS)
    return out, first


def train(documents: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = ratio_classifier.TRAINING_ROWS) -> ratio_classifier.RatioModel:
    """Fit on labelled documents (``doc_id``, ``text``; ``doc_id``, ``quality``)."""
    return ratio_classifier.train(documents, labels, token_ngrams, label_col, max_rows)


def score_quality(documents: DataFrame, model: ratio_classifier.RatioModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the higher, the likelier the text is good."""
    return ratio_classifier.score(documents, model, token_ngrams)
