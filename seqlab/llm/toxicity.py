"""Toxicity scores from a linear classifier over character n-grams.

Features are runs of four to six characters (bytes of the lower-cased text,
with everything but letters and digits read as a space), scaled by naive Bayes
log-count ratios; see ``ratio_classifier``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from seqlab.llm import ratio_classifier
from seqlab.llm.textarrays import LOWER, NOT_ALPHANUMERIC

THRESHOLD = 0.5
_FOLDED = np.where(NOT_ALPHANUMERIC, 0x20, LOWER).astype(np.uint8)


def character_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of 4, 5 and 6 bytes that begin at each byte; spaces stand round every row."""
    places = offsets + 2 * np.arange(len(offsets))
    folded = np.full(len(data) + 2 * len(offsets) + 6, 0x20, np.uint8)
    text = np.ones(len(data) + 2 * len(offsets), bool)
    text[places] = text[places[1:] - 1] = False
    text[-1] = False
    folded[:len(text)][text] = _FOLDED[data]
    size = len(folded) - 7
    wide = np.lib.stride_tricks.sliding_window_view(folded, 8)[:size].copy().view("<u8").ravel()
    out = np.empty((3, size), np.uint32)
    for k in range(3):
        run = wide << np.uint64(32 - 8 * k)  # keeps the first 4, 5 or 6 bytes
        run *= np.uint64(0x9E3779B97F4A7C15 + 2 * k)
        run ^= run >> np.uint64(32)
        run *= np.uint64(0xD6E8FEB86659FD93)
        out[k] = run >> np.uint64(64 - ratio_classifier.FEATURE_BITS)
    return out, np.minimum(places, size)


def train(documents: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = ratio_classifier.TRAINING_ROWS) -> ratio_classifier.RatioModel:
    """Fit on labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``)."""
    return ratio_classifier.train(documents, labels, character_ngrams, label_col, max_rows)


def score_toxicity(documents: DataFrame, model: ratio_classifier.RatioModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the higher, the likelier the text is toxic."""
    return ratio_classifier.score(documents, model, character_ngrams)


def drop_toxic(documents: DataFrame, model: ratio_classifier.RatioModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score less than ``threshold``; all columns stay."""
    return ratio_classifier.keep_below(documents, model, character_ngrams, threshold)
