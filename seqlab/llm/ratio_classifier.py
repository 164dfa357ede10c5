"""Linear text classifiers over hashed n-gram indicators scaled by naive Bayes log-count ratios.

The ratio of a feature compares how often it occurs in texts of either class.
Features whose ratio stands clear of chance form the inputs; an indicator
enters as its ratio, and a linear hinge-loss model is fitted on them by dual
coordinate descent.  A logistic curve over the margins gives scores in (0, 1).

Fitting takes a bounded sample of labelled rows, so it fits one task; every
document is scored, from its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlab.llm.textarrays import distinct, slices, utf8
from seqlab.session import checkpoint_dir

FEATURE_BITS = 20
TRAINING_ROWS = 10_000
#: Tasks that read the training texts.
SAMPLE_PARTS = 16
#: Parts in which the feature counts of a task are sent.
COUNT_RANGES = 16

#: For a slice of texts: hashed features, one row of the matrix for each kind and one column for each place,
#: and the first place of each text (with the end of the last).  A text's features may repeat.
Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class RatioModel:
    """Weight of every hashed feature (the ratios included), intercept, and slope and shift of the score curve."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, data: np.ndarray, offsets: np.ndarray, features: Features) -> np.ndarray:
        hashed, first = features(data, offsets)
        hashed = hashed[:, :first[-1]]
        kind, place = np.nonzero(self.weights[hashed])  # few features carry weight
        row = np.searchsorted(first, place, side="right") - 1
        keys = distinct(row << FEATURE_BITS | hashed[kind, place])
        return np.bincount(keys >> FEATURE_BITS, self.weights[keys & (1 << FEATURE_BITS) - 1], len(offsets) - 1) + self.bias

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def hinge_fit(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, costs: np.ndarray, size: int,
              epochs: int = 30, seed: int = 1) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent; the last one is the intercept.

    ``rows`` holds feature numbers and values.  Each step minimises the dual
    in one row's variable, which stays between 0 and the row's cost.
    """
    weights = np.zeros(size + 1)
    duals = np.zeros(len(rows))
    norms = np.array([float(v @ v) + 1 for _, v in rows])
    order = np.arange(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        rng.shuffle(order)
        largest = 0.0
        for i in order:
            index, values = rows[i]
            gradient = signs[i] * (weights[index] @ values + weights[size]) - 1
            new = min(max(duals[i] - gradient / norms[i], 0), costs[i])
            if step := (new - duals[i]) * signs[i]:
                weights[index] += step * values
                weights[size] += step
                duals[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-4:
            break
    return weights


def _score_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve fitted to the margins by Newton steps."""
    positive = labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    fit = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * fit
        fit -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(max(fit[0], 1e-3)), float(fit[1])


def clear_features(counts: np.ndarray, sizes: np.ndarray, clearance: float = 4.0, smoothing: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``counts`` of the features whose share differs between the classes beyond chance, and their log-count ratios.

    ``counts`` has a row for each class with the number of its texts that hold
    each feature; ``sizes`` are the classes' numbers of texts, neither 0.
    """
    share = (counts[0] + counts[1] + 2 * smoothing) / sizes.sum()
    ratio = np.log((counts[1] + smoothing * share * sizes[1]) / sizes[1] + 1e-12) - np.log((counts[0] + smoothing * share * sizes[0]) / sizes[0] + 1e-12)
    expected = share * sizes[1]
    clear = (counts[1] - expected) / np.sqrt(expected * sizes[0] / sizes.sum() + 1e-9)
    used = np.flatnonzero(np.abs(clear) >= clearance)
    return used, np.clip(ratio[used], -4, 4)


def fit_ratio_model(texts: list[np.ndarray], labels: np.ndarray, used: np.ndarray, values: np.ndarray, cost: float = 1.0) -> RatioModel:
    """Fit on the chosen features of each text, given by their places in ``used``.

    With one class only, every score is that class's share.
    """
    sizes = np.bincount(labels, minlength=2)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not sizes.all():
        return RatioModel(weights, 0.0, 1.0, float(np.log((sizes[1] + 1) / (sizes[0] + 1))))
    rows = [(own, values[own]) for own in texts]
    costs = np.where(labels == 1, cost * len(labels) / (2 * sizes[1]), cost * len(labels) / (2 * sizes[0]))
    fitted = hinge_fit(rows, np.where(labels == 1, 1.0, -1.0), costs, len(used))
    margins = np.array([fitted[i] @ v for i, v in rows]) + fitted[-1]
    weights[used] = fitted[:-1] * values
    return RatioModel(weights, float(fitted[-1]), *_score_curve(margins, labels))


def _text_features(batches: Iterator[pa.RecordBatch], features: Features) -> Iterator[tuple[int, np.ndarray]]:
    """The label and the distinct hashed features of each text."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        labels = batch.column(0).to_pylist()
        for a, b in slices(offsets):
            hashed, first = features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            for label, i, j in zip(labels[a:b], first[:-1], first[1:], strict=True):
                yield label, distinct(hashed[:, i:j])


def _choose_features(sample: DataFrame, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """The clear features of the sample (``_label``, ``_text``) and their ratios, in order.

    Tasks count the texts of each class that hold a feature.  The counts travel
    in ranges of features, so no task holds more than one range of all counts.
    """
    width = (1 << FEATURE_BITS) // COUNT_RANGES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sizes = np.zeros((2, 1 << FEATURE_BITS), np.int32), np.zeros(2, np.int64)
        for label, own in _text_features(batches, features):
            counts[label, own] += 1
            sizes[label] += 1
        if sizes.any():
            for k in range(COUNT_RANGES):
                part = counts[:, k * width:(k + 1) * width].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part]), pa.array([sizes.tobytes()])], names=["range", "counts", "sizes"])

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        sizes = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["sizes"])
        used, ratios = np.zeros(0, int), np.zeros(0)
        if sizes.all():
            used, ratios = clear_features(sum(np.frombuffer(x.as_buffer(), np.int32).reshape(2, -1) for x in table["counts"]), sizes)
        return pa.table({"feature": pa.array(used + key[0].as_py() * width, pa.int32()), "ratio": ratios})

    chosen = sample.mapInArrow(count, "range int, counts binary, sizes binary").groupBy("range") \
        .applyInArrow(choose, "feature int, ratio double").toArrow().sort_by("feature")
    return chosen["feature"].to_numpy(), chosen["ratio"].to_numpy()


def train(documents: DataFrame, labels: DataFrame, features: Features, label_col: str, max_rows: int = TRAINING_ROWS) -> RatioModel:
    """Fit on the labelled documents, or on about ``max_rows`` of them picked by a hash of the id.

    A document with several labels counts as 1 if any of them is; null labels are left out.
    The features are chosen first, so the task that fits the model holds only these.
    """
    checkpoint_dir(documents.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id").agg(F.max(label_col).cast("int").alias("_label"))
    rows = known.count()
    if rows > max_rows:
        known = known.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(11)), F.lit(rows)) < max_rows)
    sample = documents.select("doc_id", F.col("text").alias("_text")).join(known, "doc_id").select("_label", "_text") \
        .repartition(SAMPLE_PARTS).checkpoint(eager=True)
    used, ratios = _choose_features(sample, features)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << FEATURE_BITS, -1, np.int32)
        place[used] = np.arange(len(used))
        for label, own in _text_features(batches, features):
            at = place[own]
            yield pa.RecordBatch.from_arrays([pa.array([label], pa.int32()), pa.array([at[at >= 0].tobytes()], pa.binary())], names=["label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((label, own) for batch in batches for label, own in zip(*(c.to_pylist() for c in batch.columns), strict=True))  # whatever order they came in
        model = fit_ratio_model([np.frombuffer(own, np.int32) for _, own in rows], np.array([label for label, _ in rows], int), used, ratios)
        at = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (at.astype("<u4").tobytes(), model.weights[at].tobytes(), model.bias, model.slope, model.shift)],
                                         names=["at", "weights", "bias", "slope", "shift"])

    found = sample.mapInArrow(extract, "label int, features binary").repartition(1)
    row = found.mapInArrow(fit, "at binary, weights binary, bias double, slope double, shift double").first()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[np.frombuffer(row["at"], "<u4")] = np.frombuffer(row["weights"], np.float32)
    return RatioModel(weights, row["bias"], row["slope"], row["shift"])


def _row_scores(model: RatioModel, features: Features, texts: pa.Array) -> np.ndarray:
    data, offsets = utf8(texts)
    margins = [np.zeros(0)]
    for a, b in slices(offsets):
        margins.append(model.margins(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], features))
    return model.scores(np.concatenate(margins))


def score(documents: DataFrame, model: RatioModel, features: Features) -> DataFrame:
    """``doc_id`` and a ``score`` between 0 and 1 of every document; a null text scores like an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    frame = documents.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_row_scores(shared.value, features, batch.column(1)))], names=["doc_id", "score"])

    return frame.mapInArrow(run, frame.drop("text").schema.add("score", "double"))


def keep_below(documents: DataFrame, model: RatioModel, features: Features, threshold: float) -> DataFrame:
    """The documents that score less than ``threshold``; all columns stay."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_row_scores(shared.value, features, batch.column(place)) < threshold))

    return documents.mapInArrow(run, documents.schema)
