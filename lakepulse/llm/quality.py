"""Document quality from a generalised additive model with pairwise interactions.

Each document is described by a few shares and lengths of its text.  Training cuts every feature
into bins and, in turn, fits a shallow tree on one feature at a time to what the others leave
unexplained, so each feature ends up with one lookup table; the strongest pairs of features then
get tables of their own.  A score is a sum of looked-up values, which can be read off and plotted
feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textdata import row_share, slices, sums, text_bytes

FEATURES = (
    "words", "word_length", "upper", "digits", "symbols", "bars", "exclamations", "stops", "lines", "repeats", "accents",
)
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.2
SAMPLE_ROWS = 20_000


def describe_texts(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text gives zeros."""
    data, starts, lengths = text_bytes(texts)
    count = lambda mask: sums(mask, starts, lengths).astype(np.float64)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    row = np.repeat(np.arange(len(texts)), lengths)
    begins = np.flatnonzero(~space & np.r_[True, space[:-1] | (row[1:] != row[:-1])]) if len(data) else np.zeros(0, np.int64)
    owner = row[begins]
    # A word's hash: the sum of its bytes, each mixed with its place in the word.
    place = np.arange(len(data), dtype=np.uint64)
    if len(begins):
        place -= np.repeat(begins.astype(np.uint64), np.diff(np.r_[begins, len(data)])) if begins[0] == 0 else np.r_[
            np.zeros(begins[0], np.uint64), np.repeat(begins.astype(np.uint64), np.diff(np.r_[begins, len(data)]))]
    mixed = (data.astype(np.uint64) + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
    mixed[space] = 0
    words = np.add.reduceat(mixed, begins) if len(begins) else np.zeros(0, np.uint64)
    same = np.r_[False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])] if len(words) else np.zeros(0, bool)
    n_words = np.bincount(owner, minlength=len(texts)).astype(np.float64)
    repeats = np.bincount(owner[same], minlength=len(texts))
    per_word, per_byte = np.maximum(n_words, 1), np.maximum(lengths, 1)
    symbol = np.isin(data, np.frombuffer(b"#$%&*+<=>@\\^_`{}~", np.uint8))
    return np.column_stack([
        np.log1p(n_words), count(~space) / per_word, count((data >= 65) & (data <= 90)) / per_byte,
        count((data >= 48) & (data <= 57)) / per_byte, count(symbol) / per_word, count(data == 124) / per_word,
        count(data == 33) / per_word, count((data == 46) | (data == 44)) / per_word, count(data == 10) / per_word,
        repeats / per_word, count(data >= 128) / per_byte,
    ])


@dataclass
class QualityModel:
    """Bin edges per feature, one table per feature, and tables for pairs of features."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = _binned(features, self.edges)
        total = np.full(len(features), self.base)
        for f in range(bins.shape[1]):
            total += self.tables[f][bins[:, f]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, features[:, f], "right") for f, e in enumerate(edges)])


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow regression tree over ordered bins, as one value per bin."""
    value = np.full(len(slope), slope.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(slope) < 2:
        return value
    left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (left_weight + 1.0) + (slope.sum() - left) ** 2 / (weight.sum() - left_weight + 1.0)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that splits one feature once and the other once on each side; also its gain."""
    best, best_gain = np.zeros_like(slope), -1.0
    for flip in (False, True):
        s, w = (slope.T, weight.T) if flip else (slope, weight)
        for cut in range(1, len(s)):
            parts = [np.broadcast_to(_tree(s[rows].sum(axis=0), w[rows].sum(axis=0), 1), s[rows].shape) for rows in (slice(None, cut), slice(cut, None))]
            value = np.vstack(parts)
            gain = float((value * s).sum())
            if gain > best_gain:
                best, best_gain = (value.T if flip else value), gain
    return best, best_gain


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, rate: float = RATE, pairs: int = PAIRS) -> QualityModel:
    """Cyclic boosting: every round gives each feature one small step on its own table."""
    edges = [np.unique(np.quantile(features[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(features.shape[1])]
    bins = _binned(features, edges)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    tables = np.zeros((features.shape[1], BINS))
    total = np.full(len(labels), base)

    def slopes(slot: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(slot, labels - p, size), np.bincount(slot, p * (1 - p), size)

    for _ in range(rounds):
        for f in range(len(tables)):
            step = rate * _tree(*slopes(bins[:, f], BINS))
            tables[f] += step
            total += step[bins[:, f]]
    coarse = bins * PAIR_BINS // BINS
    grid = lambda a, b: [x.reshape(PAIR_BINS, PAIR_BINS) for x in slopes(coarse[:, a] * PAIR_BINS + coarse[:, b], PAIR_BINS**2)]
    every = [(a, b) for a in range(len(tables)) for b in range(a)]
    chosen = sorted(every, key=lambda ab: -_pair_tree(*grid(*ab))[1])[:pairs]
    pair_tables = np.zeros((len(chosen), PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 5):
        for k, (a, b) in enumerate(chosen):
            step = rate * _pair_tree(*grid(a, b))[0]
            pair_tables[k] += step
            total += step[coarse[:, a], coarse[:, b]]
    return QualityModel(base, edges, tables, chosen, pair_tables)


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learns from rows of ``text, quality`` (0 or 1), of which about ``sample_rows`` are used.

    Rows without a label teach nothing; with no rows at all every score is one half.
    """
    labelled = labelled.where(F.col("quality").isNotNull())
    labelled = labelled.where(row_share(labelled, sample_rows, labelled.count()))
    labelled = labelled.select("text", F.col("quality").cast("double").alias("quality"))

    def measure(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_pydict({"features": pa.array(list(describe_texts(part["text"])), pa.list_(pa.float64())), "quality": part["quality"]})

    rows = labelled.mapInArrow(measure, "features array<double>, quality double").toPandas()
    if rows.empty:
        return QualityModel(0.0, [np.zeros(0)] * len(FEATURES), np.zeros((len(FEATURES), BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    return fit(np.vstack(rows["features"]), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without their text, with ``score``: how likely the text is of good quality.

    Null and empty texts are scored like a text of no words.  An own column ``score`` is replaced.
    """
    own = [f for f in docs.schema.fields if f.name not in ("text", "score")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in own] + ["score double"])

    def score(batches):
        for part in slices(batches):
            kept = [part[f.name] for f in own]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(model.score(describe_texts(part["text"])))], names=[*[f.name for f in own], "score"])

    return docs.select(*[f.name for f in own], "text").mapInArrow(score, schema)
