"""A quality score that adds up lookup tables: a generalised additive model with pairwise interactions.

Every feature is cut into bins. Shallow trees are boosted over one feature at a
time, in turn, so each ends up as a table of what its bins add to the
score; then the most useful pairs of features get small tables of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import id_and_text, staged
from ledgerflow.llm.learning import remainder, sigmoid, training_sample
from ledgerflow.llm.text_statistics import COUNTS, add_counts

#: Labelled documents of each kind that the tables are learned from.
SAMPLE_PER_LABEL = 8000
BINS = 32
PAIR_BINS = 8
PAIRS = 4


def features(counts: np.ndarray) -> np.ndarray:
    """Length and shares, from columns in the order of COUNTS."""
    words, chars, symbols, dup_lines, repeats, upper, marks = counts.astype(float).T
    word, char = np.maximum(words, 1), np.maximum(chars, 1)
    columns = (words, chars / word, symbols / char, dup_lines / word, repeats / word, upper / char, marks / word)
    return np.column_stack(columns)


class AdditiveModel:
    """Lookup tables of single features and of pairs; a score is the sum of one entry from each."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1):
        n_features = x.shape[1]
        self.cuts = [_cuts(x[:, k], BINS) for k in range(n_features)]
        self.pair_cuts = [_cuts(x[:, k], PAIR_BINS) for k in range(n_features)]
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: list[tuple[int, int, np.ndarray]] = []
        self.base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        bins = [np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.cuts)]
        total = np.full(len(y), self.base)
        for _ in range(rounds):
            for k in range(n_features):
                step = rate * _tree(bins[k], len(self.tables[k]), y, total)
                self.tables[k] += step
                total += step[bins[k]]
        coarse = [np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.pair_cuts)]
        ranked = []
        for a, b in combinations(range(n_features), 2):
            cell = coarse[a] * (len(self.pair_cuts[b]) + 1) + coarse[b]
            ranked.append((_gain(cell, y, total), a, b, cell))
        for _, a, b, cell in sorted(ranked, key=lambda r: -r[0])[:PAIRS]:
            table = np.zeros((len(self.pair_cuts[a]) + 1) * (len(self.pair_cuts[b]) + 1))
            for _ in range(rounds // 5):
                gradient, curvature = _sums(cell, len(table), y, total)
                step = rate * gradient / (curvature + 5)
                table += step
                total += step[cell]
            self.pairs.append((a, b, table))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of good quality, one table lookup per feature and pair."""
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[k], x[:, k], side="right")]
        for a, b, table in self.pairs:
            left = np.searchsorted(self.pair_cuts[a], x[:, a], side="right")
            total += table[left * (len(self.pair_cuts[b]) + 1) + np.searchsorted(self.pair_cuts[b], x[:, b], side="right")]
        return sigmoid(total)


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Cuts halfway between neighbouring quantiles, so a value seen often has a bin of its own."""
    levels = np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)))
    return (levels[1:] + levels[:-1]) / 2


def _sums(bins: np.ndarray, n: int, y: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = sigmoid(total)
    return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)


def _gain(bins: np.ndarray, y: np.ndarray, total: np.ndarray) -> float:
    gradient, curvature = _sums(bins, int(bins.max()) + 1, y, total)
    return float((gradient**2 / (curvature + 5)).sum())


def _tree(bins: np.ndarray, n: int, y: np.ndarray, total: np.ndarray, leaves: int = 4) -> np.ndarray:
    """A regression tree over the bins of one feature, as the value of each bin."""
    gradient, curvature = _sums(bins, n, y, total)
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(curvature))

    def worth(a: int, b: int) -> float:
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)

    edges = [0, n]
    while len(edges) <= leaves:
        splits = [
            (worth(a, m) + worth(m, b) - worth(a, b), m)
            for a, b in zip(edges, edges[1:], strict=False)
            for m in range(a + 1, b)
        ]
        if not splits or max(splits)[0] <= 1e-9:
            break
        edges = sorted([*edges, max(splits)[1]])
    values = np.empty(n)
    for a, b in zip(edges, edges[1:], strict=False):
        values[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return values


def score(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = SAMPLE_PER_LABEL
) -> DataFrame:
    """One row (doc_id, held_out, score) per document; score is the chance of good quality.

    Learns from at most about `per_label` documents of each label (column
    `quality`), none of them from the fifth that is held out. Null and empty texts are
    scored by their zero counts; repeated rows score alike. Without labels of both kinds every score is their mean, or 0.5.
    """
    counted = staged(add_counts(id_and_text(docs, id_col, text_col), "text").select("doc_id", "counts.*"), "text-counts")
    marks = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    marks = marks.agg(F.min("quality").cast("int").alias("quality")).where(remainder("doc_id", 5) != 0)
    sample = counted.join(training_sample(marks, "quality", per_label), "doc_id").select("quality", *COUNTS).collect()
    y = np.array([r["quality"] for r in sample], float)
    model = None
    if 0 < y.sum() < len(y):
        model = AdditiveModel(features(np.array([r[1:] for r in sample])), y)
        share = marks.agg(F.avg("quality")).first()[0]
        # The sample holds more bad documents than the corpus.
        model.base += float(np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean())))
    constant = float(y.mean()) if len(y) else 0.5

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(np.column_stack([np.asarray(batch[c]) for c in COUNTS]))
            values = np.full(len(x), constant) if model is None else model.score(x)
            yield pa.record_batch([batch["doc_id"], pa.array(values)], ["doc_id", "score"])

    result = counted.mapInArrow(scored, "doc_id long, score double")
    return result.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score")
