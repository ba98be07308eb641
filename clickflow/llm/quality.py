"""Scoring the quality of documents with an ensemble of simple rules.

Statistics describe each text (share of capitals, repeated words, symbols).
Shallow boosted trees over labelled documents propose rules, the conjunctions
of conditions along their paths; a logistic regression with an L1 penalty
keeps the few that matter and weighs them. The rules run as Spark columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most labelled documents that the rules are learned from: those whose ids hash lowest.
MAX_LABELLED = 20_000
TREES, DEPTH, BINS, RATE = 40, 3, 24, 0.3
PENALTY = 0.0015
# A document with at least this score is good.
GOOD = 0.7

STATISTICS = (
    "log_bytes", "word_length", "longest_word", "upper", "digits", "beyond_ascii", "spaces", "line_breaks",
    "stops", "symbols", "top_symbol", "distinct_words", "repeated_next", "top_word", "repeated_lines", "capitalised",
)

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LOWER = (_BYTE >= 97) & (_BYTE <= 122)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_HIGH = _BYTE > 127
_STOP = np.isin(_BYTE, list(b".,;:'\"?-()"))
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _HIGH | _STOP) & (_BYTE > 32)


def statistics(text: bytes) -> list[float]:
    """The values of :data:`STATISTICS` for a UTF-8 text; shares are of its bytes, words or lines."""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n, w = max(1, len(text)), max(1, len(words))
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    lines = [line for line in text.split(b"\n") if line]
    return [
        float(np.log1p(len(text))),
        (len(text) - int(count[:33].sum())) / w,
        float(np.log1p(max(map(len, words), default=0))),
        count[_UPPER].sum() / max(1, count[_UPPER].sum() + count[_LOWER].sum()),
        count[_DIGIT].sum() / n,
        count[_HIGH].sum() / n,
        count[32] / n,
        count[10] / w,
        count[_STOP].sum() / w,
        count[_SYMBOL].sum() / w,
        count[_SYMBOL].max() / w,
        len(seen) / w,
        sum(map(bytes.__eq__, words, words[1:])) / w,
        max(seen.values(), default=0) / w,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(map(bytes.istitle, words)) / w,
    ]


def with_statistics(documents: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the ``columns`` of each document) and ``stats``; a null text counts as empty."""
    frame = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    stats = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([statistics(t.as_py()) for t in batch.column("text")], dtype=float)
            values = values.reshape(-1, len(STATISTICS))
            struct = pa.StructArray.from_arrays([pa.array(v) for v in values.T], names=list(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("row"), struct], names=["row", "stats"])

    return frame.mapInArrow(measure, T.StructType([frame.schema["row"], T.StructField("stats", stats)]))


Condition = tuple[int, bool, float]  # statistic, above (else at most), limit


@dataclass
class RuleModel:
    """Weighted rules and what to add to their sum; the logistic function of it is the score."""

    intercept: float
    rules: list[tuple[float, tuple[Condition, ...]]] = field(default_factory=list)

    def score(self, stats: Column) -> Column:
        """The score, between 0 and 1, as a column over a struct of :data:`STATISTICS`."""
        total = F.lit(self.intercept)
        for weight, conditions in self.rules:
            met = F.lit(True)
            for k, above, limit in conditions:
                value = stats.getField(STATISTICS[k])
                met = met & ((value > limit) if above else (value <= limit))
            total = total + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _met(x: np.ndarray, conditions: tuple[Condition, ...]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for k, above, limit in conditions:
        out &= (x[:, k] > limit) if above else (x[:, k] <= limit)
    return out


def _grow(bins, edges, residual, rows, path, rules, step) -> None:
    """Split ``rows`` where it lowers the squared error most; note each path as a rule and each leaf's mean in ``step``."""
    best, total, n = (1e-9, 0, 0), residual[rows].sum(), len(rows)
    for k in range(bins.shape[1]) if len(path) < DEPTH and n >= 20 else ():
        size = np.cumsum(np.bincount(bins[rows, k], minlength=BINS + 1))[:-1]
        part = np.cumsum(np.bincount(bins[rows, k], residual[rows], BINS + 1))[:-1]
        ok = (size >= 10) & (n - size >= 10)
        gain = np.where(ok, part**2 / np.maximum(size, 1) + (total - part) ** 2 / np.maximum(n - size, 1), 0) - total**2 / n
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], k, at)
    if best[0] <= 1e-9:
        step[rows] = residual[rows].mean()
        return
    _, k, at = best
    right = bins[rows, k] > at
    for above in (False, True):
        longer = (*path, (k, above, float(edges[k][min(at, len(edges[k]) - 1)])))
        rules.setdefault(tuple(sorted(longer)), None)
        _grow(bins, edges, residual, rows[right == above], longer, rules, step)


def fit_rules(x: np.ndarray, y: np.ndarray) -> RuleModel:
    """Learn a :class:`RuleModel` from statistics ``x`` and labels ``y`` (0 or 1).

    Without both labels there is nothing to tell apart, and every document
    gets the share of good ones, one more counted: 1 if there are no labels.
    """
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 1)
        return RuleModel(float(np.log(share) - np.log(max(1e-9, 1 - share))))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    rules: dict[tuple[Condition, ...], None] = {}
    logit, random = np.full(len(y), np.log(y.mean() / (1 - y.mean()))), np.random.default_rng(0)
    for _ in range(TREES):
        residual, step = y - 1 / (1 + np.exp(-logit)), np.zeros(len(y))
        rows = np.flatnonzero(random.random(len(y)) < 0.7)
        if len(rows):
            _grow(bins, edges, residual, rows, (), rules, step)
        logit += RATE * 4 * step
    conditions = list(rules)
    met = np.stack([_met(x, c) for c in conditions], axis=1).astype(np.float32) if conditions else np.zeros((len(y), 0))
    weights, intercept = _lasso(met, y.astype(np.float32))
    return RuleModel(intercept, [(float(w), c) for w, c in zip(weights, conditions) if w])


def _lasso(x: np.ndarray, y: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    n, k = x.shape
    v = np.ones(k, np.float32)
    for _ in range(15):  # largest eigenvalue, for the step size
        v = x.T @ (x @ v) / n + 1e-9
        size = float(np.linalg.norm(v))
        v /= size
    step = 1 / (0.25 * (size + 1) + 1e-9)
    w = old = np.zeros(k, np.float32)
    b = old_b = float(np.log(y.mean() / (1 - y.mean())))
    for i in range(1, rounds + 1):
        ahead = (i - 1) / (i + 2)
        at, at_b = w + ahead * (w - old), b + ahead * (b - old_b)
        error = 1 / (1 + np.exp(-(x @ at + at_b))) - y
        old, old_b = w, b
        moved = at - step * (x.T @ error) / n
        w = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        b = at_b - step * float(error.mean())
    return w, b


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> RuleModel:
    """Learn what makes a document good from ``labels`` (``id_col``, ``label_col`` 1 or 0).

    At most ``max_labelled`` labels are used, the ones whose ids hash lowest;
    null ids and labels are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_labelled)
    )
    # The sample is bounded, so it can go to every task; only its documents are measured.
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = with_statistics(texts.join(F.broadcast(chosen), "id"), ["id", "label"]).select("row.*", "stats.*")
    rows = sample.orderBy("id", "label").toPandas()
    return fit_rules(rows[list(STATISTICS)].to_numpy(float), rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: RuleModel, columns: list[str], text_col: str = "text") -> DataFrame:
    """The ``columns`` of every document, as ``row``, with its ``score``."""
    return with_statistics(documents, columns, text_col).select("row", model.score(F.col("stats")).alias("score"))


def keep_good(documents: DataFrame, model: RuleModel, text_col: str = "text", least: float = GOOD) -> DataFrame:
    """The documents with a score of at least ``least``, with their own columns."""
    return score_quality(documents, model, documents.columns, text_col).where(F.col("score") >= least).select("row.*")
