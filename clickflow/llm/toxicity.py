"""Finding toxic passages by the log-odds of their words.

Words that labelled toxic documents hold far more often than clean ones get
positive log-odds, every other word a small loss. The stretches of a text with
the greatest sums are its candidate passages. By extreme-value statistics,
chance alone gives a clean text of n words about ``rarity * n * exp(-decay *
sum)`` passages of such a sum, which makes sums of short and long texts
comparable; a logistic curve turns that evidence into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most labelled documents that words are learned from: those whose ids hash lowest.
MAX_LABELLED = 20_000
# Weight of the corpus in the rates of a word, in clean documents of the sample.
PRIOR = 0.02
# How many times as frequent in toxic documents as in clean ones a toxic word is at least.
TIMES = 12
# What each word without odds takes off a passage.
LOSS = 0.3
# A passage counts if a clean text of its length has one as strong with at most this probability.
SIGNIFICANT = 0.05
# A document with at least this score is toxic.
TOXIC = 0.3

WORD = re.compile(r"\w+")

Segment = tuple[float, int, int]  # sum, start, end


def maximal_segments(gains: Iterable[tuple[float, float, int, int]]) -> list[Segment]:
    """All maximal scoring segments of a sequence, in one pass.

    ``gains`` has each positive item as (loss since the last one, gain, start,
    end). The first segment is the one of greatest sum; the next ones are the
    greatest in what lies before and after it, and so on.
    """
    total, found = 0.0, []  # of each: sum before it, sum with it, start, end, nearest earlier one with less before it
    for loss, gain, start, end in gains:
        before = total = total - loss
        total += gain
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][0] >= before:
                at = found[at][4]
            if at < 0 or found[at][1] >= total:
                found.append((before, total, start, end, at))
                break
            before, _, start, _, _ = found[at]
            del found[at:]
    return [(upto - before, start, end) for before, upto, start, end, _ in found]


@dataclass
class ToxicityModel:
    """Log-odds of toxic words, and what their sums mean."""

    odds: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    rarity: float = 1.0
    slope: float = 0.0
    offset: float = 0.0

    def segments(self, text: str) -> tuple[int, list[Segment]]:
        """The number of words, and the candidate passages in code points."""
        n = 0

        def gains() -> Iterator[tuple[float, float, int, int]]:
            nonlocal n
            last, odds = 0, self.odds.get
            for n, word in enumerate(WORD.finditer(text), 1):
                if gain := odds(word.group().lower()):
                    yield LOSS * (n - last - 1), gain, *word.span()
                    last = n

        found = maximal_segments(gains())
        return n, found

    def surprise(self, words: int, total: float) -> float:
        """How far ``total`` exceeds what chance gives the best passage of so many words."""
        return self.decay * total - math.log(self.rarity * max(1, words))

    def evidence(self, words: int, segments: list[Segment]) -> float:
        """The surprise of the passages together: of the best, the two best and so on, the greatest."""
        best, total = self.surprise(words, 0), 0.0
        for k, (score, _, _) in enumerate(sorted(segments, reverse=True), 1):
            # k passages can come in any order, which makes such a sum so much likelier.
            total += self.surprise(words, score) + math.log(k)
            if total <= best:
                break
            best = total
        return best

    def score(self, evidence: float) -> float:
        """The probability that a document with such evidence is toxic."""
        return 1 / (1 + math.exp(min(700.0, -(self.offset + self.slope * evidence))))

    def passages(self, words: int, segments: list[Segment]) -> list[Segment]:
        """The significant ones of ``segments``."""
        least = -math.log(-math.log1p(-SIGNIFICANT))
        return [s for s in segments if self.surprise(words, s[0]) >= least]


def _labelled(
    documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int
) -> DataFrame:
    """``label`` and ``text`` of the sample. It is bounded, so its ids can go to every task."""
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(most)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("label", "text")


def _words(text: str) -> Iterator[str]:
    return (word.group().lower() for word in WORD.finditer(text))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word occurs; the empty word stands for all texts."""
    for batch in batches:
        held = (Counter(), Counter())
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text")):
            held[label].update({"", *_words(text.as_py())})
        words = list(held[0] | held[1])
        columns = [pa.array(words, pa.string()), *(pa.array([held[k][w] for w in words], pa.int64()) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "clean"])


def _certainty(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of a word's own share of toxic documents against that of all documents."""
    own = toxic / np.maximum(toxic + clean, 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(clean > 0, clean * np.log((1 - own) / (1 - share)), 0)
        return np.where(own > share, toxic * np.log(own / share) + rest, 0)


def _in_corpus(documents: DataFrame, text_col: str, words: list[str]) -> dict[str, tuple[int, int]]:
    """In how many of all documents each of ``words`` occurs, and after how many different words."""
    wanted = documents.sparkSession.sparkContext.broadcast(frozenset(words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted_words = wanted.value
        for batch in batches:
            found: Counter[tuple[str, str]] = Counter({("", ""): batch.num_rows})
            for text in batch.column(0):
                seen, last = set(), ""
                for word in _words(text.as_py() or ""):
                    if word in wanted_words:
                        found[word, last] += word not in seen
                        seen.add(word)
                    last = word
            columns = [*zip(*found), found.values()]
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "last", "n"])

    pairs = documents.select(text_col).mapInArrow(count, "word string, last string, n long")
    by_word = pairs.groupBy("word", "last").agg(F.sum("n").alias("n")).groupBy("word")
    return {w: (n, after) for w, n, after in by_word.agg(F.sum("n"), F.count("*")).collect()}


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Learn toxic words from ``labels`` (``id_col``, ``label_col`` 1 or 0).

    At most ``max_labelled`` labels are used, the ones whose ids hash lowest;
    null ids and labels are left out. A word counts as toxic when its share of
    toxic documents is both high and surer than that of the luckiest of all
    words tried. Its rates have a Dirichlet prior, the word's rate in all documents. Copies of
    one text say little: a word counts once for each different word before it.
    Without both labels no word is toxic and every document gets the share of
    toxic ones, one clean one more counted.
    """
    sample = _labelled(documents, labels, id_col, text_col, label_col, max_labelled)
    counts = sample.mapInArrow(_count_words, "word string, toxic long, clean long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # No more rows than the sample has words; most are left out here.
    rows = counts.where("toxic > 1 AND toxic > clean / 10 OR word = ''").toPandas().set_index("word")
    n_toxic, n_clean = (int(rows[c].get("", 0)) for c in ("toxic", "clean"))
    if not n_toxic or not n_clean:
        share = n_toxic / (n_toxic + n_clean + 1)
        return ToxicityModel(offset=math.log(max(share, 1e-9) / (1 - share)))
    share = n_toxic / (n_toxic + n_clean)
    rows = rows.drop(index="")
    least = math.log(len(rows) + 1)
    rows = rows[_certainty(rows["toxic"].to_numpy(float), rows["clean"].to_numpy(float), share) > least].sort_index()
    corpus = _in_corpus(documents, text_col, list(rows.index))
    everywhere, after = (np.array([corpus[w][k] for w in rows.index], float) for k in (0, 1))
    different = np.minimum(1, after / np.maximum(1, everywhere))
    toxic, clean = rows["toxic"].to_numpy() * different, rows["clean"].to_numpy() * different
    weight = PRIOR * n_clean
    prior = weight * different * everywhere / corpus[""][0]
    in_toxic, in_clean = (toxic + prior) / (n_toxic + weight), (clean + prior) / (n_clean + weight)
    odds = np.log(in_toxic / in_clean)
    sure = (_certainty(toxic, clean, share) > least) & (odds > math.log(TIMES))
    model = ToxicityModel({w: float(o) for w, o, s in zip(rows.index, odds, sure) if s})
    _calibrate(model, sample, odds[sure], in_clean[sure])
    return model


def _calibrate(model: ToxicityModel, sample: DataFrame, odds: np.ndarray, in_clean: np.ndarray) -> None:
    """Set what sums mean, from the passages of the labelled documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.segments(text.as_py()) for text in batch.column("text")]
            sums = pa.array([[s for s, _, _ in segments] for _, segments in found], pa.list_(pa.float64()))
            columns = [batch.column("label"), pa.array([n for n, _ in found], pa.int64()), sums]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "words", "sums"])

    measured = sample.mapInArrow(measure, "label int, words long, sums array<double>")
    rows = [(label, n, [(s, 0, 0) for s in sums]) for label, n, sums in sorted(measured.collect())]
    clean = [(n, max([0.0, *(s for s, _, _ in found)])) for label, n, found in rows if not label]
    # The decay at which exp(decay * sum) of one more word of clean text has the mean 1; a toxic word is rare enough
    # there to come about once in a document that has it.
    rate = in_clean * len(clean) / max(1, sum(n for n, _ in clean))
    low, high = 0.0, 10.0
    for _ in range(60):
        model.decay = (low + high) / 2
        mean = float(rate @ np.exp(model.decay * odds)) + (1 - float(rate.sum())) * math.exp(-model.decay * LOSS)
        low, high = (model.decay, high) if mean < 1 else (low, model.decay)
    model.rarity = len(clean) / max(1e-9, sum(max(1, n) * math.exp(-model.decay * best) for n, best in clean))
    evidence = np.array([model.evidence(n, found) for _, n, found in rows])
    model.slope, model.offset = _logistic(evidence, np.array([label for label, _, _ in rows], float))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method; labels are pulled in a little, so both stay finite."""
    ones = y.sum()
    target = np.where(y > 0, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    middle, scale = x.mean(), x.std() + 1e-9
    design = np.stack([(x - middle) / scale, np.ones(len(x))], axis=1)

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float((np.logaddexp(0, z) - target * z).sum() + 1e-3 * w @ w)

    w = np.array([0.0, math.log((ones + 1) / (len(y) - ones + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        slope = design.T @ (p - target) + 2e-3 * w
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + 2e-3 * np.eye(2), slope)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if abs(step).max() < 1e-9:
            break
    return max(0.0, float(w[0] / scale)), float(w[1] - w[0] * middle / scale)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``passages`` of every document.

    A passage has its ``start`` and ``end`` in code points and the sum of its
    log-odds. A null or empty text has no passages and the score of a text
    without toxic words. Null and repeated ids are kept, row by row; other
    columns are not read. Texts are read word by word, without a shuffle.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # no more words than the sample had
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("odds", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(1):
                words, segments = known.segments(text.as_py() or "")
                scores.append(known.score(known.evidence(words, segments)))
                passages.append([{"start": a, "end": b, "odds": s} for s, a, b in known.passages(words, segments)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, spans)], names=["id", "score", "passages"]
            )

    frame = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    passage = T.StructType(
        [T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("odds", T.DoubleType())]
    )
    schema = T.StructType(
        [frame.schema["id"], T.StructField("score", T.DoubleType()), T.StructField("passages", T.ArrayType(passage))]
    )
    return frame.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
