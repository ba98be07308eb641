"""A hidden Markov language model, trained and applied over a whole corpus.

Words fall into classes by how they end. Latent states follow one another and
choose the class of each word; the word is then drawn from its class by its
count in the training texts. States, and what classes they choose, are trained
by Baum-Welch steps whose expected counts are summed over all partitions. The
score of a text is its exact log probability by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.hashing import WordHasher, mixed
from clickflow.session import work_path

STATES, CLASSES, STEPS = 8, 2048, 8
# Words that the recursion takes one after the other; many stretches are worked on at once.
STRETCH = 64
# Documents are read in chunks of about this many bytes.
CHUNK_BYTES = 8 << 20

_END_CLASS = CLASSES  # of the end of a text
_END_HASH = np.uint64(1)


def _classes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The class of each word, by its last three bytes."""
    code = np.zeros(len(start), np.uint64)
    for k in (1, 2, 3):
        letter = data[np.maximum(end - k, 0)].astype(np.uint64) + np.uint64(1)
        code = code * np.uint64(257) + np.where(end - k >= start, letter, np.uint64(0))
    return (mixed(code) % np.uint64(CLASSES)).astype(np.uint16)


def _pack24(numbers: np.ndarray) -> bytes:
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]).tobytes()


def _unpack24(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 3, 4), np.uint8)
    out[:, :3] = np.frombuffer(data, np.uint8).reshape(-1, 3)
    return out.view("<u4").ravel()


@dataclass
class HiddenMarkov:
    """Chances of the first state, of the next one, and of each class of words by state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # by class and state

    @classmethod
    def initial(cls, class_counts: np.ndarray, states: int = STATES) -> HiddenMarkov:
        """States that last, and all choose classes about as the corpus does."""
        share = (class_counts + 0.1) / (class_counts + 0.1).sum()
        emit = share[:, None] * np.exp(np.random.default_rng(7).normal(0, 0.3, (len(share), states)))
        step = np.full((states, states), 0.05 / max(1, states - 1))
        np.fill_diagonal(step, 0.95 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), step, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, class_counts: np.ndarray, states: int) -> HiddenMarkov:
        """The likeliest model for expected ``counts`` (as :func:`expected_counts` lays them out), slightly smoothed."""
        start, step, emit = counts[:states], counts[states : states + states**2], counts[states + states**2 :]
        share = (class_counts + 0.1) / (class_counts + 0.1).sum()
        start, step, emit = start + 0.1, step.reshape(states, states) + 0.1, emit.reshape(-1, states) + 5 * share[:, None]
        return cls(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into stretches of :data:`STRETCH`: where each begins, its length, and whether it is its text's first."""
    pieces = -(-sizes // STRETCH)
    first = np.cumsum(pieces) - pieces
    nth = np.arange(pieces.sum()) - np.repeat(first, pieces)
    return np.repeat(starts, pieces) + nth * STRETCH, np.minimum(np.repeat(sizes, pieces) - nth * STRETCH, STRETCH), nth == 0


def expected_counts(model: HiddenMarkov, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expected uses of each start, step and emission, one after the other, for texts within ``classes``.

    Each stretch counts as a sequence of its own.
    """
    k = len(model.start)
    begin, length, _ = _stretches(starts, sizes)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    step, emit = model.step.astype(np.float32), model.emit.astype(np.float32)
    active = [int((length > t).sum()) for t in range(int(length.max(initial=0)))]
    forward, chance = [], []
    for t, n in enumerate(active):
        b = emit[classes[begin[:n] + t]]
        a = (forward[-1][:n] @ step if t else model.start.astype(np.float32)) * b
        total = a.sum(axis=1, keepdims=True)
        forward.append(a / total)
        chance.append(b / total)
    use = np.zeros((len(classes), k), np.float32)
    steps, after = np.zeros((k, k)), None
    for t in range(len(active) - 1, -1, -1):
        back = np.ones((active[t], k), np.float32)
        if after is not None:
            steps += forward[t][: len(after)].T @ after
            back[: len(after)] = after @ step.T
        use[begin[: active[t]] + t] = both = forward[t] * back
        after = chance[t] * back
    first = both.sum(axis=0, dtype=float) if active else np.zeros(k)
    emitted = [np.bincount(classes, use[:, j], CLASSES + 1) for j in range(k)]
    return np.concatenate([first, (steps * model.step).ravel(), np.stack(emitted, axis=1).ravel()])


def log_likelihoods(model: HiddenMarkov, classes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 of the chance of each text's classes, however long it is.

    The recursion runs over all stretches at once, from every state that one
    could begin in; the stretches of a text are then joined in order.
    """
    k = len(model.start)
    begin, length, first = _stretches(starts, sizes)
    order = np.argsort(-length, kind="stable")
    moved = np.zeros((len(begin), k, k))
    log = np.zeros(len(begin))
    for t in range(int(length.max(initial=0))):
        now = order[: int((length > t).sum())]
        b = model.emit[classes[begin[now] + t]][:, None, :]
        # A text's first word has no step before it.
        before = np.where(first[now][:, None, None], np.eye(k), model.step) if t == 0 else moved[now] @ model.step
        m = before * b
        scale = m.max(axis=(1, 2))
        moved[now] = m / scale[:, None, None]
        log[now] += np.log10(scale)
    out, state, text = np.zeros(len(sizes)), model.start, -1
    for i in range(len(begin)):
        if first[i]:
            text, state = text + 1, model.start
        state = state @ moved[i]
        total = state.sum()
        state = state / total
        out[text] += log[i] + np.log10(total)
    return out


def _sequences(documents: DataFrame, train: Column, id_col: str, text_col: str) -> DataFrame:
    """The corpus as numbers: a row for each chunk, with its vocabulary and its texts as places in that."""
    frame = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    schema = T.StructType(
        [
            T.StructField("chunk", T.LongType()),
            T.StructField("ids", T.ArrayType(frame.schema["id"].dataType)),
            *[T.StructField(c, T.BinaryType()) for c in ("train", "sizes", "tokens", "hashes", "classes", "counts")],
        ]
    )

    def row(chunk: int, kind: pa.DataType, ids: list, train: list[bool], texts: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(h) for h, _ in texts])
        hashes, first, tokens = np.unique(np.concatenate([h for h, _ in texts]), return_index=True, return_inverse=True)
        classes = np.concatenate([c for _, c in texts])[first]
        counts = np.bincount(tokens[np.repeat(train, sizes)], minlength=len(hashes))
        binary = [np.array(train, bool), sizes.astype("<u4"), _pack24(tokens), hashes, classes, counts.astype("<u4")]
        columns = [pa.array([chunk]), pa.array([ids], pa.list_(kind)), *(pa.array([bytes(b)], pa.binary()) for b in binary)]
        return pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, chunk, ids, train, texts, size = WordHasher(), TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            kind = batch.column(0).type
            for id_, text, trained in zip(*batch.columns):
                data = np.frombuffer(text.as_py(), np.uint8)
                hashes, start, end = hasher.words(data)
                texts.append((np.append(hashes, _END_HASH), np.append(_classes(data, start, end), np.uint16(_END_CLASS))))
                ids.append(id_.as_py())
                train.append(trained.as_py())
                size += len(data) + 16
                if size > CHUNK_BYTES:
                    yield row(chunk, kind, ids, train, texts)
                    chunk, ids, train, texts, size = chunk + 1, [], [], [], 0
        if ids:
            yield row(chunk, kind, ids, train, texts)

    frame.mapInArrow(read, schema).write.parquet(path := work_path(documents.sparkSession, "sequences"))
    return documents.sparkSession.read.parquet(path)


def _word_counts(sequences: DataFrame) -> DataFrame:
    """Each chunk's words counted over all chunks: by ``chunk`` and ``part``, in the order of the vocabulary.

    Rows with a null chunk hold the tokens and the distinct words of each class.
    """
    spark = sequences.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sequences.rdd.getNumPartitions())
    width = np.uint64(2**64 // parts + 1)
    names = ["part", "chunk", "hashes", "classes", "counts"]
    schema = "part int, chunk long, hashes binary, classes binary, counts binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, hashes, classes, counts in (r.values() for b in batches for r in b.to_pylist()):
            hashes = np.frombuffer(hashes, np.uint64)
            cuts = np.searchsorted(hashes // width, np.arange(parts + 1))
            some = [(p, a, b) for p, a, b in zip(range(parts), cuts, cuts[1:]) if a < b]
            columns = [pa.array([p for p, _, _ in some], pa.int32()), pa.array([chunk] * len(some))]
            for data, size in ((hashes.tobytes(), 8), (classes, 2), (counts, 4)):
                columns.append(pa.array([data[size * a : size * b] for _, a, b in some], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    def count(rows: pa.Table) -> pa.Table:
        kinds = {"hashes": "<u8", "classes": "<u2", "counts": "<u4"}
        hashes, classes, counts = (np.frombuffer(b"".join(rows.column(c).to_pylist()), k) for c, k in kinds.items())
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(which, counts).astype(np.int64)
        by_class = np.stack([np.bincount(classes[first], w, CLASSES + 1) for w in (total, total > 0)]).astype("<i8")
        cuts = np.cumsum([0, *(len(c) // 4 for c in rows.column("counts").to_pylist())])
        back = total[which].astype("<i8")
        part = rows.column("part")[0].as_py()
        n = rows.num_rows + 1
        columns = [
            pa.array([part] * n, pa.int32()),
            pa.array([*rows.column("chunk").to_pylist(), None], pa.int64()),
            *[pa.nulls(n, pa.binary())] * 2,
            pa.array([*(back[a:b].tobytes() for a, b in zip(cuts, cuts[1:])), by_class.tobytes()], pa.binary()),
        ]
        return pa.table(columns, names=names)

    sent = sequences.select("chunk", "hashes", "classes", "counts").mapInArrow(send, schema)
    counted = sent.groupBy("part").applyInArrow(count, schema).select("part", "chunk", "counts")
    counted.write.parquet(path := work_path(spark, "word-counts"))
    return spark.read.parquet(path)


def _class_totals(counted: DataFrame) -> np.ndarray:
    """Training tokens and distinct words of each class; their number is fixed."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * (CLASSES + 1), np.int64)
        for data in (d for batch in batches for d in batch.column(0).to_pylist()):
            total += np.frombuffer(data, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "n"])

    rows = counted.where("chunk IS NULL").select("counts").mapInArrow(unpack, "cell long, n long").groupBy("cell").agg(F.sum("n"))
    out = np.zeros(2 * (CLASSES + 1), np.int64)
    for cell, n in rows.collect():
        out[cell] = n
    return out.reshape(2, -1)


def train_states(sequences: DataFrame, class_counts: np.ndarray, states: int = STATES, steps: int = STEPS) -> HiddenMarkov:
    """Baum-Welch training over all training texts; each step reads them once and returns a fixed number of sums."""
    model = HiddenMarkov.initial(class_counts, states)
    texts = sequences.select("train", "sizes", "tokens", "classes")

    for _ in range(steps if class_counts.sum() else 0):

        def expect(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model) -> Iterator[pa.RecordBatch]:
            total = 0
            for train, sizes, tokens, classes in (r.values() for b in batches for r in b.to_pylist()):
                sizes, train = np.frombuffer(sizes, "<u4").astype(np.int64), np.frombuffer(train, bool)
                keep = np.repeat(train, sizes)
                found = np.frombuffer(classes, "<u2")[_unpack24(tokens)[keep]]
                sizes = sizes[train]
                total = total + expected_counts(model, found, np.cumsum(sizes) - sizes, sizes)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "n"])

        sums = texts.mapInArrow(expect, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
        counts = np.zeros(states + states**2 + states * (CLASSES + 1))
        for cell, n in sums:
            counts[cell] = n
        model = HiddenMarkov.from_counts(counts, class_counts, states)
    return model


def score_texts(
    documents: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES, steps: int = STEPS
) -> DataFrame:
    """The log10 probability of every text, by a model of those where ``train`` is true.

    Returns ``id_col``, ``train``, ``n_tokens`` (words, and the end of the
    text), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (by smoothed word counts alone) and ``score`` (by the model).
    All unseen words of a class share the chance of one word seen never. A
    null or empty text is its end alone. Without training texts every token is
    unseen.
    """
    sequences = _sequences(documents, train, id_col, text_col)
    counted = _word_counts(sequences)
    tokens, distinct = _class_totals(counted)
    model = train_states(sequences, tokens, states, steps)
    n_train, n_distinct = int(tokens.sum()), int(distinct.sum())
    base = np.log10(float(n_train + n_distinct + 1))
    in_class = np.log10((tokens + distinct + 1).astype(float))
    in_class[_END_CLASS] = np.inf  # set apart: the end is sure in its class
    id_type = sequences.schema["ids"].dataType.elementType
    longs = ("n_tokens", "n_known", "train_tokens")
    schema = T.StructType(
        [T.StructField(id_col, id_type), T.StructField("train", T.BooleanType()), *[T.StructField(c, T.LongType()) for c in longs],
         *[T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]]
    )

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        count = np.frombuffer(b"".join(counts.sort_by("part").column("counts").to_pylist()), "<i8")
        words, sizes = _unpack24(row["tokens"]), np.frombuffer(row["sizes"], "<u4").astype(np.int64)
        kinds, starts = np.frombuffer(row["classes"], "<u2"), np.cumsum(sizes) - sizes
        seen = np.log10(count + 1.0)
        own = np.where(kinds == _END_CLASS, 0.0, seen - in_class[kinds])
        by_class = log_likelihoods(model, kinds[words], starts, sizes)
        columns = [
            pa.array(row["ids"], texts.schema.field("ids").type.value_type),
            pa.array(np.frombuffer(row["train"], bool)),
            pa.array(sizes),
            pa.array(np.add.reduceat((count > 0)[words].astype(np.int64), starts)),
            pa.array(np.full(len(sizes), n_train)),
            pa.array(np.add.reduceat(seen[words], starts) - sizes * base),
            pa.array(by_class + np.add.reduceat(own[words], starts)),
        ]
        return pa.table(columns, names=schema.fieldNames())

    texts = sequences.select("chunk", "ids", "train", "sizes", "tokens", "classes")
    return texts.groupBy("chunk").cogroup(counted.where("chunk IS NOT NULL").groupBy("chunk")).applyInArrow(score, schema)
