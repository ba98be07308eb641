"""Finding stretches of a text that repeat with a fixed period, and cutting them down to one period.

A run is a stretch of words in which words ``period`` apart are identical, of
at least two periods, that no neighbouring word extends. Short periods are
found by comparing the text with itself. For longer ones, positions are
selected at scales of 4, 8, 16 and more words by the hashes around them alone
(a string synchronising set), so equal passages have the same ones selected.
Two selected positions with equal words behind them propose their distance as
a period, and the words around them confirm it. Highly periodic passages have
no selected positions; the runs that they form are proposed by their borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.hashing import mixed
from clickflow.llm.scan import in_parts

# Shortest run that is reported, in words.
LEAST_LENGTH = 12
# Texts are searched together up to so many words, which costs less than one by one.
TOGETHER = 100_000
_FIRST_SCALE = 4
_NONE = np.uint64(2**64 - 1)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

Run = tuple[int, int, int]  # start, end, period


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of two arrays are equal."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        differ = a[at : min(n, at + step)] != b[at : min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return n


def _short_periods(words: np.ndarray) -> Iterator[Run]:
    for period in range(1, min(3 * _FIRST_SCALE, len(words))):
        edge = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
        start, end = edge[::2], edge[1::2]
        whole = end - start >= period
        yield from ((a, b + period, period) for a, b in zip(start[whole].tolist(), end[whole].tolist()))


def _selected(names: np.ndarray, scale: int, periodic: list[Run]) -> np.ndarray:
    """Positions whose hash, or that ``scale`` further, is the least between the two; periodic places have none."""
    change = np.zeros(len(names) + 1, np.int64)
    for start, end, _ in periodic:
        change[start] += 1
        change[end - scale + 1] -= 1
    order = np.where(np.cumsum(change[:-1]) > 0, _NONE, names)
    least, width = order, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(order) - scale], order[scale:])
    return np.flatnonzero((least != _NONE) & ((order[:-scale] == least) | (order[scale:] == least)))


def _equal_contexts(names: np.ndarray, scale: int, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions up to six times ``scale`` apart with the same words behind them: the first, and the distance."""
    context = mixed(names[at] * _LEFT + names[at + scale] * _RIGHT)
    order = np.argsort(context, kind="stable")
    context, at = context[order], at[order]
    # Such contexts aren't highly periodic, so only few of them fit in the distance.
    for lag in range(1, len(at)):
        apart = at[lag:] - at[:-lag]
        near = np.flatnonzero((context[lag:] == context[:-lag]) & (apart < 6 * scale))
        if not len(near):
            break
        yield at[near], apart[near]


def _bordering(words: np.ndarray, scale: int, periodic: list[Run]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of runs that consist of two highly periodic passages with the same period."""
    long = sorted((end, start, period) for start, end, period in periodic if end - start >= 3 * scale - 1)
    for (end, _, period), (later_end, later, other) in zip(long, long[1:]):
        if period != other or later > end + 1:
            continue
        yield np.array([end]), np.array([later_end - end])
        if later <= end:  # shifted against each other: by any number of periods and the shift
            tail = words[later - period : later]
            shift = next((k for k in range(period) if _agreeing(words[later + k :], tail) == period), None)
            if shift is not None:
                apart = np.arange(period + shift, 6 * scale, period)
                yield np.full(len(apart), later - 1), apart


def find_runs(words: np.ndarray, longest: int | None = None) -> list[Run]:
    """All runs in a sequence of numbers, by start, each with its smallest period.

    ``longest`` is the length of the longest text where ``words`` holds several
    ones, with a number of its own after each.
    """
    runs: dict[tuple[int, int], int] = {}
    for start, end, period in _short_periods(words):
        runs.setdefault((start, end), period)
    scale, width = _FIRST_SCALE, 1
    names = mixed(words.astype(np.uint64) + _LEFT)
    while 6 * scale <= (longest or len(words)):
        while width < scale:  # hashes of the next words, twice as many each time
            names, width = mixed(names[:-width] * _LEFT + names[width:] * _RIGHT), 2 * width
        periodic = [(a, b, p) for (a, b), p in runs.items() if 3 * p <= scale <= b - a]
        at = _selected(names, scale, periodic)
        found = [*_equal_contexts(names, scale, at), *_bordering(words, scale, periodic)]
        if found:
            place, apart = (np.concatenate(x) for x in zip(*found))
            wanted = apart >= 3 * scale  # the rest came up at a smaller scale
            order = np.lexsort((place[wanted], apart[wanted]))
            last, upto = 0, 0  # how far the last run, or what was too short for one, reaches
            for i, period in zip(place[wanted][order].tolist(), apart[wanted][order].tolist()):
                if period == last and i < upto:
                    continue
                ahead = _agreeing(words[i:], words[i + period :])
                behind = _agreeing(words[:i][::-1], words[: i + period][::-1])
                last, upto = period, i + ahead
                if ahead + behind >= period:
                    runs.setdefault((i - behind, i + ahead + period), period)
        scale *= 2
    return sorted((start, end, period) for (start, end), period in runs.items())


def _texts_with_runs(texts: list[bytes]) -> list[tuple[list[Run], bytes]]:
    """The long enough runs of each text, and its words without the repeats."""
    split = [text.split() for text in texts]
    numbers: dict[bytes, int] = {}
    begins = np.cumsum([0, *(len(words) + 1 for words in split)])
    joined = np.empty(begins[-1], np.int64)
    for k, words in enumerate(split):
        joined[begins[k] : begins[k + 1] - 1] = [numbers.setdefault(word, len(numbers)) for word in words]
        joined[begins[k + 1] - 1] = -k - 1
    out: list[tuple[list[Run], bytes]] = []
    runs = [r for r in find_runs(joined, max(map(len, split), default=0)) if r[1] - r[0] >= LEAST_LENGTH]
    of = np.searchsorted(begins, [start for start, _, _ in runs], side="right") - 1
    upto = np.searchsorted(of, np.arange(len(texts) + 1))
    for k, words in enumerate(split):
        own = [(a - int(begins[k]), b - int(begins[k]), p) for a, b, p in runs[upto[k] : upto[k + 1]]]
        if own:
            kept = np.ones(len(words), bool)
            for start, end, period in own:
                kept[start + period : end] = False
            words = compress(words, kept.tolist())
        out.append((own, b" ".join(words)))
    return out


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` for every document.

    ``runs`` has the ``start`` (word number), ``length`` and ``period`` of every
    run of at least :data:`LEAST_LENGTH` words, by start, then period. Words
    are what ASCII white space separates. ``collapsed`` is the text with one
    space between words and without the words that lie in a run after its first
    period. A null or empty text has no runs and an empty ``collapsed``; null
    and repeated ids are kept, row by row; other columns are not read. Texts
    are searched where they are read, without a shuffle, and take up to about
    ten times their size in memory.
    """
    frame = documents.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, 6 * TOGETHER):
            found = _texts_with_runs(part.column(1).to_pylist())
            runs = [[{"start": a, "length": b - a, "period": p} for a, b, p in own] for own, _ in found]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(runs, kind), pa.array([text for _, text in found], pa.binary())],
                names=["id", "runs", "collapsed"],
            )

    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = [frame.schema["id"], T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.BinaryType())]
    found = frame.mapInArrow(search, T.StructType(schema))
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))
