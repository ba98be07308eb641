"""Finding and removing benchmark text in training documents.

The benchmark items, as sequences of normalised words, form one generalised
suffix automaton. Documents are streamed through it word by word; it tracks
the longest run of words ending here that also occurs in an item. Where that
run reaches a window (``window`` words, or a whole shorter item), its words
are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import work_path

WINDOW = 10
# Most benchmark words in one automaton, which every Python worker holds in memory (about 400 bytes a word).
MAX_WORDS = 250_000
# A document of which benchmark text covers more than this share is dropped rather than cut.
MAX_COVERAGE = 0.5

# Words are runs of digits, letters and everything beyond ASCII; A-Z count as a-z.
_NORMALISE = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

_FOUND = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>, rest: binary>"
_ARROW_HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def words(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_NORMALISE).split()


class ItemAutomaton:
    """Suffix automaton over the words of all items, with the windows that end in each state."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in ws]) for item, ws in items if ws]
        self.shortest = min((min(len(ws), window) for _, ws in texts), default=window)
        for _, ws in texts:
            last = 0
            for w in ws:
                last = self._extend(last, w)
        # The state that holds a window's words names the items it is from; longer matches reach it over suffix links.
        self.windows: dict[int, tuple[int, set[str | None]]] = {}
        for item, ws in texts:
            size = min(window, len(ws))
            for state, matched in self._walk(ws):
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if matched >= size and (size == window or matched == len(ws)):
                    # Two short items can share a state only with different lengths, so each length gets its own entry.
                    self.windows.setdefault((state, size), set()).add(item)
        by_state: dict[int, list[tuple[int, set]]] = {}
        for (state, size), found in self.windows.items():
            by_state.setdefault(state, []).append((size, found))
        self.ending = [()] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            inherited = self.ending[self.link[state]] if state else ()
            self.ending[state] = (*inherited, *by_state.get(state, ()))
        del self.windows

    def _clone(self, state: int, length: int, w: int, at: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.link[state] = copy
        while at >= 0 and self.next[at].get(w) == state:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, w: int) -> int:
        known = self.next[last].get(w)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._clone(known, self.length[last] + 1, w, last)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        at = last
        while at >= 0 and w not in self.next[at]:
            self.next[at][w] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][w]
            if self.length[target] != self.length[at] + 1:
                target = self._clone(target, self.length[at] + 1, w, at)
            self.link[new] = target
        return new

    def _walk(self, ids: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state, and the length of the longest match that ends here."""
        state = matched = 0
        for w in ids:
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.next[state]:
                state, matched = self.next[state][w], matched + 1
            yield state, matched

    def match(self, text: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged spans of hit words (end exclusive) and the items that they are from."""
        get = self.vocabulary.get
        ids = np.array([get(w, -1) for w in text], dtype=np.int64)
        # A word that no item has ends every match, so only long enough stretches between such words can hold a window.
        outside = np.flatnonzero(np.concatenate(([True], ids < 0, [True])))
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        for i in np.flatnonzero(np.diff(outside) > self.shortest):
            begin = int(outside[i])
            for at, (state, matched) in enumerate(self._walk(ids[begin : outside[i + 1] - 1].tolist()), begin + 1):
                reach = 0
                for size, found in self.ending[state]:
                    if size <= matched:
                        items |= found
                        reach = max(reach, size)
                if reach:
                    spans.append((at - reach, at))
        return merged(spans), items - {None}


def merged(spans: Iterable[Iterable[int]]) -> list[list[int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the characters from the first to the last word of each span."""
    places = [m.span() for m in _WORD.finditer(text)]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*out, text[at:]])


def _automata(benchmark: DataFrame, id_col: str, text_col: str, window: int, max_words: int) -> Iterator[ItemAutomaton]:
    """One automaton for each ``max_words`` words of the benchmark; at least one."""
    part, size, made = [], 0, False
    for item, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        ws = words((text or "").encode())
        if part and size + len(ws) > max_words:
            yield ItemAutomaton(part, window)
            part, size, made = [], 0, True
        part.append((item, ws))
        size += len(ws)
    if part or not made:
        yield ItemAutomaton(part, window)


def match_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    columns: list[str] | None = None,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """For every document: ``row`` (its ``columns``, by default all) and what it shares with the benchmark.

    ``n_words``; ``hits``, the spans of hit words; ``items``, the ids of the
    items found, in order; and ``rest``, the text without the hit spans, null
    if there are none. A null or empty text, on either side, has no words. An
    item without an id hits words but isn't listed.

    Documents are scanned where they are read. The automaton is broadcast and
    its size bounded by ``max_words``; a larger benchmark is matched part by
    part, with the documents written to the shared folder in between.
    """
    spark = documents.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in columns or documents.columns])
    frame = documents.select(
        row.alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.lit(None).cast(_FOUND).alias("found"),
    )

    def scan_with(shared):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton.__new__(ItemAutomaton)
            automaton.__dict__ = shared.value
            for batch in batches:
                found = []
                for text, before in zip(batch.column("text"), batch.column("found")):
                    text, before = text.as_py(), before.as_py()
                    ws = words(text)
                    hits, items = automaton.match(ws)
                    if before and before["hits"]:
                        hits = merged([*hits, *((h["start"], h["end"]) for h in before["hits"])])
                        items = items.union(before["items"])
                    found.append(
                        {
                            "n_words": len(ws),
                            "hits": [{"start": a, "end": b} for a, b in hits],
                            "items": sorted(items),
                            "rest": without(text, hits) if hits else None,
                        }
                    )
                kind = pa.struct(
                    [("n_words", pa.int64()), ("hits", _ARROW_HITS), ("items", pa.list_(pa.string())), ("rest", pa.binary())]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("text"), pa.array(found, kind)], names=["row", "text", "found"]
                )

        return scan

    for k, automaton in enumerate(_automata(benchmark, item_col, item_text_col, window, max_words)):
        if k:
            frame.write.parquet(path := work_path(spark, "benchmark-part"))
            frame = spark.read.parquet(path)
        frame = frame.mapInArrow(scan_with(spark.sparkContext.broadcast(vars(automaton))), frame.schema)
    return frame.select("row", "found.n_words", "found.hits", "found.items", F.col("found.rest").cast("string").alias("rest"))


def hit_words(hits) -> F.Column:
    """Number of words in a column of spans."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def remove_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    length_col: str | None = None,
    max_coverage: float = MAX_COVERAGE,
    **options,
) -> DataFrame:
    """The documents without benchmark text, with their own columns.

    Hit spans are cut out of the text (and ``length_col``, if named, gets its
    new length); a document of which they cover more than ``max_coverage`` is
    dropped. Others stay as they are, null and empty texts too.
    """
    found = match_benchmark(documents, benchmark, text_col=text_col, **options)
    kept = found.where((F.size("hits") == 0) | (hit_words(F.col("hits")) <= max_coverage * F.col("n_words")))
    new = {text_col: F.coalesce("rest", F.col("row").getField(text_col))}
    if length_col:
        kind = documents.schema[length_col].dataType
        new[length_col] = F.when(F.col("rest").isNotNull(), F.length("rest").cast(kind)).otherwise(
            F.col("row").getField(length_col)
        )
    return kept.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])
