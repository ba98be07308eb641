"""Aligning the tokens of two tokenizers over the same texts.

Tokens of both are laid over the bytes of a text. Those that share bytes are
linked; where both end, the text is cut into groups, the smallest pieces that
either tokenizer could exchange for the other's. How often a pair of tokens is
linked across the corpus shows which token stands in for which.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.scan import in_parts
from clickflow.session import work_path

# Texts are aligned together up to so many bytes, so that equal words are encoded once.
TOGETHER = 4_000_000
# A single space between words: no token of either tokenizer reaches across its front.
_WORD_START = re.compile(r" (?<=\S )(?=\S)")


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest, in order, as signs from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenizerPair:
    """Encodes texts, with a space in front, by a byte-level tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, tokenizer_json: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        sign = _byte_of_sign()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(sign[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def words(self, text: str) -> list[str]:
        """The parts of a text that can be encoded alone; each has a space in front that isn't part of it."""
        return _WORD_START.split(text) if self.by_word else [text]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and of B for each of ``words``; none where the tokens don't spell it."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1) if words else []
        for k, word in enumerate(words):
            spelled = b" " + word.encode()
            if b"".join([self.bytes_a[i] for i in a[k]]) != spelled or b"".join([self.bytes_b[i] for i in b[k]]) != spelled:
                a[k], b[k] = [], []
        return a, b


def merge_ends(end_a: np.ndarray, end_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray):
    """Link the tokens of many texts at once.

    ``end_a`` and ``end_b`` are where each token ends, in texts laid end to
    end; the sizes say how many tokens each text has. One pointer to A and one
    to B advance in every text at each step, whichever ends first or both;
    texts that are done drop out. Returns the links in order, as places in
    ``end_a`` and ``end_b``, and whether both end there.
    """
    stop = np.cumsum(sizes_a)
    here = np.flatnonzero(sizes_a)
    i, j, stop = (stop - sizes_a)[here], (np.cumsum(sizes_b) - sizes_b)[here], stop[here]
    steps = []
    while len(i):
        a, b = end_a[i], end_b[j]
        steps.append((i, j, a == b))
        i, j = i + (a <= b), j + (b <= a)
        left = i < stop
        if not left.all():
            i, j, stop = i[left], j[left], stop[left]
    if not steps:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    i, j, both = map(np.concatenate, zip(*steps))
    order = np.argsort(i + j, kind="stable")
    return i[order], j[order], both[order]


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1`` ... of each run, one run after the other."""
    upto = np.cumsum(size)
    return np.repeat(first - (upto - size), size) + np.arange(upto[-1] if len(upto) else 0)


def _lists(values: pa.Array, upto: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, upto), pa.int32()), values)


_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("held", pa.int64())])


def _align(ids: pa.Array, texts: list[str], pair: TokenizerPair, part: int) -> pa.RecordBatch:
    numbers: dict[str, int] = {}
    split = [[numbers.setdefault(w, len(numbers)) for w in pair.words(text)] if text else [] for text in texts]
    coded_a, coded_b = pair.encode(list(numbers))
    size_a, size_b = (np.array([len(c) for c in coded], np.int64) for coded in (coded_a, coded_b))
    a, b = (np.fromiter(chain.from_iterable(coded), np.int64) for coded in (coded_a, coded_b))
    length_a, length_b = (np.array([len(s) for s in spelled], np.int64) for spelled in (pair.bytes_a, pair.bytes_b))
    i, j, both = merge_ends(np.cumsum(length_a[a]), np.cumsum(length_b[b]), size_a, size_b)
    word = np.repeat(np.arange(len(size_a)), size_a)[i]

    # Each word's groups as text, and its links as numbers of distinct pairs.
    to_a, to_b = (i[both] + 1).tolist(), (j[both] + 1).tolist()
    text_a, text_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
    groups = [
        f"{','.join(text_a[p:q])}|{','.join(text_b[r:s])}" for p, q, r, s in zip([0, *to_a], to_a, [0, *to_b], to_b)
    ]
    n_groups, n_links = (np.bincount(w, minlength=len(size_a)) for w in (word[both], word))
    upto = np.cumsum(n_groups).tolist()
    spelled = [";".join(groups[p:q]) for p, q in zip([0, *upto], upto)]
    pairs, number = np.unique(a[i] << 32 | b[j], return_inverse=True)

    # Documents are their words in order; one word that the tokens don't spell leaves a document without tokens.
    split = [words if size_a[words].all() else [] for words in split]
    words = np.fromiter(chain.from_iterable(split), np.int64)
    document = np.repeat(np.arange(len(split)), [len(words) for words in split])
    counts = [np.bincount(document, n[words], len(split)).astype(np.int64) for n in (size_a, size_b, n_groups, n_links)]
    links = number[_runs((np.cumsum(n_links) - n_links)[words], n_links[words])]
    linked, times = np.unique(np.repeat(document, n_links[words]) << 32 | links, return_counts=True)
    upto = np.searchsorted(linked >> 32, np.arange(1, len(split) + 1))
    held = np.bincount(linked & 0xFFFFFFFF, minlength=len(pairs))
    table = pa.StructArray.from_arrays(
        [pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(held, pa.int64())],
        fields=list(_PAIR),
    )
    columns = [
        ids,
        *map(pa.array, counts),
        pa.array([";".join(map(spelled.__getitem__, words)) for words in split], pa.string()),
        pa.array([part] * len(split), pa.int64()),
        _lists(pa.array(linked & 0xFFFFFFFF, pa.int32()), upto),
        _lists(pa.array(times, pa.int32()), upto),
        # The part's own table of pairs comes with its first document.
        pa.concat_arrays([_lists(table, np.array([len(table)])), pa.nulls(len(split) - 1, pa.list_(_PAIR))]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["id", *COUNTS, "groups", "part", "pairs", "times", "table"])


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokens(
    documents: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The aligned tokens of every text, with a space in front, as one row for each.

    A is the byte-level tokenizer of the ``tokenizers`` library in
    ``tokenizer_path``, B the sentencepiece model in ``model_path``. Special
    tokens in a text are plain text. The row has ``id_col``; the numbers of
    tokens, ``n_a`` and ``n_b``, of groups and of links; ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``; and, for :func:`rate_links`, its links as numbers
    (``pairs``, ``times``) in the ``table`` that its ``part`` of the corpus
    has. A null or empty text, or one that the tokens of A or B don't spell
    byte by byte, has no tokens. Null and repeated ids are kept, row by row;
    other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as a, open(model_path, "rb") as b:
        # A few MB for any vocabulary. Workers keep the tokenizers here from task to task.
        shared = documents.sparkSession.sparkContext.broadcast({"files": (a.read(), b.read())})
    frame = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "pair" not in shared.value:
            shared.value["pair"] = TokenizerPair(*shared.value["files"])
        pair, part = shared.value["pair"], TaskContext.get().partitionId() << 32
        for part, texts in enumerate(in_parts(batches, TOGETHER), part):
            yield _align(texts.column(0), texts.column(1).to_pylist(), pair, part)

    schema = T.StructType(
        [
            frame.schema["id"],
            *[T.StructField(name, T.LongType()) for name in COUNTS],
            T.StructField("groups", T.StringType()),
            T.StructField("part", T.LongType()),
            T.StructField("pairs", T.ArrayType(T.IntegerType())),
            T.StructField("times", T.ArrayType(T.IntegerType())),
            T.StructField("table", T.ArrayType(T._parse_datatype_string("a int, b int, held long"))),
        ]
    )
    return frame.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate the links of :func:`align_tokens` by what the whole corpus links.

    The count of a pair of ids is the number of documents that hold it linked.
    In place of the links, each row gets ``n_best``, its links whose count is
    the highest of all pairs with the same id of A (ties included), and
    ``count_sum``, the counts of its links added up. Other columns stay.

    Tokens are encoded once: the rows are written to the shared folder. Only
    each part's distinct pairs are then joined with the counts, and sent to
    where the rows of that part meet.
    """
    spark = aligned.sparkSession
    aligned.write.parquet(path := work_path(spark, "aligned"))
    aligned = spark.read.parquet(path)
    tables = aligned.where("table IS NOT NULL").select("part", F.posexplode("table").alias("pair", "of"))
    tables = tables.select(F.col("part").alias("within"), "pair", "of.*")
    counts = tables.groupBy("a", "b").agg(F.sum("held").alias("count"))
    best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    # Written, so that a pair which every part has can be split over many tasks in the join.
    counts.select("a", "b", "count", best.alias("best")).write.parquet(path := work_path(spark, "linked"))
    rated = tables.join(spark.read.parquet(path), ["a", "b"]).select("within", "pair", "count", "best")
    rows = aligned.drop("table")
    kept = [c for c in rows.columns if c not in ("part", "pairs", "times")]

    def rate(rows: pa.Table, rated: pa.Table) -> pa.Table:
        pair = rated["pair"].to_numpy()
        count, best = np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
        count[pair], best[pair] = rated["count"].to_numpy(), rated["best"].to_numpy()
        pairs = rows["pairs"].combine_chunks()
        links, times = pairs.flatten().to_numpy(), rows["times"].combine_chunks().flatten().to_numpy()
        upto = np.cumsum([0, *pairs.value_lengths().to_pylist()])
        sums = (np.diff(np.append(0, np.cumsum(v[links] * times))[upto]) for v in (best, count))
        return pa.table([*(rows[c] for c in kept), *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    schema = T.StructType(
        [*[rows.schema[c] for c in kept], T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    )
    return rows.groupBy("part").cogroup(rated.groupBy("within")).applyInArrow(rate, schema)
