"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to whole numbers. A block of the index keeps, for each
attribute and each binary digit, a bitmap of the rows that have it (the top
digit of the two's complement counts negatively). A query's scores come out
as bitmaps too: the attributes' slices, shifted by the digits of the query,
are added with bitmap arithmetic. The highest scores are then found from the
top slice down, and ties at the boundary are settled by the row id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows in a block of the index, and queries that go to a block together.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 1024


def quantise(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as a whole number; null where a vector or a component is null or not finite."""
    ok = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(ok, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def slices_of(values: np.ndarray) -> np.ndarray:
    """Bitmaps by attribute, digit (lowest first) and row, for whole numbers by row and attribute.

    As many digits as the largest number needs, and one for the sign.
    """
    digits = max(int(values.max(initial=0)).bit_length(), int(~values.min(initial=0)).bit_length()) + 1
    bits = (values.T[:, None, :] >> np.arange(digits)[None, :, None]) & 1
    packed = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")
    words = -(-packed.shape[2] // 8) * 8
    return np.pad(packed, ((0, 0), (0, 0), (0, words - packed.shape[2]))).view(np.uint64)


def _save(a, b, c):
    """Three numbers a row as two with the same sum: a carry-save adder over all slices at once."""
    either = a ^ b
    carry = (a & b) | (either & c)
    carry[1:] = carry[:-1].copy()
    carry[0] = 0
    return either ^ c, carry


def signed_digits(number: int) -> Iterator[tuple[int, bool]]:
    """The powers of two that make up ``number``, with True for those to subtract; never two in a row, so there are few."""
    power = 0
    while number:
        if number & 1:
            minus = number & 3 == 3
            yield power, minus
            number += 1 if minus else -1
        number >>= 1
        power += 1


def scores(slices: np.ndarray, query: np.ndarray) -> np.ndarray:
    """The slices of each row's inner product with ``query``, in two's complement."""
    attributes, digits, words = slices.shape
    width = min(64, digits + int(np.abs(query).max(initial=0)).bit_length() + int(attributes).bit_length() + 1)
    total, carried = np.zeros((2, width, words), np.uint64)
    for k in np.flatnonzero(query):
        for shift, minus in signed_digits(int(query[k])):
            if shift >= width:
                break
            term = np.empty((width, words), np.uint64)
            own = slices[k, : width - shift]
            term[:shift] = 0
            term[shift : shift + len(own)] = own
            term[shift + len(own) :] = own[-1]  # the sign goes on upwards
            if minus:  # -x is not x, plus one
                np.invert(term, out=term)
            total, carried = _save(total, carried, term)
            if minus:
                # The lowest carry slice is always free, and takes the one.
                carried[0] = ~np.uint64(0)
    out, carry = np.empty_like(total), np.zeros(words, np.uint64)
    for d in range(width):
        either = total[d] ^ carried[d]
        out[d] = either ^ carry
        carry = (total[d] & carried[d]) | (either & carry)
    return out


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(found: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``allowed`` (a bitmap) with the k highest scores, and all that tie with the last of them."""
    sure, open_ = np.zeros_like(allowed), allowed
    for d in range(len(found) - 1, -1, -1):
        # A set top digit means a negative score.
        high = open_ & (~found[d] if d == len(found) - 1 else found[d])
        n = _count(sure) + _count(high)
        if n > k:
            open_ = high
        else:
            sure, open_ = sure | high, open_ & ~high
            if n == k:
                return _rows(sure)
    return _rows(sure | open_)


def score_of(found: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The scores of some rows as numbers."""
    bits = (found[:, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
    weights = np.left_shift(np.int64(1), np.arange(len(found), dtype=np.int64))
    weights[-1] = -weights[-1]
    return (bits.astype(np.int64) * weights[:, None]).sum(axis=0)


def _matrix(vectors: list[list[int]], width: int = 0) -> np.ndarray:
    """Vectors as rows; missing components count as 0."""
    out = np.zeros((len(vectors), max(width, *map(len, vectors), 1)), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def search(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; ties go
    to the smaller id, and rows with the query's own id are left out. Vectors
    that are null or hold a null or non-finite component take no part, nor do
    rows without an id; a shorter vector counts as ending in zeros. Scores are
    exact within 64 bits.

    Both sides are dealt into blocks, and every block of queries meets every
    block of the index; each meeting returns at most ``k`` rows for a query.
    """
    spark = vectors.sparkSession

    def blocks(frame: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = frame.select(F.col(id_col).cast("long").alias("id"), quantise(F.col(vector_col)).alias("vector"))
        rows = rows.where("id IS NOT NULL AND vector IS NOT NULL")
        n = max(1, -(-frame.count() // size))
        return rows.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")), n

    index, n_index = blocks(vectors, BLOCK_ROWS)
    asked, n_asked = blocks(queries, BLOCK_QUERIES)
    # The queries' blocks that meet a block of the index; the pair is the key, so each meeting is one task's group.
    index = index.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
    asked = asked.select(
        "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(n_index - 1))).alias("block"), F.col("block").alias("other")
    )

    def meet(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if rows.num_rows and queries.num_rows:
            rows = rows.sort_by("id")
            ids = rows.column("id").to_numpy()
            wanted = _matrix(queries.column("vector").to_pylist())
            values = _matrix(rows.column("vector").to_pylist(), wanted.shape[1])
            slices = slices_of(values)
            everyone = slices_of(np.ones((len(ids), 1), np.int64))[0, 0]
            for query, vector in zip(queries.column("id").to_pylist(), wanted):
                allowed = everyone.copy()
                for own in range(*np.searchsorted(ids, [query, query + 1])):
                    allowed[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                summed = scores(slices, vector)
                best = top_rows(summed, allowed, k)
                value = score_of(summed, best)
                order = np.lexsort((ids[best], -value))[:k]
                found += zip([query] * len(order), ids[best[order]].tolist(), value[order].tolist())
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    pairs = index.groupBy("block", "other").cogroup(asked.groupBy("block", "other"))
    near = pairs.applyInArrow(meet, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast(T.IntegerType()), F.col("id").alias(id_col), "score")
