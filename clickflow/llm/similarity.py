"""Joining documents whose sets of word shingles overlap, by Jaccard similarity.

Every shingle of the corpus is counted first. A document that shares too few
of its shingles with any other can have no partner; in most corpora that
settles nearly all of them. The rest are matched by their rarest shared
shingles (a pair that is similar enough has one in common there) into
families. Links are found within a family by searching inverted lists for the
documents that occur in enough of them (the DivideSkip algorithm): first the
lists of the family's first member, then, for documents unlike that one, those
of all members. The latter search takes many documents at once, as a large
family of near copies has many that are just unlike its first.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.components import connected_components
from clickflow.llm.hashing import WordHasher, mixed
from clickflow.session import work_path

WORDS = 5  # in a shingle
PERCENT = 80  # least share of the union that two linked documents have in common

# Documents are read in chunks of about this many bytes or so many rows.
CHUNK_BYTES, CHUNK_ROWS = 4 << 20, 60_000
# Members of a family that are searched in one task, and documents they are searched for.
MEMBERS, SOUGHT = 4000, 1000
# Documents that are compared with the first of their families at once.
COMPARED = 256
# A shingle is looked up in a matrix if more than one in so many pairs of sets have it in common.
LONG = 64
# Pairs of sets that are counted at once, and shingles in one matrix.
PAIRS, TOGETHER = 4 << 20, 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW, _LOW_BITS = np.uint64(40), np.uint64(2**40 - 1)


def shingles_of(text: bytes, words: int, hasher: WordHasher) -> np.ndarray:
    """The distinct ``words``-word shingles of a UTF-8 text as sorted 64-bit hashes.

    A text of fewer words is one shingle, a text without words has none.
    """
    word, _, _ = hasher.words(np.frombuffer(text, np.uint8))
    if not len(word):
        return word
    n = min(words, len(word))
    out = np.full(len(word) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * _STEP + word[k : len(word) - n + 1 + k]
    return np.unique(mixed(out))


def pack(numbers: np.ndarray, size: int = 6) -> bytes:
    """The low ``size`` bytes of each number; six are enough to tell the shingles of any two documents apart."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]).tobytes()


def unpack(data: bytes, size: int = 6) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return out.view("<u8").ravel()


def least_overlap(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that a set of ``n`` has in common with any linked one, at least."""
    return -(-percent * n // 100)


def _joined(rows: pa.Table, column: str) -> bytes:
    return b"".join(rows.column(column).to_pylist())


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places in runs of these ``lengths`` from each of ``starts``, one run after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def grouped_shingles(docs: np.ndarray, hashes: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """The distinct ``hashes`` by part, how many documents have each, those documents, and where each part begins.

    ``docs`` has the document of each hash, in rising order. The high bits
    choose the part, so that the low 40 tell the hashes of a part apart.
    Within a part, hashes go by the first document that has them, which
    compresses well.
    """
    hashes = (hashes >> _LOW) % np.uint64(parts) << _LOW | hashes & _LOW_BITS
    order = np.argsort(hashes, kind="stable")
    docs, (distinct, starts) = docs[order], np.unique(hashes[order], return_index=True)
    lengths = np.diff(np.append(starts, len(hashes)))
    part = (distinct >> _LOW).astype(np.int64)
    order = np.argsort(part << 16 | docs[starts], kind="stable")
    cuts = np.searchsorted(part, np.arange(parts + 1))
    return distinct[order], lengths[order], docs[_runs(starts[order], lengths[order])], cuts


def shingle_sets(documents: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Every document's ``n`` shingles, and those it shares if they are enough for a link.

    ``same_as`` is the smallest id with the same set in the document's chunk,
    which stands for it. ``shared``, for those, has the shingles that other
    documents have too, the rarest first, or is null if no link is possible.

    Chunks send each of their shingles once, with the documents that have it
    (two bytes each), to where it is counted over all chunks, and get back the
    shared ones.
    """
    spark = documents.sparkSession
    frame = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    id_type = frame.schema["id"].dataType
    # A part is counted in one task, so there are more of them for a larger input.
    parts = 2 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), frame.rdd.getNumPartitions())
    # Documents; the shingles they have; how many documents have each, in the chunk and in all.
    binary = ("docs", "hashes", "counts", "totals")
    sent = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("chunk", T.LongType()),
            *[T.StructField(c, T.BinaryType()) for c in binary],
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
            T.StructField("same", T.ArrayType(T.IntegerType())),
        ]
    )

    def packed(columns: dict, ids: pa.DataType) -> pa.RecordBatch:
        kinds = {"part": pa.int32(), "chunk": pa.int64()}
        kinds |= dict.fromkeys(binary, pa.binary())
        kinds |= {"ids": pa.list_(ids), "sizes": pa.list_(pa.int64()), "same": pa.list_(pa.int32())}
        absent = [None] * len(columns["part"])
        arrays = [pa.array(columns.get(c, absent), kind) for c, kind in kinds.items()]
        return pa.RecordBatch.from_arrays(arrays, names=list(kinds))

    def chunk_rows(chunk: int, ids: list, kind: pa.DataType, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple, int] = {}
        keys = []
        for i, (id_, found) in enumerate(zip(ids, sets)):
            # Documents without words or id stand for themselves.
            key = (None, i)
            if len(found) and id_ is not None:
                key = (len(found), int(found.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(found)))
            keys.append(key)
            if key not in first or id_ < ids[first[key]]:
                first[key] = i
        same = [first[key] for key in keys]
        about = {"part": [chunk % parts], "chunk": [chunk], "ids": [ids], "sizes": [[len(s) for s in sets]], "same": [same]}
        yield packed(about, kind)
        own = [i for i, j in enumerate(same) if i == j and ids[i] is not None and len(sets[i])]
        if own:
            hashes = np.concatenate([sets[i] for i in own])
            docs = np.repeat(np.array(own, np.uint16), [len(sets[i]) for i in own])
            hashes, counts, docs, cuts = grouped_shingles(docs, hashes, parts)
            ends = np.append(0, np.cumsum(counts))
            some = [(p, a, b) for p, a, b in zip(range(parts), cuts, cuts[1:]) if a < b]
            yield packed(
                {
                    "part": [p for p, _, _ in some],
                    "chunk": [chunk] * len(some),
                    "docs": [docs[ends[a] : ends[b]].tobytes() for _, a, b in some],
                    "hashes": [pack(hashes[a:b], 5) for _, a, b in some],
                    "counts": [counts[a:b].astype(np.uint16).tobytes() for _, a, b in some],
                },
                kind,
            )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, chunk, ids, sets, size, kind = WordHasher(), TaskContext.get().partitionId() << 32, [], [], 0, None
        for batch in batches:
            kind = batch.column(0).type
            for id_, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                ids.append(id_.as_py())
                sets.append(shingles_of(text, words, hasher))
                size += len(text)
                if size > CHUNK_BYTES or len(ids) >= CHUNK_ROWS:
                    yield from chunk_rows(chunk, ids, kind, sets)
                    chunk, ids, sets, size = chunk + 1, [], [], 0
        if ids:
            yield from chunk_rows(chunk, ids, kind, sets)

    def count(rows: pa.Table) -> pa.Table:
        about = rows.filter(pa.compute.is_valid(rows.column("ids")))
        rows = rows.filter(pa.compute.is_valid(rows.column("hashes")))
        _, which = np.unique(unpack(_joined(rows, "hashes"), 5), return_inverse=True)
        total = np.bincount(which, np.frombuffer(_joined(rows, "counts"), np.uint16))
        total = np.minimum(total, 65_535).astype(np.uint16)[which]
        out = {c: rows.column(c).to_pylist() for c in ("part", "chunk")} | {c: [] for c in binary}
        at = 0
        for docs, hashes, counts in zip(*(rows.column(c).to_pylist() for c in binary[:3])):
            counts = np.frombuffer(counts, np.uint16)
            shared = np.flatnonzero(total[at : at + len(counts)] > 1)
            lengths = counts.astype(np.int64)
            places = _runs((np.cumsum(lengths) - lengths)[shared], lengths[shared])
            out["docs"].append(np.frombuffer(docs, np.uint16)[places].tobytes())
            out["hashes"].append(pack(unpack(hashes, 5)[shared], 5))
            out["counts"].append(counts[shared].tobytes())
            out["totals"].append(total[at + shared].tobytes())
            at += len(counts)
        return pa.concat_tables([about, pa.Table.from_batches([packed(out, rows.schema.field("ids").type.value_type)])])

    def collect(rows: pa.Table) -> pa.Table:
        about = rows.filter(pa.compute.is_valid(rows.column("ids"))).to_pylist()[0]
        rows = rows.filter(pa.compute.is_valid(rows.column("hashes")))
        docs, counts, totals = (np.frombuffer(_joined(rows, c), np.uint16) for c in ("docs", "counts", "totals"))
        part = np.repeat(rows.column("part").to_numpy(), [len(h) // 5 for h in rows.column("hashes").to_pylist()])
        hashes = unpack(_joined(rows, "hashes"), 5) | part.astype(np.uint64) << _LOW
        hashes, totals = np.repeat(hashes, counts), np.repeat(totals, counts)
        order = np.lexsort((hashes, totals, docs))
        docs, hashes = docs[order], hashes[order]
        cuts = np.searchsorted(docs, np.arange(len(about["ids"]) + 1))
        shared = [
            pack(hashes[a:b]) if b > a and b - a >= least_overlap(n, percent) else None
            for a, b, n in zip(cuts, cuts[1:], about["sizes"])
        ]
        ids = pa.array(about["ids"], rows.schema.field("ids").type.value_type)
        columns = [ids, pa.array(about["sizes"], pa.int64()), ids.take(pa.array(about["same"])), pa.array(shared, pa.binary())]
        return pa.table(columns, names=["id", "n", "same_as", "shared"])

    kinds = {"id": id_type, "n": T.LongType(), "same_as": id_type, "shared": T.BinaryType()}
    out = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
    counted = frame.mapInArrow(send, sent).groupBy("part").applyInArrow(count, sent)
    counted.groupBy("chunk").applyInArrow(collect, out).write.parquet(path := work_path(spark, "shingle-sets"))
    return spark.read.parquet(path)


def distinct_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sets`` with one document for each set of shingles, and pairs (a, b) that link its copies with it."""
    spark = sets.sparkSession
    # Copies share all of their shingles, which are in the same order in each.
    sets = sets.withColumn("key", F.when(F.length("shared") == 6 * F.col("n"), F.md5("shared")))
    first = sets.groupBy(F.col("key").alias("of")).agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    copies = sets.select("id", "key").join(first, F.col("key") == F.col("of")).where("id <> b")
    copies.select(F.col("id").alias("a"), "b", F.col("key").alias("of")).write.parquet(path := work_path(spark, "copies"))
    copies = spark.read.parquet(path)
    # By id and set, as other rows of the same id may have other sets.
    kept = sets.join(copies, (F.col("id") == F.col("a")) & (F.col("key") == F.col("of")), "left_anti").drop("key")
    kept.write.parquet(path := work_path(spark, "distinct-sets"))
    return spark.read.parquet(path), copies.select("a", "b")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all documents with a rare shared shingle in common."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, hashes = [], [np.zeros(0, np.uint64)]
            for i, (n, shared) in enumerate(zip(batch.column("n").to_pylist(), batch.column("shared").to_pylist())):
                # A linked document has one of these: all others together are too few. Unshared ones come first.
                few = n - least_overlap(n, percent) + 1 - (n - len(shared) // 6)
                hashes.append(unpack(shared[: 6 * few]))
                kept += [i] * few
            columns = [batch.column("id").take(pa.array(kept, pa.int64())), pa.array(np.concatenate(hashes).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "hash"])

    schema = T.StructType([sets.schema["id"], T.StructField("hash", T.LongType())])
    rows = sets.select("id", "n", "shared").mapInArrow(rarest, schema)
    rows.write.parquet(path := work_path(sets.sparkSession, "rare-shingles"))
    rows = sets.sparkSession.read.parquet(path)
    first = rows.groupBy(F.col("hash").alias("of")).agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, F.col("hash") == F.col("of")).select(F.col("id").alias("a"), "b")


class InvertedLists:
    """For each shingle, the numbers of the sets that have it."""

    def __init__(self, sets: list[np.ndarray]):
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        self.keys, starts = np.unique(hashes[order], return_index=True)
        self.bounds = np.append(starts, len(hashes))
        self.numbers = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
        self.sets = len(sets)

    def __len__(self) -> int:
        return self.sets

    def of(self, shingles: np.ndarray) -> list[list[int]]:
        """The lists of those ``shingles`` that a set has."""
        at = np.searchsorted(self.keys, shingles)
        shingles, at = shingles[at < len(self.keys)], at[at < len(self.keys)]
        at = at[self.keys[at] == shingles]
        return [self.numbers[a:b].tolist() for a, b in zip(self.bounds[at].tolist(), self.bounds[at + 1].tolist())]


def occurring(lists: list[list[int]], least: int) -> Iterator[tuple[int, int]]:
    """The numbers that occur in at least ``least`` of the sorted ``lists``, and in how many.

    DivideSkip: the longest lists are set aside. The short ones are merged on
    a heap; a number that occurs there often enough to get there at all is
    looked up in the long ones by binary search.
    """
    lists = sorted(lists, key=len)
    if len(lists) < least:
        return
    aside = min(least - 1, int(least / (0.01 * log2(len(lists[-1]) + 1) + 1)))
    short, long_ = lists[: len(lists) - aside], lists[len(lists) - aside :]
    for number, run in groupby(heapq.merge(*short)):
        n = sum(1 for _ in run)
        if n >= least - aside:
            for left, values in zip(range(len(long_), 0, -1), long_):
                if n + left < least:
                    break
                at = bisect_left(values, number)
                n += at < len(values) and values[at] == number
            if n >= least:
                yield number, n


def common_shingles(sought: list[np.ndarray], members: list[np.ndarray], least: np.ndarray) -> np.ndarray:
    """How many shingles each of ``sought`` (a row) has in common with each of ``members`` (a column).

    Numbers below the row's ``least`` may be too low. This is DivideSkip for
    many sets at once: the short lists are merged by counting, and only sets
    that can still get to ``least`` are looked up in the long ones, as a
    product of matrices.
    """
    rows, columns = InvertedLists(sought), InvertedLists(members)
    _, left, right = np.intersect1d(rows.keys, columns.keys, assume_unique=True, return_indices=True)
    a, b = rows.bounds[left], columns.bounds[right]
    n, m = rows.bounds[left + 1] - a, columns.bounds[right + 1] - b
    common = np.zeros((len(sought), len(members)), np.float32)
    long_ = n * m * LONG > common.size

    short = np.flatnonzero(~long_)
    pairs = np.cumsum(n[short] * m[short])
    for some in np.split(short, np.searchsorted(pairs, np.arange(PAIRS, pairs[-1], PAIRS))) if len(short) else ():
        # Each row of a list, with the whole list of columns.
        row, lengths = rows.numbers[_runs(a[some], n[some])], np.repeat(m[some], n[some])
        column = columns.numbers[_runs(np.repeat(b[some], n[some]), lengths)]
        cells, times = np.unique(np.repeat(row, lengths) * len(members) + column, return_counts=True)
        common.ravel()[cells] += times

    long_ = np.flatnonzero(long_)
    aside = np.bincount(rows.numbers[_runs(a[long_], n[long_])], minlength=len(sought))
    able = common >= (least - aside)[:, None]
    row, column = np.flatnonzero(able.any(axis=1)), np.flatnonzero(able.any(axis=0))
    found = np.zeros((len(row), len(column)), np.float32)
    for some in (long_[at : at + TOGETHER] for at in range(0, len(long_), TOGETHER)):
        has = []
        for lists, starts, lengths, kept in ((rows, a, n, row), (columns, b, m, column)):
            table = np.zeros((len(some), len(lists)), np.float32)
            table[np.repeat(np.arange(len(some)), lengths[some]), lists.numbers[_runs(starts[some], lengths[some])]] = 1
            has.append(table[:, kept])
        found += has[0].T @ has[1]
    common[np.ix_(row, column)] += found
    return common


def links_between(sought: list[tuple], members: list[tuple], percent: int) -> list[tuple]:
    """Links that connect ``sought`` documents with ``members``, both (id, n, shingles, group).

    Members of one group are connected already. Links within what is connected
    are left out, so there are fewer links than documents.
    """
    number: dict = {}
    own, groups = (np.array([number.setdefault(x[3], len(number)) for x in side]) for side in (sought, members))
    connected = np.arange(len(number))
    sizes, others = (np.array([x[1] for x in side]) for side in (sought, members))
    least = least_overlap(sizes, percent)
    out = []
    for i, common in enumerate(common_shingles([s[2] for s in sought], [m[2] for m in members], least)):
        common = common.astype(np.int64)
        linked = np.flatnonzero((common >= least[i]) & (100 * common >= percent * (sizes[i] + others - common)))
        parts, first = np.unique(connected[groups[linked]], return_index=True)
        new = parts != connected[own[i]]
        if new.any():
            out += [(sought[i][0], members[k][0]) for k in linked[first[new]]]
            connected[np.isin(connected, parts[new])] = connected[own[i]]
    return out


def similar_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of distinct ``words``-word shingles
    have at least ``percent`` of their union in common. The component is the
    smallest id that links lead to, the document's own included. A document
    without words is linked with nothing. One without an id has no component;
    rows that share an id count as one document with the links of each.

    All links are found, but copies are never expanded into pairs: identical
    sets are represented by one, and documents that a link to the family's
    first member connects are not compared with each other. Families
    of any size are searched in blocks of bounded size.
    """
    spark = documents.sparkSession
    sets = shingle_sets(documents, id_col, text_col, words, percent)
    able, copies = distinct_sets(sets.where("shared IS NOT NULL AND id = same_as").select("id", "n", "shared"))
    families = connected_components(_candidates(able, percent)).select(F.col("id").alias("of"), F.col("component").alias("family"))
    members = able.join(families, F.col("id") == F.col("of")).drop("of")
    # Joined on the id alone, as above, so that the sets are shuffled once for both.
    heads = families.where("of = family").select("of")
    first = able.join(heads, F.col("id") == F.col("of")).select(
        "of", F.col("n").alias("first_n"), F.col("shared").alias("first_shared")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, COMPARED) for batch in batches for at in range(0, batch.num_rows, COMPARED)):
            rows = list(zip(*(part.column(c).to_pylist() for c in ("id", "n", "shared", "family", "first_n"))))
            firsts = dict(zip(part.column("family").to_pylist(), part.column("first_shared").to_pylist()))
            number = {family: k for k, family in enumerate(firsts)}
            lists = InvertedLists([unpack(shared) for shared in firsts.values()])
            linked = []
            for id_, n, shared, family, m in rows:
                found = () if id_ == family else occurring(lists.of(unpack(shared)), least_overlap(n, percent))
                common = dict(found).get(number[family], 0)
                linked.append(id_ == family or 100 * common >= percent * (n + m - common))
            columns = [*map(part.column, names[:-1]), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "n", "shared", "family", "linked"]
    schema = T.StructType([*[members.schema[c] for c in names[:-1]], T.StructField("linked", T.BooleanType())])
    pairs = members.join(first, F.col("family") == F.col("of")).drop("of")
    pairs.mapInArrow(compare, schema).write.parquet(path := work_path(spark, "families"))
    members = spark.read.parquet(path)

    # Only documents unlike the first of their family are searched for, in blocks, among all its members.
    size = members.groupBy(F.col("family").alias("of")).agg(
        F.ceil(F.count("*") / MEMBERS).alias("blocks"), F.ceil(F.count_if(~F.col("linked")) / SOUGHT).alias("sought_blocks")
    )
    # Written, so that the join may split a family that is much larger than others.
    size.where("sought_blocks > 0").write.parquet(path := work_path(spark, "family-sizes"))
    rows = members.join(spark.read.parquet(path), F.col("family") == F.col("of")).drop("of")
    deal = F.xxhash64("id")
    every = rows.withColumn("block", F.pmod(deal, "blocks"))
    every = every.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("sought_blocks") - 1)))
    unlike = rows.where("NOT linked").withColumn("part", F.pmod(deal, "sought_blocks"))
    unlike = unlike.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unlike = unlike.toDF(*unlike.columns)  # columns of its own, as both sides come from one table

    def search(every: pa.Table, sought: pa.Table) -> pa.Table:
        def listed(rows: pa.Table) -> list[tuple]:
            columns = (rows.column(c).to_pylist() for c in ("id", "n", "shared", "family", "linked"))
            return [(i, n, unpack(s), (family,) if linked else i) for i, n, s, family, linked in zip(*columns)]

        found = links_between(listed(sought), listed(every), percent) if every.num_rows and sought.num_rows else []
        kind = every.schema.field("id").type
        return pa.table([pa.array([x[k] for x in found], kind) for k in (0, 1)], names=["a", "b"])

    key = ("family", "block", "part")
    edge = T.StructType([T.StructField(c, members.schema["id"].dataType) for c in ("a", "b")])
    found = every.groupBy(*key).cogroup(unlike.groupBy(*key)).applyInArrow(search, edge)
    links = members.where("linked").select(F.col("id").alias("a"), F.col("family").alias("b")).union(found).union(copies)
    components = connected_components(links).withColumnRenamed("id", "of")
    return sets.join(components, F.col("same_as") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "same_as").alias("component_id")
    )


def drop_similar(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without those that are linked with one of a smaller id, directly or over others."""
    again = similar_documents(documents, id_col, **options).where(f"`{id_col}` <> component_id").select(id_col).distinct()
    return documents.join(again, id_col, "left_anti").select(documents.columns)
