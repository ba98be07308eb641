"""Token ids of a corpus in compact binary files.

A file holds one shard of the corpus in patched frame-of-reference blocks:
each block stores its values less the smallest, packed at a width that fits
most of them, and the high bits of the rest in a list of exceptions. The
starts of the blocks follow at the end, so any range can be read alone.

    "PFR1", blocks, start of each block (u64), values (u64), blocks (u64)

A block is: values (u16), bits (u8), exceptions (u16), smallest (u32), packed
bits, positions of exceptions (u16), their high bits (u32). All numbers are
little-endian.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.files import make_folder, new_file, open_file
from clickflow.llm.hashing import StretchHasher
from clickflow.session import work_path

MAGIC = b"PFR1"
BLOCK = 4096
# Share of a block's values that its packed width must fit.
FITTING = 0.95
END_ID = 0

# Bytes that start a part of a text; signs that do after an ASCII letter or digit.
_SPLIT = np.isin(np.arange(256), list(b" \n"))
_SIGN = np.isin(np.arange(256), list(b".,;:!?)\"*&%$#|"))
_LETTER_OR_DIGIT = np.array([chr(b).isalnum() and b < 128 for b in range(256)])

_HEAD, _TAIL = "<HBHI", "<QQ"
_HEAD_SIZE, _TAIL_SIZE = struct.calcsize(_HEAD), struct.calcsize(_TAIL)


def pack_block(values: np.ndarray) -> bytes:
    """Up to :data:`BLOCK` ids (unsigned 32-bit) as one block."""
    least = int(values.min())
    rest = values.astype(np.uint32) - np.uint32(least)
    width = int(np.partition(rest, k := int(FITTING * (len(rest) - 1)))[k]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    odd = np.flatnonzero(high)
    return b"".join(
        (
            struct.pack(_HEAD, len(rest), width, len(odd), least),
            np.packbits(bits, bitorder="little").tobytes(),
            odd.astype("<u2").tobytes(),
            high[odd].astype("<u4").tobytes(),
        )
    )


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of a block."""
    n, width, n_odd, least = struct.unpack_from(_HEAD, data)
    at = _HEAD_SIZE + (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, at - _HEAD_SIZE, _HEAD_SIZE)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    values = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    odd = np.frombuffer(data, "<u2", n_odd, at)
    values[odd] |= np.frombuffer(data, "<u4", n_odd, at + 2 * n_odd) << np.uint32(width)
    return values + np.uint32(least)


class BlockWriter:
    """Writes ids to an open file; ``close`` adds the last block and the index."""

    def __init__(self, out):
        self.out, self.at, self.starts, self.n, self.rest = out, len(MAGIC), [], 0, b""
        out.write(MAGIC)

    def _put(self, ids: np.ndarray) -> None:
        block = pack_block(ids)
        self.starts.append(self.at)
        self.at += len(block)
        self.n += len(ids)
        self.out.write(block)

    def add(self, ids: bytes) -> None:
        """Append ids, given as little-endian unsigned 32-bit integers."""
        ids = self.rest + ids
        whole = len(ids) // (4 * BLOCK) * BLOCK
        for at in range(0, whole, BLOCK):
            self._put(np.frombuffer(ids, "<u4", BLOCK, 4 * at))
        self.rest = ids[4 * whole :]

    def close(self) -> None:
        if self.rest:
            self._put(np.frombuffer(self.rest, "<u4"))
        self.out.write(np.array(self.starts, "<u8").tobytes() + struct.pack(_TAIL, self.n, len(self.starts)))


class BlockReader:
    """Reads any range of ids from an open file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        file.seek(size - _TAIL_SIZE)
        self.n, blocks = struct.unpack(_TAIL, file.read(_TAIL_SIZE))
        end = size - _TAIL_SIZE - 8 * blocks
        file.seek(end)
        self.starts = [*np.frombuffer(file.read(8 * blocks), "<u8").tolist(), end]

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` up to ``end``."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        self.file.seek(begin := self.starts[first])
        data = self.file.read(self.starts[last + 1] - begin)
        blocks = [unpack_block(data[self.starts[b] - begin : self.starts[b + 1] - begin]) for b in range(first, last + 1)]
        return np.concatenate(blocks)[start - first * BLOCK : end - first * BLOCK]


class TextEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, each distinct word once.

    A byte-level tokenizer never joins characters across the start of a word,
    nor a letter or digit with the sign after it, so its ids for a text are
    those of the parts, one after the other. Parts are told apart by 64-bit
    hashes. Texts where a start is in doubt (longer runs of white space,
    special tokens) and all texts for other tokenizers are encoded whole.
    """

    REMEMBERED = 1_500_000  # parts, at about 40 bytes each
    TOGETHER = 1 << 20  # bytes of text whose words are looked up at once

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        split = self.tokenizer.pre_tokenizer
        self.by_part = isinstance(split, ByteLevel) and not split.add_prefix_space and self.tokenizer.normalizer is None
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unclear = re.compile(r"\s\s(?:\s|\Z)")
        self.hasher = StretchHasher()
        # Hashes in order, where each part's ids begin, and how many there are.
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_part(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of clear texts, none of them empty."""
        whole = b"".join(texts)
        data = np.frombuffer(whole, np.uint8)
        begins = np.cumsum([0, *map(len, texts)])
        cut = _SPLIT[data]
        cut[1:] |= _SIGN[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]
        cut[begins[:-1]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        found, at, which = np.unique(self.hasher.hashes(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, found)
        known = np.zeros(len(found), bool)
        known[place < len(self.hashes)] = self.hashes[place[place < len(self.hashes)]] == found[place < len(self.hashes)]
        first, size = np.zeros(len(found), np.int64), np.zeros(len(found), np.int32)
        first[known], size[known] = self.first[place[known]], self.size[place[known]]
        ids = self.ids
        if not known.all():
            new = np.flatnonzero(~known)
            spelled = [whole[a:b].decode() for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist())]
            coded = self._encoded(spelled)
            size[new] = [len(c) for c in coded]
            first[new] = len(ids) + np.cumsum(size[new]) - size[new]
            ids = np.concatenate([ids, np.fromiter((i for c in coded for i in c), np.uint32, int(size[new].sum()))])
            if len(self.hashes) + len(new) <= self.REMEMBERED:
                self.ids = ids
                self.hashes = np.insert(self.hashes, place[new], found[new])
                self.first = np.insert(self.first, place[new], first[new])
                self.size = np.insert(self.size, place[new], size[new])
        count = size[which]
        upto = np.cumsum(count, dtype=np.int64)
        flat = ids[np.repeat(first[which] - (upto - count), count) + np.arange(upto[-1])]
        texts_end = upto[np.searchsorted(start, begins[1:]) - 1]
        return np.split(flat, texts_end[:-1])

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        clear, waiting, size = [], [], 0
        for text in texts:
            if self.by_part and text and not any(s in text for s in self.special) and not self.unclear.search(text):
                clear.append(text.encode())
                waiting.append(None)
                size += len(clear[-1])
            else:
                waiting.append(np.array(self._encoded([text])[0], np.uint32))
                size += len(text)
            if size > self.TOGETHER:
                yield from self._in_order(clear, waiting)
                clear, waiting, size = [], [], 0
        yield from self._in_order(clear, waiting)

    def _in_order(self, clear: list[bytes], waiting: list[np.ndarray | None]) -> Iterator[np.ndarray]:
        done = iter(self._by_part(clear) if clear else ())
        return (next(done) if ids is None else ids for ids in waiting)


def write_tokens(
    documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> DataFrame:
    """Write the ids of all texts, in the order of ``id_col``, and return the index of the files.

    Each text is followed by :data:`END_ID`; a null text counts as empty.
    Documents are dealt by ranges of the id, each range one file in
    ``folder`` (by default a new one in the shared folder). The index has a
    row for each document: ``id_col``, ``path``, ``shard``, ``position`` in
    the file and ``n_tokens``. Null ids come first; rows that share an id are
    ordered by their text.
    """
    spark = documents.sparkSession
    folder = make_folder(folder or work_path(spark, "tokens"))
    with open(tokenizer_path, encoding="utf-8") as f:
        # A few MB for any vocabulary. Workers keep the encoder here from task to task.
        shared = spark.sparkContext.broadcast({"tokenizer": f.read()})
    frame = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType(
        [
            frame.schema["id"],
            T.StructField("path", T.StringType()),
            T.StructField("shard", T.IntegerType()),
            T.StructField("position", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )
    end = struct.pack("<I", END_ID)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in shared.value:
            shared.value["encoder"] = TextEncoder(shared.value["tokenizer"])
        encoder, shard, at = shared.value["encoder"], TaskContext.get().partitionId(), 0
        path = f"{folder}/tokens-{shard:06d}.pfr"
        done = []
        with new_file(path) as out:
            writer = BlockWriter(out)
            for batch in batches:
                sizes = []
                for ids in encoder.encode(text.as_py() for text in batch.column(1)):
                    writer.add(ids.astype("<u4").tobytes() + end)
                    sizes.append(len(ids) + 1)
                starts = at + np.cumsum([0, *sizes])
                at, n = int(starts[-1]), len(sizes)
                done.append([batch.column(0), pa.array([path] * n, pa.string()), pa.array([shard] * n, pa.int32()),
                             pa.array(starts[:-1], pa.int64()), pa.array(sizes, pa.int64())])
            writer.close()
        # Only now is the file in place.
        for columns in done:
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    index = frame.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, schema)
    index.write.parquet(path := f"{folder}/index")
    return spark.read.parquet(path).withColumnRenamed("id", id_col)


def read_tokens(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of ``index``, read from the files.

    ``id_col``, ``start`` (ids of all documents before it) and ``tokens``, its
    ids as little-endian unsigned 32-bit integers.
    """
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select(F.col("shard").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # Only the index is joined and put in order, never the tokens.
    rows = index.join(shards, F.col("shard") == F.col("of")).select(
        F.col(id_col).alias("id"), "path", "position", "n_tokens", (F.col("before") + F.col("position")).alias("start")
    )
    schema = T.StructType([rows.schema["id"], rows.schema["start"], T.StructField("tokens", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = reader = None
        for batch in batches:
            # The rows are in the order of the files, so each part of a few MB is read and returned at once.
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                tokens = []
                for file, start, n in zip(*(part.column(c).to_pylist() for c in ("path", "position", "n_tokens"))):
                    if file != path:
                        path, reader = file, BlockReader(open_file(file))
                        held, held_from = np.zeros(0, np.uint32), 0
                    if start + n > held_from + len(held) or start < held_from:
                        held_from = start // BLOCK * BLOCK
                        held = reader.read(held_from, min(reader.n, max(start + n, held_from + 64 * BLOCK)))
                    tokens.append(held[start - held_from : start - held_from + n].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("start"), pa.array(tokens, pa.binary())], names=schema.fieldNames()
                )

    in_order = rows.repartition("path").sortWithinPartitions("path", "position")
    return in_order.mapInArrow(read, schema).withColumnRenamed("id", id_col)
