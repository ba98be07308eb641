"""Running a span finder over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Span = tuple[str, int, int, float]

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


def in_parts(batches: Iterator[pa.RecordBatch], most_bytes: int, text: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``most_bytes`` of the column numbered ``text``; one row at least."""
    for batch in batches:
        first, size = 0, 0
        for k, n in enumerate(pc.binary_length(batch.column(text)).to_pylist(), 1):
            size += n or 0
            if size > most_bytes or k == batch.num_rows:
                yield batch.slice(first, k - first)
                first, size = k, 0


def find_spans(
    documents: DataFrame, finder: Callable[[str], Iterable[Span]], id_col: str, text_col: str
) -> DataFrame:
    """``id_col`` and ``spans`` for every row: what ``finder`` returns for its text.

    Positions are code points, the end exclusive. A null text counts as empty
    and has no spans; a null or repeated id is kept, row by row. Other columns
    are not read. Texts are scanned where they are read, without a shuffle.
    """
    id_type = documents.schema[id_col].dataType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "end": b, "score": s} for k, a, b, s in finder(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW_SPANS)], names=["id", "spans"])

    schema = T.StructType([T.StructField("id", id_type), T.StructField("spans", SPANS)])
    return (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(scan, schema)
        .withColumnRenamed("id", id_col)
    )


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one mark."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
