"""Web archives (WARC 1.1) that can be read record by record.

Writers that compress a whole archive as one gzip stream make every reader
inflate it from the start. :func:`normalise_archives` inflates such a stream
once, writes each record as a gzip member of its own, and keeps the place of
every record in an index beside the archives.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.files import make_folder, new_file, open_file, open_stream
from clickflow.session import work_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"
LEVEL = 4  # of compression; higher ones take longer and save little
_END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32, as archives state it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four digits in base 32.
    fours = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*fours), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_crawl(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for every page to archives in ``folder``, each compressed as one stream.

    Of pages with the same payload of at least ``least_bytes``, the one with
    the smallest id is a response and the others are revisits that refer to
    it. A null payload counts as empty; a page without an id is a response.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload).alias("digest"),
    )
    # Only ids and digests are shuffled to find copies; a very common payload is counted where it is read.
    known = rows.where(F.octet_length("payload") >= least_bytes).select("id", "digest")
    first = known.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = known.join(first, "digest").where("id <> first").select(F.col("id").alias("again"), "first").distinct()
    revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(_END),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload").cast("string")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def page(id_: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(id_).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page("id")),
        field("WARC-Date", F.lit(date)),
        F.when(F.col("url") != "", field("WARC-Target-URI", F.col("url"))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(PROFILE)), field("WARC-Refers-To", page("first")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    joined = rows.join(revisits, F.col("id") == F.col("again"), "left").withColumn("block", block)
    # A record ends with two line breaks, which is how the writer ends each row.
    joined.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", _END).text(folder)


def _inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file, of one member or more, piece by piece."""
    with open_stream(path) as file:
        inflate, data = zlib.decompressobj(31), file.read(1 << 20)
        while data:
            yield inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
            data = data or file.read(1 << 20)


def fields_of(head: bytes) -> dict[str, str]:
    """The named fields of a record's or response's head; names in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def records_in(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an uncompressed archive: the fields of its head, and all its bytes."""
    data, at = bytearray(), 0
    for piece in pieces:
        data += piece
        while (end := data.find(b"\r\n\r\n", at)) >= 0:
            fields = fields_of(bytes(data[at:end]))
            stop = end + 4 + int(fields["content-length"]) + 4
            if stop > len(data):
                break
            yield fields, bytes(data[at:stop])
            at = stop
        del data[:at]
        at = 0
    if data.strip():
        raise ValueError(f"the archive ends within a record: {bytes(data[:80])!r}")


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite the archives in ``source`` to ``folder`` with every record as its own gzip member.

    Returns the index, which is kept in ``folder`` too: ``archive``,
    ``offset``, ``length``, ``record_id`` and ``record_type``. Each archive is
    one task's work, read and written as a stream.
    """
    make_folder(folder)
    paths = spark.read.format("binaryFile").load(source).select("path")
    kinds = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    kinds |= {"record_id": pa.string(), "record_type": pa.string()}

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            # Archives in different folders can have the same name.
            name = re.sub(r"(\.warc)?(\.gz)?$", "", path.rsplit("/", 1)[-1])
            archive = f"{folder}/{name}-{hashlib.sha1(path.encode()).hexdigest()[:12]}.warc.gz"
            rows, at = [], 0
            with new_file(archive) as out:
                for fields, record in records_in(_inflated(path)):
                    member = gzip.compress(record, LEVEL, mtime=0)
                    out.write(member)
                    rows.append((archive, at, len(member), fields.get("warc-record-id"), fields.get("warc-type")))
                    at += len(member)
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    schema = "archive string, offset long, length long, record_id string, record_type string"
    n = max(1, paths.count())
    paths.repartition(n, "path").mapInArrow(rewrite, schema).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _payload(fields: dict[str, str], block: bytes, wanted: bool) -> tuple[str | None, int | None, bytes | None]:
    """Digest, size and, if ``wanted``, content of the payload of a response; of a revisit, what its record states."""
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    http, _, payload = block.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        size = fields_of(http).get("content-length", "")
        return stated, int(size) if size.isdigit() else None, None
    if fields.get("warc-type") != "response" or not http.startswith(b"HTTP/"):
        return None, None, None
    found = b32encode(hashlib.sha1(payload).digest()).decode()
    if stated and len(stated) == len(found) and ":" not in stated and stated != found:
        raise ValueError(f"{fields.get('warc-record-id')} is damaged")
    return found, len(payload), payload if wanted else None


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` lists, each read at its place.

    ``record_id``, ``record_type``, ``refers_to`` (the record a revisit
    repeats), ``payload_bytes`` and ``payload_digest`` of the full payload,
    and ``payload`` itself, null for revisits and unless ``payloads``. Records
    without a web response, such as ``warcinfo`` and ``request``, have nulls
    there. A payload that doesn't have its stated SHA-1 is an error.
    """
    schema = T.StructType(
        [
            *[T.StructField(c, T.StringType()) for c in ("record_id", "record_type", "refers_to", "payload_digest")],
            T.StructField("payload_bytes", T.LongType()),
            T.StructField("payload", T.BinaryType()),
        ]
    )
    kinds = [*[pa.string()] * 4, pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for part in (batch.slice(at, 256) for batch in batches for at in range(0, batch.num_rows, 256)):
            rows = []
            for archive, offset, length in zip(*(part.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != path:
                    path, file = archive, open_file(archive)
                file.seek(offset)
                head, _, block = gzip.decompress(file.read(length)).partition(b"\r\n\r\n")
                fields = fields_of(head)
                rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"),
                             *_payload(fields, block[:-4], payloads)))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    places = index.select("archive", "offset", "length")
    return places.repartition("archive").sortWithinPartitions("archive", "offset").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, id_col: str = "page_id", folder: str | None = None, **options) -> DataFrame:
    """Archive ``pages`` in ``folder`` (by default a new one in the shared folder) and return the index."""
    folder = folder or work_path(pages.sparkSession, "archives")
    write_crawl(pages, f"{folder}/crawl", id_col, **options)
    return normalise_archives(pages.sparkSession, f"{folder}/crawl", f"{folder}/records")


def page_id_of(record_id: Column, kind: T.DataType) -> Column:
    """The page's id in a record id; null if it has none."""
    return F.nullif(F.regexp_extract(record_id, f"^<{RECORD_ID}(.*)>$", 1), F.lit("")).cast(kind)
