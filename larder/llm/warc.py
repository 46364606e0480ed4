"""Web archives: write pages as WARC files, and read such files in parallel.

The writer stores each record as a gzip member of its own. A page whose html equals
that of a page with a smaller id, at ``MIN_REPEAT`` bytes or more, becomes a revisit
record that refers to it and repeats no payload.

The reader cuts files into byte ranges, whatever their records. A task looks for the
first bytes of a gzip member in its range, takes a place for a record only if the
member decodes to a WARC header and another member or the end of the file follows,
and from there reads on record by record. It owns the records that start in its range.
A file that breaks off or is damaged behind a record raises an error.

A null html is an empty payload, a null url an empty one. Rows that repeat a page are
each written; those that repeat a response are responses too. A page without an id is
a revisit if its payload belongs to a page with one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.files import create, new_folder, open_file
from larder.storage import keep

MIN_REPEAT = 100
FILE_BYTES = 256 << 20  # a file is closed when it holds as many
RANGE_BYTES = 4 << 20  # read by one task at a time
DATE = "1970-01-01T00:00:00Z"

_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 16 << 10
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _member(page_id: int | None, url: str, digest: str, size: int, date: str, payload: bytes = b"", refers_to: int | None = None) -> bytes:
    """One record as a gzip member; a revisit if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = DATE) -> DataFrame:
    """Write the pages (``page_id``, ``url``, ``html``) and list the files: ``path``, ``bytes``.

    Records are compressed before they meet the first page with their payload, so that
    only compressed text is shuffled.
    """
    named = "page_id long, url string, digest string, size long, member binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
                payload, url = (html or "").encode(), url or ""
                digest = sha256(payload).hexdigest()
                rows.append((page_id, url, digest, len(payload), _member(page_id, url, digest, len(payload), date, payload)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["page_id", "url", "digest", "size", "member"]
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, size = "", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    path, file = create(folder, ".warc.gz")
                    size = 0
                member = row["member"]
                if row["refers_to"] is not None:
                    member = _member(row["page_id"], row["url"], row["digest"], row["size"], date, refers_to=row["refers_to"])
                file.write(member)
                size += len(member)
                if size >= FILE_BYTES:
                    file.close()
                    file = None
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "bytes"])
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "bytes"])

    html = F.coalesce("html", F.lit("")).cast("binary")
    # Stored, so that Spark can split the join at a payload that many pages have.
    first = keep(
        pages.where(F.length(html) >= MIN_REPEAT).groupBy(F.sha2(html, 256).alias("of"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").select("of", "first")
    )
    packed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(pack, named)
    revisits = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    records = packed.join(first, F.col("digest") == F.col("of"), "left").withColumn("refers_to", revisits)
    # A revisit is written anew, without the payload.
    records = records.select("page_id", "url", "digest", "size", F.when(revisits.isNull(), F.col("member")).alias("member"), "refers_to")
    return keep(records.mapInArrow(write, "path string, bytes long"))


class _Range:
    """Bytes of a file from a place on; what lies beyond the first read is fetched when asked for."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int, size: int):
        self.file, self.start, self.size = file, start, size
        self.held = file.read_at(stop - start, start)

    def piece(self, at: int) -> bytes:
        own = self.held[at - self.start : at - self.start + _PIECE]
        return own or self.file.read_at(min(_PIECE, self.size - at), at)

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The content of the member that starts at a place, and its end; none if no WARC record does."""
        unpacker, parts, end, begin = zlib.decompressobj(wbits=31), [], at, b""
        while not unpacker.eof:
            piece = self.piece(end) if end < self.size else b""
            try:
                parts.append(unpacker.decompress(piece))
            except zlib.error:
                return None
            end += len(piece)
            begin = (begin + parts[-1])[:5]
            if not piece or not b"WARC/".startswith(begin):
                return None
        end -= len(unpacker.unused_data)
        follows = self.piece(end)[:3] if end < self.size else _MAGIC
        return (b"".join(parts), end) if _MAGIC.startswith(follows) and begin == b"WARC/" else None


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _records(path: str, start: int, stop: int, size: int) -> Iterator[tuple]:
    """The records of a file that start in a range of its bytes."""
    with open_file(path) as file:
        part, at, found = _Range(file, start, stop, size), start, None
        while found is None:
            place = part.held.find(_MAGIC[:1], at - start)
            if place < 0:
                return
            at = start + place
            found = part.member(at) if part.piece(at)[:3] == _MAGIC or len(part.held) - place < 3 else None
            at += found is None
        while True:
            content, end = found
            head, _, block = content.partition(b"\r\n\r\n")
            fields = _fields(head)
            block = block[: int(fields["content-length"])]
            http, _, payload = block.partition(b"\r\n\r\n")
            kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha256:")
            length = int(_fields(http).get("content-length", len(payload)))
            if kind == "response" and (len(payload) != length or sha256(payload).hexdigest() != digest):
                raise ValueError(f"{path}: the record at byte {at} does not match its digest")
            yield (
                _page(fields["warc-record-id"]), fields.get("warc-target-uri"), length, digest, kind,
                _page(fields.get("warc-refers-to")), payload if kind == "response" else None,
            )
            if end >= stop:
                return
            at, found = end, part.member(end)
            if found is None:
                raise ValueError(f"{path}: no record at byte {end}")


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES, payload: bool = True) -> DataFrame:
    """One row per record of the listed files (``path``, ``bytes``).

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and, if wanted, the ``payload``, which a revisit lacks.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("record_type", pa.string()), ("refers_to", pa.int64()), *[("payload", pa.binary())] * payload]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                stop, rows = min(part["start"] + range_bytes, part["bytes"]), []
                for record in _records(part["path"], part["start"], stop, part["bytes"]):
                    rows.append(record[: len(schema)])
                    if len(rows) == 1000:
                        yield _batch(rows, schema)
                        rows = []
                if rows:
                    yield _batch(rows, schema)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = files.where("bytes > 0").select("path", "bytes", starts.alias("start")).repartition(parts)
    return ranges.mapInArrow(run, _RECORD + ", payload binary" * payload)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records as read back from them."""
    files = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_folder(spark, "archives"))
    return read_archives(files, payload=False)
