"""Web archives (WARC 1.1): write pages, each record a gzip member of its own, and read the
archives back in byte ranges.

A payload that occurs more than once is stored once; the other pages get revisit records that
name the page holding it. A reader task takes any byte range: it looks for the first gzip
magic, accepts it only if it decodes to a WARC header, and then owns every record that starts
inside its range, reading past the end to finish the last one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import slices
from fleetlens.llm.storage import locate, new_file

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 16
SHORTEST_SHARED = 100


def with_responses(pages: DataFrame, shortest: int = SHORTEST_SHARED) -> DataFrame:
    """Add payload_digest, payload_bytes and refers_to to ``pages`` (page_id, url, html).

    ``refers_to`` is the smallest page_id with the same payload, and null for that page
    itself, for payloads under ``shortest`` bytes and for null page_ids. A null html is an
    empty payload. Of repeated rows of one page, all carry the same values.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = pages.withColumns(
        {"payload_digest": F.sha2(payload.cast("binary"), 256), "payload_bytes": F.octet_length(payload).cast("long")}
    )
    # a minimum is combined before the shuffle, so a payload shared by a third of all pages is one row per task
    first = (
        known.where(F.col("payload_bytes") >= shortest)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return known.join(first, "payload_digest", "left").select(
        "page_id",
        "url",
        "html",
        "payload_digest",
        "payload_bytes",
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"),
    )


def one_line(value: str) -> str:
    """A header value: line ends inside it would start another header."""
    return " ".join(value.split())


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A gzip member with the page's response or, if it refers to another page, its revisit."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": one_line(url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    headers["Content-Length"] = str(len(payload))
    head = VERSION + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head + payload + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a decoded record; ValueError if it isn't one."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(VERSION) or not blank:
        raise ValueError("not a WARC record")
    headers = dict(line.split(": ", 1) for line in head[len(VERSION) :].decode().split("\r\n"))
    return headers, rest[: int(headers["Content-Length"])]


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``with_responses``: one archive per task, (path, size).

    Evaluate the result once and keep it: it names the archives written.
    """

    def run(batches):
        size, path = 0, None
        for batch in slices(batches, "html"):
            if path is None:
                opened = new_file(folder, ".warc.gz")
                path, out = opened.__enter__()
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode()
                record = encode_record(row["page_id"], row["url"], payload, row["payload_digest"], row["refers_to"])
                out.write(record)
                size += len(record)
        if path is not None:
            opened.__exit__(None, None, None)
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return pages.mapInArrow(run, "path string, size long")


class Window:
    """A file's bytes from some offset on, read as they are asked for."""

    def __init__(self, stream, start: int):
        self.stream, self.start, self.data = stream, start, b""
        stream.seek(start)

    def more(self) -> bool:
        new = self.stream.read(READ_BYTES)
        self.data += new
        return bool(new)

    def drop(self, n: int) -> None:
        self.data, self.start = self.data[n:], self.start + n


def decode_member(window: Window, check_only: bool = False) -> tuple[bytes, int] | None:
    """Decode the gzip member at the window's start: its data and its length in the file, or
    None if the bytes there are no WARC member. ``check_only`` stops after the version line."""
    unpack, out, fed = zlib.decompressobj(wbits=31), bytearray(), 0
    while not unpack.eof:
        if fed == len(window.data) and not window.more():
            return None
        try:
            out += unpack.decompress(window.data[fed:])
        except zlib.error:
            return None
        fed = len(window.data)
        if len(out) >= len(VERSION) or unpack.eof:
            if not out.startswith(VERSION):
                return None
            if check_only:
                return b"", 0
    return bytes(out), fed - len(unpack.unused_data)


def records_in_range(stream, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records that start in [start, end) of an archive."""
    window = Window(stream, start)
    aligned = start == 0
    while window.start < end:
        if not aligned:
            at = window.data.find(MAGIC)
            if at < 0:
                window.drop(max(0, len(window.data) - len(MAGIC) + 1))
                if not window.more():
                    return
                continue
            window.drop(at)
            if window.start >= end:
                return
            if decode_member(window, check_only=True) is None:
                window.drop(1)
                continue
            aligned = True
        if not window.data and not window.more():
            return
        member = decode_member(window)
        if member is None:
            raise ValueError(f"damaged record at byte {window.start}")
        yield parse_record(member[0])
        window.drop(member[1])


def read(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``archives`` (path, size), however large one archive is.

    Per record: page_id, url, record_type, refers_to, payload_bytes and payload_digest of the
    page's full payload, and the stored payload (null for revisits). A stored payload that
    doesn't match its digest raises an error.
    """
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
        " payload_digest string, payload binary"
    )
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    ranges = archives.where("size > 0").select("path", F.explode(starts).alias("start"))

    def run(batches):
        names = [f.split()[0] for f in schema.split(", ")]
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                store, at = locate(path)
                rows: list[tuple] = []
                held = 0
                with store.open_input_file(at) as stream:
                    for headers, payload in records_in_range(stream, start, start + range_bytes):
                        rows.append(parsed_row(headers, payload))
                        held += len(payload)
                        if held > 8_000_000 or len(rows) == 10_000:
                            yield batch_of(rows, names)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows, names)

    n = archives.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(4 * n, "path", "start").mapInArrow(run, schema)


def page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parsed_row(headers: dict[str, str], payload: bytes) -> tuple:
    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")
    return (
        page_number(headers["WARC-Record-ID"]),
        headers["WARC-Target-URI"],
        kind,
        page_number(headers.get("WARC-Refers-To")),
        int(headers["X-Payload-Length"]),
        digest,
        payload if kind == "response" else None,
    )


def batch_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def write_and_read(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive all of ``pages`` under ``folder`` and read the records back."""
    write(with_responses(pages), f"{folder}/archives").write.parquet(f"{folder}/manifest")
    return read(spark.read.parquet(f"{folder}/manifest"))
