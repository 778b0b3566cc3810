"""Web pages as WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a table of frame
sizes at the end of each bundle makes every frame reachable with one seek. An
index maps each record to its bundle, its frame, and its offset in the frame.
A page whose payload was already archived becomes a short revisit record.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import broadcast_if_bounded, read_table, store
from tessera.session import run_folder

FRAME_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100
#: Bytes of records that one task reads back.
READ_BYTES = 32 << 20
# Magic numbers of the seekable format: a skippable frame holds the table, a footer closes it.
SKIPPABLE_FRAME, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


class BundleWriter:
    """Write byte records into independent frames, then their seek table."""

    def __init__(self, stream, level: int = 3):
        import zstandard

        self.stream, self.compressor = stream, zstandard.ZstdCompressor(level=level)
        self.records: list[bytes] = []
        self.size = 0
        self.frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame number and its offset in the frame."""
        if self.size >= FRAME_BYTES:
            self.flush()
        place = len(self.frames), self.size
        self.records.append(record)
        self.size += len(record)
        return place

    def flush(self) -> None:
        """Close the current frame."""
        if self.records:
            frame = self.compressor.compress(b"".join(self.records))
            self.stream.write(frame)
            self.frames.append((len(frame), self.size))
            self.records, self.size = [], 0

    def close(self) -> None:
        """Close the last frame and append the seek table."""
        self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE_FRAME, len(table) + len(footer)) + table + footer)
        self.stream.close()


class BundleReader:
    """Read single frames of a bundle; the latest one is kept for the next record."""

    def __init__(self, stream):
        import zstandard

        self.stream, self.decompressor = stream, zstandard.ZstdDecompressor()
        end = stream.seek(0, 2)
        stream.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEK_TABLE:
            raise ValueError("the file has no seek table")
        stream.seek(end - 9 - 8 * count)
        self.frames = list(struct.iter_unpack("<II", stream.read(8 * count)))
        self.starts = [0]
        for compressed, _ in self.frames:
            self.starts.append(self.starts[-1] + compressed)
        self.held: tuple[int, bytes] = (-1, b"")

    def read(self, frame: int, offset: int, length: int) -> bytes:
        """``length`` bytes at ``offset`` of a frame."""
        if self.held[0] != frame:
            self.stream.seek(self.starts[frame])
            data = self.stream.read(self.frames[frame][0])
            self.held = frame, self.decompressor.decompress(data, max_output_size=self.frames[frame][1])
        return self.held[1][offset : offset + length]


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``first`` that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if first is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{page_id}>",
        f"WARC-Target-URI: {quote(url or f'{PAGE_URN}{page_id}', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{first}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """page_id, payload_bytes, payload_digest, record_type and refers_to; a response's payload is checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")

    def page(field: str) -> int | None:
        return int(fields[field][1:-1].removeprefix(PAGE_URN)) if field in fields else None

    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every page below ``folder`` (a shared place) and return the stored index of the records.

    ``pages`` has page_id, url and html; rows without a page_id are left out
    and a null html is empty. Of equal payloads of at least MIN_REVISIT_BYTES
    the smallest page_id is archived in full. Bundles have unique names and
    only finished tasks enter the index, so a repeated task does no harm.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    named = pages.filter("page_id is not null").select(F.col("page_id").cast("long"), "url", html.alias("html"))
    payloads = named.withColumn("digest", F.sha2("html", 256))
    firsts = store(
        payloads.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .filter("first < last")
        .select("digest", "first"),
        "warc-repeats",
    )
    planned = payloads.join(broadcast_if_bounded(firsts), "digest", "left").withColumn(
        "first", F.when(F.col("first") < F.col("page_id"), F.col("first"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        writer, name = None, f"pages-{uuid.uuid4().hex}.warc.zst"
        for batch in batches:
            if writer is None and batch.num_rows:
                system, path = fs.FileSystem.from_uri(folder)
                system.create_dir(path, recursive=True)
                writer = BundleWriter(system.open_output_stream(f"{path}/{name}", compression=None))
            rows = []
            for page_id, url, text, digest, first in zip(*[batch[c] for c in columns], strict=True):
                payload = text.as_py().encode("utf-8", "replace")
                record = warc_record(page_id.as_py(), url.as_py(), payload, digest.as_py(), first.as_py(), date)
                rows.append((page_id.as_py(), *writer.add(record), len(record)))
            if rows:
                ids, frames, offsets, lengths = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                names = ["page_id", "bundle", "frame", "offset", "length"]
                yield pa.RecordBatch.from_arrays([ids, pa.array([name] * len(rows)), frames, offsets, lengths], names=names)
        if writer is not None:
            writer.close()

    columns = ["page_id", "url", "html", "digest", "first"]
    index = planned.select(*columns).mapInArrow(write, "page_id long, bundle string, frame long, offset long, length long")
    return store(index, "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The fields of every indexed record, read from the bundles in ``folder`` by tasks of READ_BYTES each."""
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        held, reader = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != held:
                    system, path = fs.FileSystem.from_uri(folder)
                    held, reader = row["bundle"], BundleReader(system.open_input_file(f"{path}/{row['bundle']}"))
                rows.append(parse_record(reader.read(row["frame"], row["offset"], row["length"])))
            yield pa.RecordBatch.from_pylist(rows, schema=fields)

    fields = pa.schema(
        {
            "page_id": pa.int64(),
            "payload_bytes": pa.int64(),
            "payload_digest": pa.string(),
            "record_type": pa.string(),
            "refers_to": pa.int64(),
        }
    )
    return (
        index.repartition(tasks, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read every record back."""
    folder = f"{run_folder(spark, 'warc')}/bundles"
    return read_archives(write_archives(read_table(spark, tables_dir, "pages"), folder), folder)
