"""Web archives in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames, each with some whole WARC records, and ends with the seek table
of the seekable Zstandard format: a frame that decoders skip, with the sizes of all others. The index maps every
record to its bundle, frame and offset in the frame's text, so that one record can be read without the rest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORDS = ("record_id string, uri string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, payload string, bundle string, frame int, offset long")
FRAME_BYTES = 1 << 20
FRAMES_A_TASK = 32
BUNDLE_BYTES = 256 << 20
# Of the seekable format: a frame that decoders skip, and the end of the seek table.
SKIPPABLE_MAGIC, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if uri is not None:
        lines.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{refers_to}>"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], int, bytes]]:
    """Offset, header, payload length and stored payload of each record in a frame's text."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        header = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
        body = data[end + 4:end + 4 + int(header["Content-Length"])]
        http, _, payload = body.partition(b"\r\n\r\n")
        yield at, header, int(http.rpartition(b": ")[2]), payload
        at = end + 8 + len(body)


class _Bundle:
    """A bundle being written, frame by frame."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path, self.file = f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.rows: list[tuple[str, str, int, int, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0

    def add(self, record_id: str, record: bytes) -> None:
        self.rows.append((record_id, self.path, len(self.frames), self.size, len(record)))
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.waiting:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.waiting))
            self.file.write(packed)
            self.frames.append((len(packed), self.size))
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write `record_id, uri, payload, refers_to` as bundles under `folder`, and return their stored index.

    Every attempt of a task writes files with new names, and the index names those of the attempts that
    succeeded: what a lost executor leaves behind is never read. Null payloads are written as empty ones.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in INDEX.split(", ")]
        bundle = None
        for b in batches:
            for record_id, uri, payload, refers_to in zip(b["record_id"], b["uri"], b["payload"], b["refers_to"]):
                bundle = bundle or _Bundle(folder)
                bundle.add(record_id, record_bytes(record_id, uri, (payload or "").encode("utf-8", "replace"), refers_to, date))
                if sum(f[0] for f in bundle.frames) >= BUNDLE_BYTES:
                    bundle.close()
                    yield pd.DataFrame(bundle.rows, columns=columns)
                    bundle = None
        if bundle:
            bundle.close()
            yield pd.DataFrame(bundle.rows, columns=columns)

    return stored(records.select("record_id", "uri", "payload", "refers_to").mapInPandas(write, INDEX), "archive-index")


def seek_table(file, size: int) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEK_MAGIC:
        raise ValueError("the file doesn't end with a seek table")
    sizes = [s for s, _ in struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))]
    return [(sum(sizes[:i]), s) for i, s in enumerate(sizes)]


def read_archives(index: DataFrame, frames: DataFrame | None = None) -> DataFrame:
    """The records of an index's bundles. `frames` (`bundle, frame`) limits the reading to some frames.

    A revisit has the digest and length of the full payload, and no payload. Frames are dealt out singly, `FRAMES_A_TASK`
    to each task, so a large bundle is read by many tasks.
    """
    wanted = stored((index if frames is None else frames).select("bundle", "frame").distinct(), "frames")
    tasks = wanted.count() // FRAMES_A_TASK + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for b in batches:
            for bundle, numbers in b.groupby("bundle")["frame"]:
                store, path = fs.FileSystem.from_uri(bundle)
                with store.open_input_file(path) as file:
                    table = seek_table(file, file.size())
                    for k in sorted(numbers):
                        start, size = table[k]
                        text = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                        yield pd.DataFrame([
                            (h["WARC-Record-ID"][1:-1], h.get("WARC-Target-URI"), h["WARC-Type"],
                             h["WARC-Refers-To"][1:-1] if "WARC-Refers-To" in h else None,
                             h["WARC-Payload-Digest"].removeprefix("sha1:"), n,
                             payload.decode() if h["WARC-Type"] == "response" else None, bundle, int(k), at)
                            for at, h, n, payload in parse_records(text)], columns=columns)

    return wanted.repartition(tasks, "bundle", "frame").mapInPandas(read, RECORDS)


def mark_revisits(pages: DataFrame, id_col: str, payload: str) -> DataFrame:
    """`pages` with `refers_to`: the smallest id whose payload is equal, or null for the row that has that id.

    Null payloads are equal to empty ones. Rows that repeat the smallest id are all responses. Rows with a null
    id refer to the smallest id; if none of them has one, all are responses. Only payloads that occur more than
    once take part in the join.
    """
    keyed = pages.drop("refers_to").withColumn("_payload", F.sha2(F.coalesce(payload, F.lit("")), 256))
    firsts = keyed.groupBy("_payload").agg(F.min(id_col).alias("_first"), F.count("*").alias("_n"))
    shared = stored(firsts.where("_n > 1").drop("_n"), "shared-payloads")
    refers = F.when(~F.col(id_col).eqNullSafe(F.col("_first")), F.col("_first"))
    return keyed.join(shared, "_payload", "left").withColumn("refers_to", refers).drop("_payload", "_first")
