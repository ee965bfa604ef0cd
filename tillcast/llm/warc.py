"""WARC archives under Zstandard: a dictionary in front, then one compressed frame per record.

An archive opens with a skippable frame that holds the dictionary for all others. Each record is a frame
of its own, so a reader can start at any of them. The writer ends every record with an empty skippable
frame, which readers pass over; this lets Spark's own text writer, with its commit protocol, put raw
archives on any storage that Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.tables import staged

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

FIELDS = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload", T.BinaryType()), T.StructField("error", T.StringType())])


def record(record_id: str, uri: str | None, date: str, payload: bytes, digest: bytes, length: int, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of another record without it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    block = http if refers_to else http + payload
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in uri or f"urn:{record_id}")
    headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:{record_id}>",
               "WARC-Date": date, "WARC-Target-URI": uri,
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
               **({"WARC-Refers-To": f"<urn:{refers_to}>", "WARC-Profile": PROFILE} if refers_to else {}),
               "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record; ``error`` says what is wrong with it, or is null."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
        if not colon:
            return {"error": "header line without a colon"}
    urn = lambda name: re.sub(r"^<urn:|>$", "", headers[name]) if name in headers else None
    fields = {"record_id": urn("warc-record-id"), "type": headers.get("warc-type"), "uri": headers.get("warc-target-uri"),
              "refers_to": urn("warc-refers-to")}
    if not found or not re.fullmatch(rb"WARC/1\.[01]", lines[0]):
        return fields | {"error": "no WARC version line or no end of headers"}
    if missing := [name for name in REQUIRED if not headers.get(name)]:
        return fields | {"error": f"missing header {missing[0]}"}
    if not headers["content-length"].isdecimal() or int(headers["content-length"]) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        return fields | {"error": "block length differs from Content-Length"}
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)[ \t]*(?:\r\n|$)", http)
    kind, digest = fields["type"], headers.get("warc-payload-digest", "")
    if kind not in ("response", "revisit"):
        return fields | {"payload": rest[:-4], "payload_bytes": len(rest) - 4}
    if not found or not length or not digest.startswith("sha1:"):
        return fields | {"error": "no HTTP headers, payload length or SHA-1 digest"}
    try:
        value = base64.b32decode(digest[5:])
    except ValueError:
        return fields | {"error": "malformed payload digest"}
    fields |= {"payload_bytes": int(length[1]), "payload_digest": value.hex()}
    if kind == "revisit":
        return fields | ({} if fields["refers_to"] else {"error": "revisit without WARC-Refers-To"})
    if int(length[1]) != len(payload):
        return fields | {"error": "payload length differs from the HTTP Content-Length"}
    if hashlib.sha1(payload).digest() != value:
        return fields | {"error": "payload differs from its digest"}
    return fields | {"payload": payload}


def read_frame(data: bytes, at: int, dictionary: zstandard.ZstdCompressionDict | None) -> tuple[bytes, int]:
    """The content of the compressed frame at a position, and the position behind it."""
    frame, parts, view = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), [], memoryview(data)
    while not frame.eof and at < len(data):
        parts.append(frame.decompress(view[at:at + (1 << 16)]))
        at += 1 << 16
    if not frame.eof:
        raise zstandard.ZstdError("archive ends within a frame")
    return b"".join(parts), min(at, len(data)) - len(frame.unused_data)


def next_frame(data: bytes, at: int, dictionary: zstandard.ZstdCompressionDict | None) -> int:
    """Where the next frame begins: behind an empty frame, or where a record can be read; else the archive's end."""
    magic = struct.pack("<I", FRAME_MAGIC)
    while (at := data.find(magic, at)) >= 0:
        if data[max(at - len(EMPTY_FRAME), 0):at] == EMPTY_FRAME:
            return at
        try:
            if read_frame(data, at, dictionary)[0].startswith(b"WARC/"):
                return at
        except zstandard.ZstdError:
            pass
        at += 1
    return len(data)


def read_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, in order. A damaged frame gives an error record; reading goes on behind it."""
    at, dictionary = 0, None
    while at < len(data):
        if len(data) - at < 8:
            yield {"error": "archive ends within a frame"}
            return
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE and at + 8 + size <= len(data):
            if at == 0 and magic == DICTIONARY_MAGIC and size:
                content = data[8:8 + size]
                if content[:4] == struct.pack("<I", FRAME_MAGIC):  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        try:
            if magic in SKIPPABLE:
                raise zstandard.ZstdError("archive ends within a frame")
            content, end = read_frame(data, at, dictionary)
        except zstandard.ZstdError as problem:
            yield {"error": f"frame at byte {at}: {problem}"}
            at = next_frame(data, at + 1, dictionary)
            continue
        yield parse(content)
        at = end


def train_dictionary(payloads: list[bytes], size: int = 65_536) -> bytes:
    """A compression dictionary; empty if there are too few samples to learn from."""
    try:
        return zstandard.train_dictionary(size, payloads).as_bytes() if len(payloads) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, date: str, min_revisit: int = 1000,
                   dictionary_pages: int = 500) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new archives in folder ``path``.

    Of rows with equal payloads (UTF-8 bytes) of ``min_revisit`` bytes or more, those with the largest
    id are responses and the others revisit it. The dictionary is trained on at most ``dictionary_pages``
    rows; it affects sizes only. Null pages have an empty payload, null addresses become one made from
    the id. An empty table gives no record.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    size, digest = F.octet_length("payload"), F.unhex(F.sha1("payload"))
    twice = staged(rows.filter(size >= min_revisit).groupBy(digest.alias("digest"))
                   .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1").drop("n"), "equal-payloads")
    rows = rows.withColumn("digest", digest).join(twice, "digest", "left").withColumn(
        "refers_to", F.when((size >= min_revisit) & (F.col("keeper") > F.coalesce("page_id", F.lit(-2 ** 63))), F.col("keeper")))
    sample = [bytes(r.start) for r in rows.select(F.substring("payload", 1, 100_000).alias("start")).limit(dictionary_pages).collect()]
    dictionary = train_dictionary(sample)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        opened = False
        for batch in batches:
            frames = [] if opened or not batch.num_rows else [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
            opened |= bool(frames)
            for page, url, data, digest, length, refers_to in zip(*(batch[i] for i in range(6))):
                refers_to = f"page:{refers_to.as_py()}" if refers_to.is_valid else None
                frames.append(packer.compress(record(f"page:{page.as_py()}", url.as_py(), date, data.as_py() or b"",
                                                     digest.as_py(), length.as_py(), refers_to)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    kept = F.when(F.col("refers_to").isNull(), F.col("payload"))
    frames = rows.select("page_id", "url", kept.alias("payload"), "digest", size.cast("long").alias("size"), "refers_to")
    (frames.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in folder ``path``; see FIELDS.

    Headers, lengths and digests are checked. A record that fails keeps what could be read, with the
    reason in ``error``. An archive is read as a whole by one task, so it should stay well below 1 GB.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                found, held = [], 0
                for one in read_archive(content.as_py()):
                    found.append(one)
                    held += len(one.get("payload") or b"")
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    kinds = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.BinaryType(): pa.binary()}
    schema = pa.schema([(f.name, kinds[f.dataType]) for f in FIELDS])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(run, FIELDS)
