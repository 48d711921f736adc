"""Web archives compressed with Zstandard (.warc.zst).

An archive begins with a skippable frame that holds the dictionary, which may
itself be compressed, followed by one frame for each WARC record, so that a reader
can start at any record.
Archives are files of bounded size in shared storage; Spark reads them as
binary files, and each is decoded record by record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.rows import bound_batches, broadcast_if_small, table_of, utf8
from ledgerline.session import checkpoint_root, materialize

DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 16 << 10
SAMPLES = 200
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("error", pa.string())])
RECORDS_SQL = ("record_id string, record_type string, refers_to string, uri string, payload_bytes long, "
               "payload_digest string, payload binary, error string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(record_id: str) -> str:
    return f"<urn:record:{record_id}>"


def _header_value(text: str) -> str:
    """A header value on one line: control characters and spaces as %XX."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def write_record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP head of the response, with
    the full payload's length, and leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _urn(record_id)),
            ("WARC-Date", date), ("WARC-Target-URI", _header_value(uri)),
            ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http;msgtype=response")]
    if refers_to is None:
        block += payload
    else:
        head += [("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*head, ("Content-Length", str(len(block)))])
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> tuple[str, dict[str, str]]:
    first, *rest = lines.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in rest)}


def read_record(record: bytes) -> dict:
    """The fields of RECORDS from a record's bytes; ValueError names a fault."""
    head, end, rest = record.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not version.startswith("WARC/1.") or not end:
        raise ValueError("no WARC header")
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("record length differs from Content-Length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _headers(http)[1].get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields.get("warc-type")
    if not size.isdecimal():
        raise ValueError("no payload length")
    if kind == "response" and (len(payload) != int(size) or payload_digest(payload) != digest):
        raise ValueError("payload differs from its length or digest")
    name = lambda field: fields[field].removeprefix("<urn:record:").removesuffix(">") if field in fields else None
    return {"record_id": name("warc-record-id"), "record_type": kind, "refers_to": name("warc-refers-to"),
            "uri": fields.get("warc-target-uri"), "payload_bytes": int(size), "payload_digest": digest,
            "payload": payload if kind == "response" else None, "error": None}


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from the first records of an archive; with too few of them
    to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def archive_frames(records: list[bytes]) -> bytes:
    """A whole archive of ``records``."""
    dictionary = train_dictionary([r[:DICTIONARY_BYTES] for r in records[:SAMPLES]])
    compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(dictionary)), dictionary, *map(compress, records)])


def decode_archive(archive: bytes | memoryview) -> Iterator[dict]:
    """The records of an archive, one frame at a time.  A faulty record gives a
    row with error; what follows a frame that can't be decoded is lost, and the
    last row says so."""
    data = memoryview(archive)
    at, options = 0, {}
    empty = dict.fromkeys(RECORDS.names)
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack("<I", data[4:8])[0]
        if at > 8:
            dictionary = bytes(data[8:at])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                try:
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                except zstandard.ZstdError as fault:
                    yield empty | {"error": f"dictionary: {fault}"}
                    return
            options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
    decoder = zstandard.ZstdDecompressor(**options)
    while at < len(data):
        frame, parts, step = decoder.decompressobj(), [], 4096
        try:
            while not frame.eof:
                if at >= len(data):
                    raise zstandard.ZstdError("the archive ends inside a frame")
                piece = data[at:at + step]
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
                step *= 2
        except zstandard.ZstdError as fault:
            yield empty | {"error": f"frame: {fault}"}
            return
        try:
            yield read_record(b"".join(parts))
        except ValueError as fault:
            yield empty | {"error": str(fault)}


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (id, uri, payload) with refers_to: null for the first record
    of each payload, that record's id for the others.

    First is the smallest id, null last; of rows that repeat it only one is
    first.  Only payloads that occur twice are joined back, so pages stay where
    they are.
    """
    hashed = pages.withColumn("_sha", F.sha1("payload"))
    first = materialize(
        hashed.groupBy("_sha", "id").agg(F.count("*").alias("n"))
        .groupBy("_sha").agg(F.min(F.struct(F.col("id").isNull(), "id", "n")).alias("_first"), F.sum("n").alias("n"))
        .where("n > 1").select(F.col("_sha").alias("_same"), "_first"))
    names = ["id", "uri", "payload", "refers_to"]
    own = F.col("id").eqNullSafe(F.col("_first.id"))
    name = F.coalesce(F.col("_first.id").cast("string"), F.lit(""))
    marked = hashed.join(broadcast_if_small(first), F.col("_sha") == F.col("_same"), "left").withColumn(
        "refers_to", F.when(F.col("_same").isNotNull() & ~own, name))
    if first.where("_first.n > 1").isEmpty():
        return marked.select(names)
    repeated = F.coalesce(own & (F.col("_first.n") > 1), F.lit(False))
    nth = F.row_number().over(Window.partitionBy("_sha").orderBy("uri"))
    return marked.where(~repeated).select(names).union(
        marked.where(repeated).withColumn("refers_to", F.when(nth > 1, name)).select(names))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (id, uri, payload, refers_to) as archives in ``folder``,
    which all executors must reach, and return their names (name, records).

    A task writes as many archives as its rows fill.  Names are new for each
    attempt, and only those of tasks that ended well are returned.
    """
    bound_batches(pages)
    schema = pa.schema([("name", pa.string()), ("records", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        held: list[bytes] = []
        size, part = 0, TaskContext.get().partitionId()

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{path}/{name}", compression=None) as file:
                file.write(archive_frames(held))
            return table_of({"name": [name], "records": [len(held)]}, schema)

        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                held.append(write_record(record_id, uri, payload, refers_to, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    ready = pages.select(F.coalesce(F.col("id").cast("string"), F.lit("")), F.coalesce("uri", F.lit("")), utf8("payload"), "refers_to")
    return materialize(ready.mapInArrow(run, "name string, records long"))


def read_archives(spark: SparkSession, folder: str, names: DataFrame | None = None, payloads: bool = True) -> DataFrame:
    """The records (RECORDS_SQL) of the archives in ``folder``, or of those in
    ``names`` (name).  Headers, lengths and digests are checked; a record that
    fails has only error.  Without ``payloads`` they are checked and left out.
    """
    if names is not None and names.isEmpty():
        return spark.createDataFrame([], RECORDS_SQL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                out: list[dict] = []
                for record in decode_archive(content.as_buffer()):
                    out.append(record if payloads else record | {"payload": None})
                    if len(out) == 256:
                        yield pa.RecordBatch.from_pylist(out, RECORDS)
                        out = []
                yield pa.RecordBatch.from_pylist(out, RECORDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    if names is not None:
        files = files.withColumn("name", F.substring_index("path", "/", -1)).join(
            broadcast_if_small(names.select("name")), "name", "left_semi")
    return files.select("content").mapInArrow(run, RECORDS_SQL)


def archive_and_read(pages: DataFrame, folder: str | None = None, payloads: bool = False) -> DataFrame:
    """Archive ``pages`` (id, uri, payload) in ``folder``, by default a new one
    in the shared checkpoint folder, and read all records back.

    Null payloads and uris are empty; a null id is read back as ''.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    names = write_archives(mark_revisits(pages.select("id", "uri", utf8("payload").alias("payload"))), folder)
    return read_archives(spark, folder, names, payloads)
