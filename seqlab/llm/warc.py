"""Writes page archives as WARC files compressed with a Zstandard dictionary, and reads them.

Each archive opens with a skippable frame that embeds a dictionary trained on
the archive's own records; every record is a frame of its own, so single
records can be read.  Pages with the same content of some length are stored once:
the page with the largest id holds it, the others are revisit records that refer to it.

Tasks write through ``pyarrow.fs``, so the folder may lie in any store it knows.
Names and contents depend only on the task's rows, and an archive gets its
final name when it is complete, so a repeated task replaces its own files.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 16_000_000
DICTIONARY_BYTES = 64_000
TRAINING_BYTES = 2_000_000
LEAST_SHARED = 1000

_SKIPPABLE = 0x184D2A5D
_NAMESPACE = "urn:page:"


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_shared: int = LEAST_SHARED) -> DataFrame:
    """Per page its payload, digest and, for copies of at least ``least_shared`` bytes, the page they refer to.

    Null pages are empty.  If the page that holds a payload is repeated, each of its rows is a response.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "length": F.octet_length("payload").cast("bigint")})
    copies = rows.where(F.col("length") >= least_shared).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
    return rows.join(copies.select(F.col("digest").alias("shared"), "holder"),
                     #: Small payloads get keys of their own and so stay spread out.
                     F.when(F.col("length") >= least_shared, F.col("digest")).otherwise(F.concat(F.lit("-"), F.coalesce(F.col("page_id").cast("string"), "url")))
                     == F.col("shared"), "left").drop("shared").withColumn("holder", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")))


def _record(page_id: int | None, url: str, payload: bytes, digest: str, holder: int | None) -> bytes:
    """One WARC record; a revisit has no block of its own but tells its payload's length."""
    clean = "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url)
    revisit = holder is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_NAMESPACE}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": clean, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload),
        **({"WARC-Refers-To": f"<{_NAMESPACE}{holder}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}),
        "Content-Type": "text/html; charset=utf-8", "Content-Length": 0 if revisit else len(payload),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + (b"" if revisit else payload) + b"\r\n\r\n"


def pack(records: list[bytes]) -> bytes:
    """An archive of the records: dictionary frame, then one frame each.  Too few records for a dictionary go without."""
    every = max(1, sum(map(len, records)) // TRAINING_BYTES)
    out, trained = [], None
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[::every], k=256, d=8)
    except zstandard.ZstdError:
        pass
    if trained is not None:
        out.append(struct.pack("<II", _SKIPPABLE, len(trained.as_bytes())) + trained.as_bytes())
        trained.precompute_compress(level=3)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained) if trained is not None else zstandard.ZstdCompressor(level=3)
    return b"".join([*out, *(compressor.compress(r) for r in records)])


def unpack(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive."""
    trained, start = None, 0
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == _SKIPPABLE:
        start = 8 + struct.unpack_from("<I", archive, 4)[0]
        trained = zstandard.ZstdCompressionDict(archive[8:start])
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=trained).stream_reader(io.BytesIO(memoryview(archive)[start:]), read_across_frames=True), 1 << 16)
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := reader.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = reader.read(int(fields["Content-Length"]))
        if reader.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record is cut short")
        yield fields, block


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write planned records to ``folder``, a new one; returns the number of records."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        task, held, size, archives, count = TaskContext.get().partitionId(), [], 0, 0, 0

        def flush() -> None:
            final = f"{path}/{task:06d}-{archives:05d}.warc.zst"
            partial = f"{path}/_{task:06d}-{archives:05d}-{uuid4().hex}"
            with store.open_output_stream(partial, compression=None) as file:
                file.write(pack(held))
            store.move(partial, final)

        store.create_dir(path, recursive=True)
        for batch in batches:
            for page_id, url, payload, digest, holder in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "holder")), strict=True):
                held.append(_record(page_id.as_py(), url.as_py(), payload.as_buffer().to_pybytes(), digest.as_py(), holder.as_py()))
                size, count = size + len(held[-1]), count + 1
                if size >= archive_bytes:
                    flush()
                    held, size, archives = [], 0, archives + 1
        if held:
            flush()
        yield pa.RecordBatch.from_pydict({"records": pa.array([count], pa.int64())})

    written = records.sortWithinPartitions("page_id", "digest", "url").mapInArrow(run, "records bigint")
    return written.agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``.

    A revisit has no payload; its digest and length are those of the page it refers to.
    """
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in unpack(content.as_buffer()):
                    revisit = fields["WARC-Type"] == "revisit"
                    own, other = (fields.get(k, "").removeprefix(f"<{_NAMESPACE}").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append({"page_id": int(own) if own else None, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                                 "refers_to": int(other) if other else None,
                                 "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(block).hexdigest(),
                                 "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else len(block), "payload": None if revisit else block.decode()})
                kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                                   ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.string())])
                yield from pa.Table.from_pylist(rows, kinds).to_batches()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(run, schema)
