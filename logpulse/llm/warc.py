"""Web archives (WARC): write pages, index the records, read them back by byte range.

Each task writes one compressed archive and reports where every record lies: the
index (file, offset, length, URL, digest) exists before anything is read.  Readers
select index rows, sort them by place and fetch neighbouring records with one read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import saved
from logpulse.session import work_dir

INDEX = "file string, offset bigint, length bigint, url string, digest string, page_id bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
#: Bytes fetched by one read at most (a longer record is read alone), and the gap that a read may span.
READ_BYTES, READ_GAP = 8 << 20, 64 << 10


def record_uri(page_id: int | str) -> str:
    return f"urn:page:{page_id}"


def _record(row, date: str) -> bytes:
    """One record: WARC fields, the HTTP answer's head and, unless it is a revisit, its body."""
    revisit = row.refers_to is not None
    body = b"" if revisit else row.html.encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{record_uri(row.page_id)}>",
              "WARC-Date": date, "WARC-Target-URI": " ".join((row.url or "").split()), "WARC-Payload-Digest": f"sha1:{row.payload_digest}"}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{record_uri(row.refers_to)}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(head) + len(body))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + head + body + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    fields, head, body = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 2)
    warc, http = (dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:]) for part in (fields, head))
    number = lambda uri: int(uri.strip("<>").rpartition(":")[2]) if uri else None
    return {"page_id": number(warc["WARC-Record-ID"]), "url": warc["WARC-Target-URI"], "record_type": warc["WARC-Type"],
            "refers_to": number(warc.get("WARC-Refers-To")), "payload_bytes": int(http["Content-Length"]),
            "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": body if warc["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str, shared_payload_bytes: int = 1000) -> DataFrame:
    """Write every page as a record into archives under ``folder``; returns the saved index.

    ``pages`` needs ``page_id, url, html``; other columns are ignored, rows with a
    null ``page_id`` have no record name and are left out.  Null pages are empty
    payloads.  Of equal payloads of at least ``shared_payload_bytes``, the one with
    the largest ``page_id`` is stored and the others revisit it.  ``folder`` is a
    URI that every executor can write to.  A task that is run again writes a new
    file; only files named in the index count.
    """
    pages = (pages.where("page_id IS NOT NULL")
             .select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("payload_bytes", F.octet_length("html").cast("bigint")).withColumn("payload_digest", F.sha1("html")))
    large = F.col("payload_bytes") >= shared_payload_bytes
    repeated = (pages.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("payload_digest").alias("key"), "response_id"))
    pages = (pages.withColumn("key", F.when(large, F.col("payload_digest")).otherwise(F.col("page_id").cast("string")))
             .join(repeated, "key", "left")
             .withColumn("refers_to", F.when(F.col("response_id") != F.col("page_id"), F.col("response_id").cast("string"))).drop("key", "response_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as archive:
            for batch in batches:
                index = []
                for row in batch.itertuples():
                    packed = gzip.compress(_record(row, date), compresslevel=3, mtime=0)
                    archive.write(packed)
                    index.append((name, offset, len(packed), row.url, row.payload_digest, row.page_id))
                    offset += len(packed)
                yield pd.DataFrame(index, columns=[field.split()[0] for field in INDEX.split(", ")])

    return saved(pages.mapInPandas(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` rows name, whichever were selected.

    Rows are dealt out by file and place and sorted, so that a task reads each
    stretch of an archive once.  Revisits have a null payload; their length and
    digest are those of the payload they refer to.
    """
    stretch = F.floor(F.col("offset") / (8 * READ_BYTES))
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, or few small rows would share one
    placed = (index.select("file", "offset", "length").withColumn("stretch", stretch)
              .repartition(tasks, "file", "stretch").sortWithinPartitions("file", "offset").drop("stretch"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            ends = batch["offset"] + batch["length"]
            apart = (batch["file"] != batch["file"].shift()) | (batch["offset"] - ends.shift() > READ_GAP)
            reads = batch.assign(end=ends, run=apart.cumsum())
            for (name, _, _), run in reads.groupby(["file", "run", batch["offset"] // READ_BYTES], sort=False):
                start = int(run["offset"].iloc[0])
                with files.open_input_file(f"{root}/{name}") as archive:
                    block = archive.read_at(int(run["end"].max()) - start, start)
                found = [_parsed(gzip.decompress(block[o - start:e - start])) for o, e in zip(run["offset"], run["end"])]
                out = pd.DataFrame(found, columns=[field.split()[0] for field in RECORDS.split(", ")])
                yield out.assign(refers_to=pd.array([row["refers_to"] for row in found], dtype="Int64"))  # exact for any id

    return placed.mapInPandas(read, RECORDS)


def archived(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder and read every record back."""
    folder = work_dir(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_records(write_archives(pages, folder), folder)
