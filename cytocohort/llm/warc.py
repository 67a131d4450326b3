"""Write pages as WARC archives from many tasks, and read them back.

Pages are cut into shards by ranges of their id, so that shards hold similar amounts of text and
every run cuts them alike. One task sorts and writes a shard, one compressed member per record,
and begins a new file when the current one has reached its size. Headers and digests are made
anew from the payload. Files appear under temporary names that carry the task's attempt; only the
names that successful tasks report reach the manifest, and these files are then renamed. A lost
executor therefore leaves neither half files nor double records, and readers follow the manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.llm.files import shared
from cytocohort.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVISIT_BYTES = 1000
SHARD_BYTES = 64_000_000
FILE_BYTES = 8_000_000
RANGES = 65_536
DATE = "2000-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard long, part long, temporary string, file string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit of another page's response."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:page:{page_id}",
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": SAME_PAYLOAD}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode().partition(":")
            fields[key] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))


def page_records(pages: DataFrame) -> DataFrame:
    """Pages with the digest of their payload and the page whose response they revisit, if any.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id is
    the response.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.where("page_id IS NOT NULL").select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = materialize(rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("least")).where("least < original").drop("least"),
        "repeated-payloads")
    return rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to"))


def _shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """(cell, shard): equal ranges of page ids, joined to shards of about ``shard_bytes`` each."""
    ends = pages.agg(F.min("page_id"), F.max("page_id")).first()
    low, width = (ends[0] or 0), max(1, -(-((ends[1] or 0) - (ends[0] or 0) + 1) // RANGES))
    cell = F.floor((F.col("page_id") - F.lit(low)) / F.lit(width))
    sizes = pages.where("page_id IS NOT NULL").groupBy(cell.alias("cell")).agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("cell")) - F.col("bytes")
    return materialize(sizes.select("cell", F.floor(before / shard_bytes).alias("shard")), "shards"), cell


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per page below ``folder`` and return the manifest.

    ``pages`` has page_id, url and html. A NULL html has an empty payload, a NULL url is named by
    the page; rows without page_id are left out; rows that repeat a page_id are written again. The
    manifest (shard, part, temporary, file, records, bytes) is also written to ``folder``/manifest,
    last of all, so an archive without one is unfinished. An empty table gives an empty manifest.
    """
    shards, cell = _shards(pages, shard_bytes)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = shared(folder)
        files.create_dir(f"{root}/temporary", recursive=True)
        done, out, now = [], None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None or row.shard != now["shard"] or now["bytes"] >= file_bytes:
                    if out is not None:
                        out.close()
                        done.append(now)
                    part = now["part"] + 1 if now and now["shard"] == row.shard else 0
                    name = f"pages-{row.shard:08d}-{part:05d}"
                    now = {"shard": row.shard, "part": part, "temporary": f"temporary/{name}-{uuid.uuid4().hex}",
                           "file": f"{name}.warc.gz", "records": 0, "bytes": 0}
                    out = files.open_output_stream(f"{root}/{now['temporary']}", compression=None)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                member = gzip.compress(record(row.page_id, row.url, row.payload, refers_to), 6, mtime=0)
                out.write(member)
                now["records"] += 1
                now["bytes"] += len(member)
        if out is not None:
            out.close()
            done.append(now)
        yield pd.DataFrame(done, columns=["shard", "part", "temporary", "file", "records", "bytes"])

    def renamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = shared(folder)
        for batch in batches:
            for row in batch.itertuples(index=False):
                # A repeated task finds the file renamed already.
                if files.get_file_info(f"{root}/{row.temporary}").is_file:
                    files.move(f"{root}/{row.temporary}", f"{root}/{row.file}")
            yield batch

    count = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    rows = page_records(pages).withColumn("refers_to", F.col("refers_to").cast("string")).withColumn("cell", cell)
    placed = (rows.join(shards, "cell").drop("cell").repartitionByRange(count, "shard")
              .sortWithinPartitions("shard", "page_id"))
    manifest = materialize(placed.mapInPandas(written, MANIFEST), "manifest")
    manifest.mapInPandas(renamed, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in the manifest of ``folder``.

    Columns: page_id, url, payload_bytes and payload_digest (SHA-1 in hex) of the full payload,
    record_type, and refers_to, the page whose response a revisit stands for. Digests of responses
    are computed again from the payload; a record that does not match its own digest fails the job.
    """
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = shared(folder)
        for batch in batches:
            for name in batch["file"]:
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, \
                        io.BufferedReader(gzip.GzipFile(fileobj=raw)) as stream:
                    for fields, block in parse(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"]
                        if _digest(block) != fields["WARC-Block-Digest"] or fields["WARC-Type"] == "response" and _digest(payload) != digest:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                        # The kept HTTP header of a revisit still tells the payload's length.
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        refers = fields.get("WARC-Refers-To")
                        rows.append((int(fields["WARC-Record-ID"][10:-1]), fields["WARC-Target-URI"], length,
                                     base64.b32decode(digest[5:]).hex(), fields["WARC-Type"],
                                     refers and int(refers[10:-1])))
                        if len(rows) == 10_000:
                            yield _table(rows)
                            rows = []
                yield _table(rows)

    # A stated number of tasks, one per file: Spark would merge them, as the list of files is small.
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.select("file").repartition(max(1, manifest.count())).mapInPandas(parsed, RECORDS)


def _table(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return table.astype({"refers_to": "Int64"})
