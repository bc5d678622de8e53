"""Web archives: writing pages as WARC records, reading them back, and one index over all captures.

Payloads that several pages share are stored once; the other pages become revisit
records that refer to it. Every archive read gives a run of index entries sorted by
URL key and time, and the runs are merged into one ordered history of captures.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.llm.shared import saved
from thermline.session import new_work_dir

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages in one archive file, and index entries merged in one task.
PAGES_PER_FILE = 5_000
ENTRIES_PER_TASK = 250_000

ENTRY = "url_key string, date string, page_id long, run string, offset long, record_type string, refers_to long, payload_digest string, payload_bytes long"
ENTRY_SCHEMA = pa.schema(
    [("url_key", pa.string()), ("date", pa.string()), ("page_id", pa.int64()), ("run", pa.string()), ("offset", pa.int64())]
    + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32."""
    digest = F.sha1(data)
    # Five hexadecimal digits are four digits of base32.
    part = lambda i: F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*[part(i) for i in range(8)]), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) as gzip files in ``folder``.

    The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of at
    least ``min_bytes`` bytes, the one with the largest id is a response and the others
    revisit it. ``date`` is the capture time of all records. Rows without a ``page_id`` are
    left out, since nothing could refer to them, and further columns are ignored.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", "html")
    body = F.coalesce("html", F.lit(""))
    narrow = pages.select("page_id", base32_sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("size"))
    shared = narrow.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    again = narrow.where(F.col("size") >= min_bytes).join(shared.where("n > 1").drop("n"), "digest").where("page_id <> refers_to")
    rows = pages.join(again.select("page_id", "refers_to").distinct(), "page_id", "left")

    revisit, line = F.col("refers_to").isNotNull(), lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts], F.lit("\r\n"))
    size = F.octet_length(body)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Type: text/html; charset=utf-8"), line("Content-Length: ", size), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, body))
    record = F.concat(
        line("WARC/1.1"),
        F.when(revisit, line("WARC-Type: revisit")).otherwise(line("WARC-Type: response")),
        line("WARC-Record-ID: <urn:page:", F.col("page_id"), ">"),
        line("WARC-Date: ", date),
        line("WARC-Target-URI: ", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")),
        line("WARC-Payload-Digest: sha1:", base32_sha1(body.cast("binary"))),
        F.when(revisit, F.concat(line("WARC-Profile: ", PROFILE), line("WARC-Refers-To: <urn:page:", F.col("refers_to"), ">"))).otherwise(""),
        line("Content-Type: application/http; msgtype=response"),
        line("Content-Length: ", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    # A record ends with two line ends, which the text writer puts after every row.
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(folder)


def url_key(url: str) -> str:
    """Host labels in reverse, then port, path and query: ``org,example)/a?b``."""
    host, slash, rest = re.sub(r"^[^:/?#]*://", "", url.partition("#")[0]).partition("/")
    host, question, query = host.partition("?")
    name, colon, port = host.lower().partition(":")
    return ",".join(reversed(name.split("."))) + colon + port + ")/" + rest + question + query


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of every record of an uncompressed archive."""
    at = 0
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at)
        lines = data[at:stop].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(x.split(": ", 1) for x in lines[1:])
        begin = stop + 4
        end = begin + int(fields["Content-Length"])
        yield at, fields, data[begin:end]
        at = end + 4


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted run of index entries per archive file in ``folder``, with each payload's own digest.

    A response's digest and size are computed from its payload; a revisit's are those it
    names. A payload that does not match its record's digest stops the read.
    """
    import base64
    import hashlib

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda field: int(field.removeprefix("<urn:page:").removesuffix(">"))
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = []
                for offset, fields, block in records(zlib.decompress(content.as_buffer(), 31)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    if kind == "response":
                        size, own = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if own != digest:
                            raise ValueError(f"{path}: the payload at byte {offset} is damaged")
                    refers = page(fields["WARC-Refers-To"]) if kind == "revisit" else None
                    key = url_key(fields["WARC-Target-URI"])
                    entries.append((key, fields["WARC-Date"], page(fields["WARC-Record-ID"]), path, offset, kind, refers, digest, size))
                entries.sort(key=lambda e: e[:3])
                yield pa.record_batch([list(c) for c in zip(*entries)] or [[]] * len(ENTRY_SCHEMA), schema=ENTRY_SCHEMA)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, ENTRY)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All entries of the sorted ``runs`` in order, by a tree of losers.

    Each inner node keeps the run that lost there, so replacing the winner's entry takes
    one comparison per level.
    """
    places = [iter(r) for r in runs]
    k = len(runs)
    heads = [next(p, None) for p in places]
    before = lambda a, b: heads[b] is None or (heads[a] is not None and heads[a][:3] <= heads[b][:3])
    losers = [-1] * max(k, 1)

    def rise(run: int) -> int:
        node = (run + k) // 2
        while node:
            if losers[node] == -1:  # still filling: wait here for the other side
                losers[node] = run
                return -1
            if before(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, rise(run))
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(places[winner], None)
        winner = rise(winner)


def merged_index(entries: DataFrame) -> DataFrame:
    """``entries`` in global order of URL key, date and page, as ``part`` and ``place`` within it.

    Key ranges go to one task each, which merges the runs' shares of its range. A URL with
    very many captures spans several ranges, since date and page are part of the order.
    """
    parts = max(1, -(-entries.count() // ENTRIES_PER_TASK), int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = entries.repartitionByRange(parts, "url_key", "date", "page_id").withColumn("part", F.spark_partition_id())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        part = 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for entry in zip(*[c.to_pylist() for c in batch.columns[:-1]]):
                runs.setdefault(entry[3], []).append(entry)
        for run in runs.values():
            run.sort(key=lambda e: e[:3])  # a shuffle may deliver a run's pieces in any order
        merged = list(merge_runs(list(runs.values())))
        for at in range(0, len(merged), 10_000):
            some = merged[at : at + 10_000]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*some), ENTRY_SCHEMA)]
            yield pa.record_batch([*columns, pa.array([part] * len(some), pa.int32()), pa.array(range(at, at + len(some)), pa.int64())], names=[*ENTRY_SCHEMA.names, "part", "place"])

    return ranges.mapInArrow(merge, f"{ENTRY}, part int, place long")


def archive(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives below the shared work folder and return their merged index.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, then where the record is and its place in the order of all captures.
    A page without a URL has the key ``)/``. Rows repeated under one id are written once each,
    rows without an id not at all.
    """
    folder = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, folder, min_bytes)
    index = merged_index(saved(read_entries(pages.sparkSession, folder), "runs"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, "url_key", "date", "part", "place", F.col("run").alias("archive"), "offset")
