"""WARC archives of web pages, and their capture index by external merge.

Tasks write the captures they hold to gzip-compressed archives, one member per record. A page whose
payload is also that of an earlier page becomes a revisit record without the payload. Reading an
archive back gives a run of captures sorted by URL key and time. Runs are dealt to ranges of the
key, and each range merges its parts of the runs with a loser tree, which gives the capture
histories of all URLs in global order."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.graph import saved
from lakeloom.session import work_root

FILE_BYTES = 256 << 20  # an archive is closed when it has grown to this
CHUNK = 1 << 20
RANGE_CAPTURES = 100_000  # about as many captures are merged by one task, which holds them in memory
FIRST_CAPTURE = datetime(2024, 1, 1, tzinfo=timezone.utc)
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {}\r\n\r\n"
PAGE = "urn:x-page:"
PRINTABLE = "".join(map(chr, range(33, 127)))
INDEX = (
    "url_key string, captured_at bigint, page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, archive string, archive_offset bigint, run bigint"
)


def filesystem(uri: str):
    """(pyarrow file system, path) of a URI or a plain path."""
    from pyarrow import fs

    local = re.fullmatch(r"(?:file:/*)?(/.*|[^:]*)", uri)
    if local:
        return fs.LocalFileSystem(), "/" + local[1].lstrip("/") if uri.startswith(("file:", "/")) else local[1]
    return fs.FileSystem.from_uri(uri)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top level down, then port, path and query."""
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
    return key + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str | None, at: int, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit if `refers_to` is given."""
    block = HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    name = lambda i: f"<{PAGE}{'' if i is None else i}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": datetime.fromtimestamp(at, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote(url or "", safe=PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = name(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def members(stream) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each gzip member; one member at a time is in memory."""
    offset, data = 0, stream.read(CHUNK)
    while data:
        member, out, size = zlib.decompressobj(31), [], 0
        while not member.eof:
            out.append(member.decompress(data))
            size += len(data) - len(member.unused_data)
            data = member.unused_data or stream.read(CHUNK)
            if not data and not member.eof:
                raise ValueError("the archive ends inside a record")
        yield offset, b"".join(out)
        offset += size


def capture(content: bytes) -> tuple:
    """(url key, time, page id, payload bytes, digest, type, page referred to) of a record. Raises if
    a stored payload doesn't have the length and digest that its record states."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda field: int(n) if (n := fields.get(field, "").strip("<>").removeprefix(PAGE)) else None
    if fields["WARC-Type"] == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    at = int(datetime.fromisoformat(fields["WARC-Date"]).timestamp())
    return url_key(fields["WARC-Target-URI"]), at, number("WARC-Record-ID"), size, digest, fields["WARC-Type"], number("WARC-Refers-To")


def merge_runs(runs: list[list], key) -> Iterator:
    """The items of sorted runs in one order, by a loser tree: each inner node keeps the run that
    lost there, so the next item takes one comparison per level."""
    end = (1,)
    heads = [iter(run) for run in runs]
    items = [next(h, None) for h in heads]
    keys = [end if x is None else (0, key(x), i) for i, x in enumerate(items)]
    n = len(runs)
    losers = [-1] * n

    def play(i: int) -> None:
        node = (i + n) // 2
        while node:
            if losers[node] < 0:
                losers[node] = i
                return
            if keys[losers[node]] < keys[i]:
                losers[node], i = i, losers[node]
            node //= 2
        losers[0] = i

    for i in range(n):
        play(i)
    while n and keys[i := losers[0]] != end:
        yield items[i]
        items[i] = next(heads[i], None)
        keys[i] = end if items[i] is None else (0, key(items[i]), i)
        node = (i + n) // 2
        while node:
            if keys[losers[node]] < keys[i]:
                losers[node], i = i, losers[node]
            node //= 2
        losers[0] = i


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write `pages` to archives below `folder` and return their paths (archive, run).

    Null html is an empty payload. Pages carry no capture time, so a page's is its id in seconds
    after FIRST_CAPTURE. A repeated task writes files of its own; only those returned count."""
    rows = pages.select(F.col(key).cast("bigint").alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Only repeated payloads are looked up. Their table is written first, so that its size is known
    # when the join is planned: while it is small, the pages are not shuffled.
    repeated = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = rows.join(saved(repeated.select("digest", "first")), "digest", "left").select("id", "url", "html", "digest", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = filesystem(folder)
        system.create_dir(root)
        out, number = None, 0
        for batch in batches:
            for page, link, text, digest, least in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    run = task.partitionId() << 20 | number
                    path = f"{root}/{run}-{task.taskAttemptId()}.warc.gz"
                    out, number = system.open_output_stream(path, compression=None), number + 1
                at = int(FIRST_CAPTURE.timestamp()) + (page or 0) % (1 << 32)
                refers_to = None if page is None or page == least else least
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                name = base64.b32encode(bytes.fromhex(digest)).decode()
                out.write(packer.compress(record(page, link, at, text.encode(), name, refers_to)) + packer.flush())
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch([pa.array([path]), pa.array([run])], names=["archive", "run"])
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([run])], names=["archive", "run"])

    return saved(rows.mapInArrow(write, "archive string, run bigint"))


def capture_index(archives: DataFrame, folder: str) -> DataFrame:
    """All captures in the archives, in order of URL key and time over the whole result."""
    names = [c.split()[0] for c in INDEX.split(", ")]

    def batch_of(rows: Iterable[tuple]) -> pa.RecordBatch:
        kinds = {"string": pa.string(), "bigint": pa.int64()}
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.record_batch([pa.array(c, kinds[k.split()[1]]) for c, k in zip(columns, INDEX.split(", "))], names=names)

    order = lambda row: (row[0], row[1], -1 if row[2] is None else row[2])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = filesystem(folder)
        for batch in batches:
            for path, run in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_stream(path, compression=None) as stream:
                    yield batch_of(sorted(((*capture(data), path, at, run) for at, data in members(stream)), key=order))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, list] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(row[-1], []).append(row)
        for run in runs.values():
            # A shuffle may swap a run's batches; sorted rows cost one pass. The offset keeps ties in file order.
            run.sort(key=lambda row: (order(row), row[-2]))
        merged = merge_runs([run for _, run in sorted(runs.items())], order)
        while rows := list(islice(merged, 10_000)):
            yield batch_of(rows)

    spread = archives.repartition(max(1, archives.count()), "run")
    runs = saved(spread.select("archive", "run").mapInArrow(read, INDEX))
    # The number of ranges grows with the captures. Run and offset tell equal captures apart, so any number
    # of them can be cut into ranges.
    ranges = -(-runs.count() // RANGE_CAPTURES) or 1
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "run", "archive_offset").mapInArrow(merge, INDEX)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `pages` (page_id, url, html) to archives and return the index read back from them.

    Of pages with equal payloads the one with the least page_id is a response, also if that id is
    repeated; the others are revisits that refer to it. A page without an id is a response.
    `folder` must be one that all executors share; by default it is a new one in the session's."""
    folder = folder or f"{work_root(pages.sparkSession)}/archives"
    return capture_index(write_archives(pages, folder), folder)
