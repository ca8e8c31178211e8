"""Web archives with a two-level capture index.

:func:`write_archives` turns pages into WARC files of one gzip member per
record. A payload that occurs more than once is stored once; its other
captures are revisit records that refer to it.

:func:`build_index` sorts the captures by reversed-host URL key into
compressed blocks and keeps a sparse directory, one row per block.
:func:`read_captures` finds a capture by binary search in the directory, one
range read of a block, and one range read of an archive.

Tasks write files under names of their own and report them in their rows.
A lost or repeated task therefore leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep
from aerorisk.session import run_folder

CAPTURES = "key string, page_id long, file string, place long, size long"
DIRECTORY = "first_key string, last_key string, file string, place long, size long, held long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
LINES_PER_BLOCK = 1000
BYTES_PER_TASK = 8 << 20  # of compressed records, read back together
DATE = "1970-01-01T00:00:00Z"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def url_key(url: str | None) -> str:
    """Reversed host, then path and query: keys of one site sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:  # not a URL; such captures sort by their text
        return (url or "").strip()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def capture_key(url: str | None, page_id: int) -> str:
    """Unique for each capture, so that no URL, however often captured, fills a range of its own."""
    return re.sub(r"\s", "", url_key(url)) + f" {page_id:020d}"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, response: int) -> bytes:
    """One capture as a gzip member: a response, or a revisit of the page ``response``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if response == page_id else http
    head = {
        "WARC-Type": "response" if response == page_id else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"\s", "", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if response != page_id:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{response}>"}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(text.encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """The columns of RECORDS; a response whose payload does not match its digest raises an error."""
    head, _, block = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = {k: int(m[0]) for k in ("WARC-Record-ID", "WARC-Refers-To") if (m := re.search(r"-?\d+", fields.get(k, "")))}
    stored, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and digest(payload) != stored:
        raise ValueError(f"payload of record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": page["WARC-Record-ID"],
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": stored,
        "record_type": fields["WARC-Type"],
        "refers_to": page.get("WARC-Refers-To"),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """Write each row of ``pages`` (page_id, url, html) as a record; returns where each capture lies.

    Of equal payloads of at least ``smallest_revisit`` bytes the one with the
    largest page_id is the response. A null html is an empty payload, a null
    url an empty one. Repeated rows are written as often as they occur.
    """
    folder = run_folder(pages.sparkSession, "llm-archives")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    large = pages.where(F.octet_length("payload") >= smallest_revisit).select("page_id", F.sha1("payload").alias("sum"), F.octet_length("payload").alias("long"))
    responses = large.groupBy("sum", "long").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(responses, ["sum", "long"]).where("page_id <> response").select("page_id", "response").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        name, place, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            rows = []
            for page_id, url, payload, response in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                size = out.write(member := record(page_id, url, payload, page_id if response is None else response)) or len(member)
                rows.append((capture_key(url, page_id), page_id, name, place, size))
                place += size
            yield batch_of(rows, CAPTURES)
        if out:
            out.close()

    captures = keep(pages.join(revisits, "page_id", "left").mapInArrow(write, CAPTURES), "captures")
    return captures.withColumn("file", F.concat(F.lit(folder + "/"), "file"))


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(f.split() for f in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))


def build_index(captures: DataFrame) -> str:
    """Write the sorted, compressed blocks; returns the folder of the directory table."""
    folder = run_folder(captures.sparkSession, "llm-capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        name, place, lines = f"{folder}/{uuid.uuid4().hex}.cdx.gz", 0, []
        with store.open_output_stream(f"{path}/{name.rsplit('/', 1)[1]}", compression=None) as out:

            def block() -> tuple:
                nonlocal place
                packed = zlib.compress("\n".join(k + "\t" + json.dumps(rest) for k, *rest in lines).encode(), wbits=31)
                out.write(packed)
                place += len(packed)
                return lines[0][0], lines[-1][0], name, place - len(packed), len(packed), sum(size for *_, size in lines)

            for batch in batches:
                rows = []
                for line in zip(*(batch[c].to_pylist() for c in ("key", "file", "place", "size")), strict=True):
                    lines.append(line)
                    if len(lines) == LINES_PER_BLOCK:
                        rows.append(block())
                        lines = []
                yield batch_of(rows, DIRECTORY)
            if lines:
                yield batch_of([block()], DIRECTORY)

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, DIRECTORY).write.parquet(f"{folder}/directory")
    return f"{folder}/directory"


def read_captures(wanted: DataFrame, directory: str) -> DataFrame:
    """The records of the captures ``wanted`` (page_id, url), read back from the archives.

    A capture that was written several times is returned as often; one that
    is not in the index is left out. Repeated wishes count once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(directory)
        blocks = ds.dataset(path, filesystem=store, format="parquet")
        opened: dict[str, pa.NativeFile] = {}

        def fetch(uri: str, place: int, size: int) -> bytes:
            if uri not in opened:
                if len(opened) > 100:
                    opened.popitem()[1].close()
                opened[uri] = store.open_input_file(open_store(uri)[1])
            return opened[uri].read_at(size, place)

        for batch in batches:
            keys = sorted(capture_key(u, p) for u, p in zip(batch["url"].to_pylist(), batch["page_id"].to_pylist(), strict=True))
            if not keys:
                continue
            near = blocks.to_table(filter=(ds.field("last_key") >= keys[0]) & (ds.field("first_key") <= keys[-1])).sort_by("first_key").to_pylist()
            last_keys, at, lines, held, rows, size = [b["last_key"] for b in near], -1, [], [], [], 0
            for key in keys:
                k = bisect_left(last_keys, key)
                while k < len(near) and near[k]["first_key"] <= key:
                    if k != at:
                        lines = zlib.decompress(fetch(*(near[k][c] for c in ("file", "place", "size"))), wbits=31).decode().split("\n")
                        at, held = k, [line.split("\t", 1)[0] for line in lines]
                    for line in lines[bisect_left(held, key) : bisect_right(held, key)]:
                        found = parse_record(fetch(*json.loads(line.split("\t", 1)[1])))
                        rows.append(tuple(found.values()))
                        size += found["payload_bytes"]
                    k += 1
                if size > 8 << 20:
                    yield batch_of(rows, RECORDS)
                    rows, size = [], 0
            yield batch_of(rows, RECORDS)

    # The wishes are far smaller than what they fetch, so the archives' size sets the number of tasks.
    held = wanted.sparkSession.read.parquet(directory).agg(F.sum("held")).first()[0] or 0
    host = F.reverse(F.split_part(F.split_part("url", F.lit("//"), F.lit(2)), F.lit("/"), F.lit(1)))
    keys = wanted.select("page_id", "url").distinct()
    return keys.repartitionByRange(held // BYTES_PER_TASK + 1, host, "url", "page_id").mapInArrow(read, RECORDS)
