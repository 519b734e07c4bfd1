"""WARC archives: write pages as compressed records and read archives sequentially.

Every record is a gzip member of its own, so a reader can start at any record and needs
one record in memory at a time.  A page whose payload equals that of a page with a
smaller id is written as a revisit: it keeps its headers and names the page that holds
the payload.

Tasks write files under names of their own into a shared folder and report what they
have finished; only reported files are read, so a lost or repeated task leaves at most
files that nothing refers to.  A missing payload counts as empty; a missing page id is
written as an empty one; an empty table gives no archives and no records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.sources.store import materialize, new_stamp, shared_folder

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 28
CHUNK = 1 << 16
FETCHED = "2024-01-01T00:00:00Z"


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_number(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP headers and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": page_name(page_id), "WARC-Date": FETCHED,
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Refers-To": page_name(refers_to),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class Member:
    """Reads one gzip member after another from a stream, as far as is asked for."""

    def __init__(self, stream, path: str):
        self.stream, self.path, self.waiting = stream, path, b""

    def next(self) -> bool:
        """Go to the next member; false at the end of the file."""
        self.waiting = self.waiting or self.stream.read(CHUNK)
        self.inflate, self.text = zlib.decompressobj(31), bytearray()
        return bool(self.waiting)

    def more(self) -> bool:
        if self.inflate.eof:
            return False
        if not self.waiting and not (chunk := self.stream.read(CHUNK)):
            raise ValueError(f"{self.path}: the last record is cut off")
        elif not self.waiting:
            self.waiting = chunk
        self.text += self.inflate.decompress(self.waiting, CHUNK)
        self.waiting = self.inflate.unconsumed_tail or self.inflate.unused_data
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.text.find(mark)) < 0:
            if not self.more():
                raise ValueError(f"{self.path}: a record without {mark!r}")
        part, self.text = bytes(self.text[:at]), self.text[at + len(mark):]
        return part

    def exactly(self, size: int) -> bytes:
        while len(self.text) < size:
            if not self.more():
                raise ValueError(f"{self.path}: a record shorter than its stated length")
        part, self.text = bytes(self.text[:size]), self.text[size:]
        return part

    def finish(self) -> None:
        while self.more():
            pass


def fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_archive(stream, path: str) -> Iterator[dict]:
    """The records of one archive in order; a wrong payload digest is an error."""
    member = Member(stream, path)
    while member.next():
        head = fields(member.until(b"\r\n\r\n"))
        block = member.exactly(int(head["content-length"]))
        member.finish()
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = head.get("warc-payload-digest", "").removeprefix("sha256:"), head["warc-type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{path}: wrong digest in {head['warc-record-id']}")
        yield {"page_id": page_number(head["warc-record-id"]), "url": head.get("warc-target-uri"),
               "record_type": head["warc-type"], "payload_bytes": int(fields(http)["content-length"]),
               "payload_digest": digest, "refers_to": page_number(head.get("warc-refers-to")),
               "payload": None if revisit else payload}


def write_split(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the pages of one split to archives and report each finished one."""
    files, base = open_folder(folder)
    out, name, size, count = None, "", 0, 0

    def report() -> pa.RecordBatch:
        out.close()
        return pa.RecordBatch.from_pylist([{"archive": name, "records": count, "bytes": size}])

    for batch in batches:
        for row in zip(*batch.columns):
            page_id, url, payload, first = (value.as_py() for value in row)
            if out is None:
                name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                out = files.open_output_stream(f"{base}/{name}", compression=None)
            revisit = first is not None and first != page_id
            size += out.write(packed := record(page_id, url, payload, first, revisit)) or len(packed)
            count += 1
            if size >= ARCHIVE_BYTES:
                yield report()
                out = None
    if out is not None:
        yield report()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` into archives under ``folder`` (a uri that all
    executors share) and return their names with record counts and sizes.

    Payloads of at least ``MIN_REVISIT_BYTES`` are stored once, by the page with the
    smallest id; other pages with the same payload revisit it."""
    payload = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(first, "digest", "left").select("page_id", "url", "payload", "first")
    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    return materialize(marked.mapInArrow(lambda batches: write_split(batches, folder),
                                         "archive string, records long, bytes long"), "warc-files")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the named archives, each archive read from start to end by one task."""
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    kept = pa.schema(list(zip(names, kinds))[:7 if with_payload else 6])

    def read_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for row in read_archive(stream, f"{folder}/{name}"):
                        rows.append(row)
                        size += len(row["payload"] or b"") if with_payload else 1000
                        if size >= 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, schema=kept)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=kept)

    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    return archives.select("archive").repartition(max(archives.count(), 1)).mapInArrow(
        read_split, schema + (", payload binary" if with_payload else ""))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return f"{shared_folder(pages.sparkSession)}/jobscope-archives/{new_stamp()}"
