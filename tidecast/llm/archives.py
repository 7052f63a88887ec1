"""Web archives (WARC) with a two-level capture index.

Pages are sorted over the cluster by reversed host and path. Each task writes one archive of
separately compressed records and its share of the index: lines sorted by key in compressed
blocks, and a sparse directory with the first key of each block. A lookup finds the archive by
key range, searches the directory by bisection, reads that one block, and then reads only the
record's own bytes. Archives and index are plain files on any storage that Arrow can open.
"""

from __future__ import annotations

import bisect
import datetime as dt
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.corpus import read_table, stored
from tidecast.session import new_run_dir

MIN_REVISIT_BYTES = 1000
LINES_PER_BLOCK = 512
WARC_TYPES = ("response", "revisit")


def capture_key(url: Column) -> Column:
    """Sort key of a URL: reversed host labels, then port, path and query, without the scheme."""
    rest = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)((?::[0-9]*)?[^#]*)"
    text = F.coalesce(url, F.lit(""))
    labels = F.split(F.lower(F.regexp_extract(text, rest, 1)), r"\.")
    return F.when(text.rlike(rest), F.concat(F.array_join(F.reverse(labels), ","), F.lit(")"),
                                             F.regexp_extract(text, rest, 2))).otherwise(text)


def warc_record(record_id: str, kind: str, url: str | None, when: dt.datetime, digest: str, length: int,
                payload: bytes, refers_to: str | None = None) -> bytes:
    """One record: headers, an empty line, the payload, and two line ends."""
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{record_id}>"),
              ("WARC-Date", when.strftime("%Y-%m-%dT%H:%M:%SZ")), ("WARC-Target-URI", "".join((url or "").splitlines())),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", str(length)),
              ("Content-Type", "text/html"), ("Content-Length", str(len(payload)))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + payload + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    return fields, rest[:int(fields["Content-Length"])]


def _opened(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", when: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Write one record per row below ``folder`` and return the list of archives.

    Among equal payloads of at least 1,000 bytes the one with the largest id is stored; the
    others become revisit records that name it. The list has the key range, record count and
    files of each archive. File names are unique to each attempt of a task, and only those of
    finished attempts are listed. A NULL page is an empty payload and a NULL URL an empty key;
    rows with a repeated id are stored one by one; an empty table gives an empty list.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), capture_key(F.col(url_col)).alias("key"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))
    digests = stored(rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
                     .select("key", "id", F.sha1("payload").alias("digest")), "payload_digests")
    # Sums per digest first, so a payload that fills a third of the table is no hot key here.
    kept = digests.groupBy("digest").agg(F.max("id").alias("kept_id"), F.count("*").alias("n")).where(
        "n > 1 and kept_id is not null").select("digest", "kept_id")
    notes = digests.join(kept, "digest").where(~F.col("id").eqNullSafe(F.col("kept_id"))).distinct()
    # Notes on revisits travel beside the pages and sort before them, so payloads are shuffled only once.
    rows = rows.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("string")}).unionByName(
        notes.select("key", "id", "digest", F.col("kept_id").cast("string").alias("refers_to")), allowMissingColumns=True)
    rows = rows.withColumn("page", F.coalesce(F.col("id").cast("string"), F.lit("")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        system, base = _opened(folder)
        name = f"{base.rstrip('/')}/{uuid.uuid4().hex}"
        system.create_dir(base, recursive=True)
        directory, lines, first, count, last = [], [], None, 0, None
        noted_for, noted = None, {}
        with system.open_output_stream(f"{name}.warc.gz", compression=None) as archive, \
                system.open_output_stream(f"{name}.cdx.gz", compression=None) as index:
            def close_block() -> None:
                block = gzip.compress("\n".join(lines).encode("utf-8", "replace"), 6, mtime=0)
                directory.append([json.loads(lines[0])[:2], index.tell(), len(block)])
                index.write(block)
                lines.clear()

            while batch is not None:
                for row in batch.itertuples(index=False):
                    if noted_for != (row.key, row.page):
                        noted_for, noted = (row.key, row.page), {}
                    if isinstance(row.digest, str):
                        noted[row.digest] = row.refers_to
                        continue
                    digest = hashlib.sha1(row.payload).hexdigest()
                    refers = noted.get(digest)
                    record = gzip.compress(warc_record(
                        row.page, WARC_TYPES[refers is not None], row.url, when, digest, len(row.payload),
                        row.payload if refers is None else b"", refers), 6, mtime=0)
                    lines.append(json.dumps([row.key, row.page, archive.tell(), len(record)]))
                    archive.write(record)
                    first, last, count = row.key if first is None else first, row.key, count + 1
                    if len(lines) == LINES_PER_BLOCK:
                        close_block()
                batch = next(batches, None)
            if lines:
                close_block()
        with system.open_output_stream(f"{name}.dir.json", compression=None) as out:
            out.write(json.dumps(directory).encode("utf-8", "replace"))
        if count:
            yield pd.DataFrame({"archive": [name.rsplit("/", 1)[1]], "first_key": [first], "last_key": [last], "records": [count]})

    placed = rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id", F.col("digest").asc_nulls_last())
    return stored(placed.mapInPandas(write, "archive string, first_key string, last_key string, records long"),
                  "archive_list")


class CaptureIndex:
    """Reads single records of one archive through its index."""

    def __init__(self, folder: str, archive: str):
        self._system, base = _opened(folder)
        self._name = f"{base.rstrip('/')}/{archive}"
        with self._system.open_input_stream(f"{self._name}.dir.json", compression=None) as source:
            self._directory = [(tuple(first), start, size) for first, start, size in json.loads(source.read())]
        self._index = self._system.open_input_file(f"{self._name}.cdx.gz")
        self._archive = self._system.open_input_file(f"{self._name}.warc.gz")
        self._block: tuple[int, list[list]] = (-1, [])

    def _lines(self, number: int) -> list[list]:
        if self._block[0] != number:
            _, start, size = self._directory[number]
            text = gzip.decompress(self._index.read_at(size, start)).decode("utf-8")
            self._block = (number, [json.loads(line) for line in text.split("\n")])
        return self._block[1]

    def captures(self, key: str) -> Iterator[tuple[dict[str, str], bytes]]:
        """Every record stored under ``key``, in index order."""
        number = max(0, bisect.bisect_left(self._directory, key, key=lambda block: block[0][0]) - 1)
        while number < len(self._directory) and self._directory[number][0][0] <= key:
            lines = self._lines(number)
            for line in lines[bisect.bisect_left(lines, key, key=lambda x: x[0]):]:
                if line[0] != key:
                    break
                yield parse_record(gzip.decompress(self._archive.read_at(line[3], line[2])))
            number += 1

    def close(self) -> None:
        self._index.close()
        self._archive.close()


def read_captures(urls: DataFrame, archives: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """Every archived record of the given URLs, looked up through the index.

    ``archives`` is the list that :func:`write_archives` returned. Each URL goes to the
    archives whose key range holds it (found by bisection), and those are opened once per task. Returns ``page_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``
    (empty for a revisit). Repeated URLs are looked up once; unknown URLs give no row.
    """
    # One row per archive, so as many as the tasks that wrote them.
    ranges = sorted(tuple(r) for r in archives.select("first_key", "last_key", "archive").collect())

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key in batch["key"]:
                at = bisect.bisect_right(ranges, key, key=lambda r: r[0]) - 1
                while at >= 0 and ranges[at][1] >= key:
                    out.append((ranges[at][2], key))
                    at -= 1
            yield pd.DataFrame(out, columns=["archive", "key"])

    wanted = urls.select(capture_key(F.col(url_col)).alias("key")).distinct().mapInPandas(
        route, "archive string, key string")

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, index = None, None
        for batch in batches:
            out = []
            for archive, key in zip(batch["archive"], batch["key"], strict=True):
                if archive != name:
                    if index:
                        index.close()
                    name, index = archive, CaptureIndex(folder, archive)
                for fields, payload in index.captures(key):
                    page, refers = fields["WARC-Record-ID"][10:-1], fields.get("WARC-Refers-To", "")[10:-1]
                    out.append((int(page) if page else None, fields["WARC-Target-URI"], fields["WARC-Type"],
                                int(refers) if refers else None, fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                int(fields["X-Payload-Length"]), payload))
                    if len(out) == 1000:
                        yield _found(out)
                        out = []
            yield _found(out)
        if index:
            index.close()

    # Keys are small but stand for whole pages, so their bytes must not decide how many tasks read.
    return (wanted.repartition(max(1, len(ranges)), "archive").sortWithinPartitions("archive", "key").mapInPandas(
        look_up, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary"))


def _found(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes",
                                      "payload"])
    return out.astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read every record back through the capture index.

    Digest and length of a stored payload are computed from the bytes read, so they prove the
    round trip; a revisit reports those of the record that it refers to.
    """
    pages = read_table(spark, data_dir, "pages")
    folder = new_run_dir(spark, "llm/archives")
    archives = write_archives(pages, folder)
    found = read_captures(pages, archives, folder)
    response = F.col("record_type") == "response"
    return found.select(
        "page_id", F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to", "url")
