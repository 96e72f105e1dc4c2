"""Web archives: writing pages as WARC records and reading archives back.

Records are built as SQL expressions and written by Spark's text writer, whose
record separator is the one that the WARC format asks for; so writing works on
any storage and survives lost executors.  Reading is a Python data source: whole
files are dealt to partitions by size, filters on the record type and on header
fields are taken over from the query, headers are parsed first, and the payloads
of unwanted records are skipped without being read.

Defined cases: a null page is an empty payload; a null address is left out; of
equal payloads of at least ``revisit_bytes`` bytes, that of the smallest page id
is written whole and the others refer to it; an empty table gives no records.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from strata.llm.tables import read_table
from strata.session import workspace

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Column of the data source -> header field of the record.
FIELDS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest", "payload_length": "x-payload-length",
}


def payload_digest(payload: str) -> str:
    """SQL for the upper-case base32 SHA-1 of a binary column: 40 bits at a time."""
    parts = ", ".join(f"lpad(conv(substring(sha1({payload}), {i}, 10), 16, 32), 8, '0')" for i in (1, 11, 21, 31))
    return f"translate(concat({parts}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes ``pages`` (page_id, url, html) as gzipped WARC files in the new folder ``path``."""
    hashed = (
        pages.selectExpr("CAST(page_id AS BIGINT) AS page_id", "url", "coalesce(html, '') AS html")
        .withColumn("digest", F.expr(payload_digest("CAST(html AS BINARY)"))).withColumn("bytes", F.octet_length("html"))
    )
    first = hashed.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    records = hashed.join(first, "digest", "left").withColumn("again", F.expr("coalesce(page_id > first_id, false)"))
    head = F.lit(HTTP_HEAD)
    block = F.when(F.col("again"), head).otherwise(F.concat(head, "html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("again"), F.concat(
            line("WARC-Refers-To", F.format_string("<urn:page:%d>", "first_id")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block,
    )
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


class WarcFiles(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(paths)
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payloads", "true") == "true"
        self.target = int(options.get("partitionbytes", 64 << 20))
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over equality with a header field; Spark applies the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in FIELDS and f.attribute[0] != "payload_length":
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                known = self.wanted.get(f.attribute[0])
                self.wanted[f.attribute[0]] = values if known is None else known & values
            else:
                yield f

    def partitions(self) -> list[WarcFiles]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True)) if store.get_file_info(root).type == fs.FileType.Directory else [store.get_file_info(root)]
        out, held, size = [], [], 0
        for info in sorted((i for i in found if i.is_file and i.size and not i.base_name.startswith(("_", "."))), key=lambda i: i.path):
            if held and size + info.size > self.target:
                out, held, size = [*out, WarcFiles(held)], [], 0
            held, size = [*held, info.path], size + info.size
        return [*out, WarcFiles(held)]

    def read(self, partition: WarcFiles) -> Iterator[tuple]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                yield from self.records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw)

    def records(self, stream) -> Iterator[tuple]:
        data = Buffered(stream)
        while (version := data.line()) is not None:
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {}
            while (line := data.line()) and line.strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            length = int(headers["content-length"])
            row = {c: headers.get(f) for c, f in FIELDS.items()}
            if any(row[c] not in values for c, values in self.wanted.items()):
                data.skip(length)
                continue
            payload = None
            if self.payloads and row["record_type"] != "revisit":
                block = data.take(length)
                payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
            else:
                data.skip(length)
            row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
            yield (*row.values(), headers, payload)


class Buffered:
    """Lines and blocks of a file, with skips that do not read."""

    def __init__(self, stream, size: int = 1 << 20):
        self.stream, self.size, self.held, self.at = stream, size, b"", 0

    def more(self) -> bool:
        got = self.stream.read(self.size)
        self.held, self.at = self.held[self.at :] + got, 0
        return bool(got)

    def line(self) -> bytes | None:
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self.more():
                rest, self.held, self.at = self.held[self.at :], b"", 0
                return rest or None
        out, self.at = self.held[self.at : end + 1], end + 1
        return out

    def take(self, length: int) -> bytes:
        while len(self.held) - self.at < length:
            if not self.more():
                raise ValueError("the file ends within a record")
        out, self.at = self.held[self.at : self.at + length], self.at + length
        return out

    def skip(self, length: int) -> None:
        here = len(self.held) - self.at
        if length <= here:
            self.at += length
        else:
            self.held, self.at = b"", 0
            self.stream.seek(self.stream.tell() + length - here)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``; options: payloads, partitionBytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, headers map<string,string>, payload binary"

    def reader(self, schema) -> DataSourceReader:
        return WarcReader({k.lower(): v for k, v in self.options.items()})


def read_archive(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The records under ``path``.  Turns on filter pushdown to Python sources in this session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").options(**options).load(path)


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to an archive and lists what its records say."""
    path = workspace(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    full = read_archive(spark, path).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.expr(payload_digest("payload")).alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = read_archive(spark, path, payloads="false").where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
    return full.unionByName(again)
