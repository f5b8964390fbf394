"""Web pages in WARC files: a writer that stores equal payloads once, and a data source.

The source reads each record's header first. Records that the filters rule out are skipped without
reading their payload, and payloads are left alone when only headers are asked for.
"""

from __future__ import annotations

import base64
import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StringType, StructType

from tarmac.session import new_output_path
from tarmac.sources.tables import read_table

BREAK = "\r\n"
PAGE_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Record fields by the WARC header that holds them.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
BATCH_BYTES = 8_000_000


class WarcFile(InputPartition):
    """One archive file, read by one task."""

    def __init__(self, path: str):
        self.path = path


def record_header(file: BinaryIO) -> dict[str, str] | None:
    """The next record's header fields by lower-case name, or None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def http_header(file: BinaryIO, most: int) -> tuple[int, int | None]:
    """Size of the HTTP header at the file's position, and the payload length which it states."""
    size, stated = 0, None
    while size < most:
        line = file.readline()
        size += len(line)
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length":
            stated = int(value)
        if not line.strip():
            break
    return size, stated


class WarcReader(DataSourceReader):
    """Reads WARC files, plain or gzipped (``.gz``); equality filters on header fields skip records."""

    def __init__(self, path: str, payloads: bool):
        self.path = path
        self.payloads = payloads
        self.wanted: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], (f.value,) if isinstance(f, EqualTo) else tuple(f.value)))
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        files = [f.path for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        return [WarcFile(p) for p in sorted(files)] or [WarcFile("")]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with store.open_input_file(partition.path) as raw:
            file = io.BufferedReader(raw, 1 << 20)
            if partition.path.endswith(".gz"):
                file = io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20)
            while (header := record_header(file)) is not None:
                length = int(header["content-length"])
                start = file.tell()
                fields = {name: header.get(key) for name, key in HEADERS.items()}
                if all(fields[name] in values for name, values in self.wanted):
                    size, stated = (0, None)
                    if header.get("content-type", "").startswith("application/http"):
                        size, stated = http_header(file, length)
                    full = fields["record_type"] != "revisit"
                    payload = file.read(length - size) if self.payloads and full else None
                    rows.append([*fields.values(), length - size if full else stated, payload])
                    held += len(payload or b"") + 500
                file.seek(start + length)
                if held > BATCH_BYTES:
                    yield self.batch(rows)
                    rows, held = [], 0
        if rows:
            yield self.batch(rows)

    @staticmethod
    def batch(rows: list[list]) -> pa.RecordBatch:
        kinds = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          names=[*HEADERS, "payload_bytes", "payload"])


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``; option ``payloads=false`` leaves payloads null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the WARC files, plain or gzipped, under ``path``, with one task for each file.

    Equality filters on header fields are applied before payloads are read; for that, the session's
    filter pushdown to Python sources is switched on. ``payload_bytes`` of a revisit is the length
    of the payload it refers to."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


@F.pandas_udf(StringType())
def base32(hex_digest: pd.Series) -> pd.Series:
    """Upper-case base32 of a hexadecimal digest."""
    return hex_digest.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())


def header_lines(**fields: Column) -> Column:
    """Header lines ``Name: value``; null values leave their line out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))
             for name, value in fields.items()]
    return F.concat_ws(BREAK, *lines)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, per_file: int = 20_000) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to gzipped WARC files under
    ``path``.

    The payload is ``html`` in UTF-8, empty for null. Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the smallest id becomes a ``response``; the others become
    ``revisit`` records, which state its id and the payload's length but do not repeat it. Shorter
    payloads are always written out. Only digests are compared, so copies may be of any number.

    A page without an id has an empty record id and is written out. Repeated rows are written as
    often as they occur, a null url leaves its header out, and other columns are ignored."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")) \
        .withColumns({"size": F.octet_length("html"), "sha1": F.sha1("html")})
    copies = page.where(F.col("size") >= min_revisit_bytes).select("page_id", "sha1")
    first = copies.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = copies.join(first, "sha1").where("page_id <> refers_to").select("page_id", "sha1", "refers_to").distinct()
    records = page.join(again, ["page_id", "sha1"], "left")
    is_copy = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.col("size"), F.lit(2 * BREAK))
    block = F.when(is_copy, http).otherwise(F.concat(http, "html"))
    urn = lambda name: F.concat(F.lit(f"<{PAGE_ID}"), F.col(name), F.lit(">"))
    header = header_lines(
        WARC_Type=F.when(is_copy, "revisit").otherwise("response"),
        WARC_Record_ID=F.coalesce(urn("page_id"), F.lit(f"<{PAGE_ID}>")),
        WARC_Date=F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.col("url"), WARC_Payload_Digest=F.concat(F.lit("sha1:"), base32("sha1")),
        WARC_Refers_To=urn("refers_to"), WARC_Profile=F.when(is_copy, PROFILE),
        Content_Type=F.lit("application/http; msgtype=response"), Content_Length=F.octet_length("block"))
    records.withColumn("block", block) \
        .select(F.concat(F.lit("WARC/1.1" + BREAK), header, F.lit(2 * BREAK), F.col("block")).alias("value")) \
        .write.option("lineSep", 2 * BREAK).option("maxRecordsPerFile", per_file) \
        .option("compression", "gzip").text(path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all ``pages`` and return what the archives hold of each one."""
    path = new_output_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"))
