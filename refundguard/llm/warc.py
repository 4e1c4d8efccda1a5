"""WARC archives without repeated payloads.

Pages become WARC 1.1 records. Their headers are shuffled by payload digest;
the first page with a payload is stored in full as a ``response``, and pages
that repeat it become ``revisit`` records with fresh headers that refer to it.
Reading resolves each revisit by joining it to the response it names.

Archives are written by Spark's text writer, whose line separator is the blank
line pair that ends a WARC record, so a lost executor leaves no partial file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundguard.llm.tables import read_table, saved
from refundguard.session import work_dir

SMALLEST_REVISIT = 100
RECORDS_PER_FILE = 1000
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, target_uri string, refers_to_id string, "
    "payload_bytes long, payload_digest string"
)


def _record_id(page_id: Column, digest: Column) -> Column:
    parts = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(parts, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _headers(*fields: tuple[str, Column]) -> Column:
    """Header lines of the fields that are not null."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
                      for name, value in fields])


def repeated_payloads(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, digest, original`` of the pages whose payload of at least
    ``SMALLEST_REVISIT`` bytes a page with a smaller id has too."""
    heads = pages.where(F.octet_length("html") >= SMALLEST_REVISIT) \
        .select("page_id", F.sha2("html", 256).alias("digest"))
    first = heads.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("_n")) \
        .where("_n > 1").drop("_n")
    return saved(spark, heads.join(first, "digest").where("page_id > original").distinct(), "warc-revisits")


def warc_records(pages: DataFrame, repeats: DataFrame) -> DataFrame:
    """One column ``record``: each page as a WARC record, without its end.

    A null page is an empty one; a page without a URL has no target header.
    """
    html = F.coalesce("html", F.lit(""))
    uri = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    known = pages.select("page_id", uri.alias("uri"), html.alias("html"), F.sha2(html, 256).alias("digest")) \
        .join(repeats, ["page_id", "digest"], "left")
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _headers(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("html"))), F.lit("\r\n"))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("html"))
    head = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("original"), F.col("digest")))),
        ("Page-ID", F.col("page_id")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", block_bytes),
    )
    return known.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), http,
                                 F.when(revisit, "").otherwise(F.col("html"))).alias("record"))


def write_archives(spark: SparkSession, pages: DataFrame, path: str) -> None:
    warc_records(pages, repeated_payloads(spark, pages)).write.option("lineSep", _END) \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers and block of every record in a file, by their stated lengths."""
    view, at = memoryview(content), 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        block = end + 4
        at = block + int(headers["Content-Length"])
        yield headers, view[block:at]
        at += len(_END)


def payload_of(block: memoryview) -> memoryview:
    """What follows the HTTP headers of a record block."""
    head = bytes(block[:4096]).find(b"\r\n\r\n")
    return block[(head if head >= 0 else bytes(block).index(b"\r\n\r\n")) + 4:]


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for headers, block in parse_records(content):
                payload = payload_of(block)
                response = headers["WARC-Type"] == "response"
                page = headers.get("Page-ID")
                rows.append((
                    headers["WARC-Record-ID"], headers["WARC-Type"], None if page is None else int(page),
                    headers.get("WARC-Target-URI"), headers.get("WARC-Refers-To"),
                    len(payload) if response else None, hashlib.sha256(payload).hexdigest() if response else None))
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD_SCHEMA.split(", ")])
            yield frame.astype({"page_id": "Int64", "payload_bytes": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record, with the length and SHA-256 of the payloads stored here;
    both are null for revisits."""
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(_read_files, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with the payload facts of the response that a revisit names,
    and that response's page as ``refers_to``."""
    revisits, responses = records.where("record_type = 'revisit'"), records.where("record_type != 'revisit'")
    originals = responses.select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest") \
        .dropDuplicates(["refers_to_id"])
    resolved = revisits.drop("payload_bytes", "payload_digest").join(originals, "refers_to_id", "left")
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(resolved)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read them back and describe each page."""
    path = f"{work_dir(spark, 'warc')}/archives"
    write_archives(spark, read_table(spark, folder, "pages"), path)
    return resolve_revisits(saved(spark, read_archives(spark, path), "warc-index")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")
