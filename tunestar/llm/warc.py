"""Web archives (WARC 1.1) with repeated payloads stored once.

Pages with equal payloads are found from their headers alone: only digests,
ids and lengths are shuffled.  The page with the smallest id keeps its payload
as a ``response``; the others become ``revisit`` records with fresh headers
that name it.  Reading joins revisits to their responses again.

Archives are written and read through Spark, so they can lie in any store that
Spark reaches.  A file holds about ``FILE_BYTES`` of payload, since it is read
back as one value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.tables import stored

LEAST = 100
FILE_BYTES = 32 << 20
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def record_id(page: Column, digest: Column) -> Column:
    """A UUID URN made from the page's id and payload digest."""
    name = F.md5(F.concat_ws(" ", page.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def resolved(pages: DataFrame) -> DataFrame:
    """Add payload, payload_bytes, payload_digest and original (page_id of the response that a page repeats, else null).

    Payloads under ``LEAST`` bytes are never revisits.  Rows that repeat the
    response's page_id are responses too; a page without id is a revisit if
    any page with an id has its payload.
    """
    payload = F.coalesce("html", F.lit(""))
    headed = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": F.sha2("payload", 256)}
    )
    same = headed.where(F.col("payload_bytes") >= LEAST).groupBy("payload_digest")
    repeated = same.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    joined = headed.join(stored(repeated, "warc-repeated"), "payload_digest", "left")
    return joined.withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def write(pages: DataFrame, path: str) -> None:
    """Write a record for every row (page_id, url, html) to archives below ``path``; null html is empty."""
    rows = resolved(pages)
    revisit = F.col("original").isNotNull()
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.lit("about:blank"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("payload_bytes"), F.lit(END + END)
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"), F.col("payload_digest"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{END}WARC-Refers-To: "), record_id(F.col("original"), F.col("payload_digest")))),
        F.concat(F.lit("Page-ID: "), F.col("page_id")),
        F.when(F.col("url").isNotNull(), F.concat(F.lit("Page-URL: "), F.regexp_replace(F.base64(F.encode("url", "UTF-8")), r"\s", ""))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.lit("WARC/1.1" + END), F.concat_ws(END, *fields), F.lit(END + END), block)
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 1
    each = max(1, int(FILE_BYTES / max(1, mean)))
    rows.select(record.alias("value")).write.option("lineSep", END + END).option("maxRecordsPerFile", each).text(path)


def parsed(archive: bytes) -> Iterator[dict]:
    """The records of one archive file."""
    at = 0
    while at < len(archive):
        stop = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:stop].decode().split(END)
        if version != "WARC/1.1":
            raise ValueError(f"no WARC record at byte {at}: {version[:40]!r}")
        field = dict(line.split(": ", 1) for line in lines)
        start, at = stop + 4, stop + 4 + int(field["Content-Length"])
        head, payload = archive[start:at].split(b"\r\n\r\n", 1)
        at += 4
        digest = field["WARC-Payload-Digest"].removeprefix("sha256:")
        if field["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {field['WARC-Record-ID']}")
        yield {
            "page_id": int(field["Page-ID"]) if "Page-ID" in field else None,
            "url": field.get("Page-URL"),
            "record_type": field["WARC-Type"],
            "record_id": field["WARC-Record-ID"],
            "refers_to_record": field.get("WARC-Refers-To"),
            "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest,
            "payload": payload if field["WARC-Type"] == "response" else None,
        }


def read(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records below ``path``, with refers_to: the page_id of a revisit's response.

    A revisit's payload is null; its length and digest are those of the full
    payload.  Without ``payloads`` the payloads are checked but not returned.
    """
    fields = [f for f in FIELDS.split(", ") if payloads or not f.startswith("payload binary")]
    names = [f.split()[0] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in fields])
        for batch in batches:
            for archive in batch.column("content"):
                records, held = [], 0
                for record in parsed(archive.as_py()):
                    records.append({name: record[name] for name in names})
                    held += payloads * len(record["payload"] or b"")
                    if len(records) >= 4096 or held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(records, schema=schema)
                        records, held = [], 0
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(run, ", ".join(fields)).withColumn("url", F.decode(F.unbase64("url"), "UTF-8"))
    if not payloads:
        records = stored(records, "warc-headers")
    responses = records.where("record_type = 'response'").groupBy("record_id").agg(F.first("page_id").alias("refers_to"))
    return records.join(responses.withColumnRenamed("record_id", "refers_to_record"), "refers_to_record", "left")
