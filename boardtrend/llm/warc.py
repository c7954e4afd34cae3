"""Content-addressed store of WARC records.

An archive is two tables: ``payloads`` holds every distinct payload once, under
its SHA-256, and ``headers`` the exact header bytes of every record with the
digest of its payload.  Reading joins the two and gives back whole records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrend.llm.tables import read_table
from boardtrend.session import fresh_path

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits give four of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + at, 5), 16, 32), 4, "0") for at in range(0, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def utc_now() -> Column:
    """The time at which a query runs, in UTC whatever the session's time zone."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, captured_at: Column | None = None) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) below ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes``, that with
    the smallest page_id is a response and the others are revisits to it;
    smaller payloads are responses all.  A null html is an empty payload, and a
    null url an empty target.  A repeated page_id with the same payload counts
    as one page, so its rows get the same type; a null page_id is a response
    only where no other page has its payload.  ``captured_at`` is an expression
    over ``pages`` for the time (UTC) at which a page was fetched; without one,
    or where it is null, the time of writing stands in the record.  Other
    columns are ignored.
    """
    date = utc_now() if captured_at is None else F.coalesce(captured_at, utc_now())
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                           F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    keyed = records.withColumn("payload_key", F.sha2("payload", 256))
    thin = keyed.select("page_id", "url", "date", "payload_key", F.octet_length("payload").alias("size"), base32_sha1(F.col("payload")).alias("digest"))
    firsts = thin.groupBy("payload_key").agg(F.min("page_id").alias("first_id"))

    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_uri(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("first_id")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.when(~revisit, "Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
    ]
    header = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2)).cast("binary")
    thin.join(firsts, "payload_key").select("page_id", header.alias("header"), "payload_key").write.parquet(f"{path}/headers")

    keyed.select("payload_key", "payload").dropDuplicates(["payload_key"]).write.parquet(f"{path}/payloads")


def header_field(name: str) -> Column:
    return F.nullif(F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: its header's fields, full payload and exact bytes.

    ``verified`` says that the stored payload still has both of its digests,
    the key it is stored under and the one in the record's header.  ``record``
    is the record as it stands in a WARC file; a revisit has no payload there.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "payload_key", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("payload_key")).alias("intact"),
    )
    headers = spark.read.parquet(f"{path}/headers").withColumns({
        "record_type": header_field("WARC-Type"),
        "url": header_field("WARC-Target-URI"),
        "refers_to": F.regexp_extract(header_field("WARC-Refers-To"), "<urn:page:(.*)>", 1),
        "header_digest": F.regexp_replace(header_field("WARC-Payload-Digest"), "^sha1:", ""),
    })
    ending = F.lit(CRLF * 2).cast("binary")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "payload_key").select(
        "page_id", "url", "record_type", F.col("refers_to").try_cast(headers.schema["page_id"].dataType).alias("refers_to"),
        "payload_bytes", "payload_digest", (F.col("intact") & (F.col("payload_digest") == F.col("header_digest"))).alias("verified"),
        "payload", F.concat("header", body, ending).alias("record"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and report every record as read back."""
    path = fresh_path(spark, "llm", "archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")
