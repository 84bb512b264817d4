"""A content-addressed archive of web pages that keeps every page as a WARC record.

An archive is two tables.  ``payloads`` has each different payload once, under
its SHA-256 digest.  ``records`` has the exact headers of every record, WARC and
HTTP, with the digest of the payload that belongs to them.  Of the records with
one payload, the first is a response and the others are revisits of it, as the
WARC standard has it.  A join puts records together again, and checks each
payload against its digest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.plans.tables import work_dir

END = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hexadecimal: Column) -> Column:
    """A SHA-1 digest, given in hexadecimal, in upper-case base32: every five hexadecimal digits are four of these."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def field(header: str, name: str) -> Column:
    """The value of a WARC header field, null if there is none.  No later field of the same name counts."""
    value = F.regexp_extract(header, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as an archive to the new folder ``folder``.

    The payload is the page's HTML in UTF-8; a null text is an empty payload, and
    it can have any length.  Of equal payloads of at least ``least_bytes`` bytes, the page with the
    smallest page_id is the response; smaller payloads are all responses.  Rows
    with equal page_id and payload are records of one kind.  A page without an id
    revisits the response, and is one itself where no page of the payload has an
    id.  Line breaks in an address are percent-encoded.  ``date`` is
    the records' date of capture.  Other columns of ``pages`` are left out.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    payloads = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"))
    payloads.withColumns({"n_bytes": F.length("payload").cast("long"), "sha1": base32(F.sha1("payload"))}).write.parquet(f"{folder}/payloads")

    known = spark.read.parquet(f"{folder}/payloads").select("digest", "first_id", "n_bytes", "sha1")
    records = pages.select("page_id", "url", "digest").join(known, "digest")
    revisit = (F.col("n_bytes") >= least_bytes) & F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull())
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    urn = lambda name: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("unknown")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"), line("Content-Length", F.col("n_bytes").cast("string")), F.lit(END))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("first_id")), line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))).cast("string")),
        F.lit(END),
    )
    records.select(header.alias("header"), http.alias("http_header"), "digest").write.parquet(f"{folder}/records")


def stored_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, payload) of an archive.  Reading a payload that doesn't fit its digest is an error."""
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")
    return payloads.withColumn("payload", F.when(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload")).otherwise(damaged))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(header, http_header, payload) of every record of an archive; revisits have the whole payload, too."""
    return spark.read.parquet(f"{folder}/records").join(stored_payloads(spark, folder), "digest").select("header", "http_header", "payload")


def write_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write an archive's records as WARC files to the new folder ``target``, each payload once."""
    payload = F.when(field("header", "WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), F.col("http_header").cast("binary"), payload)
    # Two line breaks end a record; Spark writes the bytes of a text as they are.
    read_records(spark, folder).select(record.cast("string")).write.option("lineSep", END + END).text(target)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and list the records as they are read back."""
    archive = work_dir(spark, "web_archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    payloads = stored_payloads(spark, archive).select("digest", F.length("payload").cast("long").alias("payload_bytes"), base32(F.sha1("payload")).alias("payload_digest"))
    page = lambda name: F.regexp_extract(field("header", name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return spark.read.parquet(f"{archive}/records").join(payloads, "digest").select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest", field("header", "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to")
    )
