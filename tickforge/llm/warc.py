"""A content-addressed archive of WARC records.

`payloads` holds the bytes of each distinct payload once, under their SHA-256. `headers` holds every
record's exact header block and the digest of its payload. Original records come back by joining
the two, and every payload is checked against its digest on the way.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
MIN_REVISIT_BYTES = 1000


def _record_id(key):
    return F.concat(F.lit("<urn:record:"), key.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  body_col: str = "html", captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row to a new folder.

    Of records with equal payloads of at least 1000 bytes, the one with the largest id is the
    response and the others revisit it; smaller ones are all responses. A NULL body is an empty
    payload and a NULL address an empty one. Each row is a record, also if its id is repeated or NULL:
    rows that share the largest id are all responses, as are rows without an id.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        F.coalesce(F.col(body_col), F.lit("")).cast("binary").alias("payload"))
    keys = rows.select("id", "url", F.octet_length("payload").alias("size"),
                       F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"))
    keys.write.parquet(f"{folder}/keys")
    keys = spark.read.schema(keys.schema).parquet(f"{folder}/keys")
    by_id = keys.groupBy("digest", "id").agg(F.count("*").alias("n"))
    shared = by_id.groupBy("digest").agg(F.max(F.struct("id", "n")).alias("last"), F.sum("n").alias("n"))
    shared = shared.select("digest", F.col("last.id").alias("owner"), F.col("last.n").alias("owners"), "n")
    shared.filter("n > 1").write.parquet(f"{folder}/shared")
    shared = spark.read.schema(shared.schema).parquet(f"{folder}/shared")

    records = keys.join(shared, "digest", "left")
    revisit = F.coalesce((F.col("id") < F.col("owner")) & (F.col("size") >= MIN_REVISIT_BYTES),
                         F.lit(False))
    header = F.concat_ws(
        CRLF, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("owner")))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit(CRLF))
    records.select("id", header.alias("header"), "digest").write.parquet(f"{folder}/headers")

    contents = rows.select("id", F.sha2("payload", 256).alias("digest"), "payload")
    once = contents.join(shared, "digest", "left").filter(
        F.col("n").isNull() | (F.col("id").eqNullSafe(F.col("owner")) & (F.col("owners") == 1)))
    once.select("digest", "payload").write.parquet(f"{folder}/payloads")
    repeated = shared.filter("owners > 1")
    if not repeated.isEmpty():  # several rows with the id that owns the payload
        again = contents.join(repeated, "digest").filter(F.col("id").eqNullSafe(F.col("owner")))
        again.select("digest", "payload").dropDuplicates(["digest"]).write.mode("append").parquet(
            f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(header, payload) of every record. A revisit comes with the payload it refers to.

    The read fails if a payload doesn't match its digest or is missing.
    """
    headers = spark.read.schema("id long, header string, digest string").parquet(f"{folder}/headers")
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    intact = F.coalesce(F.sha2("payload", 256) == F.col("digest"), F.lit(False))
    return headers.join(payloads, "digest", "left").select("header", F.when(
        intact, F.col("payload")).otherwise(F.raise_error(F.concat(
            F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))


def record_bytes():
    """The record as a WARC file holds it: its header block, its own content and the end mark."""
    own = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header").cast("binary"), own, F.lit((CRLF * 2).encode()))


def header_field(name: str):
    """A field of the header block; an empty string if it is absent."""
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)


def record_reference(name: str):
    """The record id that a header field names; NULL if the field is absent."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: <urn:record:([^>]*)>", 1), F.lit(""))
