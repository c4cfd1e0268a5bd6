"""Read and write web archives (WARC 1.1) as DataFrames of chunks.

A record spans one or more rows, keyed by ``record_id`` and ``chunk_no``, so row size stays bounded
regardless of payload size. On read, each row carries the running length and SHA-1 of the payload;
the last chunk holds the values for the whole payload.

Tasks open the files through ``pyarrow.fs``, which supports shared disks, HDFS, S3 and GCS.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.execution import broadcast_if_small
from orderlake.llm.expressions import split_on_matches, let, replace_matches
from orderlake.llm.warc_files import read_file, write_file
from orderlake.operators.joins import splittable_join
from orderlake.sources.files import FileSystemClient
from orderlake.sources.scratch import materialize

CHUNK_BYTES = 64 << 10
# The duplicate payload lookup is broadcast up to this size; above it, the join shuffles the pages.
MAX_BROADCAST_BYTES = 16 << 20

_BATCH_BYTES = 8 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_STANDARD_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "warc_header": pa.string(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def pages_to_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a chunked WARC record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a ``response``, and the rest become ``revisit`` records with no payload.
    Null ids sort last and ties are broken by URL. Duplicate rows produce duplicate records.
    Null html becomes an empty payload, and a null URL becomes ``about:blank``. Other columns are
    ignored, and empty input produces empty output.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        _escape_url(F.coalesce("url", F.lit("about:blank"))).alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content_key", F.sha2("payload", 256))
    with_ids = payloads.withColumn(
        "record_id", _deterministic_uuid("page_id", "uri", "content_key")
    )
    originals = _find_revisit_targets(
        with_ids.where(F.length("payload") >= min_revisit_bytes)
    )
    joined = splittable_join(with_ids, originals, "content_key", "left")

    refers_to = F.nullif("original_id", "record_id")
    http_header = F.concat(F.lit(_HTTP_HEADER), F.length("payload"), F.lit("\r\n\r\n"))
    stored_payload = F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b""))
    header = _build_header(
        {
            "WARC-Type": F.when(refers_to.isNull(), "response").otherwise("revisit"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": F.col("uri"),
            "WARC-Page-ID": F.col("page_id"),
            "WARC-Refers-To": refers_to,
            "WARC-Profile": F.when(refers_to.isNotNull(), _REVISIT_PROFILE),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), let(F.sha1("payload"), _hex_to_base32)
            ),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.length(http_header).cast("long")
            + F.length(stored_payload),
        }
    )
    records = joined.select(
        "record_id",
        header.alias("warc_header"),
        http_header.cast("binary").alias("http_header"),
        stored_payload.alias("payload"),
    )
    return _split_into_chunks(records, chunk_bytes)


def write_archives(
    chunks: DataFrame, folder: str, in_order: bool = False, compression_level: int = 3
) -> DataFrame:
    """Write one ``.warc.gz`` file per partition. The folder must not already contain archives.

    Set ``in_order`` if each record's chunks are already contiguous and ordered in one partition, as
    returned by ``pages_to_chunks`` or ``read_archives``. Otherwise they are repartitioned,
    deduplicated and sorted first. Returns each file's ``name``, ``n_records`` and ``n_bytes``.
    """
    fs = FileSystemClient(chunks.sparkSession, folder)
    if fs.last_name(f"{folder}/*.warc*"):
        raise FileExistsError(f"{folder} already holds archives")
    folder_uri = quote(fs.absolute(folder), safe="/:@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        if first := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            counts = write_file(
                f"{folder_uri}/{name}", chain([first], rows), compression_level
            )
            yield pa.record_batch(
                {"name": [name], "n_records": [counts[0]], "n_bytes": [counts[1]]}
            )

    if not in_order:
        key = ["record_id", "chunk_no"]
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(key)
            .sortWithinPartitions(key)
        )
    with_headers = F.concat(F.col("warc_header").cast("binary"), "http_header", "data")
    content = F.when(F.col("chunk_no") == 0, with_headers).otherwise(F.col("data"))
    serialized = chunks.select(content.alias("content"), "is_last")
    return materialize(
        serialized.mapInArrow(
            write_partition, "name string, n_records bigint, n_bytes bigint"
        )
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder as chunks.

    Returns an empty DataFrame if the folder does not exist. Every record has at least one chunk.
    A truncated file or a payload digest mismatch fails the job.
    """
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    if not FileSystemClient(spark, folder).exists(folder):
        return spark.createDataFrame(_CHUNK_SCHEMA.empty_table(), schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch[0].to_pylist())
        buffer, buffered_bytes = [], 0
        for chunk in (chunk for uri in uris for chunk in read_file(uri, chunk_bytes)):
            buffer.append(chunk)
            buffered_bytes += len(chunk.data) + len(
                chunk.warc_header or chunk.record_id
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(
                    list(zip(*buffer, strict=True)), schema=_CHUNK_SCHEMA
                )
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=_CHUNK_SCHEMA)

    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return listing.select("_metadata.file_path").mapInArrow(read_files, schema)


def index_records(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per record read, resolving revisits to their originals.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, ``refers_to`` (the original's page id), ``record_id``, ``target_uri`` and
    ``n_chunks``. Size and digest are null for a revisit whose response is missing from ``chunks``.
    """
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("target_uri"),
            (F.col("chunk_no") + 1).alias("n_chunks"),
            header_field("WARC-Refers-To").alias("original_id"),
            F.struct(
                header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
                F.col("bytes_so_far").alias("payload_bytes"),
                F.col("digest_so_far").alias("payload_digest"),
            ).alias("own"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).withColumn("full", F.col("own"))
    originals = non_revisits.select(
        F.col("record_id").alias("original_id"), "full"
    ).distinct()
    revisits = splittable_join(
        records.where(is_revisit), originals, "original_id", "left"
    )
    return non_revisits.unionByName(revisits).select(
        "own.page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("full.page_id")).alias("refers_to"),
        "record_id",
        "target_uri",
        "n_chunks",
    )


def header_field(name: str) -> Column:
    """Extract a field from a chunk's ``warc_header``, or null if it is missing or empty."""
    value = F.regexp_extract("warc_header", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def _find_revisit_targets(records: DataFrame) -> DataFrame:
    """Return the id of the first record for each duplicated payload."""
    first_id = F.min(F.struct(F.isnull("page_id"), "page_id", "uri", "record_id"))[
        "record_id"
    ]
    counts = records.groupBy("content_key").agg(
        first_id.alias("original_id"), F.count("*").alias("n")
    )
    return broadcast_if_small(
        materialize(counts.where("n > 1").drop("n")), MAX_BROADCAST_BYTES
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = F.expr(f"int(greatest(length(payload) - 1, 0) DIV {chunk_bytes})")
    chunk_no = F.col("chunk_no")
    return records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    ).select(
        "record_id",
        chunk_no,
        (chunk_no == last_chunk_no).alias("is_last"),
        F.when(chunk_no.isin(0, last_chunk_no), F.col("warc_header")).alias(
            "warc_header"
        ),
        F.when(chunk_no.isin(0, last_chunk_no), F.col("http_header")).alias(
            "http_header"
        ),
        F.substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
    )


def _build_header(fields: dict[str, Column | str]) -> Column:
    """Build a WARC record header, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _escape_url(url: Column) -> Column:
    """Percent-encode spaces and control characters so the URL stays on one header line."""

    def percent_encode(parts: Column) -> Column:
        return replace_matches(
            parts,
            F.transform(parts["values"], lambda c: F.concat(F.lit("%"), F.hex(c))),
        )

    return let(split_on_matches(url, r"[\x00-\x20\x7F]"), percent_encode)


def _deterministic_uuid(*columns: str) -> Column:
    """Derive a version 8 UUID from a hash of the columns, so ids are stable across task retries."""
    digest = F.sha2(F.concat_ws(" ", *columns), 256)
    pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 to base32, mapping every ten hex digits to eight base32 digits."""
    blocks = (F.substring(sha1_hex, start, 10) for start in range(1, 41, 10))
    digits = F.concat(*(F.lpad(F.conv(block, 16, 32), 8, "0") for block in blocks))
    return F.translate(digits, _SPARK_BASE32, _STANDARD_BASE32)
