"""Web archives: WARC 1.1 records in seekable Zstandard bundles, with an index mapping record ids to locations.

An archive is a folder with ``bundles/*.warc.zst`` and the Parquet table ``index``. Every task attempt writes uniquely
named bundles, and only the attempt that Spark commits is indexed. Readers go through the index, so orphaned files
from a lost executor are never read.
"""

import base64
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    md5,
    sha2,
    struct,
    unhex,
    when,
)

from tallyweek.llm.documents import broadcast_if_small
from tallyweek.llm.seekable import SeekableReader, SeekableWriter
from tallyweek.llm.tasks import (
    Columns,
    map_batches,
    open_store,
    get_shuffle_partitions,
    text_chunks,
    to_utf8_bytes,
)
from tallyweek.storage.filesystem import Location
from tallyweek.storage.workspace import materialize, scratch

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
    "refers_to long, refers_to_record string, payload binary"
)
# The WARC profile URI for a revisit that has the same payload as an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_DEFAULT_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 512 << 10,
    level: int = 3,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new archive. Fails if the archive already exists.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id gets a ``response`` record, and its duplicates get a ``revisit`` record
    that references it and contains only HTTP headers.

    Duplicate rows produce duplicate records. A page with a null id is never referenced. A null or empty URL becomes
    ``about:blank``, and invalid URL characters are percent-encoded. Other columns are ignored.
    """
    spark = pages.sparkSession
    pages_df = pages.select(
        col("page_id").cast("long"),
        to_utf8_bytes("url"),
        to_utf8_bytes("html").alias("text"),
    )
    pages_df = pages_df.withColumn("content", unhex(sha2("text", 256)))
    composite_key = concat_ws(
        " ", col("page_id").cast("string"), F.hex("url"), F.hex("content")
    )
    pages_df = pages_df.withColumn("key", unhex(md5(composite_key)))
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_bundle,
        f"{Location(spark, folder).url()}/bundles",
        date,
        frame_bytes,
        level,
    )
    with scratch(spark):
        revisits_df = materialize(
            _find_revisits(pages_df, min_revisit_bytes), "revisits"
        )
        records_df = pages_df.drop("content").join(
            broadcast_if_small(revisits_df, length("original.url") + 80), "key", "left"
        )
        map_batches(records_df, write_partition, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: each record's bundle, frame, and offset and length within the decompressed frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered by ``record_id`` so that only the matching frames are read.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, whose own ``payload`` is
    null. A corrupt frame or a payload digest mismatch fails the job.
    """
    index_df = read_index(spark, folder)
    if record_ids_df is not None:
        index_df = index_df.join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )
    partitioned_df = index_df.repartition(
        get_shuffle_partitions(spark), "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    return map_batches(
        partitioned_df,
        partial(_read_frames, f"{Location(spark, folder).url()}/bundles"),
        _RECORD_SCHEMA,
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Rebuild ``page_id, url, html`` from all records of an archive, resolving revisits to their response payloads."""
    responses_df = records_df.filter("record_type = 'response'")
    originals_df = responses_df.select(
        col("record_id").alias("refers_to_record"), "payload"
    ).distinct()
    revisits_df = (
        records_df.filter("record_type = 'revisit'")
        .drop("payload")
        .join(originals_df, "refers_to_record")
    )
    return responses_df.unionByName(revisits_df).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's key and the ``original`` it references. Shuffles digests rather than payloads."""
    page_struct = struct("page_id", "key", "url")
    digests_df = materialize(
        pages_df.filter(length("text") >= min_bytes).select(
            "content", page_struct.alias("page")
        ),
        "digests",
    )
    first_page = F.min(when(col("page.page_id").isNotNull(), col("page")))
    originals_df = digests_df.groupBy("content").agg(
        first_page.alias("original"), count("*").alias("copies")
    )
    duplicates_df = digests_df.join(
        materialize(originals_df.filter("copies > 1"), "originals"), "content"
    )
    return (
        duplicates_df.filter("page.key != original.key")
        .select("page.key", "original")
        .distinct()
    )


def _write_bundle(
    url: str, date: str, frame_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunks = (chunk for chunk, _ in text_chunks(batches))
    if (first_chunk := next(chunks, None)) is None:
        return
    (store, folder), bundle_name = open_store(url), f"{uuid.uuid4().hex}.warc.zst"
    store.create_dir(folder)
    with store.open_output_stream(f"{folder}/{bundle_name}", compression=None) as file:
        writer = SeekableWriter(file, frame_bytes, level)
        for chunk in itertools.chain([first_chunk], chunks):
            records = [_format_record(date, **page) for page in chunk.to_pylist()]
            frames, offsets = zip(*map(writer.append, records))
            yield {
                "record_id": [
                    _format_record_id(key) for key in chunk["key"].to_pylist()
                ],
                "page_id": chunk["page_id"],
                "bundle": [bundle_name] * len(records),
                "frame": frames,
                "offset": offsets,
                "length": list(map(len, records)),
            }
        writer.finish()


def _format_record(
    date: str,
    key: bytes,
    page_id: int | None,
    url: bytes,
    text: bytes,
    original: dict | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(text)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(text)}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _format_record_id(original["key"]),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += text
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _read_frames(url: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    store, folder = open_store(url)
    index_entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle_name, bundle_entries in itertools.groupby(
        index_entries, itemgetter("bundle")
    ):
        with store.open_input_file(f"{folder}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in itertools.groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = [
                    _parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in frame_entries
                ]
                yield {
                    column: [record[column] for record in records]
                    for column in records[0]
                }


def _parse_record(record: bytes) -> dict[str, object]:
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"],
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _format_record_id(key: bytes) -> str:
    return f"<{uuid.UUID(bytes=key, version=3).urn}>"


def _format_target_uri(url: bytes) -> str:
    return quote(url, _URL_SAFE_CHARACTERS) or _DEFAULT_URL


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
