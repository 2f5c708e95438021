"""Write pages as ZIP-packaged WARC archives (WACZ) and read their records without extraction.

A package contains WARC files as uncompressed ZIP members, plus CDXJ indexes of their records. Reading has two stages.
First, one task per package parses the ZIP directory and the indexes into one row per record, which callers may filter.
Those rows are then partitioned by byte range and each task fetches only its ranges, so even a single large package is
read in parallel. Files are opened with PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import hashlib
import itertools
import json
import math
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.staging import (
    broadcast_if_small,
    drops_its_steps,
    limit_python_batches,
    materialize,
)
from riskloom.llm.warc_records import (
    GZIP_WINDOW,
    build_record,
    index_line,
    parse_index_line,
    parse_record,
)
from riskloom.llm.zip_directory import STORED, Member, ReadRange, read_directory
from riskloom.sources.files import HadoopDirectory

PACKAGE_BYTES = 256 * 1024 * 1024
RANGE_BYTES = 4 * 1024 * 1024
RECORD_OVERHEAD_BYTES = 1024
ROWS_PER_BATCH = 4096
WARC_NAME = "data.warc.gz"
INDEX_SCHEMA = "package string, member string, url string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, record_id string, record_type string, url string, payload binary, payload_bytes bigint, "
    "payload_digest string, refers_to bigint"
)


@drops_its_steps
def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> int:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return the record count.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    smallest ``page_id`` gets a response record and the others get revisit records. Each package is written to a
    temporary path and renamed when complete, and a retried task produces the same package.

    Null HTML is treated as empty, and payloads are never truncated. A null or empty URL becomes ``urn:page:ID``, and
    spaces and control characters in URLs are percent-encoded. Rows with a null ``page_id`` are skipped. Rows sharing a
    ``page_id`` each get a record, and no revisit refers to its own ID. Empty input produces no packages. Other columns
    are ignored.
    """
    spark = pages.sparkSession
    output_dir = HadoopDirectory(spark, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty.")
    limit_python_batches(spark)
    output_url = output_dir.url()
    captured_at_utc = captured_at.astimezone(UTC)
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages.where(col("page_id").isNotNull()).select(
        "page_id", "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumns(
        {"size": octet_length("payload"), "digest": unhex(sha2("payload", 256))}
    )

    digest_counts_df = materialize(
        payloads_df.groupBy("digest", "size").agg(
            F.min("page_id").alias("original"), count("*").alias("n")
        )
    )
    total_bytes = (
        digest_counts_df.agg(
            F.sum(col("n") * (col("size") + RECORD_OVERHEAD_BYTES))
        ).first()[0]
        or 0
    )
    originals_df = digest_counts_df.where(
        (col("n") > 1) & (col("size") >= min_revisit_bytes)
    ).select("digest", "original")
    refers_to = when(col("original") != col("page_id"), col("original")).alias(
        "refers_to"
    )
    records_df = payloads_df.join(
        broadcast_if_small(originals_df, lit(80)), "digest", "left"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            filename = f"part-{TaskContext.get().partitionId():06d}.wacz"
            yield pa.record_batch(
                {
                    "n": [
                        _write_package(
                            output_url,
                            filename,
                            itertools.chain([first_row], rows),
                            captured_at_utc,
                        )
                    ]
                }
            )

    min_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / RANGE_BYTES)
    )
    num_packages = max(math.ceil(total_bytes / package_bytes), min_partitions, 1)
    partitioned_df = records_df.select(
        "page_id", "url", "payload", refers_to
    ).repartition(num_packages, "page_id")
    record_count = (
        partitioned_df.mapInArrow(write_partition, "n bigint")
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )
    output_dir.create_text("_SUCCESS", "")
    return record_count


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``package``, ``member``, ``url``, ``offset`` and ``length`` per record in the folder's ``.wacz`` files.

    Offsets are relative to the start of the package. Indexes may be uncompressed, deflated or gzipped. A package that
    is truncated, has no index or applies ZIP compression to its WARC files raises an error.
    """

    def read_package_index(path: str) -> Iterator[tuple]:
        with _open_range_reader(path) as (read_range, file_size):
            yield from (
                (path, *entry) for entry in _read_index_entries(read_range, file_size)
            )

    limit_python_batches(spark)
    packages_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.wacz")
        .load(folder)
        .select("path")
    )
    return _flat_map_rows(packages_df, read_package_index, INDEX_SCHEMA)


def read_records(index_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fetch the records for the given ``read_index`` rows and parse them into ``RECORD_SCHEMA``.

    Adjacent records are fetched in a single read. A response's size and digest are computed from its payload, and a
    corrupt record raises an error. ``page_id`` and ``refers_to`` are null for packages written by other tools.
    """

    def fetch_records(package: str, spans: list[dict]) -> Iterator[tuple]:
        with _open_range_reader(package) as (read_range, _):
            yield from map(parse_record, _fetch_spans(read_range, spans))

    spans = sort_array(collect_list(struct("offset", "length"))).alias("spans")
    range_id = floor(col("offset") / range_bytes).alias("stretch")
    ranges_df = materialize(
        index_df.groupBy("package", range_id).agg(spans).drop("stretch")
    )
    # Each row represents megabytes of reads, so the partition count must not be derived from the row size.
    num_partitions = max(
        index_df.sparkSession.sparkContext.defaultParallelism,
        ranges_df.count() * range_bytes // PACKAGE_BYTES,
    )
    return _flat_map_rows(
        ranges_df.repartition(num_partitions), fetch_records, RECORD_SCHEMA
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing columns as keyword arguments. No output batch spans two input rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in (
            func(**row) for batch in batches for row in batch.to_pylist()
        ):
            while chunk := list(itertools.islice(output_rows, ROWS_PER_BATCH)):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=arrow_schema
                )

    return df.mapInArrow(map_batches, schema_ddl)


def _resolve_file_system(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URL, which is not percent-encoded."""
    if url.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + url.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        url.replace("s3a://", "s3://", 1).replace("%", "%25").replace(" ", "%20")
    )


@contextmanager
def _open_range_reader(package: str) -> Iterator[tuple[ReadRange, int]]:
    fs, path = _resolve_file_system(package)
    with fs.open_input_file(path) as file:
        try:
            yield (lambda offset, length: file.read_at(length, offset)), file.size()
        except ValueError as error:
            raise ValueError(f"{package}: {error}") from error


def _write_package(
    output_url: str, filename: str, rows: Iterable[dict], captured_at: datetime
) -> int:
    fs, folder = _resolve_file_system(output_url)
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    zip_timestamp = max(captured_at.timetuple()[:6], (1980, 1, 1, 0, 0, 0))
    warc_path = f"archive/{WARC_NAME}"
    index_path = "indexes/index.cdxj"
    index_lines, offset, warc_hash = [], 0, hashlib.sha256()
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        with package.open(
            zipfile.ZipInfo(warc_path, zip_timestamp), "w", force_zip64=True
        ) as warc:
            for row in rows:
                record, entry = build_record(**row, at=captured_at)
                index_lines.append(
                    index_line(
                        entry
                        | {
                            "filename": WARC_NAME,
                            "offset": offset,
                            "length": len(record),
                        },
                        captured_at,
                    )
                )
                warc_hash.update(record)
                offset += warc.write(record)
        index = b"".join(sorted(index_lines))
        package.writestr(
            zipfile.ZipInfo(index_path, zip_timestamp), index, zipfile.ZIP_DEFLATED
        )
        resources = [
            {
                "name": posixpath.basename(path),
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for path, digest, size in (
                (warc_path, warc_hash, offset),
                (index_path, hashlib.sha256(index), len(index)),
            )
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(
            zipfile.ZipInfo("datapackage.json", zip_timestamp), json.dumps(manifest)
        )
    fs.move(temp_path, f"{folder}/{filename}")
    return len(index_lines)


def _read_index_entries(
    read_range: ReadRange, file_size: int
) -> Iterator[tuple[str, str, int, int]]:
    members = read_directory(read_range, file_size)
    warcs = {
        member.name.removeprefix("archive/"): (member, member.data_offset(read_range))
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member
        for member in members
        if member.name.startswith("indexes/")
        and member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ValueError("The package has no index.")
    for line in itertools.chain.from_iterable(
        _lines(index, read_range) for index in indexes
    ):
        if line.strip() and not line.startswith(b"!"):
            entry = parse_index_line(line)
            if entry["filename"] not in warcs:
                raise ValueError(
                    f"{entry['filename']} is not a stored member, so it cannot be read in place."
                )
            (warc, warc_start), offset, length = (
                warcs[entry["filename"]],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset <= offset + length <= warc.packed_size:
                raise ValueError(f"The index points beyond {warc.name}.")
            yield warc.name, entry.get("url"), warc_start + offset, length


def _lines(member: Member, read_range: ReadRange) -> Iterator[bytes]:
    partial_line = b""
    for chunk in (
        _decompress_gzip(member.chunks(read_range))
        if member.name.endswith(".gz")
        else member.chunks(read_range)
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WINDOW)


def _fetch_spans(read_range: ReadRange, spans: list[dict]) -> Iterator[bytes]:
    """Yield the bytes of each span, coalescing adjacent spans into one read. Spans must be sorted by offset."""
    span_groups = []
    for span in spans:
        if (
            span_groups
            and span_groups[-1][-1]["offset"] + span_groups[-1][-1]["length"]
            == span["offset"]
        ):
            span_groups[-1].append(span)
        else:
            span_groups.append([span])
    for group in span_groups:
        start = group[0]["offset"]
        data = read_range(start, group[-1]["offset"] + group[-1]["length"] - start)
        for span in group:
            yield data[span["offset"] - start : span["offset"] - start + span["length"]]
