"""Downloaded chart files, laid out as ``<root>/<dataset>/<file name>``.

Readers return one row per file with the ``chart_files`` schema. Names may be percent-encoded. Entries that Spark
treats as hidden, such as in-progress downloads, are returned with empty content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.streaming import DataStreamReader

from chartverse.sources.folders import Folder
from chartverse.sources.tables import watch_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "is_unlisted": pa.bool_(),
    }
)
_HIDDEN_FROM_SPARK = re.compile(r"(?s)\..*|_[^=]*|.*\._COPYING_")

# File systems limit names to 255 bytes, and Hadoop adds a few bytes when naming the checksum file.
_MAX_NAME_BYTES = 240

# If its dataset or file name is empty or too long, a file is stored in this folder under a hash of its relative path.
# The original relative path is written as its first line.
_SURROGATES = "%surrogates"


def read_chart_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file in the dataset folders under ``root``, including empty and hidden files."""
    return _scan(spark.read.option("recursiveFileLookup", True), root).unionByName(
        skipped_chart_files(spark, root)
    )


def watch_chart_files(
    spark: SparkSession, root: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the files that arrive under ``root``, excluding those returned by ``skipped_chart_files``."""
    return _scan(watch_files(spark, max_batch_bytes), root)


def skipped_chart_files(spark: SparkSession, root: str) -> DataFrame:
    """List the entries that Spark scans skip: zero-byte files, and hidden files and folders.

    The listing of ``root`` runs on the executors, which return only these entries.
    """
    root_uri = Folder(spark, root).address()
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file", "now() AS landed_at", "true AS is_unlisted"
    )
    schema = "file string, landed_at timestamp, is_unlisted boolean"
    entries = (
        root_df.mapInArrow(
            partial(_list_folders, address=root_uri, descend=False), schema
        )
        .repartition(spark.sparkContext.defaultParallelism, "file")
        .mapInArrow(partial(_list_folders, address=root_uri, descend=True), schema)
    )
    return _to_chart_file_rows(entries.withColumn("content", lit("")))


def unpack_chart_files(
    files: DataFrame, root: str, subfolder_col: str | None = None
) -> None:
    """Write each row of a ``chart_files`` table as a file under ``root``, directly from the executors.

    If given, the value of the ``subfolder_col`` column becomes an extra folder level above the datasets.
    """
    target = Folder(files.sparkSession, root)
    target.make()
    root_uri = target.address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(to_arrow_uri(root_uri))
        for row in (row for batch in batches for row in batch.to_pylist()):
            *parents, dataset, name = map(_encode_name, row["names"])
            content = row["content"] or b""
            if not all(
                0 < len(segment) <= _MAX_NAME_BYTES for segment in (dataset, name)
            ):
                path_header = f"{dataset}/{name}\n".encode()
                dataset, name, content = (
                    _SURROGATES,
                    hashlib.sha256(path_header).hexdigest(),
                    path_header + content,
                )
            folder = "/".join([base_path, *parents, dataset])
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(
                f"{folder}/{name}", compression=None
            ) as output:
                output.write(content)
        yield from ()

    path_cols = [*([subfolder_col] if subfolder_col else []), "dataset", "source_file"]
    output_df = files.select(
        array(*path_cols).alias("names"), col("content").cast("binary")
    )
    output_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def to_arrow_uri(address: str) -> str:
    """Convert a Hadoop URI to the format that PyArrow file systems expect."""
    if address.startswith("file:"):
        return re.sub("^file:/*", "/", address)
    return quote(re.sub("^s3[an]:", "s3:", address), safe=":/@")


def _scan(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    files = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(root)
    return _to_chart_file_rows(
        files.selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file",
            "modificationTime AS landed_at",
            "make_valid_utf8(string(content)) AS content",
        )
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], address: str, descend: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each unlisted folder into the entries Spark skips. Recurse into subfolders if ``descend``, else emit them."""
    filesystem, base_path = FileSystem.from_uri(to_arrow_uri(address))
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        results, pending_dirs = (
            ([], [entry["file"] or base_path])
            if entry["is_unlisted"]
            else ([entry], [])
        )
        while pending_dirs:
            for info in filesystem.get_file_info(
                FileSelector(pending_dirs.pop(), allow_not_found=True)
            ):
                is_hidden = bool(_HIDDEN_FROM_SPARK.fullmatch(info.base_name))
                is_unlisted = info.type == FileType.Directory and not is_hidden
                if is_unlisted and descend:
                    pending_dirs.append(info.path)
                elif is_unlisted or is_hidden or info.size == 0:
                    results.append(
                        {
                            "file": info.path,
                            "landed_at": info.mtime,
                            "is_unlisted": is_unlisted,
                        }
                    )
        yield pa.RecordBatch.from_pylist(results, _LISTING_SCHEMA)


def _to_chart_file_rows(files: DataFrame) -> DataFrame:
    is_surrogate = f"split_part(file, '/', -2) = '{_SURROGATES}'"
    path_expr = rf"IF({is_surrogate}, substring_index(content, '\n', 1), file)"

    def decode_segment(position_from_end: int) -> str:
        encoded = f"split_part({path_expr}, '/', -{position_from_end})"
        return f"coalesce(try_url_decode(replace({encoded}, '+', '%2B')), {encoded})"

    return files.selectExpr(
        f"{decode_segment(1)} AS source_file",
        f"{decode_segment(2)} AS dataset",
        "landed_at",
        rf"IF({is_surrogate}, substr(content, instr(content, '\n') + 1), content) AS content",
    )


def _encode_name(name: str) -> str:
    """Percent-encode characters that could allow path traversal, hide the file or depend on the system locale."""
    return re.sub(
        r"^[._]|_$", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=" ()")
    )
