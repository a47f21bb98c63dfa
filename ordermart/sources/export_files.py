"""Read JSON export files as documents: `export_id`, `file_name`, `received_at`, `part` and `body`.

Directories are read recursively, and `file_name` is the full path. `export_id` is the delivery
number in the file name, or null if there is none. `received_at` is the file modification time.

A `.json` file is one document. Large files are read in parallel as text chunks, which store the
file size in `large_size` and are ordered by `part`. A `.jsonl` file holds one order per line, and
each line is a separate document. Unsupported and empty files get an empty body so that the load
reports them. As usual in Spark, files whose names start with a dot or an underscore are ignored.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ordermart.operators import export_pieces
from ordermart.session import set_if_unset
from ordermart.sources.files import HadoopFileSystem, get_input_files

# Matches the delivery number in 1042_orders.json, or else in orders_2024-05-01_1042.json.
DELIVERY_NUMBER_PATTERN = r"\A-?\d+(?=[_.])|(?<=_)-?\d+(?=\.json)"

_SUFFIXES = (".json", ".jsonl", ".jsonl.gz")
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

ReaderFactory = Callable[[], DataFrameReader | DataStreamReader]


def read_documents(
    spark: SparkSession, path: str, numbering: str = DELIVERY_NUMBER_PATTERN
) -> DataFrame:
    """Read all documents from a file, directory or glob, raising if the path does not exist.

    `numbering` is a regular expression that matches the delivery number in a file name.
    """
    _validate_export_path(spark, path)
    _configure_for_many_files(spark)
    documents_df, chunks_df = _build_document_scans(lambda: spark.read, path)
    return _with_file_identifiers(
        _union_documents(with_part_index(documents_df), with_part_index(chunks_df)),
        numbering,
    ).unionByName(
        read_empty_documents(spark, path, numbering), allowMissingColumns=True
    )


def stream_documents(
    spark: SparkSession,
    path: str,
    numbering: str = DELIVERY_NUMBER_PATTERN,
    **rate_limits: int,
) -> DataFrame:
    """Stream documents as they arrive in a directory, skipping empty files.

    Callers must apply `with_part_index` to each micro-batch.
    """
    _validate_export_path(spark, path)
    _configure_for_many_files(spark)
    return _with_file_identifiers(
        _union_documents(
            *_build_document_scans(
                lambda: spark.readStream.options(**rate_limits), path
            )
        ),
        numbering,
    )


def with_part_index(documents_df: DataFrame) -> DataFrame:
    """Add a `part` column recording row order within each file. Must run before any shuffle."""
    part_index = F.struct("block", F.monotonically_increasing_id().alias("row"))
    return documents_df.withColumn("part", part_index).drop("block")


def read_empty_documents(
    spark: SparkSession, path: str, numbering: str = DELIVERY_NUMBER_PATTERN
) -> DataFrame:
    """Return a document for each empty file. Spark lists these files but never scans them."""
    files_df = _load_binary_files(spark.read, path)
    scanned_df = files_df.select(_normalize_uri("_metadata.file_path"))
    empty_files_df = (
        get_input_files(files_df)
        .select(_normalize_uri("uri"))
        .join(scanned_df, "uri", "left_anti")
    )
    return _with_file_identifiers(
        empty_files_df.withColumns({"body": F.lit(""), "large_size": _null_size()}),
        numbering,
    )


def _validate_export_path(spark: SparkSession, path: str) -> None:
    fs = HadoopFileSystem(spark)
    if fs.is_file(fs.require(path)) and not path.endswith(_SUFFIXES):
        raise FileNotFoundError(
            f"No exports at {path}: their names end in one of {_SUFFIXES}"
        )


def _configure_for_many_files(spark: SparkSession) -> None:
    """Reduce task overhead when reading many small files.

    By default, Spark launches one listing task per file and one scan task per 32 files.
    """
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    set_if_unset(spark, defaults)


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    return reader.load(
        path, format="binaryFile", schema=_BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def _build_document_scans(
    reader_factory: ReaderFactory, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return one DataFrame of complete documents and one of chunks from large JSON files."""
    file_name = F.col("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    files_df = _load_binary_files(reader_factory(), path)
    small_json_df = files_df.where(
        file_name.endswith(".json") & (file_size <= export_pieces.LARGE_BYTES)
    )
    unsupported_df = files_df.where(~reduce(or_, map(file_name.endswith, _SUFFIXES)))
    jsonl_df = reader_factory().text(
        path, pathGlobFilter="*.{jsonl,jsonl.gz}", recursiveFileLookup=True
    )
    documents_df = (
        _select_with_file_metadata(small_json_df, F.col("content"))
        .union(_select_with_file_metadata(unsupported_df, F.lit("")))
        .union(
            _select_with_file_metadata(
                jsonl_df.where(F.col("value").rlike(r"\S")),
                F.expr("'[' || value || ']'"),
            )
        )
    )
    chunks_df = reader_factory().text(
        path,
        lineSep=export_pieces.JOINT,
        pathGlobFilter="*.json",
        recursiveFileLookup=True,
    )
    large_file_chunks_df = chunks_df.where(file_size > export_pieces.LARGE_BYTES)
    return documents_df, _select_with_file_metadata(
        large_file_chunks_df, F.col("value"), file_size.alias("large_size")
    )


def _select_with_file_metadata(
    scan_df: DataFrame, body: Column, *extra_columns: Column
) -> DataFrame:
    return scan_df.select(
        _normalize_uri("_metadata.file_path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block"),
        body.cast("string").alias("body"),
        *extra_columns,
    )


def _union_documents(documents_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    return documents_df.withColumn("large_size", _null_size()).unionByName(chunks_df)


def _null_size() -> Column:
    return F.lit(None).cast("bigint")


def _with_file_identifiers(documents_df: DataFrame, numbering: str) -> DataFrame:
    # A plus sign is literal in a URI path, so escape it or `url_decode` turns it into a space.
    full_path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    delivery_number = F.regexp_extract(
        F.substring_index(full_path, "/", -1), numbering, 0
    )
    identifier_columns = {
        "export_id": delivery_number.try_cast("bigint"),
        "file_name": full_path,
    }
    return documents_df.withColumns(identifier_columns).drop("uri")


def _normalize_uri(column_name: str) -> Column:
    """Strip the scheme from local URIs, which Spark reports as either `file:/` or `file:///`."""
    return F.regexp_replace(column_name, r"\Afile:/+", "/").alias("uri")
