"""Read landed JSON files as rows of ``file_path``, ``payload`` and ``landed_at``.

Every job that stages or audits files expects this schema, whether the rows come from a landing
folder or from a table of compacted small files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    replace,
    substr,
    to_json,
    translate,
    url_decode,
    when,
    xxhash64,
)

from cardlake.errors import MissingDataError
from cardlake.functions.paths import JSON_SUFFIX
from cardlake.operators.execution import with_columns_once
from cardlake.sources import folders, scratch
from cardlake.sources.inputs import FILES_PER_BATCH, stream_options
from cardlake.sources.lake import Lake

# Parser options for standard-compliant JSON, with no length limit on strings or numbers.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DATED_FOLDER = re.compile(r"(\w+=)?\d{4}-\d\d-\d\d")

# Spark skips empty files and any path with a segment that starts with an underscore or a dot. These files
# are read through placeholders: copies whose content and path segments are each prefixed with a marker.
_HIDDEN = r"(^|/)[_.]"
_PLACEHOLDER_MARKER = "+"


def read_landing_folder(
    spark: SparkSession, root: str, date_globs: Sequence[str] = ()
) -> DataFrame:
    """Read every file under ``root``, including empty and hidden files, with paths relative to ``root``.

    ``date_globs`` has one glob per date folder level, such as ``["price_date=*", "ingestion_date=2025-05-26"]``.
    If given, only matching folders are listed.
    """
    root = _require_folder(spark, root)
    paths = list(_iter_dated_folders(spark, root, date_globs))
    if not paths:
        raise MissingDataError(f"no folder {'/'.join(date_globs)} under {root}")
    landed_df = _to_landed_files(
        spark.read.load(paths, "binaryFile", recursiveFileLookup=True), root
    )
    placeholder_root = scratch.new_scratch_folder(spark)
    for folder in paths:
        _write_placeholders(spark, root, folder, placeholder_root)
    if not folders.exists(spark, placeholder_root):
        return landed_df
    return landed_df.union(
        _decode_placeholders(
            spark.read.load(placeholder_root, "binaryFile", recursiveFileLookup=True),
            placeholder_root,
        )
    )


def stream_landing_folder(
    lake: Lake, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files under ``root`` as they arrive.

    Empty and hidden files that arrive while the stream is running are picked up after the next call to
    ``create_skipped_file_placeholders``.
    """
    root, placeholder_root = _require_folder(
        lake.spark, root
    ), create_skipped_file_placeholders(lake, root)
    reader = lake.spark.readStream.format("binaryFile").schema(_BINARY_FILE_DDL)
    reader.options(recursiveFileLookup=True, **stream_options(files_per_batch))
    return _to_landed_files(reader.load(root), root).union(
        _decode_placeholders(reader.load(placeholder_root), placeholder_root)
    )


def create_skipped_file_placeholders(lake: Lake, root: str) -> str:
    """Write placeholders to the lake for empty or hidden files under ``root``, and return the placeholder folder."""
    spark = lake.spark
    root = _require_folder(lake.spark, root)
    placeholder_root = f"{lake.root}/raw/stand_ins/{hashlib.sha256(folders.absolute_path(spark, root).encode()).hexdigest()}"
    fs, hadoop_path = folders.resolve_hadoop_path(spark, placeholder_root)
    fs.mkdirs(hadoop_path)
    _write_placeholders(spark, root, root, placeholder_root)
    return placeholder_root


def is_single_json_value(payload: Column) -> Column:
    """Check whether ``payload`` is exactly one strict JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect this, the payload
    is parsed as the first element of an array whose second element must be a sentinel: the payload's hash.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',"'), sentinel, lit('"]'))
    return get(from_json(wrapped, "array<string>", STRICT_JSON), 1).eqNullSafe(sentinel)


def with_strict_json_value(
    files_df: DataFrame, value_type: str, sentinel_format: str
) -> DataFrame:
    """Parse the payload into ``clean``, which is null unless it is exactly one strict JSON value of ``value_type``.

    A valid file is validated and read in a single parse. As in ``is_single_json_value``, the payload's hash
    is used as a sentinel, here on both sides. ``sentinel_format`` is a JSON template of type ``value_type``
    with a ``%s`` for the hash.
    """
    digest = xxhash64("payload").cast("string")
    values = col("_read.sealed")
    sentinel = format_string(sentinel_format, digest)
    wrapped = concat(
        lit('{"sealed":['),
        sentinel,
        lit(","),
        col("payload"),
        lit(","),
        sentinel,
        lit("]}"),
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "corrupt"}
    parsed_df = with_columns_once(
        files_df,
        _read=from_json(
            wrapped, f"sealed array<{value_type}>, corrupt string", options
        ),
    )
    has_start_sentinel, has_end_sentinel = (
        to_json(get(values, index)).contains(digest) for index in (0, 2)
    )
    return parsed_df.select(
        *files_df.columns,
        when(
            isnull("_read.corrupt") & has_start_sentinel & has_end_sentinel, values[1]
        ).alias("clean"),
    )


def json_starts_with(payload: Column, bracket: str) -> Column:
    """Check whether a JSON payload opens with ``bracket``: ``[`` for an array or ``{`` for an object."""
    return payload.rlike(rf"\A\s*\{bracket}")


def _require_folder(spark: SparkSession, root: str) -> str:
    if not folders.exists(spark, root):
        raise MissingDataError(f"landing folder {root} is missing")
    return root.rstrip("/")


def _iter_dated_folders(
    spark: SparkSession, folder: str, date_globs: Sequence[str]
) -> Iterator[str]:
    if not date_globs:
        yield folder
        return
    for name in (
        entry.name for entry in folders.entries(spark, folder) if entry.is_folder
    ):
        if fnmatchcase(name, date_globs[0]):
            yield from _iter_dated_folders(spark, f"{folder}/{name}", date_globs[1:])
        elif not _DATED_FOLDER.fullmatch(name):
            yield from _iter_dated_folders(spark, f"{folder}/{name}", date_globs)


def _write_placeholders(
    spark: SparkSession, root: str, source_folder: str, placeholder_root: str
) -> None:
    for path, size in folders.walk(spark, source_folder):
        if size == 0 or re.search(_HIDDEN, path.removeprefix(root)):
            placeholder_path = placeholder_root + quote(
                path.removeprefix(root)
            ).replace("/", f"/{_PLACEHOLDER_MARKER}")
            if not folders.exists(spark, placeholder_path):
                # Copy only JSON content: no job reads other files, and a hidden one may be a transfer in progress.
                folders.write_atomic(
                    spark,
                    placeholder_path,
                    _PLACEHOLDER_MARKER.encode(),
                    path if path.endswith(JSON_SUFFIX) else None,
                )


def _decode_placeholders(files_df: DataFrame, folder: str) -> DataFrame:
    path = url_decode(translate("file_path", _PLACEHOLDER_MARKER, ""))
    return _to_landed_files(files_df, folder).withColumns(
        {"file_path": path, "payload": substr("payload", lit(2))}
    )


def _relative_path(spark: SparkSession, uri: Column, root: str) -> Column:
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(folders.absolute_path(spark, root).rstrip("/")) + 2))


def _to_landed_files(files_df: DataFrame, root: str) -> DataFrame:
    return files_df.select(
        _relative_path(files_df.sparkSession, col("_metadata.file_path"), root).alias(
            "file_path"
        ),
        col("content").cast("string").alias("payload"),
        convert_timezone(None, lit("UTC"), col("modificationTime")).alias("landed_at"),
    ).filter(~col("file_path").rlike(_HIDDEN))
