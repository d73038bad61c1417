"""File listing, success marker and table versioning utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer options that create the success marker even on clusters that disable it.
WRITE_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


# Fully overwritten tables have one folder per version and a commit record for each published version.
VERSION = "version"
_RECORDS_SUFFIX = ".published"


class Entry(NamedTuple):
    name: str
    is_folder: bool
    size: int


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of a Spark part file directly under ``folder``, or None if there is none."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/part-*")
    statuses = fs.globStatus(hadoop_path)
    return statuses[0].getPath().toString() if statuses else None


def entries(spark: SparkSession, folder: str) -> list[Entry]:
    """List the direct children of ``folder``, fetching each property from the JVM in bulk rather than per file."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    collection_utils, iterator_utils, transformer_utils = (
        getattr(spark._jvm, f"org.apache.commons.collections4.{name}Utils")
        for name in ("Collection", "Iterator", "Transformer")
    )
    string_utils = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils")
    statuses = iterator_utils.toList(
        iterator_utils.getIterator(fs.listStatus(hadoop_path))
    )

    def collect_property(getter: str) -> list[str]:
        joined = string_utils.join(
            collection_utils.collect(
                statuses, transformer_utils.invokerTransformer(getter)
            ),
            "\0",
        )
        return joined.split("\0") if joined else []

    metadata = zip(
        collect_property("getPath"),
        collect_property("isDirectory"),
        collect_property("getLen"),
    )
    return [
        Entry(path.rpartition("/")[2], is_folder == "true", int(size))
        for path, is_folder, size in metadata
    ]


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size of every file under ``folder``, listing one folder at a time."""
    for entry in entries(spark, folder):
        path = f"{folder}/{entry.name}"
        yield from walk(spark, path) if entry.is_folder else [(path, entry.size)]


def write_atomic(
    spark: SparkSession, path: str, head: bytes, rest: str | None = None
) -> None:
    """Atomically write ``head`` to ``path``, followed by the contents of the file ``rest`` if given."""
    folder, _, name = path.rpartition("/")
    (fs, final_path), (_, temp_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, f"{folder}/.{name}")
    output = fs.create(temp_path)
    output.write(head)
    if rest is None:
        output.close()
    else:
        source_fs, source_path = resolve_hadoop_path(spark, rest)
        getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes(
            source_fs.open(source_path), output, 2**16, True
        )
        fs.setTimes(
            temp_path, source_fs.getFileStatus(source_path).getModificationTime(), -1
        )
    fs.rename(temp_path, final_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1])


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def next_version(spark: SparkSession, parent: str) -> str:
    """Return the next version path under ``parent``, numbered after all existing versions, published or not."""
    versions = glob_paths(spark, f"{parent}/{VERSION}=*")
    return f"{parent}/{VERSION}={int(versions[-1].rpartition('=')[2]) + 1 if versions else 1:08d}"


def publish_version(spark: SparkSession, folder: str) -> None:
    """Write the commit record that marks a version folder as complete."""
    parent, _, version = folder.rpartition(f"/{VERSION}=")
    write_atomic(spark, f"{version_records(parent)}/{version}", version.encode())


def version_records(parent: str) -> str:
    """Return the commit record folder. Each record is a text file containing a published version number."""
    return parent + _RECORDS_SUFFIX


def current_version(spark: SparkSession, parent: str) -> str | None:
    """Return the latest published version folder under ``parent``, or None if there is none."""
    record_paths = glob_paths(spark, f"{version_records(parent)}/[0-9]*")
    return (
        f"{parent}/{VERSION}={record_paths[-1].rpartition('/')[2]}"
        if record_paths
        else None
    )
