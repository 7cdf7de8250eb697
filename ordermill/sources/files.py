"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime
from urllib.parse import urlsplit

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Sibling folder that archives previous versions of a table or export. A retention job may purge it.
REPLACED = "_replaced"

_COPY_BUFFER_BYTES = 1 << 20


def join(folder: str, path: str) -> str:
    """Join ``path`` onto ``folder``, returning absolute paths and URIs unchanged."""
    if path.startswith("/") or urlsplit(path).scheme:
        return path
    return f"{folder.rstrip('/')}/{path}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths, relative or absolute, resolve to the same location."""
    return qualify_path(spark, one) == qualify_path(spark, other)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of files at or under ``path``, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` or its subfolders contain a file that Spark would read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return any(
        entry.isFile() or has_data_files(spark, entry.getPath().toString())
        for entry in fs.listStatus(hadoop_path)
        if entry.getPath().getName()[0] not in "._"
    )


def create_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and mark it for deletion on exit. No-op if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder, checksums=True)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def remove_managed_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only use on folders this application named and created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder, checksums=True)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _resolve_hadoop_path(spark, path, checksums=True)
    _, target = _resolve_hadoop_path(spark, new_path)
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"cannot move {path} to {new_path}")


@contextmanager
def replacing(spark: SparkSession, path: str, part: str | None = None) -> Iterator[str]:
    """Yield a sibling staging path that replaces ``path`` if the block succeeds.

    The previous version stays readable until the swap and is then archived, never deleted. If
    ``part`` is given, only that entry under ``path`` is replaced.
    """
    parent, _, name = qualify_path(spark, path).rpartition("/")
    version = f"{name}.{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{parent}/draft.{version}"
    archive_path = f"{parent}/{REPLACED}/{version}"
    if part:
        path = join(path, part)
        archive_path = join(archive_path, part)
    try:
        yield staging_path
        if exists(spark, path):
            move(spark, path, archive_path)
        move(spark, staging_path, path)
    except BaseException:
        if exists(spark, archive_path) and not exists(spark, path):
            move(spark, archive_path, path)
        remove_managed_folder(spark, staging_path)
        raise


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def concatenate(
    spark: SparkSession,
    parts: str,
    path: str,
    head: str,
    tail: str = "",
    skip_bytes: int = 0,
) -> None:
    """Concatenate ``head``, the Spark part files in ``parts``, and ``tail`` into one file.

    Skips the first ``skip_bytes`` of the combined part data. Rows are sorted and encoded in
    parallel beforehand; only this byte copy is serial, and it streams through a fixed-size buffer.
    """
    part_names = [name for name in list_names(spark, parts) if name.startswith("part-")]
    copy_bytes = _hadoop_class(spark, "io.IOUtils").copyBytes
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as output:
        output.write(head.encode())
        for name in sorted(
            part_names, key=lambda name: (int(name.split("-")[1]), len(name), name)
        ):
            part_fs, part_path = _resolve_hadoop_path(spark, join(parts, name))
            with closing(part_fs.open(part_path)) as stream:
                skip_bytes -= len(stream.readNBytes(skip_bytes))
                copy_bytes(stream, output, _COPY_BUFFER_BYTES)
        output.write(tail.encode())


def _resolve_hadoop_path(
    spark: SparkSession, path: str, checksums: bool = False
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # A local checksum file would make a report or log unreadable after a manual edit.
    if not checksums and fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    """Resolve a Hadoop class by its fully qualified name, avoiding a Py4J lookup per segment."""
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")
