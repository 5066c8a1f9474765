"""Hadoop file system operations that the DataFrame API does not provide."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class FileEntry(NamedTuple):
    """An entry in a directory listing. ``size`` is None for directories."""

    name: str
    size: int | None
    modified_at: int


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._java = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = self._java.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(self._configuration)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way everywhere."""
        return self._system.makeQualified(self._path(path)).toString()

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``path``."""
        entries = self._system.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the file name of the last glob match in sort order, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def listing(self, path: str) -> list[FileEntry]:
        """List the entries at ``path`` sorted by name, skipping hidden ones as Spark readers do."""
        named_entries = (
            (entry.getPath().getName(), entry)
            for entry in self._system.listStatus(self._path(path))
        )
        return sorted(
            FileEntry(
                name,
                entry.getLen() if entry.isFile() else None,
                entry.getModificationTime(),
            )
            for name, entry in named_entries
            if not name.startswith(("_", "."))
        )

    def version(self, path: str) -> str | None:
        """Return a hash of the ``listing`` that changes when any entry is rewritten, or None if it is empty."""
        entries = self.listing(path)
        return (
            hashlib.sha256(repr((path, entries)).encode()).hexdigest()[:16]
            if entries
            else None
        )

    def first_line(self, path: str) -> str:
        """Read the first line of a text file, decompressing it if needed."""
        codec_factory = (
            self._java.org.apache.hadoop.io.compress.CompressionCodecFactory(
                self._configuration
            )
        )
        codec = codec_factory.getCodec(self._path(path))
        stream = self._system.open(self._path(path))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = self._java.java.io.InputStreamReader(stream, "UTF-8")
            return (
                self._java.java.io.BufferedReader(reader).readLine() or ""
            ).removeprefix("\N{BYTE ORDER MARK}")
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str, temp_path: str) -> None:
        """Create a file atomically by writing to ``temp_path`` and renaming it. Fails if ``path`` exists."""
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"cannot rename {temp_path} to {path}")
            )

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named directory under ``parent`` and delete only that directory on exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
