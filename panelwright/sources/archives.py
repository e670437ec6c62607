"""Decompress files on executors and detect corrupt or unsupported archives."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 2**20


class CorruptFileError(Exception):
    """Raised when a file's content can't be decompressed."""


class _StorageReadError(Exception):
    """Raised on a possibly transient read failure, which doesn't imply the file is corrupt."""


def _open_single_zip_member(source: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(source)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise ValueError(f"the archive holds {len(members)} files")
    return archive.open(members[0])


_OPENERS = {
    "gz": gzip.open,
    "gzip": gzip.open,
    "bz2": bz2.open,
    "xz": lzma.open,
    "zip": _open_single_zip_member,
    "zst": partial(pa.CompressedInputStream, compression="zstd"),
    "zstd": partial(pa.CompressedInputStream, compression="zstd"),
    "lz4": partial(pa.CompressedInputStream, compression="lz4"),
    "deflate": partial(pa.CompressedInputStream, compression="gzip"),
}
_UNSUPPORTED_EXTENSIONS = ("7z", "br", "rar", "snappy", "tar", "tgz")
_DECODING_ERRORS = (
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def is_compressed(key: Column) -> Column:
    """Return whether the key has a compression or archive extension (case-insensitive)."""
    return key.rlike(rf"(?i)\.({'|'.join([*_OPENERS, *_UNSUPPORTED_EXTENSIONS])})\z")


def iter_decompressed_chunks(key: str, file: pa.NativeFile) -> Iterator[bytes]:
    """Yield decompressed chunks of a file whose key matches `is_compressed`.

    Raises `CorruptFileError` for a corrupt or unsupported file, possibly only after the last chunk.
    """
    *_, inner_extension, extension = key.lower().split(".")
    if extension in _UNSUPPORTED_EXTENSIONS or inner_extension == "tar":
        raise CorruptFileError("this kind of archive isn't supported")
    if file.size() == 0:
        raise CorruptFileError("the file has no bytes")
    try:
        with _OPENERS[extension](_StorageReader(file)) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk
    except _DECODING_ERRORS as error:
        raise CorruptFileError(str(error) or type(error).__name__) from error


class _StorageReader(io.RawIOBase):
    """File wrapper whose read errors trigger a task retry rather than a corrupt-file report."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self.seek, self.tell = file.seek, file.tell
        self.seekable = file.seekable
        self.readable = file.readable

    def readinto(self, buffer: bytearray) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise _StorageReadError(str(error)) from error
