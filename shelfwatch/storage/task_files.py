"""Listing, reading and writing single files from inside a task, where Hadoop is out of reach."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs

TEMP_FILE_PREFIX = ".draft-"


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a full Hadoop address, whose path part is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, posixpath.join(root, path)


def file_names(folder_uri: str) -> list[str]:
    """The names of all files directly in a folder, except unfinished drafts."""
    filesystem, path = _resolve_uri(folder_uri)
    entries = filesystem.get_file_info(fs.FileSelector(path))
    names = (entry.base_name for entry in entries if entry.is_file)
    return sorted(name for name in names if not name.startswith(TEMP_FILE_PREFIX))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a hidden draft that gets the final name only once the block has completed it.

    Each attempt of a task has its own draft, so retried and speculative tasks do no harm.
    """
    filesystem, path = _resolve_uri(uri)
    draft = posixpath.join(posixpath.dirname(path), TEMP_FILE_PREFIX + uuid.uuid4().hex)
    try:
        with filesystem.open_output_stream(draft, compression=None) as stream:
            yield stream
        filesystem.move(draft, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(draft)
        raise
