"""Files that tasks write and read themselves, in storage that the whole cluster shares."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it. ``file:/x`` and ``file:///x`` are the same file."""
    if re.match(r"file:/(?!/)", uri):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str):
    """A stream to a new file in ``folder``, and the file's URI.

    The name is unique to the attempt that writes it, so a task that runs twice
    never writes into a file that someone reads.
    """
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    files, path = resolve(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path), uri
