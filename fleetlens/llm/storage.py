"""Binary files that tasks write and read by themselves, on any store pyarrow knows
(``file:``, ``hdfs:``, ``s3:``, ``gs:``)."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


@contextlib.contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """Write a file under a name nobody else uses: (uri, output stream).

    A task that runs twice writes two files; only the one named in the committed result of
    the task is ever read, so a lost or repeated attempt does no harm.
    """
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder.rstrip('/')}/{name}", out
