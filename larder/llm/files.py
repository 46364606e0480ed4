"""Files that Spark tasks write to and read from the cluster's shared folder.

A task may run twice, so each attempt writes files of its own and returns their names
as rows. Only the files that a finished job has returned are ever read.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from larder.storage import shared_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """Name a folder under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/larder/{kind}-{uuid.uuid4().hex}"


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """Open a new file for writing; returns its address too."""
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = FileSystem.from_uri(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return address, store.open_output_stream(path, compression=None)


def open_file(address: str) -> NativeFile:
    """Open a file for reading at any place."""
    store, path = FileSystem.from_uri(address)
    return store.open_input_file(path)
