"""Files that tasks write and read themselves, in the folder that all executors share."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from earshot.session import job_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder for one run of a job."""
    folder = job_folder(spark, name)
    return folder if ":/" in folder else f"file://{folder}"


def write_array(uri: str, values: np.ndarray) -> None:
    """Write an array as a whole: readers see all of it or nothing, and a repeated task replaces it by its like."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as file:
        file.write(np.ascontiguousarray(values))
    system.move(unfinished, path)


def open_array(uri: str, dtype: type) -> np.ndarray:
    """Memory-map an array. In a store without mounted files, it is read as a whole instead."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return np.frombuffer(file.read_buffer(), dtype)
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)
