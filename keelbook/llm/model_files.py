"""Save and load a fitted model as a single file on any file system that Spark supports.

The file is a NumPy archive of plain arrays and a JSON header, so loading it never executes code.
"""

import io
import json

import numpy as np
from pyspark.sql import SparkSession

from keelbook.sources.files import FileSystemClient

_HEADER_KEY = "header"


def write_model(
    spark: SparkSession, path: str, kind: str, facts: dict, **arrays: np.ndarray
) -> None:
    """Write a model's JSON metadata (`facts`) and arrays to a new file. Fails if `path` exists."""
    header = json.dumps({"kind": kind, "facts": facts}).encode()
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **{_HEADER_KEY: np.frombuffer(header, np.uint8)}, **arrays
    )
    FileSystemClient(spark, path).write_bytes(path, buffer.getvalue())


def read_model(spark: SparkSession, path: str, kind: str) -> dict:
    """Return a model's metadata and arrays by name. Raises `ValueError` on a `kind` mismatch."""
    with np.load(
        io.BytesIO(FileSystemClient(spark, path).read_bytes(path)), allow_pickle=False
    ) as archive:
        arrays = dict(archive)
    header = json.loads(arrays.pop(_HEADER_KEY).tobytes())
    if header["kind"] != kind:
        raise ValueError(f"{path} holds a {header['kind']}, not a {kind}")
    return header["facts"] | arrays
