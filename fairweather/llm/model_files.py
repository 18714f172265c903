"""Save and load trained linear models on any file system Spark supports, so they can be reused across corpora.

A model is stored as a Parquet table of numbered arrays, each in NumPy's ``.npy`` format, and a JSON metadata file.
The metadata file is written last and acts as the commit marker.
"""

import io
import json
from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from fairweather.sources.paths import read_text, write_text

_ARRAYS_SCHEMA = "number bigint, content binary"


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array, allow_pickle=False)
    return buffer.getvalue()


def save_model(
    spark: SparkSession,
    path: str,
    kind: str,
    arrays: Sequence[np.ndarray],
    **metadata: Any,
) -> None:
    """Write a model of the given ``kind`` to ``path``, which must not exist yet."""
    table = pa.table(
        {
            "number": np.arange(len(arrays)),
            "content": list(map(_serialize_array, arrays)),
        }
    )
    spark.createDataFrame(table, _ARRAYS_SCHEMA).write.parquet(path, compression="zstd")
    write_text(spark, f"{path}/_{kind}_model.json", json.dumps(metadata))


def load_model(
    spark: SparkSession, path: str, kind: str
) -> tuple[list[np.ndarray], dict[str, Any]]:
    """Load the arrays and metadata written by ``save_model``. Raise if the model is incomplete or of another kind."""
    if not (metadata_json := read_text(spark, f"{path}/_{kind}_model.json")):
        raise FileNotFoundError(f"{path} holds no complete {kind} model.")
    table = spark.read.schema(_ARRAYS_SCHEMA).parquet(path).toArrow().sort_by("number")
    return [
        np.load(io.BytesIO(content)) for content in table["content"].to_pylist()
    ], json.loads(metadata_json)
