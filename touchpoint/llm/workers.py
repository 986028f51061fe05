"""Run Python functions on executors over size-bounded batches of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from touchpoint.sources.folder import create_temp_folder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = create_temp_folder(spark)
        filename = f"{_PACKAGE_DIR.name}-modules.zip"
        folder.write_bytes(filename, zip_buffer.getvalue())
        sc.addPyFile((folder / filename).path)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch ``texts`` into slices of about ``slice_bytes`` bytes, never splitting a single text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, start_indices = np.unique(
        (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
    )
    bounds = [*start_indices.tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list[str]], list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func``, which returns one value per text, in an Arrow UDF. Nulls are passed as ''."""
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[batch_slice].fill_null("").to_pylist()), arrow_type)
            for batch_slice in slice_by_bytes(texts, slice_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_texts, spark_type)
