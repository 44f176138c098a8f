"""Helpers for running NumPy code over a text column, with models broadcast once per executor."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 8 << 20
GROUP_BYTES = 256 << 10
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickledByValue:
    """Wrapper that unpickles to the wrapped value. A plain broadcast would pickle the value's class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package. The caller is responsible for bounding its size."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is eight times larger, and both the JVM and Python hold each batch outside Spark-managed memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema_ddl))


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("string"), lit("")).cast("binary")


def batch_by_bytes(
    texts: Iterable[bytes], batch_bytes: int = GROUP_BYTES
) -> Iterator[list[bytes]]:
    """Yield texts in order as batches, flushing each batch once it reaches ``batch_bytes``."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text) + 1
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def batch_arrow_texts(
    texts: pa.Array, batch_bytes: int = GROUP_BYTES
) -> Iterator[list[bytes]]:
    return batch_by_bytes((text.as_py() for text in texts), batch_bytes)


def map_texts(
    text: Column | str,
    batch_fn: Callable[[list[bytes]], Iterable],
    result_type: str,
    batch_bytes: int = GROUP_BYTES,
) -> Column:
    """Apply ``batch_fn`` to small batches of whole UTF-8 texts, producing one result per text.

    Nulls are passed as empty texts. Working memory scales with the longest text, not the Arrow batch size.
    Returns a generator column, because Spark would re-evaluate a plain projection for every filter on it.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def map_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result
                for batch in batch_arrow_texts(texts, batch_bytes)
                for result in batch_fn(batch)
            ],
            arrow_type,
        )

    return explode(array(map_udf(utf8(text))))
