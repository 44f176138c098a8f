"""Helpers for keying, packing and shuffling corpus rows, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType

from cropledger.execution import shuffle_partitions, union_copartitioned

MAX_RANDOM_HASH = (1 << 63) - 1
COPIES_PER_CHUNK = 256


def column(name: str) -> Column:
    """Return the top-level column with this name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def random_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom integer from 0 to ``MAX_RANDOM_HASH``."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 1)


def content_hash(df: DataFrame, *salt: Column) -> Column:
    """Hash all columns of a row. A different ``salt`` produces a different hash."""
    hash_inputs = list(salt)
    for field in df.schema:
        value = column(field.name)
        is_numeric_or_binary = isinstance(field.dataType, (NumericType, BinaryType))
        hash_inputs += [
            value.isNull(),
            value if is_numeric_or_binary else value.cast("string"),
        ]
    return xxhash64(*hash_inputs)


def row_key(docs: DataFrame) -> Column:
    """Build a key shared only by identical rows, even with null or duplicate ids. Sorts by ``doc_id``, nulls last."""
    # Keep fields nullable to match Parquet reads. Otherwise a join would cast the key and add a shuffle.
    key_type = f"struct<lacks_id: boolean, doc_id: {docs.select('doc_id').dtypes[0][1]}, content: bigint>"
    return (
        struct(isnull("doc_id"), "doc_id", content_hash(docs))
        .cast(key_type)
        .alias("row_key")
    )


def pack_row() -> Column:
    """Pack all columns into the ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fields of the ``row`` struct, then ``extra_columns``, which replace fields of the same name."""
    replaced_names = {name.lower() for name in extra_columns}
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in field_names], *extra_columns
    )


def fetch_rows(docs: DataFrame, row_keys: DataFrame, *columns: Column) -> DataFrame:
    """Join ``row_keys`` to the given columns of ``docs`` on ``row_key``.

    Exact duplicates in ``docs`` are dropped before the shuffle, so each key is joined once.
    """
    return (
        docs.select(row_key(docs), *columns)
        .dropDuplicates(["row_key"])
        .join(row_keys, "row_key")
    )


def split_copies_into_chunks(copy_counts: DataFrame) -> DataFrame:
    """Split each row's ``copies`` count into chunks, emitting one row per chunk with its ``first_copy`` index.

    The chunk size is the larger of ``COPIES_PER_CHUNK`` and the square root of the copy count, so both the
    chunks per row and the copies per chunk stay small enough for one task.
    """
    chunk_size = f"greatest({COPIES_PER_CHUNK}, ceil(sqrt(copies)))"
    chunks = copy_counts.withColumn(
        "first_copy", expr(f"explode(sequence(0L, copies - 1, {chunk_size}))")
    )
    return chunks.withColumn(
        "copies", expr(f"least(copies - first_copy, {chunk_size})")
    )


def explode_copies(copy_counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    Rows must have a ``row_key`` and at least one copy. Only rows with more than ``COPIES_PER_CHUNK`` copies
    are shuffled, to distribute their copies across tasks.
    """
    is_skewed = col("copies") > COPIES_PER_CHUNK
    n_partitions = shuffle_partitions(copy_counts.sparkSession)
    skewed = split_copies_into_chunks(copy_counts.filter(is_skewed)).repartition(
        n_partitions, "row_key", "first_copy"
    )
    chunks = union_copartitioned(
        copy_counts.filter(~is_skewed).withColumn("first_copy", lit(0)), skewed
    )
    copy_index = expr("explode(sequence(first_copy, first_copy + copies - 1))")
    return chunks.withColumn("copy", copy_index).drop("first_copy", "copies")


def random_hash_bucket(hash_col: str, group_size_col: str) -> Column:
    """Range-partition a group of n rows into about ``4 * sqrt(n)`` buckets, preserving random hash order."""
    return expr(
        f"{hash_col} div ({MAX_RANDOM_HASH} div ceil(4 * sqrt({group_size_col})))"
    )
