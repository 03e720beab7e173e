"""Spark utilities shared by the text operators: input preparation, size-limited batches and intermediate tables."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotheat.llm import arrays
from spotheat.operators.scaling import BROADCAST_ROWS
from spotheat.session import new_scratch_path
from spotheat.sources.files import Folder

type Columns = Mapping[str, object]

BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
ROW_BYTES = 256
PASSTHROUGH_COLUMN = "carried"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package = weakref.WeakSet()
# For each session with shuffle cleanup active: the reference count and the original config value.
_shuffle_cleanup_sessions: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def select_texts(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null), and any ``keep`` columns in a passthrough struct."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    passthrough_cols = [struct(*keep).alias(PASSTHROUGH_COLUMN)] if keep else []
    return docs.select(
        col("doc_id").cast("long"), text.alias("text"), *passthrough_cols
    )


def schema_with_passthrough(ddl: str, texts: DataFrame) -> StructType:
    """Parse the schema ``ddl`` and append the passthrough struct if ``texts`` has one."""
    return StructType(
        [
            *StructType.fromDDL(ddl),
            *(field for field in texts.schema if field.name == PASSTHROUGH_COLUMN),
        ]
    )


def unpack_passthrough_columns(df: DataFrame) -> DataFrame:
    """Flatten the passthrough struct, dropping fields whose names collide with an output column."""
    if PASSTHROUGH_COLUMN not in df.columns:
        return df
    output_cols = [name for name in df.columns if name != PASSTHROUGH_COLUMN]
    passthrough_cols = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *output_cols,
        *(df[PASSTHROUGH_COLUMN][name].alias(name) for name in passthrough_cols),
    )


def to_column_dict(rows: pa.Table | pa.RecordBatch) -> dict[str, object]:
    return dict(zip(rows.column_names, rows.columns))


def as_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes``, or one oversized text. Release unused Arrow memory after each."""
    for row_slice in arrays.batch_by_size(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, max_bytes
    ):
        yield row_slice
        pa.default_memory_pool().release_unused()


def make_table_builder(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.Table]:
    """Return a function for tasks that builds an Arrow table with ``schema`` from named arrays, ignoring extras."""
    prepare_executors(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}, arrow_schema
    )


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of at most ``max_bytes`` of text, without a shuffle."""
    build_table = make_table_builder(texts.sparkSession, schema)

    def process_batches(batches):
        for batch in batches:
            for row_slice in iter_text_batches(batch["text"], max_bytes):
                yield from build_table(func(batch[row_slice])).to_batches()

    return texts.mapInArrow(process_batches, schema)


def prepare_executors(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, and ship this package to the executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "7m")
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if context in _contexts_with_package or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    zip_name = f"{package.name}-{uuid.uuid4().hex}.zip"
    folder.create(zip_name, zip_buffer.getvalue())
    context.addPyFile(folder.path(zip_name))
    _contexts_with_package.add(context)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, so that the files do not accumulate during a long job.

    The setting is session-wide, so the last thread to exit the context restores it.
    """
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_sessions.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        _shuffle_cleanup_sessions[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_sessions.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_sessions[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new directory (by default in shared scratch storage) and read them back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with freeing_shuffles(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count allows, else sort-merge. Expects materialized, narrow, fixed-width rows.

    Both tolerate key skew on the other side: either it is not shuffled, or adaptive execution splits the partition.
    """
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows.hint("merge")


class Scratch:
    """Intermediate tables for one job, written to shared storage so that they survive executor loss."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    @classmethod
    @contextmanager
    def open(cls, spark: SparkSession, purpose: str) -> Iterator[Scratch]:
        """Open a scratch area whose tables are deleted when the context exits."""
        with Folder.temporary(spark, purpose) as folder:
            yield cls(folder)

    def table(self, rows: DataFrame) -> DataFrame:
        return stored(rows, self._folder.path(uuid.uuid4().hex))

    def lookup(self, rows: DataFrame) -> DataFrame:
        return with_join_hint(self.table(rows))
