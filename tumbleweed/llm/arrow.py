"""Small helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are long: an Arrow batch of the usual 10,000 rows could hold hundreds of megabytes.
BATCH_ROWS = 500


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, read on the driver so that executors need no copy of it.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, null as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def with_columns(
    df: DataFrame,
    fields: list[T.StructField],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    read_only: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with columns appended that ``compute`` derives from each Arrow batch.

    A column of ``df`` that has the name of a new one is replaced, whatever its case. Columns in
    ``read_only`` are there for ``compute`` and left out of the result.
    """
    new = {field.name.lower() for field in fields} | {name.lower() for name in read_only}
    kept = [name for name in df.columns if name.lower() not in new]
    schema = T.StructType([*df.select(*map(quoted, kept)).schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                arrays = [batch.column(name) for name in kept] + compute(batch)
                yield pa.RecordBatch.from_arrays(arrays, [*kept, *(f.name for f in fields)])

    return df.mapInArrow(run, schema)


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, as Spark expects it."""
    return "`" + name.replace("`", "``") + "`"
