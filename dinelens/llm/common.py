"""What the corpus operators share: columns computed from texts in Arrow batches, and held-out splits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 256


def add_text_columns(docs: DataFrame, text: str, fields: T.StructType,
                     prepare: Callable[[], Callable[[list[str | None]], list[pa.Array]]],
                     rows_at_once: int = ROWS_AT_ONCE, keep_text: bool = True) -> DataFrame:
    """`docs` plus the columns `fields`, computed from whole texts.

    `prepare` runs once per task and returns a function from a list of texts to
    one Arrow array per field.  A column of `docs` with the name of a new one is
    replaced.  Rows pass in slices of `rows_at_once`, so memory follows the texts
    of one slice.  Without `keep_text` the texts don't come back from Python.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in docs.columns if c.lower() not in new and (keep_text or c != text)]
    source = docs.select(*(F.col(f"`{c}`") for c in kept))
    if text in kept and dict(source.dtypes)[text] == "string":
        at = kept.index(text)
    else:
        at = len(kept)
        source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("__text"))
    schema = T.StructType([f for f in source.schema.fields[:len(kept)]] + list(fields))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                arrays = compute(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *arrays], names=names)

    return source.mapInArrow(run, schema)


def fold(key: str | Column, folds: int) -> Column:
    """A stable fold number from 0 to folds - 1: crc32 of the key's text, modulo `folds` (NULL keys: 0)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def ascii_lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case.

    On bytes, Python's lower() changes A-Z only and split() parts at exactly
    space, tab, line feed, vertical tab, form feed and carriage return.
    """
    return text.encode().lower().split() if text else []


def int_lists(parts: list[bytes], dtype: str = "<i4") -> pa.Array:
    """An Arrow list column from each row's integers as bytes."""
    values = np.frombuffer(b"".join(parts), dtype)
    ends = np.cumsum([0, *map(len, parts)]) // np.dtype(dtype).itemsize
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
