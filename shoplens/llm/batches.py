"""Running numpy code over whole texts, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach ``limit`` bytes; one longer text stands alone."""
    start = size = 0
    for i, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if size and size + (length or 0) > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, key: str, texts: str | list[str], compute: Callable[..., list],
              schema: str, limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``compute`` to slices of the text columns, of about ``limit`` bytes, and return the key with its results.

    ``compute`` gets one list of strings per text column (null becomes an empty
    text) and returns one column per field of ``schema``, a DDL list without the
    key. Only the named columns are sent to Python, so other columns of ``df``
    may have any name.
    """
    texts = [texts] if isinstance(texts, str) else texts
    kind = df.schema[key].dataType.simpleString()
    source = df.select(F.col(key).alias("key"), *(F.coalesce(F.col(t), F.lit("")).alias(f"text{i}")
                                                  for i, t in enumerate(texts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=limit):
                results = compute(*(part.column(i + 1).to_pylist() for i in range(len(texts))))
                arrays = [part.column(0), *(x if isinstance(x, pa.Array) else pa.array(x) for x in results)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    fields = [f"`{key}` {kind}", schema]
    names = [key, *StructType.fromDDL(schema).names]
    return source.mapInArrow(run, ", ".join(fields))
