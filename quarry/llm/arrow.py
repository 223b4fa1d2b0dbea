"""Run a function over the texts of a table in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 8 << 20


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` that hold about ``limit`` bytes of text each, one row at least."""
    start = held = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def utf8(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes; null is an empty text."""
    return [x or b"" for x in batch.column(text).cast(pa.binary()).to_pylist()]


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | dict], schema: StructType | str, text: str = "text"
) -> DataFrame:
    """``df`` mapped piece by piece. ``function`` returns a batch, or the columns
    of the result by name."""
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                out = function(piece)
                if isinstance(out, dict):
                    columns = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(out.values(), arrow, strict=True)]
                    out = pa.RecordBatch.from_arrays(columns, names=arrow.names)
                yield out

    return df.mapInArrow(run, schema)
