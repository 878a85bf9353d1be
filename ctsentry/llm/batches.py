"""Adding columns to documents from whole-text computations in Arrow batches.

Operators whose work Spark's own functions cannot express run on the texts as
Arrow batches. A batch is handed on in slices of bounded text size, so a
worker's memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ctsentry.session import pickle_by_value

#: Bytes of text, or members of lists, that one slice holds, unless a single one is longer.
SLICE_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of at most ``SLICE_BYTES`` in ``column``, one row at least."""
    values = batch.column(column)
    size_of = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(size_of(values), 0).to_pylist()
    start = held = 0
    for row, size in enumerate(sizes):
        if row > start and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def add_text_columns(documents: DataFrame, added: StructType,
                     start: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``documents`` with the columns ``added``, computed from ``text`` (null counts as empty).

    ``start`` runs once per task and returns the function that turns an array of
    texts into one value list or array for each added column. A column of
    ``documents`` that has the name of an added one (in any case) is replaced.
    """
    pickle_by_value(start.__module__, __name__)
    new = {f.name.lower() for f in added.fields}
    names = [f.name for f in documents.schema.fields]
    kept = [i for i, name in enumerate(names) if name.lower() not in new]
    text = next(i for i, name in enumerate(names) if name.lower() == "text")
    # columns go by number, so that names with dots and the like do no harm
    numbered = documents.toDF(*[f"_{i}" for i in range(len(names))])
    source = numbered.select(*[f"_{i}" for i in kept])
    out = StructType([*source.schema.fields, *added.fields])
    out_names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in text_slices(batch, f"_{text}"):
                texts = pc.fill_null(part.column(f"_{text}"), "")
                columns = [x if isinstance(x, pa.Array) else pa.array(x)
                           for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=out_names)

    return source.mapInArrow(run, out).toDF(*[names[i] for i in kept], *added.names)
