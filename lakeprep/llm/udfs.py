"""Arrow UDF helpers that run NumPy code on batches with bounded memory.

The UDFs are marked nondeterministic only so that Spark does not inline them into a downstream
filter and evaluate them twice.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lakeprep.llm.arrays import (
    BYTES_PER_SLICE,
    lengths_to_offsets,
    to_list_array,
    iter_slices,
)

# Number of output rows a task buffers before flushing them to Spark.
MAX_ROWS_IN_MEMORY = 1 << 18


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: Column,
    slice_size: int = BYTES_PER_SLICE,
) -> Column:
    """Apply ``func`` to a string or array column in slices of about ``slice_size``, keeping rows whole."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))
        # Release unused Arrow memory, which an idle worker would otherwise hold between tasks.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def map_to_struct_array(
    func: Callable[..., Sequence], schema_ddl: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to each row and zip the columns it returns into an array of ``schema_ddl`` structs.

    ``func`` receives binary inputs as bytes, and arrays, which must not be null, as NumPy arrays.
    """
    row_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(row_type))

    def convert_scalar(value: pa.Scalar) -> object:
        return (
            value.values.to_numpy()
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    def build_output_batch(tables: list[Sequence]) -> pa.Array:
        columns = [
            pa.array(np.concatenate(parts), field.type)
            for field, parts in zip(arrow_fields, zip(*tables))
        ]
        structs = pa.StructArray.from_arrays(columns, fields=arrow_fields)
        return to_list_array(
            structs, lengths_to_offsets([len(table[0]) for table in tables])
        )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            tables, n_buffered_rows = [], 0
            for values in zip(*batch.flatten()):
                tables.append(func(*map(convert_scalar, values)))
                n_buffered_rows += len(tables[-1][0])
                if n_buffered_rows >= MAX_ROWS_IN_MEMORY:
                    yield build_output_batch(tables)
                    tables, n_buffered_rows = [], 0
            if tables:
                yield build_output_batch(tables)
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, ArrayType(row_type)).asNondeterministic()(
        F.struct(*inputs)
    )
