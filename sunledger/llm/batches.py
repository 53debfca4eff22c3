"""Handing texts to numpy code in tasks, in portions that bound its memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 1 << 19
# What a row counts for besides its text, so that a portion of tiny texts is bounded as well.
_ROW_OVERHEAD_BYTES = 256

Columns = dict[str, object]


def encode_utf8(text: Column | str = "text") -> Column:
    """The bytes of a text, none for a null."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """A column function of texts, from one that maps an Arrow array of their bytes."""

    def by_portion(texts: pa.Array) -> pa.Array:
        cuts = _cuts(_estimate_row_bytes(texts), MAX_BATCH_BYTES)
        return pa.concat_arrays(
            [function(texts[start:end]) for start, end in pairwise(cuts)]
        )

    by_portion.__name__ = function.__name__
    udf = arrow_udf(by_portion, returns)
    return lambda text: udf(encode_utf8(text))


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Map portions of rows, measured by their binary column `data`, to the columns of `schema`."""

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                _cuts(_estimate_row_bytes(batch["data"]), portion_bytes)
            ):
                yield batch[start:end]

    return _map_in_arrow(rows, portions, function, schema)


def map_grouped_batches(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Like `map_portions`, but rows with equal BIGINT `key` lie side by side in one portion.

    A portion holds many small groups, which spares them a call each. The caller must have bounded
    the size of a group.
    """

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            if waiting and waiting[-1][key][-1].as_py() != keys[0]:
                yield pa.concat_batches(waiting)
                waiting = []
            last_rows = _cuts(_estimate_row_bytes(batch["data"]), portion_bytes)[1:] - 1
            cuts = np.unique(keys.searchsorted(keys[last_rows]))
            start = 0
            for end in cuts[cuts > 0]:
                yield pa.concat_batches([*waiting, batch[start:end]])
                waiting, start = [], end
            waiting.append(batch[start:])
        if waiting:
            yield pa.concat_batches(waiting)

    return _map_in_arrow(
        rows.repartition(key).sortWithinPartitions(key), portions, function, schema
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The Arrow lists `values[bounds[i]:bounds[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _map_in_arrow(
    rows: DataFrame, portions: Callable, function: Callable, schema: StructType | str
) -> DataFrame:
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(declared)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in portions(batches):
            yield pa.RecordBatch.from_pydict(function(portion), arrow_schema)

    task.__name__ = function.__name__
    return rows.mapInArrow(task, declared)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES


def _cuts(weights: np.ndarray, limit: int) -> np.ndarray:
    """Bounds of runs of rows that exceed `limit` by no more than their last row."""
    portion = (np.cumsum(weights) - weights) // limit
    return np.concatenate([[0], np.flatnonzero(np.diff(portion)) + 1, [len(weights)]])
