"""Helpers for processing Arrow batches within a task using bounded memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB unless already configured, since several copies of each batch are held in memory."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "8m")


def iter_values(values: pa.Array) -> Iterator:
    """Lazily convert the values of an Arrow array to Python objects."""
    return (value.as_py() for value in values)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a text column into the fewest evenly sized slices of up to about ``max_bytes``, keeping each text whole."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    if len(end_offsets):
        num_slices = -(-int(end_offsets[-1]) // max_bytes)
        bounds = np.unique(
            [
                0,
                *np.searchsorted(
                    end_offsets, np.arange(1, num_slices) * end_offsets[-1] / num_slices
                ),
                len(end_offsets),
            ]
        ).tolist()
        yield from map(slice, bounds, bounds[1:])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
