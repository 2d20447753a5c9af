"""Sum fixed-size arrays that tasks compute, slice by slice and in levels, so that no task gets an array from every other."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 32
#: Arrays of a slice that one task adds up.
FAN_IN = 128
#: Number type of the arrays that each level adds up; three levels join those of two million tasks.
LEVELS = (np.float32, np.float64, np.float64)

_SCHEMA = "slice int, part int, data binary"


def _added(kind: type):
    def run(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(piece.as_buffer(), dtype=kind).astype(np.float64) for piece in table["data"])
        return pa.table({"slice": table["slice"][:1], "part": table["part"][:1], "data": pa.array([total.tobytes()], pa.binary())})
    return run


def summed(rows: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of the array of ``size`` numbers that ``compute`` makes of a task's batches.

    Each task's numbers travel in single precision and are summed in double. ``size`` is a multiple of SLICES and does not depend on the data, so the result may go to the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.split(compute(batches).astype(np.float32), SLICES)
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([TaskContext.get().partitionId()] * SLICES, pa.int32()),
                               pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "part", "data"])
    sums = rows.mapInArrow(run, _SCHEMA)
    for kind in LEVELS:
        sums = (sums.select("slice", F.floor(F.col("part") / FAN_IN).cast("int").alias("part"), "data")
                .groupBy("slice", "part").applyInArrow(_added(kind), _SCHEMA))
    whole = np.zeros((SLICES, size // SLICES))
    for number, _, data in sums.collect():
        whole[number] += np.frombuffer(data, dtype=np.float64)
    return whole.reshape(-1)
