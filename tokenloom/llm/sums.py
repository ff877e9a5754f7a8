"""Sums of large arrays that tasks have made."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenloom.llm.tables import fetched

FAN_IN = 16
PIECE = 1 << 20  # bytes of an array in one row
PARTS = "piece int, part binary"


def as_parts(array: np.ndarray) -> pa.RecordBatch:
    """The array in rows of bounded size."""
    data = array.tobytes()
    pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
    return _rows(dict(enumerate(pieces)))


def _rows(pieces: dict[int, bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(pieces), pa.int32()), pa.array(list(pieces.values()), pa.binary())], ["piece", "part"])


def array_total(parts: DataFrame, size: int, kind: type = np.float64) -> np.ndarray:
    """The sum of all arrays, each of ``size`` numbers of one kind, that tasks gave
    by ``as_parts``.  Each step adds up about 16 arrays, one after another and
    large ones in several tasks, so neither a task nor the driver holds many."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, part in zip(batch.column("piece").to_pylist(), batch.column("part")):
                values = np.frombuffer(part.as_buffer(), kind)
                total[piece] = total[piece] + values if piece in total else values.copy()
        yield _rows({piece: values.tobytes() for piece, values in total.items()})

    tasks = parts.rdd.getNumPartitions()
    pieces = max(1, -(-size * np.dtype(kind).itemsize // PIECE))
    while True:
        tasks = max(1, -(-tasks // FAN_IN))
        if pieces == 1:
            parts = parts.repartition(tasks)
        else:
            parts = parts.repartition(tasks * min(pieces, FAN_IN), F.spark_partition_id() % tasks, "piece")
        parts = parts.mapInArrow(add, PARTS)
        if tasks == 1:
            break
    out = np.zeros(size, kind)
    width = PIECE // np.dtype(kind).itemsize
    for row in parts.collect() if pieces == 1 else fetched(parts, "sums"):
        out[row.piece * width:(row.piece + 1) * width] = np.frombuffer(row.part, kind)
    return out
