"""Cache training rows as blocks of arrays and aggregate over them.

Boosting makes one pass per tree, so blocks are kept in an RDD to avoid query planning on each pass.
They are cached as plain tuples, since a pickled `Block` would include its class, which would then be
rebuilt on every pass.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from riskmesh.ml.binning import to_bins, quantise
from riskmesh.sources.scratch import materialize_observed

_FAN_IN = 64
_ROWS_WORTH_A_TASK = 25_000
_MAX_ROWS_PER_TASK = 4_000_000
_ROWS_PER_CHUNK = 2_048
_ROWS_PER_BLOCK = 65_536
_REWRITES_BETWEEN_STORES = 32
_GC_FREEZE_THRESHOLD = 20_000
_RETAINED_MEMORY_BYTES = 31 << 20
_BLOCK_SCHEMA = (
    "trains boolean, rows bigint, code_type string, codes binary, numbers binary"
)

# Other storage levels would require decompressing the blocks on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class Block(NamedTuple):
    """A batch of either training or validation rows. `margin` is the accumulated tree output.

    `codes[feature, row]` holds quantisation steps at first, and bins once their borders are known.
    """

    trains: bool
    codes: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray


class BlockTable:
    """Blocks cached across the cluster and recomputed from materialised tables on executor loss."""

    def __init__(self, rows: DataFrame, num_features: int) -> None:
        """Build blocks from rows of `trains`, `label`, `weight` and `num_features` numeric `inputs`."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                steps = quantise(batch["inputs"], num_features)
                numeric_columns = np.array(
                    [batch["label"], batch["weight"], np.zeros(len(batch))]
                )
                train_mask = batch["trains"].to_numpy(zero_copy_only=False)
                for is_train in np.unique(train_mask).tolist():
                    block = Block(
                        is_train,
                        steps[:, train_mask == is_train],
                        *numeric_columns[:, train_mask == is_train],
                    )
                    yield pa.RecordBatch.from_pylist(list(_split_block(block)))

        self._spark = rows.sparkSession
        self._replaced: list[RDD] = []
        self._pickled: dict[Callable, bytes] = {}
        self._store(rows.mapInArrow(pack_batches, _BLOCK_SCHEMA))

    def __enter__(self) -> BlockTable:
        return self

    def __exit__(self, *_: object) -> None:
        self._release_replaced()
        self._blocks.unpersist()

    def total(
        self, measure: Callable[..., np.ndarray], size: int, *state: object
    ) -> np.ndarray:
        """Sum one vector per partition, using tree aggregation to limit fan-in.

        `measure` receives a partition's blocks and `state`. Pickling it with all its dependencies is
        slow, so it is pickled only once. Anything that changes between passes must go in `state`.
        """
        if measure not in self._pickled:
            self._pickled[measure] = cloudpickle.dumps(
                partial(_aggregate_partition, measure)
            )
        pickled_func = self._pickled[measure]
        depth = max(
            1, math.ceil(math.log(max(self._blocks.getNumPartitions(), 1), _FAN_IN))
        )
        partial_sums = self._blocks.mapPartitions(
            lambda share: [pickle.loads(pickled_func)(share, *state)]
        )
        sums = (
            partial_sums.fold(0, add)
            if depth == 1
            else partial_sums.treeAggregate(0, add, add, depth)
        )
        self._release_replaced()
        return np.zeros(size) + sums

    def rewrite(self, transform: Callable[[Block], Block]) -> None:
        """Lazily apply `transform` to every cached block as part of the next pass.

        Periodically, the blocks are checkpointed to a table instead to truncate the lineage.
        """
        self._replaced.append(self._blocks)
        transformed = self._blocks.map(lambda fields: transform(Block(*fields)))
        if self._rewrites < _REWRITES_BETWEEN_STORES:
            self._blocks, self._rewrites = (
                _persist_blocks(transformed),
                self._rewrites + 1,
            )
        else:
            self._store(
                self._spark.createDataFrame(
                    transformed.flatMap(_split_block), _BLOCK_SCHEMA
                )
            )

    def _store(self, pieces: DataFrame) -> None:
        """Materialise small chunks and repartition them evenly to avoid task skew."""
        materialized, metrics = materialize_observed(
            pieces, "coalesce(sum(rows), 0) AS rows"
        )
        num_cores = self._spark.sparkContext.defaultParallelism
        num_waves = metrics["rows"] // (num_cores * _MAX_ROWS_PER_TASK) + 1
        num_partitions = min(
            metrics["rows"] // _ROWS_WORTH_A_TASK + 1, num_waves * num_cores
        )
        self._blocks = _persist_blocks(
            materialized.repartition(num_partitions).rdd.mapPartitions(
                _chunks_to_blocks
            )
        )
        self._rewrites = 0

    def _release_replaced(self) -> None:
        while self._replaced:
            self._replaced.pop().unpersist()


def bin_block(block: Block, borders: Sequence[Sequence[int]]) -> Block:
    """Convert a block's steps to bins and compact it for the many passes that read it.

    Labels and weights are downcast to the smallest lossless dtype.
    """
    label = _downcast(block.label)
    weight = _downcast(block.weight)
    return block._replace(
        codes=to_bins(block.codes, borders), label=label, weight=weight
    )


def retain_freed_memory() -> None:
    """Make this worker reuse freed memory for temporary arrays instead of calling mmap for each.

    The C allocator returns freed memory to the OS unless a larger allocation was freed earlier
    (see `M_MMAP_THRESHOLD` in mallopt(3)). This allocation is never touched, so it costs nothing.
    """
    np.empty(_RETAINED_MEMORY_BYTES, np.uint8)


def _aggregate_partition(
    measure: Callable, share: Iterator[tuple], *state: object
) -> np.ndarray:
    retain_freed_memory()
    return measure(_with_gc_freeze(map(Block._make, share)), *state)


def _with_gc_freeze(blocks: Iterator[Block]) -> Iterator[Block]:
    """Exclude this worker's imported objects from the garbage collection run after every task.

    Traversing them takes longer than a pass over a cached partition and delays the next pass.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
    return blocks


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.map(tuple).persist(_STORAGE_LEVEL)


def _downcast(values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.uint8, np.float32))
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _split_block(block: Block) -> Iterator[dict]:
    """Split a block into serialised chunks for storage."""
    numeric_columns = np.array([block.label, block.weight, block.margin])
    for start in range(0, len(block.label), _ROWS_PER_CHUNK):
        row_slice = slice(start, start + _ROWS_PER_CHUNK)
        yield {
            "trains": block.trains,
            "rows": len(block.label[row_slice]),
            "code_type": block.codes.dtype.name,
            "codes": block.codes[:, row_slice].tobytes(),
            "numbers": numeric_columns[:, row_slice].tobytes(),
        }


def _chunks_to_blocks(pieces: Iterable[Row]) -> Iterator[Block]:
    """Concatenate stored chunks into blocks large enough for efficient vectorised operations."""
    buffers: dict[bool, list[Row]] = {}
    row_counts = {True: 0, False: 0}
    for chunk in pieces:
        buffers.setdefault(chunk.trains, []).append(chunk)
        row_counts[chunk.trains] += chunk.rows
        if row_counts[chunk.trains] >= _ROWS_PER_BLOCK:
            row_counts[chunk.trains] = 0
            yield _concat_chunks(buffers.pop(chunk.trains))
    yield from map(_concat_chunks, buffers.values())


def _concat_chunks(pieces: list[Row]) -> Block:
    codes = [
        np.frombuffer(chunk.codes, chunk.code_type).reshape(-1, chunk.rows)
        for chunk in pieces
    ]
    numeric_columns = [np.frombuffer(chunk.numbers).reshape(3, -1) for chunk in pieces]
    return Block(pieces[0].trains, np.hstack(codes), *np.hstack(numeric_columns))
