"""Store a tokenised corpus as bit-packed blocks with offsets for sequential and random access.

Folder layout:

- `blocks/`: one file per shard. Each row is a block of whole documents, with their token ids
  `packed` at a fixed bit width, the block's token `offset` within the shard, and each document's id
  and end offset within the block.
- `shards/`: each shard's offset in the global token stream (`shard_start`) and its token count
  (`shard_ids`).
- `format.json`: the bit width. It is written last, so it also serves as the success marker.

Blocks are stored as uncompressed Parquet so that Spark commits them exactly once on any file system,
even with task retries, and any Parquet reader can skip to a block by offset or document id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from riskmesh.llm.bit_packing import required_bit_width, pack_ids, unpack_ids
from riskmesh.llm.corpus import map_rows, select_texts
from riskmesh.llm.tokenizer import ID_BYTES, SharedTokenizer, ids_to_bytes
from riskmesh.operators.frames import create_small_dataframe
from riskmesh.operators.joins import lookup_join
from riskmesh.sources import filesystem

BLOCK_SCHEMA = """
    shard int, offset bigint, end_offset bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, doc_ends array<bigint>, packed binary
"""
SHARD_SCHEMA = "shard int, shard_start bigint, shard_ids bigint"

# Keep row groups and pages small to limit how much a random read has to fetch.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size": str(128 << 10),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_block: int = 1 << 15,
) -> TokenFiles:
    """Write each document's token ids plus `end_id` to a new folder, in ascending `doc_id` order.

    A block is flushed after the document that brings it to at least `tokens_per_block` tokens.
    Documents are range-partitioned into one shard per shuffle partition. Existing token files are
    never overwritten.

    Every row is written: null text becomes just `end_id`, null ids sort first, and duplicate ids are
    ordered deterministically. Empty input produces files with no blocks. Extra columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    end_bytes = ids_to_bytes(end_id)
    bit_width = required_bit_width(max(tokenizer.vocabulary_size, end_id + 1))

    def encode_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(tokenizer.with_ids(rows), itemgetter(0)):
            encoded_docs = (
                (doc_id, token_ids + end_bytes)
                for _, doc_id, _, token_ids in shard_rows
            )
            offset = 0
            for doc_ids, doc_ends, token_ids in _blocks(encoded_docs, tokens_per_block):
                bounds = offset, offset + len(token_ids), doc_ids[0], doc_ids[-1]
                yield shard, *bounds, doc_ids, doc_ends, pack_ids(token_ids, bit_width)
                offset += len(token_ids)

    sort_keys = col("doc_id"), xxhash64("text")
    sharded_texts = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sharded_texts = sharded_texts.select(
        spark_partition_id().alias("shard"), "doc_id", "text"
    )
    blocks = map_rows(sharded_texts, encode_shards, BLOCK_SCHEMA)
    blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{folder}/blocks")

    written_blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    shard_sizes = dict(
        sorted(written_blocks.groupBy("shard").agg(F.max("end_offset")).collect())
    )
    shards = zip(
        shard_sizes, accumulate(shard_sizes.values(), initial=0), shard_sizes.values()
    )
    create_small_dataframe(spark, shards, SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/shards"
    )
    filesystem.write_json(
        spark, f"{folder}/format.json", {"bits": bit_width, "end_id": end_id}
    )
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for the output of `write_token_files`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.bits = filesystem.read_json(spark, f"{folder}/format.json")["bits"]
        self.blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
        self.shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")

    def documents(self) -> DataFrame:
        """Return `doc_id`, stream offset `start`, `n_tokens`, and `ids` in `ids_to_bytes` format."""
        return self._unpack(self.blocks)

    def document(self, doc_id: int) -> DataFrame:
        """Return the rows of `documents` with this id, reading only blocks that may contain it."""
        in_range = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        blocks = self.blocks.filter(in_range | col("first_doc_id").isNull())
        return self._unpack(blocks).filter(col("doc_id") == doc_id)

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """Read a slice of the token stream, such as a training sample, from the blocks it spans."""
        chunks = [np.empty(0, "<u4")]
        overlapping_shards = self.shards.filter(
            f"shard_start < {stop} AND shard_start + shard_ids > {start}"
        )
        for shard, shard_start, _ in sorted(overlapping_shards.collect()):
            local_start = start - shard_start
            local_stop = stop - shard_start
            overlap_filter = f"shard = {shard} AND offset < {local_stop} AND end_offset > {local_start}"
            blocks = self.blocks.filter(overlap_filter)
            for offset, end_offset, packed in sorted(
                blocks["offset", "end_offset", "packed"].collect()
            ):
                slice_bounds = (
                    max(local_start, offset) - offset,
                    min(local_stop, end_offset) - offset,
                )
                chunks.append(unpack_ids(bytes(packed), self.bits, *slice_bounds))
        return np.concatenate(chunks)

    def _unpack(self, blocks: DataFrame) -> DataFrame:
        bit_width = self.bits

        def unpack_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
            for block_start, doc_ids, doc_ends, packed in rows:
                token_ids = unpack_ids(packed, bit_width, 0, doc_ends[-1])
                for doc_id, start, end in zip(doc_ids, [0, *doc_ends], doc_ends):
                    yield doc_id, block_start + start, end - start, token_ids[
                        start:end
                    ].tobytes()

        blocks_with_start = lookup_join(
            blocks, self.shards, ["shard"], "inner"
        ).selectExpr(
            "shard_start + offset AS block_start", "doc_ids", "doc_ends", "packed"
        )
        return map_rows(
            blocks_with_start,
            unpack_blocks,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )


def _blocks(
    encoded_docs: Iterable[tuple], tokens_per_block: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Group encoded documents into blocks of (document ids, end offsets, token ids)."""
    doc_ids, doc_ends, buffer = [], [], bytearray()
    for doc_id, token_ids in encoded_docs:
        buffer += token_ids
        doc_ids.append(doc_id)
        doc_ends.append(len(buffer) // ID_BYTES)
        if doc_ends[-1] >= tokens_per_block:
            yield doc_ids, doc_ends, np.frombuffer(buffer, "<u4")
            doc_ids, doc_ends, buffer = [], [], bytearray()
    if doc_ids:
        yield doc_ids, doc_ends, np.frombuffer(buffer, "<u4")
