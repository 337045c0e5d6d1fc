"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece is in size class k if k such pieces fit in a sequence but k + 1 do not. A class-k sequence
is complete after k pieces, so packing needs no search and no coordination between workers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, xxhash64

from riskmesh.llm.corpus import map_rows, select_texts
from riskmesh.llm.id_filter import split_by_ids
from riskmesh.llm.tokenizer import ID_BYTES, SharedTokenizer, ids_to_bytes
from riskmesh.sources.scratch import materialize_observed

SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<
        doc_id:bigint, copy:bigint, start:bigint, length:bigint, doc_tokens:bigint, offset:bigint>>
"""

# Number of low bits of a sequence id that hold its position in the lane. High bits hold the lane.
_POSITION_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of token ids from one copy of a document."""

    doc_id: int | None
    copy: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    slack: int = 64,
    pad_id: int = 0,
    docs_per_lane: int = 2048,
) -> DataFrame:
    """Return one row per packed sequence, with `ids` (little-endian 32-bit integers) and `pieces`.

    Each document is tokenised and terminated with `end_id`. It is split only if it exceeds
    `capacity` or would leave more than `slack` tokens unused in its size class's slot. Sequences
    are padded to `capacity` with `pad_id`, unless the unpadded length `n_tokens` is a power of two.

    Documents are hashed into buckets (lanes) of about `docs_per_lane`, each packed independently.
    The result therefore does not depend on the cluster or the input order, and a task holds only
    one open sequence per size class. Sequence ids are unique but not consecutive.

    Every row is packed: a null text becomes just `end_id`, a null id stays null, and duplicate rows
    are numbered by `copy` and distributed across lanes. Extra columns are ignored.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    end_bytes = ids_to_bytes(end_id)

    def iter_pieces(rows: Iterable[tuple]) -> Iterator[Piece]:
        for _, doc_id, copy, _, ids in rows:
            ids += end_bytes
            num_tokens, start = len(ids) // ID_BYTES, 0
            for length in iter_piece_lengths(num_tokens, capacity, slack):
                piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                yield Piece(doc_id, copy, start, length, num_tokens, piece_ids)
                start += length

    def pack_lanes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for lane, lane_rows in groupby(tokenizer.with_ids(rows), itemgetter(0)):
            for position, pieces in enumerate(
                pack_sequences(iter_pieces(lane_rows), capacity)
            ):
                yield lane << _POSITION_BITS | position, *_assemble_sequence(
                    pieces, capacity, pad_id
                )

    partitioned = _partition_by_lane(select_texts(documents), docs_per_lane)
    return map_rows(partitioned, pack_lanes, SEQUENCE_SCHEMA)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the CRC-32 of its packed token ids."""
    ids_expr = f"substring(ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    return sequences.select("sequence_id", "ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({ids_expr}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def iter_piece_lengths(num_tokens: int, capacity: int, slack: int) -> Iterator[int]:
    """Split off the largest fillable slot until the remainder fills its own to within `slack`."""
    while num_tokens:
        size_class = capacity // num_tokens
        within_slack = size_class and capacity // size_class - num_tokens <= slack
        length = num_tokens if within_slack else capacity // (size_class + 1)
        yield length
        num_tokens -= length


def pack_sequences(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield each class-k sequence at k pieces, then merge partial ones by first-fit decreasing."""
    open_by_class: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_by_class[size_class].append(piece)
        if len(open_by_class[size_class]) == size_class:
            yield open_by_class.pop(size_class)

    merged: list[list[Piece]] = []
    for partial_sequence in sorted(
        open_by_class.values(), key=_total_tokens, reverse=True
    ):
        free_tokens = capacity - _total_tokens(partial_sequence)
        if target := next(
            (seq for seq in merged if _total_tokens(seq) <= free_tokens), None
        ):
            target.extend(partial_sequence)
        else:
            merged.append(partial_sequence)
    yield from merged


def _total_tokens(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _assemble_sequence(
    pieces: list[Piece], capacity: int, pad_id: int
) -> tuple[int, bytes, list[tuple]]:
    *offsets, num_tokens = accumulate((piece.length for piece in pieces), initial=0)
    padding = ids_to_bytes(pad_id) * (
        0 if num_tokens.bit_count() == 1 else capacity - num_tokens
    )
    piece_metadata = [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
    return num_tokens, b"".join(piece.ids for piece in pieces) + padding, piece_metadata


def _partition_by_lane(texts: DataFrame, docs_per_lane: int) -> DataFrame:
    """Return `lane`, `doc_id`, `copy` and `text`, partitioned by lane in deterministic order."""
    num_lanes = max(1, round(texts.count() / docs_per_lane))
    num_tasks = min(
        num_lanes, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    duplicate_ids, metrics = materialize_observed(
        texts.groupBy("doc_id").count().filter("count > 1"), "count(*) AS ids"
    )
    possible_duplicates, unique = (
        split_by_ids(texts, duplicate_ids)
        if metrics["ids"]
        else (texts.limit(0), texts)
    )
    copy_counts = (
        possible_duplicates.groupBy("doc_id", "text")
        .count()
        .union(unique.select("*", lit(1)))
    )
    # Shuffle each text only once per target lane, and explode its copies after the shuffle.
    return (
        copy_counts.withColumn(
            "first", expr(f"explode(sequence(0, least(count, {num_lanes}) - 1))")
        )
        .withColumn(
            "lane", expr(f"(pmod(xxhash64(doc_id), {num_lanes}) + first) % {num_lanes}")
        )
        .repartitionById(num_tasks, (col("lane") % num_tasks).cast("int"))
        .withColumn("copy", expr(f"explode(sequence(first, count - 1, {num_lanes}))"))
        .sortWithinPartitions(
            "lane", "copy", xxhash64("doc_id", "copy"), "doc_id", "text"
        )
        .select("lane", "doc_id", "copy", "text")
    )
