"""Split conversations into training windows of whole turns that fit a token budget."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from riskmesh.llm.chat_template import HEADER, format_turn, parse_turns, unescape
from riskmesh.llm.corpus import map_rows, text_or_empty
from riskmesh.llm.prefix_sums import with_exclusive_prefix_sum
from riskmesh.llm.tokenizer import ID_BYTES, SharedTokenizer
from riskmesh.operators.joins import lookup_join
from riskmesh.sources.scratch import materialize_observed

WINDOW_SCHEMA = """
    conv_id bigint, first_turn bigint, repeated_turns int, text string,
    loss_spans array<struct<start:int, end:int>>, n_tokens bigint, over_budget boolean
"""


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    budget: int = 2048,
    history_turns: int = 2,
    chapter_turns: int = 1024,
) -> DataFrame:
    """Return one row per window, with its templated `text` and the `loss_spans` to train on.

    A window repeats the conversation's opening system turn and up to `history_turns` turns before
    its new turns, which begin at position `first_turn`. The spans, in code points, cover the
    escaped text of the new assistant turns, so each is a target exactly once. Turns are never
    truncated: one that does not fit with the system turn gets a window flagged `over_budget`.

    A window also ends every `chapter_turns` turns, so long conversations can be split across tasks.

    Rows are ordered by `turn` (nulls last), role and text; duplicate rows are kept as separate
    turns. A null role or text is treated as empty, rows with a null `conv_id` are dropped, and
    extra columns are ignored.
    """
    tokenizer = SharedTokenizer(conversations.sparkSession, tokenizer_path)

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        ((_, header_ids),) = tokenizer.with_ids([(HEADER,)])
        header_size = len(header_ids) // ID_BYTES
        formatted = (
            (*keys, role, *format_turn(role, text)) for *keys, role, text in rows
        )
        for (conv_id, chunk_no), turns in groupby(
            tokenizer.with_ids(formatted), itemgetter(0, 1)
        ):
            _, _, context_types, roles, starts, ends, markups, ids = zip(*turns)
            token_counts = [len(turn_ids) // ID_BYTES for turn_ids in ids]
            start = sum(map(bool, context_types))
            has_system = (
                context_types[0] == "system" or chunk_no == 0 and roles[0] == "system"
            )
            plan = plan_windows(
                token_counts, has_system, start, budget - header_size, history_turns
            )
            for context, new_turns in plan:
                window_turns = [*context, *new_turns]
                parts = [HEADER, *(markups[turn] for turn in window_turns)]
                spans = [
                    (offset + starts[turn], offset + ends[turn])
                    for turn, offset in zip(window_turns, accumulate(map(len, parts)))
                    if turn in new_turns and roles[turn] == "assistant"
                ]
                size = header_size + sum(token_counts[turn] for turn in window_turns)
                first_turn = chunk_no * chapter_turns + new_turns.start - start
                yield conv_id, first_turn, len(context), "".join(
                    parts
                ), spans, size, size > budget

    turns = conversations.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    chunked_turns = (
        _assign_turn_chunks(turns, chapter_turns, history_turns)
        .repartition("conv_id", "chapter")
        .sortWithinPartitions("conv_id", "chapter", *_turn_order())
        .select("conv_id", "chapter", "carried", "role", "text")
    )
    return map_rows(chunked_turns, format_partition, WINDOW_SCHEMA)


def plan_windows(
    token_counts: Sequence[int],
    has_system: bool,
    start: int,
    budget: int,
    history_turns: int,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, from turn `start` onwards.

    History uses at most half of the available budget, and never tokens the first new turn needs.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        system_turns = [0] if has_system and start else []
        available = budget - prefix_sums[len(system_turns)]
        history_budget = max(0, min(available // 2, available - token_counts[start]))
        earliest_in_budget = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget
        )
        history_start = max(
            earliest_in_budget, start - history_turns, len(system_turns)
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available) - 1,
        )
        yield [*system_turns, *range(history_start, start)], range(start, end)
        start = end


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, to verify that windowing is lossless.

    `turns_sha256` hashes role, newline, text and newline for each turn, and `loss_sha256` hashes
    all text under the loss mask. Hashing is sequential, so a conversation's windows are streamed
    through a single task, one at a time.
    """

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_windows in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for _, repeated_turns, text, spans in conv_windows:
                for role, content in islice(parse_turns(text), repeated_turns, None):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    unescape(text[span["start"] : span["end"]]) for span in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                formatted_chars += len(text)
                n_windows += 1
            digests = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
            yield conv_id, *digests, formatted_chars, n_windows

    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(
        sorted_windows.select("conv_id", "repeated_turns", "text", "loss_spans"),
        digest_partition,
        """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
        loss_sha256 string, formatted_chars bigint, n_windows bigint""",
    )


def _turn_order() -> list[Column]:
    return [col("turn").asc_nulls_last(), col("role"), col("text")]


def _assign_turn_chunks(
    turns: DataFrame, chapter_turns: int, history_turns: int
) -> DataFrame:
    """Assign turns to chunks (`chapter`), copying context turns into later chunks as `carried`."""
    long_convs, metrics = materialize_observed(
        turns.groupBy("conv_id").count().filter(col("count") > chapter_turns),
        "count(*) AS found",
    )
    default_cols = {
        "chapter": lit(0).cast("bigint"),
        "carried": lit(None).cast("string"),
    }
    if not metrics["found"]:
        return turns.withColumns(default_cols)
    long_conv_turns = lookup_join(turns, long_convs, ["conv_id"], "inner")
    indexed = with_exclusive_prefix_sum(
        long_conv_turns, col("conv_id"), _turn_order(), lit(1), "position"
    )
    is_system = "position = 0 AND role = 'system'"
    chunk_no = f"position div {chapter_turns}"
    last_position = (
        f"least(if({is_system}, count, position + {history_turns}), count - 1)"
    )
    chunks = expr(f"explode(sequence({chunk_no}, {last_position} div {chapter_turns}))")
    context = f"CASE WHEN chapter > {chunk_no} THEN if({is_system}, 'system', 'history') END AS carried"
    chunked = indexed.withColumn("chapter", chunks).selectExpr(
        *turns.columns, "chapter", context
    )
    unchunked = lookup_join(turns, long_convs, ["conv_id"], "left_anti").withColumns(
        default_cols
    )
    return unchunked.unionByName(chunked)
