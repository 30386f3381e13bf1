"""Format conversations as training windows that fit a token budget, with a loss mask on assistant responses.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. The role is URL-encoded. In the text, ``<|`` is escaped as ``<\\|``
and ``<\\`` as ``<\\\\``, which prevents turn marker injection and is fully reversible.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)

from shelfsift.llm.arrays import chunk_by_size, split_batches
from shelfsift.llm.corpus import ddl_to_arrow_schema, prepare_workers
from shelfsift.llm.tokenizing import encoder_for, broadcast_vocabulary
from shelfsift.operators.ordering import OrderedGroups
from shelfsift.operators.skew import lookup_join
from shelfsift.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SYSTEM, ASSISTANT = "system", "assistant"

_SLICE_BYTES = 1 << 20
_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "text"]
_WINDOW_SCHEMA = """conv_id long, first_turn long, n_repeated int, n_turns int, text string,
              loss_spans array<struct<start int, stop int>>, n_tokens long, over_budget boolean"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
              formatted_chars long, n_windows long, n_tokens long"""


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: ``tokens`` in total, with up to ``history_turns`` repeated turns within ``history_tokens``.

    A new window starts at least every ``segment_turns`` turns, so no task has to hold an entire long conversation.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    segment_turns: int = 256

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "tokens must be positive, and history_turns from 0 to below segment_turns"
            )


def format_chats(
    conversations_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split each conversation into windows of whole turns. Every turn is new in exactly one window.

    A window's ``text`` begins with ``n_repeated`` context turns: the conversation's opening system turn, if any,
    and as much history as the budget allows. These are followed by ``n_turns`` new turns, starting at index
    ``first_turn`` and ending with an assistant turn if one fits. ``loss_spans`` holds the code point ranges of the
    new assistant responses, so a repeated response is not trained on twice. Turns are never truncated: one that
    does not fit alongside the system turn gets a window flagged ``over_budget``. A turn's token count comes from
    the tokenizer and includes its markers.

    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as separate turns. A
    null role or text is treated as an empty string, and rows with a null ``conv_id`` form a single conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    spark = conversations_df.sparkSession
    turns_df = conversations_df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    segments_df = (
        _assign_segments(turns_df, budget)
        .groupBy("conversation", "segment")
        .agg(
            sort_array(collect_list(struct("is_new", *_TURN_SORT_COLUMNS))).alias(
                "turns"
            ),
            count_if(~col("is_new")).alias("n_context"),
            bool_or("is_opening").alias("has_opening"),
            F.sum(octet_length("text")).alias("bytes"),
        )
    )
    prepare_workers(spark)
    format_partition = partial(
        _format_batches,
        broadcast_vocabulary(spark, tokenizer_path),
        budget,
        ddl_to_arrow_schema(_WINDOW_SCHEMA),
    )
    prepared_df = segments_df.withColumns(
        {
            "conv_id": col("conversation.conv_id"),
            "bodies": transform("turns", _format_turn_body),
        }
    )
    return prepared_df.drop("conversation", "turns").mapInArrow(
        format_partition, _WINDOW_SCHEMA
    )


def _format_turn_body(turn: Column) -> Column:
    """Format the content between a turn's markers: the URL-encoded role, a newline and the escaped text."""
    return concat(
        url_encode(turn["role"]),
        lit("\n"),
        regexp_replace(turn["text"], r"<(?=[|\\])", r"<\\"),
    )


def _assign_segments(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add a ``segment`` column, replicating turns into any later segments that may need them as context."""
    single_segment_columns = {
        "segment": lit(0),
        "is_new": lit(True),
        "is_opening": lit(True),
    }
    long_conversations_df = materialize(
        turns_df.groupBy("conversation")
        .count()
        .filter(col("count") > budget.segment_turns)
    )
    if long_conversations_df.isEmpty():
        return turns_df.withColumns(single_segment_columns)
    numbered = OrderedGroups.of(
        lookup_join(turns_df, long_conversations_df, ["conversation"]),
        ["conversation"],
        _TURN_SORT_COLUMNS,
    ).numbered("number")
    turn_segment, last_segment = (
        floor((col(name) - 1) / budget.segment_turns) for name in ("number", "count")
    )
    history_segment = floor(
        (col("number") - 1 + budget.history_turns) / budget.segment_turns
    )
    end_segment = when(
        (col("number") == 1) & (col("role") == SYSTEM), last_segment
    ).otherwise(least(history_segment, last_segment))
    segmented_df = numbered.rows.withColumn(
        "segment", explode(sequence(turn_segment, end_segment))
    ).select(
        *turns_df.columns,
        "segment",
        (col("segment") == turn_segment).alias("is_new"),
        (col("number") == 1).alias("is_opening"),
    )
    return (
        lookup_join(turns_df, long_conversations_df, ["conversation"], "left_anti")
        .withColumns(single_segment_columns)
        .unionByName(materialize(segmented_df))
    )


def _format_batches(
    vocabulary: Broadcast,
    budget: WindowBudget,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segments in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_size(batch["bytes"].to_numpy(), _SLICE_BYTES)
    ):
        formatted_turns = pc.binary_join_element_wise(
            TURN_START, segments["bodies"].flatten().cast(pa.string()), TURN_END, ""
        )
        token_counts = iter(
            np.diff(encoder_for(vocabulary.value).encode(formatted_turns)[1]).tolist()
        )
        windows = [
            window
            for segment in segments.to_pylist()
            for window in _build_windows(
                segment, [next(token_counts) for _ in segment["bodies"]], budget
            )
        ]
        yield pa.RecordBatch.from_pylist(windows, schema)


def _build_windows(
    segment: dict, token_counts: list[int], budget: WindowBudget
) -> Iterator[dict]:
    """Yield a segment's windows, finding their boundaries by binary search over prefix sums of token counts."""
    bodies = segment["bodies"]
    token_offsets = [0, *accumulate(token_counts)]
    has_system = segment["has_opening"] and bodies[0].startswith(f"{SYSTEM}\n")
    is_assistant = [body.startswith(f"{ASSISTANT}\n") for body in bodies]
    start = segment["n_context"]
    while start < len(bodies):
        system_turns = [0] if has_system and start else []
        available_tokens = budget.tokens - token_offsets[len(system_turns)]
        history_budget = max(
            min(budget.history_tokens, available_tokens - token_counts[start]), 0
        )
        history_start = max(
            bisect_left(token_offsets, token_offsets[start] - history_budget),
            start - budget.history_turns,
            len(system_turns),
        )
        stop = max(
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        if stop < len(bodies):
            stop = next(
                (turn for turn in range(stop, start, -1) if is_assistant[turn - 1]),
                stop,
            )
        window_turns = [*system_turns, *range(history_start, stop)]
        formatted_turns = [
            f"{TURN_START}{bodies[turn]}{TURN_END}" for turn in window_turns
        ]
        turn_spans = zip(
            window_turns,
            pairwise(accumulate(map(len, formatted_turns), initial=0)),
            strict=True,
        )
        n_tokens = sum(token_counts[turn] for turn in window_turns)
        yield {
            "conv_id": segment["conv_id"],
            "first_turn": segment["segment"] * budget.segment_turns
            + start
            - segment["n_context"],
            "n_repeated": len(window_turns) - (stop - start),
            "n_turns": stop - start,
            "text": "".join(formatted_turns),
            "loss_spans": [
                {
                    "start": begin + len(f"{TURN_START}{ASSISTANT}\n"),
                    "stop": end - len(TURN_END),
                }
                for turn, (begin, end) in turn_spans
                if turn >= start and is_assistant[turn]
            ],
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
        }
        start = stop


def unescape(text: str) -> str:
    """Reverse the marker escaping applied during formatting."""
    return text.replace("<\\", "<")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a window into one ``(role, text)`` pair per turn."""
    return [(unquote_plus(role), unescape(body)) for role, body in _TURN.findall(text)]


def digest_chats(windows_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from windows to audit that no turn was lost, injected or trained on twice.

    ``turns_sha256`` hashes the role and text of every new turn, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. Hashing is sequential, so each conversation's
    windows are streamed in order.
    """
    prepare_workers(windows_df.sparkSession)
    schema = ddl_to_arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "text", _SLICE_BYTES)
            for row in batch.to_pylist()
        )
        digests = (
            _digest(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in batched(digests, 1024)
        )

    return (
        windows_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )


def _digest(conv_id: int | None, windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_windows", "n_tokens"), 0
    )
    for window in windows:
        new_turns = parse_turns(window["text"])[window["n_repeated"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["stop"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        increments = (
            len(new_turns),
            len(loss_text),
            len(window["text"]),
            1,
            window["n_tokens"],
        )
        totals = {
            name: total + increment
            for (name, total), increment in zip(totals.items(), increments, strict=True)
        }
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }
