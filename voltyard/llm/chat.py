"""Format conversations as training windows that fit a token budget and align with turn boundaries.

A long conversation is split into several windows, each repeating the system turn and recent history as context. The
loss mask covers the text of every assistant turn exactly once: where it first appears, not where it is repeated.
"""

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltyard.llm.arrays import rebatch_by_text_size
from voltyard.llm.encoding import TextEncoder
from voltyard.llm.ranking import with_rank
from voltyard.llm.tasks import Batches, map_batches
from voltyard.llm.text import map_text_batches, sanitize_text
from voltyard.operators.joins import find_large_groups, route_by_group_size
from voltyard.session import materialize

# Chat template for one turn: OPEN, role, newline, text, CLOSE.
OPEN, CLOSE = "<turn>", "</turn>\n"
SYSTEM, ASSISTANT = "system", "assistant"

WINDOW_SCHEMA = """conv_id long, segment long, window_no long, text string, n_context_turns long, n_tokens long,
             over_budget boolean, loss_spans array<struct<start: long, end: long>>"""
DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
             formatted_chars long, n_windows long"""
ROWS_PER_BATCH = 256

_TURN_PATTERN = re.compile(f"{OPEN}(.*?)\n(.*?){CLOSE}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: Column) -> Column:
    r"""Double backslashes and escape turn markers as ``<\turn>`` and ``<\/turn>``, so no literal marker remains."""
    return regexp_replace(replace(text, lit("\\"), lit("\\\\")), "<(?=/?turn>)", r"<\\")


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a window into the role and unescaped text of each turn."""
    return [
        (unescape(role), unescape(body)) for role, body in _TURN_PATTERN.findall(text)
    ]


class _Turn(NamedTuple):
    conv_id: int
    segment: int
    is_new: bool
    is_opening: bool
    role: str
    text: str
    tokens: int
    tokens_through: int


@dataclass(frozen=True)
class ChatFormat:
    """Builds windows of at most ``budget`` tokens that repeat the system turn and up to ``history`` earlier turns.

    Turns are never truncated. History is dropped to make room for a new turn; a turn that does not fit alongside the
    system turn gets its own window, flagged ``over_budget``. A window also ends after every ``segment_turns`` turns,
    so a very long conversation can be split across tasks. Turn numbers are used only for ordering.
    """

    tokenizer: Path | str
    budget: int = 2048
    history: int = 2
    segment_turns: int = 1024

    def __post_init__(self):
        if (
            self.budget < 1
            or not 0 <= self.history < self.segment_turns
            or self.segment_turns < 4
        ):
            raise ValueError(
                "budget must be positive, and a segment at least 4 turns and longer than the history"
            )

    def windows(self, conversations: DataFrame) -> DataFrame:
        """Split ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) into windows; other columns are ignored.

        ``segment`` and ``window_no`` give the order of a conversation's windows. The first ``n_context_turns`` turns
        of ``text`` are repeated context. ``loss_spans`` are the code point ranges to train on.

        A null role or text is treated as empty. Turns are ordered by number (nulls last), then by role and text;
        duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. The system turn
        is the first turn with that role. Empty input produces no windows.
        """
        encoder = conversations.sparkSession.sparkContext.broadcast(
            TextEncoder(self.tokenizer)
        )
        conv_id = col("conv_id").cast("long").alias("conv_id")
        text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
        turns = conversations.select(
            struct(conv_id).alias("key"), conv_id, col("turn").cast("long"), *text_cols
        )
        large_groups = find_large_groups(turns, ["key"], self.segment_turns)
        rows = route_by_group_size(
            turns,
            large_groups,
            lambda df: _mark_as_new_turns(df, lit(0).cast("long")),
            self._in_segments,
        )

        role = replace(escape(col("role")), lit("\n"), lit("\\n"))
        rendered = concat(lit(OPEN), role, lit("\n"), escape(col("text")), lit(CLOSE))
        token_count = map_text_batches(
            lambda texts: pa.array(np.diff(encoder.value.encode(texts)[1])),
            "long",
            "rendered",
        )
        rows = (
            rows.withColumn("rendered", rendered)
            .withColumn("tokens", token_count)
            .drop("rendered")
        )

        sort_cols = [
            "is_new",
            desc("is_opening"),
            asc_nulls_last("turn"),
            "role",
            "text",
        ]
        cumulative_window = (
            Window.partitionBy("conv_id", "segment")
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = rows.withColumn(
            "tokens_through", F.sum("tokens").over(cumulative_window)
        ).withColumn("text", rendered)
        rows = rows.sortWithinPartitions("conv_id", "segment", "tokens_through").select(
            *_Turn._fields
        )
        return _map_partition_rows(rows, self._cut_segments, WINDOW_SCHEMA)

    def _in_segments(self, turns: DataFrame) -> DataFrame:
        """Renumber the turns of long conversations by rank, split them into segments, and add context to each."""
        with_sort_keys = turns.withColumns(
            {"unnumbered": isnull("turn"), "copy": monotonically_increasing_id()}
        )
        ranked = with_rank(
            materialize(with_sort_keys),
            ["conv_id"],
            ["unnumbered", "turn", "role", "text", "copy"],
        )
        new_turns = _mark_as_new_turns(
            ranked.withColumn("turn", col("rank")),
            expr(f"turn DIV {self.segment_turns:d}"),
        )
        return new_turns.unionByName(
            self._context(new_turns.drop("is_new")).withColumn("is_new", lit(False))
        )

    def _context(self, turns: DataFrame) -> DataFrame:
        """Return the context each segment carries over: the system turn and the previous segment's last turns."""
        sort_key = struct("segment", "turn", "role", "text")
        system_turns = (
            turns.where(col("role") == SYSTEM)
            .groupBy("conv_id")
            .agg(F.min(sort_key).alias("opening"))
        )
        segments = turns.select(col("conv_id").alias("of"), "segment").distinct()
        join_condition = system_turns.conv_id.eqNullSafe(segments.of) & (
            col("segment") > col("opening.segment")
        )
        system_context = system_turns.join(segments, join_condition).select(
            "conv_id",
            "segment",
            "opening.turn",
            "opening.role",
            "opening.text",
            lit(True).alias("is_opening"),
        )
        is_segment_tail = (
            pmod("turn", lit(self.segment_turns)) >= self.segment_turns - self.history
        )
        recent = turns.where(is_segment_tail & (col("role") != SYSTEM))
        return system_context.unionByName(
            recent.withColumns(
                {"segment": col("segment") + 1, "is_opening": lit(False)}
            )
        )

    def _cut_segments(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, turns in groupby(
            map(_Turn._make, rows), attrgetter("conv_id", "segment")
        ):
            for window_no, (context, new_turns) in enumerate(self._spans(turns)):
                n_tokens = sum(turn.tokens for turn in context + new_turns)
                text = "".join(turn.text for turn in context + new_turns)
                yield *key, window_no, text, len(
                    context
                ), n_tokens, n_tokens > self.budget, _loss_spans(context, new_turns)

    def _spans(
        self, turns: Iterable[_Turn]
    ) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
        """Yield each window's context and new turns, packing greedily up to the budget using token prefix sums."""
        system: list[_Turn] = []
        recent: deque[_Turn] = deque(maxlen=self.history)
        context, new_turns, limit = [], [], 0
        for turn in turns:
            if turn.is_new:
                if new_turns and turn.tokens_through > limit:
                    yield context, new_turns
                    new_turns = []
                if not new_turns:
                    history = list(recent)
                    while (
                        history
                        and sum(prev.tokens for prev in system + history) + turn.tokens
                        > self.budget
                    ):
                        del history[0]
                    context = system + history
                    limit = (
                        turn.tokens_through
                        - turn.tokens
                        + self.budget
                        - sum(prev.tokens for prev in context)
                    )
                new_turns.append(turn)
            if turn.role == SYSTEM and not system:
                system = [turn]
            else:
                recent.append(turn)
        if new_turns:
            yield context, new_turns


def compute_window_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums to verify that formatting neither dropped nor duplicated content.

    ``turns_sha256`` covers the role and text of each new turn, each followed by a newline; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. Hashing is sequential, so a single task streams each
    conversation, a few windows at a time.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "window_no"
    )
    return _map_partition_rows(
        ordered.select("conv_id", "text", "n_context_turns", "loss_spans"),
        _digest_conversations,
        DIGEST_SCHEMA,
    )


def _mark_as_new_turns(turns: DataFrame, segment: Column) -> DataFrame:
    flags = lit(True).alias("is_new"), lit(False).alias("is_opening")
    return turns.select(
        "conv_id", segment.alias("segment"), "turn", "role", "text", *flags
    )


def _loss_spans(context: list[_Turn], new_turns: list[_Turn]) -> list[tuple[int, int]]:
    spans = []
    offset = sum(len(turn.text) for turn in context)
    for turn in new_turns:
        if turn.role == ASSISTANT:
            spans.append(
                (
                    offset + turn.text.index("\n") + 1,
                    offset + len(turn.text) - len(CLOSE),
                )
            )
        offset += len(turn.text)
    return spans


def _digest_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, windows in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for _, text, n_context_turns, spans in windows:
            for role, body in parse_window(text)[n_context_turns:]:
                turns_hash.update(f"{role}\n{body}\n".encode())
                n_turns += 1
            for target in (
                unescape(text[span["start"] : span["end"]]) for span in spans
            ):
                loss_hash.update(target.encode())
                loss_chars += len(target)
            formatted_chars += len(text)
            n_windows += 1
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows


def _map_partition_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, as tuples, through ``func``."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(batches: Batches) -> Batches:
        output_rows = func(
            row
            for batch in rebatch_by_text_size(batches)
            for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return map_batches(rows, process_partition, schema)
