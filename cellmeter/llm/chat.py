"""Format conversations as training windows that fit a token budget.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and another
newline. In roles and texts, ``<|`` is escaped by inserting a backslash (``<\\|`` gets one more),
which prevents special token injection and is fully reversible.
"""

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellmeter.llm.arrays import split_text_batches, rebatch_by_group
from cellmeter.llm.frames import (
    partition_by_group,
    materialize_to_storage,
    sanitized_text,
)
from cellmeter.llm.tokenizing import Encoder
from cellmeter.operators.ordered import with_running_aggregate
from cellmeter.operators.skew import skew_aware_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# One token each for the start marker, the end marker and the trailing newline.
_MARKER_TOKENS = 3
_TURN_ORDER = ("turn", "role", "text")

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int64(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Token limit for a window, plus turn and token limits for its repeated history.

    Conversations longer than ``section_turns`` turns are split into sections that are formatted in
    parallel. Each section starts a new window, with the usual system turn and history.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than section_turns"
            )


def build_chat_windows(
    turns: DataFrame, encoder: Encoder, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Pack (``conv_id``, ``turn``, ``role``, ``text``) rows into windows of whole turns.

    Each window after the first starts with ``repeated_turns`` context turns: the conversation's
    leading system turn, if any, and as much recent history as the budget allows. ``first_turn`` is
    the zero-based index of the first new turn. ``loss_spans`` are the code point ranges of the new
    assistant responses, so each response is a training target exactly once.

    Turns are never truncated or dropped: an oversized turn gets a window whose ``n_tokens`` exceeds
    the budget. Null roles and texts are treated as empty, null ids form one conversation, and null
    turn numbers sort first. Rows with the same turn number are all kept, ordered by role and text.
    """
    normalized_turns = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conv"),
        F.col("turn").cast("long"),
        F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role"),
        sanitized_text().alias("text"),
    )
    sections = _assign_sections(normalized_turns, budget).withColumn(
        "group", F.xxhash64("conv", "section")
    )
    single_line_role = F.replace(
        F.regexp_replace("role", r"\\", r"\\\\"), F.lit("\n"), F.lit(r"\n")
    )
    body = F.concat(_escape(single_line_role), F.lit("\n"), _escape(F.col("text")))
    return (
        partition_by_group(sections, "conv", "section", *_TURN_ORDER)
        .select("group", "conv.id", "section", "is_new", "role", body.alias("body"))
        .mapInArrow(
            partial(_format_sections, encoder, budget),
            from_arrow_schema(_WINDOW_SCHEMA),
        )
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse and checksum windows to verify that formatting lost, duplicated or altered nothing.

    Per conversation, ``turns_sha256`` hashes each turn's role and text, both newline-terminated.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. Hashing is
    sequential, so a conversation's windows are streamed through a single task in small batches.
    """
    sorted_windows = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


def parse_window(text: str) -> list[tuple[str, str]]:
    """Return the original role and text of each turn in a window."""
    bodies = (
        turn.removesuffix(TURN_END).partition("\n")
        for turn in text.split(TURN_START)[1:]
    )
    return [
        (_unescape_role(unescape(role)), unescape(content))
        for role, _, content in bodies
    ]


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], role)


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``section`` and replicate it to later ones that may use it as context."""
    section_size = budget.section_turns
    long_conversations = materialize_to_storage(
        turns.groupBy("conv").count().where(F.col("count") > section_size)
    )
    single_section_turns = skew_aware_join(
        turns, long_conversations, "conv", "left_anti"
    ).select("*", F.lit(0), F.lit(True))
    numbered_turns = with_running_aggregate(
        skew_aware_join(turns, long_conversations, "conv"),
        "number",
        F.sum,
        F.lit(1),
        by=["conv"],
        chunk=F.floor(F.col("turn") / section_size),
        order=_TURN_ORDER,
    )
    turn_index = F.col("number") - 1
    last_section = F.floor((F.col("count") - 1) / section_size)
    is_system = (turn_index == 0) & (F.col("role") == "system")
    last_context_section = F.when(is_system, last_section).otherwise(
        F.floor((turn_index + budget.history_turns) / section_size)
    )
    primary_section = F.floor(turn_index / section_size)
    replicated_turns = numbered_turns.withColumn(
        "section",
        F.explode(
            F.sequence(primary_section, F.least(last_context_section, last_section))
        ),
    )
    is_new = (F.col("section") == primary_section).alias("is_new")
    return replicated_turns.select(*turns.columns, "section", is_new).union(
        single_section_turns
    )


def _format_sections(
    encoder: Encoder, budget: WindowBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, 4 * 2**20):
        token_counts = pc.add(
            encoder.encode(batch["body"]).value_lengths(), _MARKER_TOKENS
        )
        turns = batch.append_column("tokens", token_counts).to_pylist()
        sections = (
            list(rows) for _, rows in groupby(turns, itemgetter("id", "section"))
        )
        windows = [
            window for section in sections for window in _pack_windows(section, budget)
        ]
        yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)


def _pack_windows(turns: Sequence[dict], budget: WindowBudget) -> Iterator[dict]:
    """Pack a section into windows. Turns replicated from earlier sections must come first."""
    n_replicated = sum(not turn["is_new"] for turn in turns)
    is_first_section = turns[0]["section"] == 0
    has_system = (
        turns[0]["role"] == "system"
        if is_first_section
        else n_replicated > budget.history_turns
    )
    token_offsets = [0, *accumulate(turn["tokens"] for turn in turns)]
    start = n_replicated
    while start < len(turns):
        system_turns = turns[:1] if has_system and start > 0 else []
        available_tokens = budget.tokens - token_offsets[len(system_turns)]
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - turns[start]["tokens"])
        )
        min_history_start = max(len(system_turns), start - budget.history_turns)
        history_start = bisect_left(
            token_offsets, token_offsets[start] - history_budget, min_history_start
        )
        end = max(
            start + 1,
            bisect_right(token_offsets, token_offsets[history_start] + available_tokens)
            - 1,
        )
        if end < len(turns):
            # Prefer to end on an assistant turn so a prompt shares a window with its response.
            response_ends = (
                i for i in range(end, start, -1) if turns[i - 1]["role"] == "assistant"
            )
            end = next(response_ends, end)
        first_turn = turns[0]["section"] * budget.section_turns + start - n_replicated
        yield _render_window(
            [*system_turns, *turns[history_start:start]], turns[start:end], first_turn
        )
        start = end


def _render_window(
    context_turns: Sequence[dict], new_turns: Sequence[dict], first_turn: int
) -> dict:
    turns = [*context_turns, *new_turns]
    rendered_turns = [TURN_START + turn["body"] + TURN_END for turn in turns]
    offsets = [0, *accumulate(map(len, rendered_turns))]
    header_length = len(f"{TURN_START}assistant\n")
    return {
        "conv_id": new_turns[0]["id"],
        "first_turn": first_turn,
        "repeated_turns": len(context_turns),
        "n_tokens": sum(turn["tokens"] for turn in turns),
        "text": "".join(rendered_turns),
        "loss_spans": [
            (offsets[i] + header_length, offsets[i + 1] - len(TURN_END))
            for i, turn in enumerate(new_turns, len(context_turns))
            if turn["role"] == "assistant"
        ],
    }


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    windows = (
        window for batch in split_text_batches(batches) for window in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(windows, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)
        for rows in batched(digests, 4096)
    )


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in parse_window(window["text"])[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target_text = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target_text.encode())
            counts["loss_chars"] += len(target_text)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
