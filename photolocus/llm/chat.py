"""Format conversations as training examples: templated text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once with character offsets. Assistant spans are then mapped to
tokens by binary search over those offsets. Template markers are special tokens, so no token crosses a turn
boundary, and they are escaped in message text, so content cannot be mistaken for a marker.

For the same reason, a conversation that is too long for one row can be split into parts at turn boundaries.
Concatenating the parts gives exactly the text, ids, offsets and mask of the full conversation.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from photolocus.execution import get_shuffle_partitions, store
from photolocus.llm.batches import broadcast_per_worker, split_batch
from photolocus.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    OffsetEncoder,
    load_tokenizer,
    read_tokenizer_definition,
)
from photolocus.operators.joins import Lookup
from photolocus.operators.ranking import number_within

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Other roles are rendered by name. These markers go before the name, before the text and after the text.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *[marker for pair in ROLE_MARKERS.values() for marker in pair],
    *CUSTOM_ROLE_MARKERS,
)
LOSS_ROLE = "assistant"
TURNS_PER_PART = 16_384

_SPECIAL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_PART_FIELDS = {"conv_id": pa.int64(), "part": pa.int64(), "n_parts": pa.int64()}
_OFFSET_FIELDS = dict.fromkeys(["starts", "ends"], pa.list_(pa.int64()))
_TOKEN_FIELDS = {
    "input_ids": TOKEN_IDS_TYPE,
    **_OFFSET_FIELDS,
    "loss_mask": pa.list_(pa.bool_()),
}
_EXAMPLE_SCHEMA = pa.schema({**_PART_FIELDS, "text": pa.string(), **_TOKEN_FIELDS})
_COUNT_FIELDS = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], pa.int64())
_PARSED_PART_SCHEMA = pa.schema(
    {**_PART_FIELDS, **_COUNT_FIELDS, "turns": pa.string(), "loss": pa.string()}
)
_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), **_COUNT_FIELDS, "turns": pa.string(), "loss": pa.string()}
)


def unescape(text: str) -> str:
    """Reverse :meth:`ChatEncoder.escape` to recover a turn's original text."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse_conversation(text: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into ``(role, text)`` pairs."""
    roles = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    turns = []
    for marker, content in batched(_SPECIAL_TOKEN_PATTERN.split(text)[1:], 2):
        if marker == CUSTOM_ROLE_MARKERS[0]:
            roles[CUSTOM_ROLE_MARKERS[1]] = unescape(content)
        elif marker in roles:
            turns.append((roles[marker], unescape(content)))
    return turns


class ChatEncoder:
    """A tokenizer with the chat template's markers appended to its vocabulary as special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.tokenizer.add_special_tokens(list(SPECIAL_TOKENS))
        self._encoder = OffsetEncoder(self.tokenizer.to_str())
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        prefix_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
            if token[1:]
        ]
        self._unsafe = re.compile("|".join([r"\\", *prefix_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and after the first character of each special token."""
        return self._unsafe.sub(r"\g<0>\\", text)

    def render(
        self, turns: Iterable[tuple[str, str]], prefix: str = BOS_TOKEN
    ) -> tuple[str, np.ndarray]:
        """Apply the chat template and return the text with the start and end offsets of each loss span."""
        segments = [prefix]
        spans = []
        length = len(prefix)
        for role, text in turns:
            opening, closing = ROLE_MARKERS.get(role) or (
                CUSTOM_ROLE_MARKERS[0] + self.escape(role) + CUSTOM_ROLE_MARKERS[1],
                CUSTOM_ROLE_MARKERS[2],
            )
            segments.append(opening + self.escape(text) + closing)
            if role == LOSS_ROLE:
                spans.append(
                    (length + len(opening), length + len(segments[-1]) - len(closing))
                )
            length += len(segments[-1])
        return "".join(segments), np.array(spans, np.int64).reshape(-1, 2)

    def examples(
        self, conversations: Iterable[Iterable[tuple[str, str]]]
    ) -> Iterator[dict]:
        """Yield each conversation's ``text`` and per-token ``input_ids``, ``starts``, ``ends`` and ``loss_mask``."""
        return self.encode([self.render(turns) for turns in conversations])

    def encode(self, rendered: list[tuple[str, np.ndarray]]) -> Iterator[dict]:
        """Encode texts and spans from :meth:`render` in the same format as :meth:`examples`."""
        encoded = self._encoder.encode([text for text, _ in rendered])
        for (text, spans), (ids, starts, ends) in zip(rendered, encoded, strict=True):
            mask_starts = ends.searchsorted(spans[:, 0], "right")
            mask_stops = starts.searchsorted(spans[:, 1])
            mask = np.zeros(len(ids), bool)
            for start, stop in zip(mask_starts, mask_stops, strict=True):
                mask[start:stop] = True
            yield {
                "text": text,
                "input_ids": ids,
                "starts": starts,
                "ends": ends,
                "loss_mask": mask,
            }


def _collect_turns_by_part(assigned_turns: DataFrame) -> DataFrame:
    """Aggregate to one row per part with its sorted ``turns``."""
    # Catalyst drops a constant ``part`` from the grouping keys, so repartitioning by that column would shuffle twice.
    return (
        assigned_turns.select(
            "conversation.conv_id",
            "part",
            "n_parts",
            "turn",
            F.hash("conversation", "part").alias("lot"),
        )
        .repartition(get_shuffle_partitions(assigned_turns.sparkSession), "lot")
        .groupBy("lot", *_PART_FIELDS)
        .agg(
            F.expr("sort_array(collect_list(turn)) AS turns"),
            F.expr("sum(octet_length(turn.text) + 16) AS size"),
        )
    )


def _with_conversation_offsets(parts: DataFrame) -> DataFrame:
    """Shift each part's offsets to be relative to the start of its conversation."""
    parts = store(
        parts.withColumns(
            {"key": F.struct("conv_id", "part"), "n_chars": F.length("text")}
        )
    )
    part_start = F.sum("n_chars").over(
        Window.partitionBy("conv_id").orderBy("part")
    ) - F.col("n_chars")
    shifted_offsets = {
        name: F.expr(f"transform({name}, offset -> offset + shift)")
        for name in _OFFSET_FIELDS
    }
    return (
        Lookup.stored(parts.select("key", part_start.alias("shift")), "key")
        .join(parts)
        .withColumns(shifted_offsets)
    )


def format_conversations(
    turns: DataFrame, tokenizer_path: str, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into one example per conversation, dropping other columns.

    Each example has ``conv_id``, the rendered ``text``, and per-token ``input_ids``, ``starts``, ``ends`` and
    ``loss_mask``. A conversation with more than ``part_turns`` turns is split into ``n_parts`` rows so that each fits
    in a task; concatenating them in ``part`` order gives the full example. Null texts and roles become empty strings,
    texts are never truncated, and rows with a null id form one conversation. Duplicate rows are kept as separate
    turns. Turns are sorted by ``turn`` (nulls last), then by role and text. Empty input produces no examples.
    """
    get_encoder = broadcast_per_worker(
        turns.sparkSession, ChatEncoder, read_tokenizer_definition(tokenizer_path)
    )

    def render_part(part: dict) -> tuple[str, np.ndarray]:
        return get_encoder().render(
            map(itemgetter("role", "text"), part["turns"]),
            "" if part["part"] else BOS_TOKEN,
        )

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, batch["size"], 1 << 20):
                rows = chunk.to_pylist()
                examples = get_encoder().encode(list(map(render_part, rows)))
                yield pa.RecordBatch.from_pylist(
                    list(map(or_, rows, examples)), _EXAMPLE_SCHEMA
                )

    def build_examples(assigned_turns: DataFrame) -> DataFrame:
        return _collect_turns_by_part(assigned_turns).mapInArrow(
            format_parts, from_arrow_schema(_EXAMPLE_SCHEMA)
        )

    turn_expr = "struct(turn IS NULL AS unnumbered, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS conversation", f"{turn_expr} AS turn"
    )
    part_counts = rows.groupBy("conversation").agg(
        F.ceil(F.count("*") / part_turns).alias("n_parts")
    )
    multipart = Lookup.stored(part_counts.where("n_parts > 1"), "conversation")
    examples = build_examples(
        multipart.join(rows, "left_anti").selectExpr("*", "1L AS n_parts", "0L AS part")
    )
    if multipart.table.isEmpty():
        return examples
    numbered = number_within(
        multipart.join(rows), ["conversation"], ["turn"], "part", start=0
    )
    parts = _with_conversation_offsets(
        build_examples(numbered.withColumn("part", F.expr(f"part DIV {part_turns}")))
    )
    return examples.unionByName(parts.select(examples.columns))


def _parse_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each part's turns and loss text, hashing them immediately for single-part conversations."""
    for batch in batches:
        rows = batch.select([*_PART_FIELDS, "text"]).to_pylist()
        for row, *token_columns in zip(
            rows, batch["starts"], batch["ends"], batch["loss_mask"], strict=True
        ):
            starts, ends, mask = (
                column.values.to_numpy(zero_copy_only=False) for column in token_columns
            )
            spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
                -1, 2
            )
            text, turns = row["text"], parse_conversation(row["text"])
            # Every part starts with a marker, so the first token's offset is also the offset of the part's text.
            loss_text = "".join(
                unescape(text[starts[first] - starts[0] : ends[end - 1] - starts[0]])
                for first, end in spans
            )
            row |= {
                "n_turns": len(turns),
                "loss_chars": len(loss_text),
                "formatted_chars": len(text),
            }
            for name, value in {
                "turns": "".join(f"{role}\n{content}\n" for role, content in turns),
                "loss": loss_text,
            }.items():
                row[name] = (
                    hashlib.sha256(value.encode()).hexdigest()
                    if row["n_parts"] == 1
                    else value
                )
        yield pa.RecordBatch.from_pylist(rows, _PARSED_PART_SCHEMA)


def _digest_conversation(parts: Iterable[dict]) -> dict:
    counts, digests = dict.fromkeys(_COUNT_FIELDS, 0), {
        "turns": hashlib.sha256(),
        "loss": hashlib.sha256(),
    }
    for part in parts:
        if part["n_parts"] == 1:
            return part
        counts = {name: count + part[name] for name, count in counts.items()}
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return (
        part | counts | {name: digest.hexdigest() for name, digest in digests.items()}
    )


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )
    for digest_rows in batched(
        (_digest_conversation(parts) for _, parts in conversations), 10_000
    ):
        yield pa.RecordBatch.from_pylist(digest_rows, _DIGEST_SCHEMA)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse examples into per-conversation counts and checksums for validation against the source data.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` hashes
    the unescaped text selected by the loss mask, which has ``loss_chars`` code points.
    """
    parsed_parts = examples.drop("input_ids").mapInArrow(
        _parse_parts, from_arrow_schema(_PARSED_PART_SCHEMA)
    )
    sorted_parts = parsed_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(
        _merge_parts, from_arrow_schema(_DIGEST_SCHEMA)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "turns AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
    )
