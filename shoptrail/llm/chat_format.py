"""Convert conversations into token ids and loss masks for fine-tuning.

Each text is encoded separately and the template's reserved ids are inserted in between, so no token
crosses a segment boundary and no text can produce a control token. Control strings inside texts are also
escaped, which keeps the formatted conversation unambiguous.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
)

from shoptrail.llm import ragged
from shoptrail.llm.batches import MAX_SLICE_BYTES, ColumnBatch, map_batches
from shoptrail.llm.columns import sanitized_text
from shoptrail.llm.tokenizer import Tokenizer
from shoptrail.operators.combining import skew_safe_join
from shoptrail.operators.ordering import add_global_row_number
from shoptrail.session import materialize

_CHUNK_KEY_FIELDS = {"conv_id": pa.int64(), "part": pa.int64(), "piece": pa.int32()}
_FORMATTED_SCHEMA = pa.schema(
    {
        **_CHUNK_KEY_FIELDS,
        "is_whole": pa.bool_(),
        "n_turns": pa.int64(),
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_SIZE_FIELDS = dict.fromkeys(
    ["n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"], pa.int64()
)
_DIGEST_FIELDS = dict.fromkeys(["turns_sha256", "loss_sha256"], pa.string())
_AUDIT_SCHEMA = pa.schema({"conv_id": pa.int64(), **_SIZE_FIELDS, **_DIGEST_FIELDS})

# Unsplit conversations carry their digests. Chunks of a split conversation carry the raw bytes to hash later.
_DECODED_SCHEMA = pa.schema(
    {
        **_CHUNK_KEY_FIELDS,
        **_SIZE_FIELDS,
        **_DIGEST_FIELDS,
        "contents": pa.list_(pa.binary()),
    }
)

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around turns, and what is trained on.

    Attributes:
        markers: The strings that open and close a turn of each role.
        other_role: For any other role, the strings before its name, after its name and after the text.
        trained_roles: The roles whose texts are under the loss mask.
        train_on_close: Whether their closing token is too, which teaches a model to stop.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_close: bool = True

    def __post_init__(self) -> None:
        controls = self.controls
        # Without these checks, a text plus an adjacent marker, or an escape, could form another control string.
        reserved_chars = {"\\", *(control[:1] for control in controls)}
        for control in controls:
            is_prefix_of_other = (
                sum(other.startswith(control) for other in controls) > 1
            )
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved_chars & set(control[1:])
                or is_prefix_of_other
            ):
                raise ValueError(
                    f"control string {control!r} can overlap another or cannot be escaped"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings, in the order of their reserved ids."""
        return [
            marker
            for markers in (*self.markers.values(), self.other_role)
            for marker in markers
        ]


class ChatCodec:
    """Encode turns as token ids and decode them. Reserved ids start after the tokenizer's vocabulary."""

    def __init__(
        self, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
    ) -> None:
        if not tokenizer.lossless:
            raise ValueError(
                "chat formatting needs a byte-level tokenizer, which loses nothing of a text"
            )
        self.tokenizer = tokenizer
        self.template = template
        self.reserved_ids = {
            control: tokenizer.size + index
            for index, control in enumerate(template.controls)
        }
        # Match just after the first character of a control string, even one that has already been escaped.
        parts = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in template.controls
        ]
        lookarounds = "|".join(rf"(?<={head})(?=\\*{tail})" for head, tail in parts)
        first_chars = "".join(sorted({head for head, _ in parts}))
        self._to_escape = re.compile(rf"([{first_chars}])(?:{lookarounds})")
        self._escaped = re.compile(rf"([{first_chars}])(?:{lookarounds})\\")

    def escape(self, text: str) -> str:
        r"""Break up control strings by one more backslash: ``</s>`` becomes ``<\/s>``, and that ``<\\/s>``."""
        return self._to_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        return self._escaped.sub(r"\1", text)

    def assemble(
        self, conversations: Sequence[Sequence[tuple[str, str]]]
    ) -> ColumnBatch:
        """Build the formatted, input_ids and loss_mask columns, with one row per list of (role, text) turns."""
        segments_by_row = [
            [segment for turn in turns for segment in self._segments(*turn)]
            for turns in conversations
        ]
        strings = [string for segments in segments_by_row for string, _ in segments]
        loss_flags = np.array(
            [flag for segments in segments_by_row for _, flag in segments], np.int64
        )
        control_ids = np.array(
            [self.reserved_ids.get(string, -1) for string in strings]
        )
        is_text = control_ids < 0
        encoded = self.tokenizer.encode(
            [string for string, should_encode in zip(strings, is_text) if should_encode]
        )

        token_counts = np.ones(len(strings), np.int64)
        token_counts[is_text] = [len(ids) for ids in encoded]
        segment_offsets = ragged.sizes_to_bounds(token_counts)
        ids = np.repeat(control_ids, token_counts).astype(np.int32)
        ids[ids < 0] = np.concatenate(encoded)
        # The mask only changes at segment boundaries, so compute it as the prefix sum of those deltas.
        mask_deltas = np.bincount(
            segment_offsets, np.diff(loss_flags, prepend=0, append=0)
        )
        row_offsets = segment_offsets[
            ragged.sizes_to_bounds([len(segments) for segments in segments_by_row])
        ].astype(np.int32)
        return {
            "formatted": [
                "".join(string for string, _ in segments)
                for segments in segments_by_row
            ],
            "input_ids": pa.ListArray.from_arrays(row_offsets, ids),
            "loss_mask": pa.ListArray.from_arrays(
                row_offsets, np.cumsum(mask_deltas[:-1]) > 0
            ),
        }

    def read_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode ``ids`` into the original (role, text) turns."""
        role_by_opening = {
            opening: role for role, (opening, _) in self.template.markers.items()
        }
        turns = []
        segments = iter(self._stretches(ids)[1:])
        for opening, text in segments:
            turns.append(
                (role_by_opening[opening], text)
                if opening in role_by_opening
                else (text, next(segments)[1])
            )
            next(segments)
        return turns

    def read_masked(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode and unescape the token spans where ``mask`` is true, and concatenate them without a separator."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            control + text
            for start, end in spans
            for control, text in self._stretches(ids[start:end])
        )

    def _segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's control strings and escaped texts, and whether each is trained on."""
        template = self.template
        is_trained = role in self.template.trained_roles
        if role in template.markers:
            *header, closing = template.markers[role]
        else:
            *header, closing = template.other_role
            header.insert(1, self.escape(role))
        header_segments = [(string, False) for string in header]
        return [
            *header_segments,
            (self.escape(text), is_trained),
            (closing, is_trained and template.train_on_close),
        ]

    def _stretches(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The text before the first control token, then each control string with the text that follows it."""
        positions = np.flatnonzero(ids >= self.tokenizer.size)
        controls = self.template.controls
        delimiters = [
            "",
            *(controls[index] for index in ids[positions] - self.tokenizer.size),
        ]
        texts = (
            self.tokenizer.decode(ids[start:end])
            for start, end in zip([0, *positions + 1], [*positions, len(ids)])
        )
        return list(zip(delimiters, map(self.unescape, texts)))


def format_conversations(
    turns: DataFrame,
    codec: ChatCodec,
    *,
    turns_per_part: int = 1024,
    chars_per_piece: int = 1 << 20,
) -> DataFrame:
    """Assemble rows of conv_id, turn, role and text into token sequences.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as empty, rows with a null conv_id form one conversation, and other columns are
    ignored. A conversation normally produces one row. To avoid skew, a long one is split into parts of
    ``turns_per_part`` turns, regardless of how they are numbered. Each part is further split into pieces, at
    the first turn boundary after a piece reaches ``chars_per_piece`` characters.

    Returns:
        conv_id, part, piece, is_whole, n_turns, formatted, input_ids and loss_mask. To reconstruct a split
        conversation, concatenate its rows ordered by part and piece.
    """
    conv_id = col("conv_id").cast("bigint").alias("conv_id")
    role = coalesce(make_valid_utf8("role"), lit("")).alias("role")
    # Wrap the id in a struct to make it a null-safe join key.
    turns = turns.select(
        struct(conv_id).alias("conversation"), "turn", role, sanitized_text()
    )
    sorted_turns = (
        _split_into_parts(turns, turns_per_part)
        .select("conversation.conv_id", "part", "has_parts", "turn", "role", "text")
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *_turn_order())
    )
    return map_batches(
        sorted_turns,
        partial(_assemble_partition, codec, chars_per_piece),
        _FORMATTED_SCHEMA,
    )


def audit_conversations(formatted: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode the output of ``format_conversations`` and summarise each conversation for comparison with its source.

    Partial digests cannot be merged, so all chunks of a split conversation are streamed through one task.

    Returns:
        conv_id, n_turns, loss_chars, formatted_chars, n_tokens, loss_tokens, turns_sha256 (of role, newline,
        text, newline for each turn) and loss_sha256 (of all text included in the loss).
    """
    chunks = map_batches(
        formatted.select(*_FORMATTED_SCHEMA.names),
        partial(_decode_partition, codec),
        _DECODED_SCHEMA,
    )
    sorted_chunks = chunks.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return map_batches(sorted_chunks, _digest_partition, _AUDIT_SCHEMA)


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` number, and a ``has_parts`` flag for conversations that are split.

    Only the turns of long conversations are ranked, using a range-partitioned sort. The sort key ends with
    the source partition id, so even exact duplicates of one turn are spread across many tasks.
    """
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = materialize(
        turn_counts.filter(col("count") > turns_per_part).drop("count")
    )
    unsplit_columns = {"part": lit(0).cast("bigint"), "has_parts": lit(False)}
    if not long_conversations.count():
        return turns.withColumns(unsplit_columns)
    turns = turns.withColumn("origin", spark_partition_id())
    short_conv_turns, long_conv_turns = (
        skew_safe_join(turns, long_conversations, "conversation", "origin", how)
        for how in ("left_anti", "left_semi")
    )
    ranked = add_global_row_number(
        long_conv_turns, ["conversation", *_turn_order(), "origin"], "rank"
    ).rows
    first_ranks = materialize(
        ranked.groupBy("conversation").agg(F.min("rank").alias("first_rank"))
    )
    split_columns = {
        "part": expr(f"(rank - first_rank) DIV {turns_per_part}"),
        "has_parts": lit(True),
    }
    split_turns = (
        skew_safe_join(ranked, first_ranks, "conversation", "rank")
        .withColumns(split_columns)
        .drop("rank", "first_rank")
    )
    return short_conv_turns.withColumns(unsplit_columns).unionByName(split_turns)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rows_to_columns(rows: Sequence[dict], names: Iterable[str]) -> ColumnBatch:
    return {name: [row[name] for row in rows] for name in names}


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], limit: int
) -> Iterator[tuple[list, int]]:
    """Yield (batch, total size) pairs, flushing each batch once its size reaches or exceeds ``limit``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= limit:
            yield batch, total_size
            batch, total_size = [], 0
    if batch:
        yield batch, total_size


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chars_per_piece: int
) -> Iterator[tuple[dict, int]]:
    for (conv_id, part, has_parts), rows in groupby(
        _rows(batches), itemgetter("conv_id", "part", "has_parts")
    ):
        sized_turns = (
            (turn, 1 + sum(map(len, turn)))
            for turn in map(itemgetter("role", "text"), rows)
        )
        chunks_with_next = pairwise(
            chain(_batch_by_size(sized_turns, chars_per_piece), [None])
        )
        for chunk_index, ((turns, size), next_chunk) in enumerate(chunks_with_next):
            row = {
                "conv_id": conv_id,
                "part": part,
                "piece": chunk_index,
                "n_turns": len(turns),
                "turns": turns,
            }
            yield row | {"is_whole": not (has_parts or chunk_index or next_chunk)}, size


def _assemble_partition(
    codec: ChatCodec, chars_per_piece: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for chunks, _ in _batch_by_size(
        _iter_chunks(batches, chars_per_piece), MAX_SLICE_BYTES
    ):
        assembled = codec.assemble([chunk["turns"] for chunk in chunks])
        yield {
            **_rows_to_columns(chunks, [*_CHUNK_KEY_FIELDS, "is_whole", "n_turns"]),
            **assembled,
        }


def _decode_partition(
    codec: ChatCodec, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    def decode_chunk(
        ids: pa.ListScalar,
        mask: pa.ListScalar,
        formatted: pa.StringScalar,
        is_whole: bool,
    ) -> dict:
        ids = ids.values.to_numpy()
        mask = mask.values.to_numpy(zero_copy_only=False)
        turns = codec.read_turns(ids)
        loss_text = codec.read_masked(ids, mask)
        contents = [
            "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
            loss_text.encode(),
        ]
        return {
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(formatted.as_py()),
            "n_tokens": len(ids),
            "loss_tokens": mask.sum(),
            **(
                _hex_digests(map(hashlib.sha256, contents))
                if is_whole
                else dict.fromkeys(_DIGEST_FIELDS)
            ),
            "contents": [] if is_whole else contents,
        }

    for batch in batches:
        is_whole_flags = batch["is_whole"].to_pylist()
        chunks = list(
            map(
                decode_chunk,
                batch["input_ids"],
                batch["loss_mask"],
                batch["formatted"],
                is_whole_flags,
            )
        )
        yield {name: batch[name] for name in _CHUNK_KEY_FIELDS} | _rows_to_columns(
            chunks, [*_SIZE_FIELDS, *_DIGEST_FIELDS, "contents"]
        )


def _hex_digests(hashers: Iterable) -> dict[str, str]:
    return {name: hasher.hexdigest() for name, hasher in zip(_DIGEST_FIELDS, hashers)}


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    def digest_conversation(conv_id: int | None, chunks: Iterable[dict]) -> dict:
        totals, hashers = dict.fromkeys(_SIZE_FIELDS, 0), [
            hashlib.sha256() for _ in _DIGEST_FIELDS
        ]
        for chunk in chunks:
            if not chunk["contents"]:
                return chunk
            totals = {name: total + chunk[name] for name, total in totals.items()}
            for hasher, content in zip(hashers, chunk["contents"]):
                hasher.update(content)
        return {"conv_id": conv_id, **totals, **_hex_digests(hashers)}

    audit_rows = (
        digest_conversation(*conversation)
        for conversation in groupby(_rows(batches), itemgetter("conv_id"))
    )
    return (
        _rows_to_columns(rows, _AUDIT_SCHEMA.names)
        for rows in batched(audit_rows, 10_000)
    )
