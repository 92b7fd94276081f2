"""A ``tokenizers`` vocabulary file that travels with the tasks that use it."""

import hashlib
import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# How the byte-level pre-tokenizer splits a text before merging, but for the rule that follows.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)

# A run of white space leaves its last character to the word after it. A look-ahead for that would put the whole
# pattern on a backtracking matcher, at twice the cost, so those places are marked with a noncharacter instead.
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_WHITESPACE_RUN_END_PATTERN = (
    rf"([{_WHITESPACE_CHARS}])([{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}])"
)
_SENTINEL = "\uffff"

# In UTF-8, what tiktoken is spared: runs that can take it quadratic time, and a text's own use of the mark.
_FALLBACK_PATTERN = r"\S{1000}|[\s\x0B\x80-\xFF]{1000}|\xEF\xBF\xBF"


class Tokenizer:
    """Gives the ids of ``tokenizers`` without added special tokens, whose strings count as ordinary text.

    The file is read where the job is started, so executors need no copy. A plain byte-level BPE is run
    by tiktoken, which gives the same ids several times as fast.

    Attributes:
        version: The file's name and a digest of its content.
        size: One more than the largest id.
        lossless: Whether it is such a BPE, so that ``decode`` undoes ``encode``.
    """

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        """Load ``path``, by default the byte-level BPE in the folder named by ``TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        self._definition = path.read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        self._ranks = _byte_ranks(spec)
        self._engines: dict[str, object] = {}
        self.version = (
            f"{path.stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        )
        self.size = max(
            [
                len(spec["model"]["vocab"]),
                *(token["id"] + 1 for token in spec["added_tokens"]),
            ]
        )
        self.lossless = self._ranks is not None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_engines": {}}

    def encode(self, texts: pa.Array | Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        texts = pa.array(texts, pa.large_string())
        if not self.lossless:
            return list(map(self._encode_any, texts.to_pylist()))
        awkward = pc.match_substring_regex(
            texts.cast(pa.large_binary()), _FALLBACK_PATTERN
        ).to_pylist()
        marked = pc.replace_substring_regex(
            texts, _WHITESPACE_RUN_END_PATTERN, rf"\1{_SENTINEL}\2"
        )
        return [
            (
                self._encode_any(text.as_py())
                if is_awkward
                else self._encode_marked(with_marks.as_py())
            )
            for text, with_marks, is_awkward in zip(texts, marked, awkward)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text that a lossless tokenizer encodes as ``ids``."""
        return self._engine(self._fast).decode(ids.tolist(), errors="strict")

    def _encode_any(self, text: str) -> np.ndarray:
        return np.array(
            self._engine(self._general).encode(text, add_special_tokens=False).ids,
            np.uint32,
        )

    def _encode_marked(self, text: str) -> np.ndarray:
        ids = self._engine(self._fast).encode_to_numpy(
            text, allowed_special={_SENTINEL}, disallowed_special=()
        )
        return ids[ids != self.size]

    def _engine(self, build: Callable):
        if build.__name__ not in self._engines:
            self._engines[build.__name__] = build()
        return self._engines[build.__name__]

    def _fast(self) -> tiktoken.Encoding:
        marks = {_SENTINEL: self.size}
        return tiktoken.Encoding(
            self.version,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=marks,
        )

    def _general(self) -> tokenizers.Tokenizer:
        engine = tokenizers.Tokenizer.from_str(self._definition)
        engine.encode_special_tokens = True
        engine.no_truncation()
        engine.no_padding()
        return engine


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary by bytes, if this is a plain byte-level BPE whose ids are in the order of its merges."""
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    plain = (
        (model["type"], splitter.get("type"), splitter.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (spec["normalizer"] or splitter["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in spec["added_tokens"])
    )
    if not plain:
        return None
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged != sorted(merged):
        return None
    # In the file, visible Latin-1 characters stand for themselves and the other bytes are numbered from U+0100.
    hidden = [
        value for value in range(256) if value == 0x20 or not chr(value).isprintable()
    ]
    to_bytes = dict(enumerate(hidden, start=0x100))
    special = {token["id"] for token in spec["added_tokens"]}
    pieces = (
        (piece, rank) for piece, rank in model["vocab"].items() if rank not in special
    )
    return {piece.translate(to_bytes).encode("latin-1"): rank for piece, rank in pieces}
