"""Encode text exactly as the ``tokenizers`` library does, caching the result per distinct word.

Texts are split into segments at boundaries where the tokenizer always splits, and only segments
missing from the task's cache are passed to the library. If segmentation is not known to be safe for
a tokenizer, it falls back to encoding whole texts, which is slower but equivalent.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from studyloom.llm.batches import (
    BatchMemoizer,
    as_list,
    flatten,
    lengths_to_offsets,
    unflatten,
)

# Token ids are passed between operators as raw bytes of this dtype.
ID_TYPE = np.dtype("<u4")

# Sentinel for an added token such as <|endoftext|>, which is one piece. No real pre-token is empty.
_ADDED_TOKEN = ""

# Split pattern used by tokenizers that keep words and drop the whitespace between them.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SEGMENT_SAFE_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SEGMENTS_PER_CALL = 1000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SegmentTokenizer:
    """A broadcastable tokenizer that does not add special tokens, truncate or pad."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._added = config["added_tokens"]
        self._cuts_between = (
            _build_split_table(self._added) if _can_segment(config) else None
        )

    @classmethod
    def from_file(cls, path: str) -> SegmentTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def n_ids(self) -> int:
        return max(self._library.get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        segments, segment_offsets = self._segments(texts)
        segment_token_ids = pa.array(
            self._known_ids(as_list(segments.dictionary)), pa.binary()
        )
        data, byte_offsets = flatten(segment_token_ids.take(segments.indices))
        offsets = byte_offsets[segment_offsets] // ID_TYPE.itemsize
        return np.insert(data.view(ID_TYPE), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's index into them, and text offsets."""
        segments, segment_offsets = self._segments(texts)
        segment_pre_tokens = self._known_pre_tokens(as_list(segments.dictionary))
        lists = pa.array(segment_pre_tokens, pa.list_(pa.string()))
        pre_tokens = lists.values.dictionary_encode()
        indices = pa.ListArray.from_arrays(lists.offsets, pre_tokens.indices).take(
            segments.indices
        )
        offsets = indices.offsets.to_numpy()[segment_offsets]
        return pre_tokens.dictionary, indices.values.to_numpy(), offsets

    def n_pieces(self, pre_token: str) -> int:
        return (
            1
            if pre_token == _ADDED_TOKEN
            else len(self._library.model.tokenize(pre_token))
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_between is not None:
            split_flags = self._cuts_between.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
            split_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
            is_boundary[: len(split_flags)] = split_flags & 1
            is_boundary[1 : len(split_flags) + 1] |= split_flags > 1
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return unflatten(
            data, bounds, pa.string()
        ).dictionary_encode(), bounds.searchsorted(offsets)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known_ids(self) -> BatchMemoizer:
        def encode(segments: list[str]):
            for batch_start in range(0, len(segments), _SEGMENTS_PER_CALL):
                batch = segments[batch_start : batch_start + _SEGMENTS_PER_CALL]
                encoded = self._library.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                )
                ids = np.array(encoded.ids, ID_TYPE).tobytes()
                n_ids = np.bincount(
                    np.array(encoded.word_ids, int), minlength=len(batch)
                )
                offsets = lengths_to_offsets(n_ids * ID_TYPE.itemsize).tolist()
                yield from (ids[start:end] for start, end in pairwise(offsets))

        return BatchMemoizer(encode)

    @cached_property
    def _known_pre_tokens(self) -> BatchMemoizer:
        if not all(map(_is_verbatim, self._added)):
            raise ValueError(
                "Pre-tokens need a tokenizer whose added tokens match verbatim"
            )
        longest_first = sorted(
            (token["content"] for token in self._added), key=len, reverse=True
        )
        added_token_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer

        def split_segment(segment: str) -> tuple[str, ...]:
            pre_tokens = []
            for part in added_token_pattern.split(segment):
                part = normalizer.normalize_str(part) if normalizer else part
                splits = (
                    pre_tokenizer.pre_tokenize_str(part)
                    if pre_tokenizer
                    else [(part, None)]
                )
                pre_tokens += [text for text, _ in splits if text]
                pre_tokens.append(_ADDED_TOKEN)
            return tuple(pre_tokens[:-1])

        return BatchMemoizer(
            lambda segments: map(split_segment, segments), capacity=300_000
        )


def _build_split_table(added_tokens: list[dict]) -> np.ndarray:
    """Build a byte-pair lookup table: split before the pair (1), inside it (2), or both (3)."""
    split_flags = np.zeros((256, 256), np.uint8)
    word_start_bytes = [
        byte for byte in range(0x21, 256) if byte not in _UNICODE_SPACE_LEAD_BYTES
    ]
    split_flags[ord(" "), word_start_bytes] = 1
    split_flags[ord("\n"), word_start_bytes] = 3
    punctuation = set(string.punctuation).difference(
        *(token["content"] for token in added_tokens)
    )
    split_flags[
        np.ix_(list(string.ascii_letters.encode()), list(map(ord, punctuation)))
    ] = 2
    return split_flags.ravel()


def _can_segment(config: dict) -> bool:
    """Return whether the tokenizer is known to split at every ``_build_split_table`` boundary."""

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(known_step.items() <= step.items() for known_step in known_steps)

    steps = _steps(config["normalizer"]) + _steps(config["pre_tokenizer"])
    remaining_steps = [
        step for step in steps if not matches_any(step, _SEGMENT_SAFE_STEPS)
    ]
    added = config["added_tokens"]
    return (
        len(remaining_steps) == 1
        and matches_any(remaining_steps[0], _SPLITTING_STEPS)
        and all(
            _is_verbatim(token) and not re.search(r"\s", token["content"])
            for token in added
        )
    )


def _steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]


def _is_verbatim(added_token: dict) -> bool:
    return not any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
