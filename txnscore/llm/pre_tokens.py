"""Split texts into pre-tokens for BPE merging, following a ``tokenizers`` config file.

Each batch is first split into segments before every run of whitespace. Most segments repeat, so they are deduplicated
before being normalised and split further.
"""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from txnscore.llm.arrays import is_space, sum_groups, text_bytes

# Default split pattern for a byte-level pre-tokenizer whose config does not specify one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# All Unicode versions and regex engines agree on Latin text, so it is split in Python, which is several times faster.
# All other text falls back to the tokenizers library.
_LATIN = "\t\n\r" + "".join(map(chr, [*range(0x20, 0x7F), *range(0xA1, 0x250)]))
_PROBE = f"It's  12345 O'Clock.\n\n\tA-b ,\r\n é   Σ {_LATIN} {' '.join(_LATIN)}  "


class PreTokens(NamedTuple):
    """A batch's dictionary-encoded pre-tokens: texts index into unique segments, which index into ``distinct``."""

    distinct: pa.StringArray
    of_segments: pa.ListArray
    segments_of_texts: pa.ListArray

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct pre-token, return the concatenated list for each text."""
        for indices in (self.of_segments, self.segments_of_texts):
            gathered = lists.take(indices.values)
            lists = pa.ListArray.from_arrays(
                gathered.offsets.take(indices.offsets), gathered.values
            )
        return lists

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Given one value per distinct pre-token, return the sum for each text."""
        for indices in (self.of_segments, self.segments_of_texts):
            values = sum_groups(
                values[indices.values.to_numpy()], indices.offsets.to_numpy()
            )
        return values


class PreTokenizer:
    """Splits texts using the special tokens, normaliser and split pattern from a tokenizer config."""

    def __init__(self, settings: dict):
        self.pattern = regex.compile(_split_pattern(settings["pre_tokenizer"] or {}))
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self.unusual = regex.compile(
            f"[^{regex.escape(_LATIN)}]|{self.special.pattern}"
        )
        empty_model_settings = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.library = tokenizers.Tokenizer.from_str(
            json.dumps(settings | empty_model_settings)
        )
        self.lowers = self._normalised("A") == "a"

        probe_tokens = self.split(pa.array([_PROBE]))
        singleton_lists = pa.ListArray.from_arrays(
            np.arange(len(probe_tokens.distinct) + 1), probe_tokens.distinct
        )
        if probe_tokens.concatenate(singleton_lists)[
            0
        ].as_py() != self._split_by_library(_PROBE):
            raise ValueError(
                "Only tokenizers that split before white space and keep Latin letters are supported"
            )

    def split(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize a batch of texts. Nulls are treated as empty, and each special token is its own pre-token."""
        segments = _split_before_spaces(texts)
        encoded_segments = segments.values.dictionary_encode()
        pre_tokens = pa.array(
            map(self._split_segment, encoded_segments.dictionary.to_pylist()),
            pa.list_(pa.string()),
        )
        encoded_pre_tokens = pre_tokens.values.dictionary_encode()
        return PreTokens(
            encoded_pre_tokens.dictionary,
            pa.ListArray.from_arrays(pre_tokens.offsets, encoded_pre_tokens.indices),
            pa.ListArray.from_arrays(segments.offsets, encoded_segments.indices),
        )

    def _split_segment(self, segment: str) -> list[str]:
        if self.unusual.search(segment):
            return self._split_by_library(segment)
        return self.pattern.findall(segment.lower() if self.lowers else segment)

    def _split_by_library(self, text: str) -> list[str]:
        pre_tokens = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                pre_tokens.append(part)
            else:
                part = self._normalised(part)
                pre_tokens += [
                    part[start:end]
                    for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(
                        part
                    )
                ]
        return pre_tokens

    def _normalised(self, text: str) -> str:
        normalizer = self.library.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)


def _split_pattern(pre_tokenizer: dict) -> str:
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {"type": "Split", "pattern": {"Regex": pattern}},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(
        "Only byte-level pre-tokenizers with one split pattern and no added space are supported"
    )


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every run of whitespace, returning zero-copy segments."""
    data, offsets = text_bytes(texts)
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes, and a run of whitespace must not be split.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), segments)
