"""Byte-pair encoding and decoding, with the same results as the ``tokenizers`` library.

The tokenizer file is read once on the driver and its lookup tables are broadcast, so no shuffle is needed. The merge
algorithm is implemented in ``merge_tree``.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txnscore.llm.arrays import counts_to_offsets, text_bytes
from txnscore.llm.documents import with_arrow_columns
from txnscore.llm.merge_tree import EMPTY_SLOT, BpeMerger
from txnscore.llm.pre_tokens import PreTokenizer
from txnscore.session import share
from txnscore.storage import read_text

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Tokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. Unsupported configurations raise ``ValueError``."""

    def __init__(self, settings: dict):
        _check_supported(settings)
        model = settings["model"]
        vocab = settings["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.pre_tokenizer = PreTokenizer(settings)
        self.merger = BpeMerger(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self.byte_ids = np.array([vocab[char] for char in byte_to_char], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + suffix] for char in byte_to_char], np.int32
        )
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }

        # Without a decoder, ``tokenizers`` joins the raw token strings with spaces.
        self.restores_bytes = settings["decoder"] is not None
        char_to_byte = (
            {char: byte for byte, char in enumerate(byte_to_char)}
            if self.restores_bytes
            else {}
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in (vocab | self.special_ids).items()
        }
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file from any file system supported by Spark."""
        return cls(json.loads(read_text(spark, path)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct pre-token is encoded only once per batch."""
        pre_tokenized = self.pre_tokenizer.split(texts)
        return pre_tokenized.concatenate(self.encode_pre_tokens(pre_tokenized.distinct))

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. The pre-tokens must be distinct."""
        data, offsets = text_bytes(pre_tokens)
        symbols = self.byte_ids[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self.last_byte_ids[data[last_byte_idx]]
        for special_token, token_id in self.special_ids.items():
            if (idx := pc.index(pre_tokens, special_token).as_py()) >= 0:
                (
                    symbols[offsets[idx] : last_byte_idx[idx]],
                    symbols[last_byte_idx[idx]],
                ) = (EMPTY_SLOT, token_id)
        return self.merger.merge(symbols, offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens),
            b"" if self.restores_bytes else b" ",
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation or BOS/EOS tokens.

    Null or empty text produces an empty list. Special tokens in the text map to their own ids. Merges of equal rank
    are applied left to right, and duplicate rows get the same ids.
    """
    bc_tokenizer = share(docs_df.sparkSession, tokenizer)
    return with_arrow_columns(
        docs_df,
        lambda texts: [bc_tokenizer.value.encode(texts)],
        "token_ids array<int>",
        "text",
    )


def decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    bc_tokenizer = share(docs_df.sparkSession, tokenizer)
    return with_arrow_columns(
        docs_df,
        lambda token_ids: [bc_tokenizer.value.decode(token_ids)],
        "decoded string",
        "token_ids",
    )


def round_trip(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode`` and ``decode`` in one Python worker, so that the ids are serialized to the JVM only once."""
    bc_tokenizer = share(docs_df.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = bc_tokenizer.value.encode(texts)
        return [token_ids, bc_tokenizer.value.decode(token_ids)]

    return with_arrow_columns(
        docs_df, encode_and_decode, "token_ids array<int>, decoded string", "text"
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next code point from U+0100."""
    placeholder_chars = map(chr, range(0x100, 0x200))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != 0x20
            else next(placeholder_chars)
        )
        for byte in range(256)
    ]


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    special_tokens = settings["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in special_tokens)
    ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if settings["decoder"] and settings["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {settings['decoder']['type']} decoder")
    if any(char.isspace() for token in special_tokens for char in token["content"]):
        unsupported.append("white space in a special token")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )
