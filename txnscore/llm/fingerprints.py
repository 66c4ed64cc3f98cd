"""Similarity digests built from a text's statistically improbable features.

The method follows V. Roussev, "Data Fingerprinting with Similarity Digests" (2010). Every byte window is ranked by the
rarity of its entropy, and a window that outranks enough of its neighbours is selected as a feature. Selection is local,
so texts that share a passage share its features. Features are inserted into a sequence of small Bloom filters, and two
digests are compared by their bit overlap in excess of chance.
"""

import base64
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from txnscore.llm.arrays import (
    expand_counts,
    hash_slices,
    mix64,
    counts_to_offsets,
    find_runs,
    sliding_min,
)
from txnscore.llm.documents import with_arrow_columns

WINDOW = 32
NEIGHBOURHOOD = 32
MIN_VOTES = 16

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
NOISE_DEVIATIONS = 3

# Entropy in bits per byte. Windows of prose cluster around TYPICAL_ENTROPY and become rarer on either side. Windows
# below MIN_ENTROPY are padding and separator lines, which many unrelated texts share.
TYPICAL_ENTROPY = 3.6
MIN_ENTROPY = 1.5

_SCALE = 1024
_WORST_RANK = 4 * _SCALE
_POSITION_BITS = 18
_SLICE_BYTES = 1 << (_POSITION_BITS - 1)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, the Base64-encoded Bloom filters of the full text: 256 bytes per roughly 7 KB.

    The fingerprint depends only on the text, so identical texts have identical fingerprints in any corpus. Null or
    empty text has an empty fingerprint, and a text shorter than a window is a single feature. Ties between equally
    rare windows go to the leftmost.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [_to_base64(_compute_digests(texts))],
        "fingerprint string",
        "text",
    )


def add_similarity(
    pairs: DataFrame, left: Column | str, right: Column | str
) -> DataFrame:
    """Add ``likeness``, the similarity of two fingerprint columns: roughly the fraction of content the texts share.

    The score is symmetric, 1 for identical fingerprints and near 0 for unrelated texts. Null is treated as the empty
    fingerprint, which matches only itself.
    """

    def compare_batch(*columns: pa.Array) -> list[pa.Array]:
        return [
            _batch_similarity(
                *(
                    [base64.b64decode(value or "") for value in column.to_pylist()]
                    for column in columns
                )
            )
        ]

    return with_arrow_columns(pairs, compare_batch, "likeness double", left, right)


def compare_texts(docs: DataFrame, other_cols: Mapping[str, Column | str]) -> DataFrame:
    """Fingerprint ``text`` and ``other_cols``, and compare ``text`` with each of them, in a single Python worker.

    Adds ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` for each entry in ``other_cols``, with the
    same values as ``add_fingerprints`` and ``add_similarity``. Duplicate texts in a batch are fingerprinted once.
    """

    def compare_batch(*columns: pa.Array) -> list[pa.Array]:
        digests = _compute_digests(pa.concat_arrays(columns))
        n_rows = len(columns[0])
        text_digests, *others = (
            digests[i * n_rows : (i + 1) * n_rows] for i in range(len(columns))
        )
        return [
            _to_base64(text_digests),
            *(
                result
                for other in others
                for result in (
                    _to_base64(other),
                    _batch_similarity(text_digests, other),
                )
            ),
        ]

    schema = "fingerprint string" + "".join(
        f", {name}_fingerprint string, near_{name} double" for name in other_cols
    )
    return with_arrow_columns(docs, compare_batch, schema, "text", *other_cols.values())


def _compute_digests(texts: pa.Array) -> list[bytes]:
    """Return the concatenated Bloom filters of each text."""
    encoded = texts.fill_null("").dictionary_encode()
    text_indices, features = _extract_features(
        encoded.dictionary.cast(pa.large_binary()).to_pylist()
    )
    n_features = np.bincount(text_indices, minlength=len(encoded.dictionary))
    filter_offsets = counts_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[text_indices]
        + expand_counts(n_features)[1] // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        features, bit_indices = np.divmod(features, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    digests = [filters[start:end].tobytes() for start, end in pairwise(filter_offsets)]
    return [digests[i] for i in encoded.indices.to_pylist()]


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every selected window, in order and deduplicated per text.

    The texts are concatenated. Windows that cross a text boundary get the worst rank, and there are enough of them
    that no neighbourhood contains valid windows from two texts.
    """
    texts = [text and text.ljust(WINDOW, b"\xff") for text in texts]
    padding = bytes(NEIGHBOURHOOD + WINDOW)
    data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
    offsets = len(padding) + counts_to_offsets([len(text) for text in texts])
    is_window = np.zeros(len(data), bool)
    for start, end in pairwise(offsets):
        is_window[start : end - WINDOW + 1] = True

    selected = [np.empty(0, np.int64)]
    for start in range(0, offsets[-1] - len(padding), _SLICE_BYTES):
        chunk = slice(start, start + _SLICE_BYTES + 2 * len(padding))
        positions = _select_windows(data[chunk], is_window[chunk])
        selected.append(
            start
            + positions[
                (positions >= len(padding)) & (positions < len(padding) + _SLICE_BYTES)
            ]
        )
    starts = np.concatenate(selected)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    hashes = hash_slices(data, starts, np.full(len(starts), WINDOW))
    first_indices = np.sort(
        np.unique(hashes + mix64(text_indices), return_index=True)[1]
    )
    return text_indices[first_indices], hashes[first_indices]


def _select_windows(data: np.ndarray, is_window: np.ndarray) -> np.ndarray:
    """Return the positions of windows that are the rarest in at least ``MIN_VOTES`` neighbourhoods."""
    entropy = _window_entropies(data)
    rarity = (np.abs(entropy - int(TYPICAL_ENTROPY * _SCALE)) + 1) * (
        entropy >= int(MIN_ENTROPY * _SCALE)
    )
    ranks = _WORST_RANK - (rarity + 1) * is_window[: len(entropy)]
    minima = sliding_min(
        (ranks << _POSITION_BITS) + np.arange(len(ranks), dtype=np.int32), NEIGHBOURHOOD
    )
    starts, votes = find_runs(minima)
    positions = minima[starts[votes >= MIN_VOTES]].astype(np.int64) & (
        (1 << _POSITION_BITS) - 1
    )
    return positions[is_window[positions]]


def _window_entropies(data: np.ndarray) -> np.ndarray:
    """Return the entropy of every sliding window, multiplied by ``_SCALE``.

    Each step updates only the terms for the outgoing and incoming bytes. The terms are integers, so a window's
    entropy does not depend on its position.
    """
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    probabilities = np.arange(1, WINDOW + 1) / WINDOW
    gain = np.diff(
        np.rint(-probabilities * np.log2(probabilities) * _SCALE), prepend=0
    ).astype(np.int32)
    deltas = gain.take(equal_before)
    deltas[WINDOW:] -= gain.take(equal_after[:-WINDOW])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :]


def _to_base64(digests: list[bytes]) -> pa.Array:
    return pa.array(map(base64.b64encode, digests), pa.string())


def _batch_similarity(
    left_digests: list[bytes], right_digests: list[bytes]
) -> pa.Array:
    return pa.array(map(_similarity, left_digests, right_digests), pa.float64())


def _similarity(left: bytes, right: bytes) -> float:
    """Score each filter against its best match in the other digest, and return the mean weighted by set bits."""
    if left == right or not left or not right:
        return float(left == right)
    digests = sorted((left, right), key=lambda digest: (len(digest), digest))
    short, long = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in digests
    )
    short_bits, long_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float) for filters in (short, long)
    )
    short_weighted_sum = 0.0
    long_best_scores = np.zeros(len(long))
    for bloom_filter, n_set_bits in zip(short, short_bits):
        expected = long_bits * (n_set_bits / FILTER_BITS)
        noise_floor = expected + NOISE_DEVIATIONS * np.sqrt(expected)
        excess = np.maximum(
            np.bitwise_count(long & bloom_filter).sum(axis=1) - noise_floor, 0
        )
        short_weighted_sum += (
            n_set_bits * (excess / np.maximum(n_set_bits - noise_floor, 1)).max()
        )
        long_best_scores = np.maximum(
            long_best_scores, excess / np.maximum(long_bits - noise_floor, 1)
        )
    return float(
        (short_weighted_sum + long_best_scores @ long_bits)
        / (short_bits.sum() + long_bits.sum())
    )
