"""Compression-based language identification.

Each language gets a zstandard dictionary of raw text in that language. A text compresses best with the dictionary of
its own language, and the margin over the runner-up is the confidence score.
"""

import string
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.documents import with_arrow_columns, unnest_row, nest_row
from txnscore.session import share

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress in independent chunks, because back-references within a long text soon outweigh the dictionary.
CHUNK_BYTES = 256

# zstandard stores a chunk uncompressed unless it saves several bytes, so all languages tie on very short texts.
# Padding that compresses equally well with every dictionary provides that minimum saving.
_PADDING = bytes(32)

_IGNORED_BYTES = (string.digits + string.punctuation).encode()


def is_held_out() -> Column:
    """Flag a 20% holdout set for measuring accuracy, based on a checksum of the id. Null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_dictionaries(
    docs: DataFrame,
    excerpts_per_language: int = 256,
    excerpt_chars: int = 512,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build one dictionary per value of ``lang``, ignoring rows with a null language or no letters.

    The sample is bounded: texts are hashed into ``excerpts_per_language`` buckets, and the text with the minimum hash
    in each bucket contributes ``excerpt_chars`` characters from its middle. Duplicates hash to the same bucket, so they
    count once, and the result is independent of row order and partitioning. Raises ``ValueError`` if there are more
    than ``max_languages`` languages.
    """
    text_hash = F.xxhash64("text")
    start = F.greatest((F.length("text") - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
    candidates = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        F.pmod(text_hash, F.lit(excerpts_per_language)).alias("place"),
        F.struct(
            text_hash.alias("draw"),
            F.substring("text", start, excerpt_chars).alias("excerpt"),
        ).alias("entrant"),
    )
    samples = candidates.groupBy("lang", "place").agg(F.min("entrant")["excerpt"])
    dictionaries = defaultdict(bytes)
    for language, _, excerpt in sorted(
        samples.take(max_languages * excerpts_per_language + 1)
    ):
        dictionaries[language] += _join_words(dict.fromkeys(_normalised_words(excerpt)))
    if len(dictionaries) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; raise max_languages if they are all languages"
        )
    return dict(dictionaries)


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, computed from each row's full text alone, without a shuffle.

    ``lang_pred`` is the language whose dictionary gives the smallest compressed size, with ties broken by name.
    ``score`` is the size reduction relative to the runner-up, from 0 to 1, and a text is ``rejected`` if it is below
    ``min_margin``. With only one language, the runner-up is compression without a dictionary.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is every text if there are
    no dictionaries. Duplicate rows get the same result.
    """
    languages = sorted(dictionaries)
    baseline = [b""] if len(languages) == 1 else []
    shared_dictionaries = share(
        docs.sparkSession, [dictionaries[language] for language in languages] + baseline
    )

    def identify_batch(texts: pa.Array) -> list[pa.Array]:
        best_indices = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if languages and has_letter.any():
            sizes = _compressed_sizes(
                texts.filter(has_letter).to_pylist(), shared_dictionaries.value
            )
            best_indices[has_letter], scores[has_letter] = _best_languages_and_margins(
                sizes, len(languages)
            )
        rejected = (best_indices == len(languages)) | (scores < min_margin)
        return [
            pa.array([*languages, UNDETERMINED]).take(best_indices),
            pa.array(scores),
            pa.array(rejected),
        ]

    return with_arrow_columns(
        docs, identify_batch, "lang_pred string, score double, rejected boolean", "text"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return unnest_row(
        identify_languages(
            nest_row(docs, text=F.col("text")), dictionaries, min_margin
        ).filter("NOT rejected")
    )


def _normalised_words(text: str) -> list[bytes]:
    """Tokenise a text, discarding case, digits and punctuation, which carry no language signal."""
    return text.lower().encode().translate(None, _IGNORED_BYTES).split()


def _join_words(words: Iterable[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _compressed_sizes(texts: list[str], dictionaries: list[bytes]) -> np.ndarray:
    """Return the compressed size in bytes of each text (row) with each dictionary (column)."""
    chunked_texts = [
        [
            data[start : start + CHUNK_BYTES] + _PADDING
            for start in range(0, len(data), CHUNK_BYTES)
        ]
        for data in map(_join_words, map(_normalised_words, texts))
    ]
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=3,
        min_match=4,
        write_content_size=False,
    )
    sizes = np.empty((len(texts), len(dictionaries)))
    for i, content in enumerate(dictionaries):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        sizes[:, i] = [sum(map(len, map(compress, chunks))) for chunks in chunked_texts]
    return sizes


def _best_languages_and_margins(
    sizes: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's best-compressing language index and its relative margin over the best remaining column."""
    best_indices = sizes[:, :n_languages].argmin(axis=1)
    best_sizes = sizes[:, :n_languages].min(axis=1)
    runner_up_sizes = np.where(
        np.arange(sizes.shape[1]) == best_indices[:, None], np.inf, sizes
    ).min(axis=1)
    return best_indices, np.maximum(1 - best_sizes / runner_up_sizes, 0)
