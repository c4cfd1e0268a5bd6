"""Two feature views of a document: text content, and page metadata available in a crawl index.

Both are fixed-length vectors, quantized to one byte per feature and stored concatenated.
"""

import string
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    hash_words,
    get_bytes_and_offsets,
    iter_slices,
    sorted_distinct,
    hash_shingles,
)

# Divide a quantized feature by this to get a value in [0, 1].
QUANTIZATION_SCALE = np.float32(255)
WORD_BUCKETS = 256
REPEAT_WIDTHS = (1, 2, 5)
# All other bytes, mainly those of non-ASCII letters, form one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
# Number of categories for each metadata feature.
METADATA_CARDINALITIES = {
    "source": 64,
    "lang": 16,
    "size": 24,
    "line_length": 16,
    "word_length": 24,
    "compressed_share": 24,
}

_N_CLASSES = len(CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(n * (chr(b) in chars) for n, chars in enumerate(CHARACTER_CLASSES, 1))
        for b in range(256)
    ],
    np.uint8,
)
_CARDINALITIES = np.array(list(METADATA_CARDINALITIES.values()))
_N_CONTENT_FEATURES = _N_CLASSES + _N_CLASSES**2 + WORD_BUCKETS + len(REPEAT_WIDTHS) + 1

N_FEATURES = _N_CONTENT_FEATURES + sum(METADATA_CARDINALITIES.values())
VIEWS = {
    "content": slice(0, _N_CONTENT_FEATURES),
    "metadata": slice(_N_CONTENT_FEATURES, N_FEATURES),
}


def build_document_views() -> Column:
    """Build both views from ``text``, ``source``, ``lang`` and ``n_chars``; null for blank text."""

    @F.arrow_udf("binary")
    def encode_views(
        texts: pa.Array, sources: pa.Array, langs: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        vectors = []
        for batch in iter_slices(texts):
            metadata_cols = (
                column[batch].to_pylist() for column in (sources, langs, sizes)
            )
            bodies = texts[batch].cast(pa.large_binary()).to_pylist()
            for words, body, *metadata in zip(
                hash_words(texts[batch]), bodies, *metadata_cols, strict=True
            ):
                if len(words):
                    compressed_size = len(compressor.compress(body))
                    vectors.append(
                        _extract_content_features(body, words)
                        + _metadata(*metadata, body, len(words), compressed_size)
                    )
                else:
                    vectors.append(None)
        return pa.array(vectors, pa.binary())

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    return encode_views.asNondeterministic()("text", "source", "lang", "n_chars")


def as_matrix(views: pa.Array) -> np.ndarray:
    """Return quantized views as a zero-copy byte matrix. The input must not contain nulls."""
    return get_bytes_and_offsets(views)[0].reshape(-1, N_FEATURES)


def _extract_content_features(body: bytes, words: np.ndarray) -> bytes:
    """Encode character class, class bigram and hashed word frequencies, plus repetition ratios."""
    classes = _BYTE_TO_CLASS.take(np.frombuffer(body, np.uint8))
    bigram_counts = np.bincount(
        classes[:-1] * _N_CLASSES + classes[1:], minlength=_N_CLASSES**2
    )
    word_counts = np.bincount(
        (words % WORD_BUCKETS).astype(np.intp), minlength=WORD_BUCKETS
    )
    shingles = (hash_shingles(words, width) for width in REPEAT_WIDTHS)
    repeat_ratios = [
        1 - len(sorted_distinct(hashes)) / len(hashes) for hashes in shingles
    ]
    repeat_ratios.append(np.count_nonzero(words[1:] == words[:-1]) / len(words))
    # Normalize by word count, so that one unusual character per word saturates the feature.
    per_word = np.minimum(np.bincount(classes, minlength=_N_CLASSES) / len(words), 1)
    frequencies = np.concatenate(
        [per_word, bigram_counts / len(body), word_counts / len(words)]
    )
    vector = np.append(np.sqrt(frequencies), repeat_ratios)
    return np.rint(255 * vector).astype(np.uint8).tobytes()


def _metadata(
    source: str | None,
    lang: str | None,
    n_chars: int | None,
    body: bytes,
    n_words: int,
    compressed_size: int,
) -> bytes:
    """One-hot encode the source, language and bucketed page metrics, without using word content."""
    raw_buckets = {
        "source": zlib.crc32((source or "").encode())
        % METADATA_CARDINALITIES["source"],
        "lang": zlib.crc32((lang or "").encode()) % METADATA_CARDINALITIES["lang"],
        "size": (n_chars or len(body)).bit_length(),
        "line_length": (len(body) // (body.count(b"\n") + 1)).bit_length(),
        "word_length": 2 * len(body) // n_words,
        "compressed_share": 20 * compressed_size // len(body),
    }
    vector = np.zeros(_CARDINALITIES.sum(), np.uint8)
    buckets = np.minimum(
        [raw_buckets[name] for name in METADATA_CARDINALITIES], _CARDINALITIES - 1
    )
    vector[np.cumsum(_CARDINALITIES) - _CARDINALITIES + buckets] = 255
    return vector.tobytes()
