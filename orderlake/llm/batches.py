"""Working on Arrow batches of text inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are many times the size of their text, so a batch is taken in slices this large.
SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of strings or binaries, each of ``max_bytes`` plus one value at most."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(values)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and the offsets of their starts and end."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[wide.offset :][: len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order.

    Words are separated by ASCII white space, and A to Z count as a to z. A null text has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = split.flatten()
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    words_before = np.concatenate([[0], np.cumsum(is_word)])
    cuts = words_before[split.offsets.to_numpy()[1:-1]]
    return np.split(hashes[coded.indices.to_numpy()[is_word]], cuts)


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` hashed words. Fewer words, but not none, make one run."""
    width = min(width, len(words))
    n_windows = len(words) - width + 1
    hashes = words[:n_windows].copy()
    for place in range(1, width):
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words[place : place + n_windows]
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first]
