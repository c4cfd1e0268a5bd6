"""Task-local batch encoding and decoding with a byte-level BPE ``tokenizer.json`` file.

The ``tokenizers`` package handles the steps that depend on its Unicode tables: normalisation and
classifying less common characters. BPE merging and decoding are implemented here.
"""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from orderlake.llm.batches import get_bytes_and_offsets
from orderlake.llm.merges import MergeTable

# Each of an encoder's two caches is cleared once it exceeds this size.
MEMO_BYTES = 32 << 20

# Pre-tokenization pattern used when the tokenizer file does not specify one.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Unicode versions agree on the characters up to Cyrillic, so any regex engine can split those.
_VERSION_DEPENDENT = regex.compile(r"[^\x00-\u052f]")
_WHITESPACE_CHARS = regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001))))
_SPLIT_PROBE = "It's  12 345,\n\n (a)\r\n\tb.\n c "
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Encoder:
    """Encodes texts as packed token ids, caching the result for each distinct segment and word."""

    def __init__(self, config: dict):
        model = config["model"]
        vocab = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._byte_ids, self._last_byte_ids = (
            np.array([vocab[char + suffix] for char in _byte_alphabet()], np.int32)
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._words_of = _build_pre_tokenizer(config)
        self._stretch_memo = _BatchCache()
        self._word_memo = _BatchCache()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids for each text."""
        # Plain text and special tokens alternate in a split text.
        split_texts = [self._special.split(text) for text in texts]
        plain_parts = pa.array(
            [part for parts in split_texts for part in parts[::2]], pa.large_string()
        )
        segments = _split_segments(plain_parts)
        packed = self._stretch_memo.through(self._encode_stretches, segments.values)
        encoded = iter(_join_by_offsets(segments.offsets, packed).to_pylist())
        return [
            b"".join(
                pack_ids([self._special_ids[part]]) if i % 2 else next(encoded)
                for i, part in enumerate(parts)
            )
            for parts in split_texts
        ]

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        words, offsets = [], [0]
        for segment in segments.to_numpy(zero_copy_only=False):
            words += self._words_of(segment)
            offsets.append(len(words))
        packed = self._word_memo.through(
            self._encode_words, pa.array(words, pa.large_string())
        )
        return _join_by_offsets(offsets, packed)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        tokens, n_tokens = self._merges.apply(symbols, np.diff(offsets))
        offsets = np.concatenate([[0], np.cumsum(n_tokens)]) * tokens.itemsize
        return _array_from_offsets(tokens.astype("<u4"), offsets, pa.large_binary())


class Decoder:
    """Decodes packed token ids into texts."""

    def __init__(self, config: dict):
        is_byte_level = config["decoder"] is not None
        char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}

        def token_to_bytes(token: str) -> bytes:
            in_alphabet = is_byte_level and char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: token_to_bytes(token)
            for token, i in (config["model"]["vocab"] | added_tokens).items()
        }
        # The last entry is a null sentinel for all ids beyond the vocabulary.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )
        self._known = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        self._separator = b"" if is_byte_level else b" "

    def decode(self, packed: list[bytes]) -> list[str]:
        """Decode each packed value to text, skipping unknown ids."""
        rows = [np.frombuffer(value, "<u4") for value in packed]
        rows = [ids[self._known.take(ids, mode="clip")] for ids in rows]
        token_bytes = self._spellings.take(np.concatenate(rows))
        texts = _join_by_offsets(
            np.cumsum([0, *map(len, rows)]), token_bytes, self._separator
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def unsupported_features(config: dict) -> Iterator[str]:
    """Yield the features in a tokenizer config that go beyond plain per-word, byte-level BPE."""
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE":
        yield f"a {model['type']} model"
    if decoder and decoder["type"] != "ByteLevel":
        yield f"a {decoder['type']} decoder"
    yield from filter(model.get, _MODEL_OPTIONS)
    for token in config["added_tokens"]:
        yield from filter(token.get, _TOKEN_OPTIONS)
    if not _get_word_pattern(config["pre_tokenizer"]):
        yield "a pre-tokenizer other than one pattern and bytes"
        return
    pre_tokenize = _build_pre_tokenizer(config)
    segments = _split_segments(pa.array([_SPLIT_PROBE])).values.to_pylist()
    if [word for segment in segments for word in pre_tokenize(segment)] != pre_tokenize(
        _SPLIT_PROBE
    ):
        yield "words that run on into white space"


class _BatchCache:
    """Memoizes a vectorized function that maps a string array to a binary array."""

    def __init__(self):
        self._forget()

    def through(
        self, function: Callable[[pa.Array], pa.Array], values: pa.Array
    ) -> pa.Array:
        """Return ``function(values)``, computing only the distinct values not yet cached."""
        if self._values.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget()
        encoded = values.dictionary_encode()
        positions = self._places_of(encoded.dictionary)
        if len(misses := np.flatnonzero(positions < 0)):
            new_values = encoded.dictionary.take(misses)
            positions[misses] = len(self._values) + np.arange(len(new_values))
            self._values = pa.concat_arrays([self._values, new_values])
            self._results = pa.concat_arrays([self._results, function(new_values)])
        return self._results.take(positions).take(encoded.indices)

    def _places_of(self, distinct_values: pa.Array) -> np.ndarray:
        """Return each value's cache index, or -1. Builds the hash table on the input, not the cache."""
        input_indices = (
            pc.index_in(self._values, distinct_values).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        positions = np.full(len(distinct_values), -1)
        positions[input_indices[hits]] = hits
        return positions

    def _forget(self) -> None:
        self._values = pa.array([], pa.large_string())
        self._results = pa.array([], pa.large_binary())


def _split_segments(texts: pa.Array) -> pa.LargeListArray:
    """Split each text where ASCII whitespace follows non-whitespace. No word spans two segments."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = np.isin(
        np.arange(256), [ord(c) for c in _WHITESPACE_CHARS if c.isascii()]
    )[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_space[2:] & ~is_space[1:-1]
    boundaries = np.flatnonzero(is_boundary)
    after_non_ascii = boundaries[data[boundaries - 1] >= 0x80]
    space_suffixes = [
        int.from_bytes(c.encode()[-2:]) for c in _WHITESPACE_CHARS if not c.isascii()
    ]
    suffixes = (
        data[after_non_ascii - 2].astype(np.int32) << 8 | data[after_non_ascii - 1]
    )
    is_boundary[after_non_ascii] = ~np.isin(suffixes, space_suffixes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = _array_from_offsets(data, boundaries, pa.large_string())
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), segments)


def _array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _join_by_offsets(offsets, values: pa.Array, separator: bytes = b"") -> pa.Array:
    lists = pa.LargeListArray.from_arrays(offsets, values)
    return pc.binary_join(lists, pa.scalar(separator, pa.large_binary()))


def _get_word_pattern(pre_tokenizer: dict | None) -> str | None:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _DEFAULT_WORD_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    return None


def _build_pre_tokenizer(config: dict) -> Callable[[str], list[str]]:
    """Build a function that normalises a text and splits it into words for BPE merging."""
    empty_model = {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    normalizer = Tokenizer.from_str(json.dumps(config | empty_model)).normalizer
    normalize = str if normalizer is None else normalizer.normalize_str
    pattern = _get_word_pattern(config["pre_tokenizer"])
    split_fast = regex.compile(pattern).findall
    split_exact = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str

    def pre_tokenize(text: str) -> list[str]:
        text = normalize(text)
        if text.isascii() or not _VERSION_DEPENDENT.search(text):
            return split_fast(text)
        return [word for word, _ in split_exact(text)]

    return pre_tokenize


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: printable Latin-1 unchanged, the rest from U+0100 upwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(0x100)
    ]
