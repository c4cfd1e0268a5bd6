"""Test BPE encoding and decoding against the tokenizers package. Edge-case text is synthetic."""

import json
import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import bpe, jobs, tokenizer
from orderlake.llm.tokenizer import Decoder, Encoder, pack_ids
from tests.helpers import collect_rows
from tests.llm.corpora import documents

FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0 \u3000aBéè'0½.\u0301Σİ漢🌿\0",
    "'ll",
    "<|endoftext|>",
    "<|",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[jobs.WORD_VOCABULARY, jobs.BYTE_VOCABULARY])
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def library(name) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


@pytest.fixture(scope="module")
def definition(name) -> dict:
    return json.loads(get_tokenizer_path(name).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def assert_same_ids(library, definition):
    encoder = Encoder(definition)

    def compare(texts):
        expected = library.encode_batch(texts, add_special_tokens=False)
        assert encoder.encode(texts) == [
            pack_ids(encoding.ids) for encoding in expected
        ]

    return compare


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_reference_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_encode_matches_reference_across_unicode_ranges(assert_same_ids):
    code_points = [*range(0x3100), *range(0x10000, 0x34000, 37)]
    assert_same_ids([f"a{chr(n)}1{chr(n)}. {chr(n)}  b" for n in code_points])


def test_encode_matches_reference_for_long_words(assert_same_ids):
    rng = random.Random(1)
    sizes = (95, 96, 97, 98, 40_000)
    assert_same_ids(
        [
            "".join(rng.choices(chars, k=n))
            for n in sizes
            for chars in ("a", "=-", "the")
        ]
    )


def test_encode_matches_reference_after_cache_eviction(assert_same_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 10)
    for _ in range(2):
        assert_same_ids(["one two three", "two three four"])


def test_decode_matches_reference_for_arbitrary_ids(library, definition):
    rng = random.Random(2)
    id_lists = [[], [2**32 - 1], [49_407, 50_256]]
    id_lists += [rng.choices(range(n), k=300) for n in (256, 52_000)]
    expected = library.decode_batch(id_lists, skip_special_tokens=False)
    assert Decoder(definition).decode(list(map(pack_ids, id_lists))) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark, name, library):
    rows = [(1, None), (2, ""), (3, "Año 12"), (3, "Año 12"), (None, " \n")]
    rows.append((4, "long one " * 50_000))
    vocabulary = bpe.Vocabulary.load(spark, name)
    docs_df = documents(spark, rows, "tokens", "Decoded")
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    id_lists = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = Counter(
        (row[0], tuple(ids), library.decode(ids)) for row, ids in zip(rows, id_lists)
    )
    assert (
        collect_rows(decoded_df.select("doc_id", bpe.unpack_ids("tokens"), "decoded"))
        == expected
    )
    fused_df = bpe.encode_and_decode(docs_df, vocabulary)
    assert collect_rows(fused_df, "tokens", "decoded") == collect_rows(
        decoded_df, "tokens", "decoded"
    )
    assert not collect_rows(
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
    )


def test_rejects_unsupported_pre_tokenizer(spark, definition, tmp_path):
    unsupported_definition = definition | {"pre_tokenizer": {"type": "Whitespace"}}
    (tmp_path / "other.json").write_text(json.dumps(unsupported_definition))
    with pytest.raises(ValueError, match="pre-tokenizer"):
        bpe.Vocabulary.load(spark, "other.json", str(tmp_path))


def test_token_digests_match_reference_on_sample(spark, sample):
    library = Tokenizer.from_file(str(get_tokenizer_path(jobs.WORD_VOCABULARY)))
    expected = Counter()
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            pack_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc["doc_id"], len(ids), *(sha256(data).hexdigest() for data in payloads)
        ] += 1
    assert collect_rows(jobs.compute_token_digests(spark, sample)) == expected
