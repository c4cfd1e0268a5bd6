"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers. Trainers
memory-map this format, and Spark can slice, measure and hash it without deserializing each id.
The merge algorithm, which runs on contiguous arrays of ranks, is in ``merges.py``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.batches import iter_slices
from orderlake.llm.expressions import with_struct_fields
from orderlake.llm.tokenizer import Decoder, Encoder, unsupported_features

ArrayTransform = Callable[[pa.Array], pa.Array]

ID_BYTES = 4
# The encoder scans its caches once per slice of a batch, so slices are large to amortize that cost.
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast to the executors. Its size is independent of the corpus."""

    definition: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> Vocabulary:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Raises ValueError if the file requires features beyond plain byte-pair merges.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        if features := list(unsupported_features(json.loads(definition))):
            raise ValueError(
                f"{name} has {', '.join(features)}, which is not supported"
            )
        return cls(spark.sparkContext.broadcast(definition))


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "tokens",
) -> DataFrame:
    """Encode each full text as packed token ids, adding or replacing ``output_col``.

    Null and empty texts produce no ids. No special tokens are added, but any that appear literally
    in the text get their ids. Within a word, merges of equal rank are applied leftmost first.
    There is no shuffle: duplicate rows are preserved, and empty input gives empty output.
    """

    def make_encoder(definition: dict) -> ArrayTransform:
        encoder = Encoder(definition)
        return lambda texts: pa.array(
            encoder.encode(texts.fill_null("").to_pylist()), pa.binary()
        )

    return df.withColumn(
        output_col, _transform_in_slices(text_col, vocabulary, make_encoder, "binary")
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    tokens_col: str = "tokens",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode packed token ids to text, adding or replacing ``output_col``.

    Special tokens are kept, out-of-vocabulary ids are skipped, and null decodes to an empty string.
    If the tokenizer defines no decoder, tokens are joined with spaces. A byte-level decoder
    restores the original text, replacing invalid UTF-8 with U+FFFD.
    """

    def make_decoder(definition: dict) -> ArrayTransform:
        decoder = Decoder(definition)
        return lambda ids: pa.array(
            decoder.decode(ids.fill_null(b"").to_pylist()), pa.string()
        )

    return df.withColumn(
        output_col, _transform_in_slices(tokens_col, vocabulary, make_decoder, "string")
    )


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF, so each task uses one Python worker, not two."""

    def make_round_trip(definition: dict) -> ArrayTransform:
        encoder = Encoder(definition)
        decoder = Decoder(definition)

        def transform(texts: pa.Array) -> pa.Array:
            packed = encoder.encode(texts.fill_null("").to_pylist())
            decoded = decoder.decode(packed)
            return pa.StructArray.from_arrays([packed, decoded], ["tokens", "decoded"])

        return transform

    result_struct = _transform_in_slices(
        text_col, vocabulary, make_round_trip, "tokens binary, decoded string"
    )
    return with_struct_fields(df, result_struct)


def count_tokens(tokens: Column | str) -> Column:
    """Count the token ids in a packed binary value."""
    return (F.octet_length(tokens) / ID_BYTES).cast("long")


def unpack_ids(tokens: Column | str) -> Column:
    """Unpack binary token ids into an array of longs."""
    big_endian = F.regexp_replace(F.hex(tokens), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = F.regexp_extract_all(big_endian, F.lit(".{8}"), 0)
    return F.transform(hex_ids, lambda hex_id: F.conv(hex_id, 16, 10).cast("long"))


def _transform_in_slices(
    column: str,
    vocabulary: Vocabulary,
    make_transform: Callable[[dict], ArrayTransform],
    result_type: str,
) -> Column:
    """Transform a column slice by slice in an Arrow UDF, building the transform once per task."""

    @F.arrow_udf(result_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform(
                json.loads(vocabulary.definition.value)
            )
            for batch_slice in iter_slices(batch, _SLICE_BYTES):
                yield transform(batch[batch_slice])
                pa.default_memory_pool().release_unused()

    # Marked nondeterministic so the optimizer never duplicates the call in a later filter or function.
    return transform_batches.asNondeterministic()(column)
