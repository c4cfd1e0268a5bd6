"""Pack tokenized documents into as few training sequences as possible, with few splits.

The planner in ``packing_plan.py`` only receives the histogram of chunk lengths. Each chunk is then
joined to its slot in the plan by its length and its row number among chunks of that length.
"""

from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import ID_BYTES, count_tokens
from orderlake.llm.expressions import as_struct, unwrap_struct
from orderlake.llm.hot_keys import number_rows_per_key
from orderlake.llm.packing_plan import Plan, plan_sequences
from orderlake.llm.tokenizer import pack_ids
from orderlake.sources.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_no",
    "end_no",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_chunks(docs: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's packed ``tokens`` and split those over ``capacity``.

    Returns ``doc_id``, the 0-based chunk index ``piece``, ``start``, ``length`` and the chunk's
    ``tokens``. Only a document's first chunk can be shorter than ``capacity``. Null and empty
    documents produce one chunk containing just the end token. Rows are split independently,
    regardless of id. Other columns are dropped.
    """
    terminated_tokens = F.concat(
        F.coalesce("tokens", F.lit(b"")), F.lit(pack_ids([end_id]))
    )
    n_tokens = count_tokens("tokens")
    ends = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity))
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    byte_span = ((start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
    return (
        docs.select("doc_id", terminated_tokens.alias("tokens"))
        .select("*", F.posexplode(ends).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            F.substring("tokens", *byte_span).alias("tokens"),
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, replacing any columns of those names.

    Sequences are numbered and filled from 0 without gaps. Every row gets its own slot, including
    duplicates; chunks of equal length are interchangeable. Empty input gives an empty result.
    Raises ValueError if a ``length`` is null or not between 1 and ``capacity``.
    """
    materialized = materialize(
        chunks.select(
            as_struct(chunks).alias("row"),
            F.col("length").cast("long"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    plan = plan_sequences(_length_histogram(materialized, capacity))
    # Safe to broadcast: each length appears in only a few steps, so capacity bounds the plan size.
    slots = F.broadcast(_build_slots(chunks.sparkSession, plan))
    assigned_chunks = (
        number_rows_per_key(materialized, ["length"], "row_id", "piece_no")
        .join(slots, "length")
        .where("first_no <= piece_no AND piece_no < end_no")
    )
    return unwrap_struct(
        assigned_chunks,
        "row",
        sequence_id=F.expr("first_sequence + (piece_no - first_no) DIV copies"),
        offset=F.expr("first_offset + (piece_no - first_no) % copies * length"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate each sequence's packed ``tokens`` and list its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> list[int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    return [counts.get(length, 0) for length in range(capacity + 1)]


def _build_slots(spark: SparkSession, plan: Plan) -> DataFrame:
    """Map each run of equal lengths in a configuration to the range of chunk numbers that fills it."""
    slots, n_assigned, n_sequences = [], Counter(), 0
    for configuration, count in plan.items():
        offset = 0
        for length, run in groupby(configuration):
            copies = len(list(run))
            first_no = n_assigned[length]
            n_assigned[length] += copies * count
            slots.append(
                (length, first_no, n_assigned[length], copies, n_sequences, offset)
            )
            offset += copies * length
        n_sequences += count
    columns = [
        pa.array([slot[i] for slot in slots], pa.int64())
        for i in range(len(_SLOT_COLUMNS))
    ]
    return spark.createDataFrame(pa.table(columns, names=_SLOT_COLUMNS))
