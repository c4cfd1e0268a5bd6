"""Convert conversations into training text with a loss mask.

A chat template is a state machine whose state is the previous turn's role. Validating a turn needs
only its neighbours, so a conversation of any length can be distributed across many tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, TemplateParser
from orderlake.llm.expressions import cumulative_sum
from orderlake.operators.sequences import Lead, Lag, RunningSum, SlicedWindow

NULL_ID_SENTINEL = -(2**63)

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_faults": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 4096


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text`` with a template.

    Returns for each row ``conv_id``, a zero-based ``turn_no``, ``role``, ``segments`` of ``text``
    and ``loss``, and ``fault``: null, ``unknown_role``, ``bad_start``, ``out_of_order`` or
    ``unfinished``. An invalid turn is still rendered, and its role becomes the next state.

    Null roles and texts are treated as empty. A null ``turn`` sorts last, ties are broken by role
    and then text, and duplicate rows become separate turns. Rows with a null id are grouped under
    ``NULL_ID_SENTINEL``. Other columns are ignored, and empty input gives empty output.
    """
    normalized_df = turns.select(
        F.coalesce("conv_id", F.lit(NULL_ID_SENTINEL)).alias("conv_id"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn").alias("place"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    role = F.col("role")
    transitions = SlicedWindow.of(
        normalized_df, ["conv_id"], ["place", "role", "text"]
    ).annotate(state=Lag(role), next_role=Lead(role), n_read=RunningSum(F.lit(1)))
    return transitions.rows.select(
        "conv_id",
        (F.col("n_read") - 1).alias("turn_no"),
        role,
        _render_segments(template, F.col("state"), role, F.col("text")).alias(
            "segments"
        ),
        _get_transition_error(
            template, F.col("state"), role, F.isnull("next_role")
        ).alias("fault"),
    )


def render_conversations(
    formatted_df: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Concatenate formatted turns into training text, in parts of at most ``turns_per_part`` turns.

    Returns ``conv_id``, a zero-based ``part``, ``text``, ``n_faults``, and ``loss_spans`` of
    ``start`` and ``end`` in code points. Concatenating the parts in order gives the conversation.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn_no", "segments")))
    parts = formatted_df.groupBy(
        "conv_id", F.expr(f"turn_no DIV {turns_per_part} AS part")
    ).agg(
        F.flatten(sorted_turns["segments"]).alias("segments"),
        F.count("fault").alias("n_faults"),
    )
    spans = F.zip_with(
        "segments",
        cumulative_sum(
            F.transform("segments", lambda segment: F.length(segment["text"]))
        ),
        lambda segment, end: F.when(
            segment["loss"],
            F.struct(
                (end - F.length(segment["text"])).alias("start"), end.alias("end")
            ),
        ),
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join("segments.text", "").alias("text"),
        F.array_compact(spans).alias("loss_spans"),
        "n_faults",
    )


def digest_conversations(
    rendered_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse rendered text and compute counts and hashes of each conversation's turns and loss spans.

    Equal digests before and after formatting prove that nothing was lost or injected. SHA-256
    cannot be parallelized, so a conversation's parts stream through one task, one part at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = TemplateParser(template)
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            {"conv_id": conv_id} | _digest_conversation(conv_parts, parser)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, _DIGEST_SCHEMA)

    sorted_df = rendered_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversation(parts: Iterable[dict], parser: TemplateParser) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_faults"), 0)
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        counts["n_faults"] += part["n_faults"]
        for role, text in parser.turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = parser.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _get_transition_error(
    template: ChatTemplate, prev_role: Column, role: Column, is_last: Column
) -> Column:
    """Return the turn's error code, or null if valid. ``prev_role`` is null for the first turn."""
    roles = template.roles.items()
    has_transition = F.lit(False)
    for name, role_spec in roles:
        has_transition |= (prev_role == name) & role.isin(*role_spec.next_roles)
    return (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(
            prev_role.isNull() & ~role.isin([name for name, r in roles if r.may_start]),
            "bad_start",
        )
        .when(prev_role.isNotNull() & ~has_transition, "out_of_order")
        .when(
            is_last & ~role.isin([name for name, r in roles if r.may_end]), "unfinished"
        )
    )


def _render_segments(
    template: ChatTemplate, prev_role: Column, role: Column, text: Column
) -> Column:
    """Render a turn as an array of segments, each with its ``text`` and ``loss`` flag."""

    def escape(value: Column) -> Column:
        return F.regexp_replace(value, template.escape_pattern(), r"$0\\")

    def make_segment(content: Column | str, loss: bool = False) -> Column:
        return F.struct(F.lit(content).alias("text"), F.lit(loss).alias("loss"))

    before_name, after_name, closing = template.other_role
    fallback_contents = (before_name, escape(role), after_name, escape(text), closing)
    segments = F.array(*map(make_segment, fallback_contents))
    for name, role_spec in template.roles.items():
        role_segments = F.array(
            make_segment(role_spec.opening),
            make_segment(escape(text), role_spec.loss_on_text),
            make_segment(role_spec.closing, role_spec.loss_on_closing),
        )
        segments = F.when(role == name, role_segments).otherwise(segments)
    bos_prefix = F.array_repeat(
        make_segment(template.beginning), prev_role.isNull().cast("int")
    )
    return F.concat(bos_prefix, segments)
