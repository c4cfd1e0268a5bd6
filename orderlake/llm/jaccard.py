"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Prune sets that provably have too many exclusive shingles to match any other set.
3. Partition the rest into groups of similar sets, and store each group's token union.
   The (token, group) pairs form the matrix (Li, Yu and Koudas, "LES3", 2021).
4. A set's overlap with a group's union is an upper bound on its overlap with any member. Probe
   the matrix with the set's rarest tokens to bound that overlap for all groups at once.
5. Verify only the groups whose bound meets the threshold, comparing member by member.

A *family* of near-duplicates too large for one group has one set, its anchor, replicated to all of
its groups. Members connected to the anchor within their own group skip the family's other groups.

Grouping affects only performance, never the result. Matching pairs stay within the task that finds
them, which emits only one edge per set. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.execution import broadcast_if_small
from orderlake.llm.batches import (
    hash_words,
    iter_slices,
    sorted_distinct,
    hash_shingles,
)
from orderlake.llm.expressions import as_struct, unwrap_struct
from orderlake.llm.hot_keys import cogroup_in_blocks, number_rows_per_key
from orderlake.llm.token_groups import (
    GROUP_SCHEMA,
    LINKED_SETS_SCHEMA,
    QUERY_SCHEMA,
    TokenGroup,
)
from orderlake.operators.components import connected_components
from orderlake.operators.dedupe import first_per_key
from orderlake.operators.joins import splittable_join
from orderlake.sources.scratch import Scratch, materialize

# Maximum sets and shingles per group; a set over the shingle limit gets its own group.
GROUP_SETS = 512
GROUP_SHINGLES = 1 << 18
# Approximate number of query sets and shingles verified against a candidate group at a time.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 1 << 20
# Broadcast materialized document lists up to this size; above it, the join shuffles the texts.
MAX_BROADCAST_BYTES = 4 << 20

_SET_KEY = ["fingerprint", "n_shingles"]
_FAMILY_KEY = ["band", "bucket"]
_NUM_MIN_HASHES = 5
_BATCH_TOKENS = 1 << 20


def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 80, all_links: bool = False
) -> DataFrame:
    """Cluster documents by linking shingle sets with a Jaccard similarity of at least ``percent``.

    Shingles are distinct n-grams of ``width`` words, with ASCII letters lowercased; a shorter text
    is a single shingle. Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in
    the connected component) for each row. ``all_links`` adds ``n_links``, the number of directly
    linked rows, which also requires comparing near-duplicates that are already connected.

    The threshold is inclusive. Null and blank texts never match. Repeated rows are treated like any
    other duplicate. Rows with null ids are matched but never supply a component id. Other columns
    are ignored, and empty input produces empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        result_df = _assign_components(
            docs, width, percent, all_links, scratch
        ).selectExpr(
            "row_key.doc_id",
            "n_shingles",
            "first_row.doc_id AS component_id",
            "n_links",
        )
        return materialize(result_df if all_links else result_df.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row per ``jaccard_components`` component, the one with the smallest id."""
    with Scratch(docs.sparkSession) as scratch:
        linked_df = _assign_components(docs, width, percent, False, scratch).where(
            "n_links > 0"
        )
        is_canonical = (F.col("row_key") == F.col("first_row")).alias("stays")
        key_counts = linked_df.groupBy("row_key", is_canonical).count()
        duplicate_keys = materialize(key_counts.where("count > 1 OR NOT stays"))

    keyed_df = docs.select(as_struct(docs).alias("row"), _row_key())
    lookup_df = broadcast_if_small(duplicate_keys, MAX_BROADCAST_BYTES)
    deduped_df = splittable_join(keyed_df, lookup_df, "row_key", "left_anti")
    if not duplicate_keys.where("stays").isEmpty():
        canonical_copies = splittable_join(
            keyed_df, lookup_df.where("stays"), "row_key", "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            first_per_key(canonical_copies, ["row_key"], [F.col("row").cast("string")])
        )
    return unwrap_struct(deduped_df, "row")


def _assign_components(
    docs: DataFrame, width: int, percent: int, all_links: bool, scratch: Scratch
) -> DataFrame:
    """Return ``row_key``, ``n_shingles``, ``n_links`` found and component ``first_row`` per row."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word or more, and the similarity a percentage above 0"
        )
    texts = docs.select(_row_key(), "text")
    signatures = texts.select("row_key", _compute_signature(width).alias("set"))
    row_signatures = scratch.keep(signatures.select("row_key", "set.*"))
    sets = scratch.keep(_deduplicate_sets(row_signatures))
    sets_with_counts = sets.join(
        _count_exclusive_shingles(texts, width, percent), _SET_KEY, "left"
    ).fillna(0, "n_own")
    candidate_sets = scratch.keep(
        sets_with_counts.where(f"100 * n_own <= {100 - percent} * n_shingles")
    )
    members = scratch.keep(
        _partition_into_groups(scratch.keep(_with_buckets(candidate_sets)), all_links)
    )
    groups = scratch.keep(_build_token_groups(texts, members, width))
    edges = scratch.keep(_link_similar_sets(groups, percent, all_links, scratch))

    components = connected_components(
        edges.selectExpr("set_id AS a", "reached_id AS b")
    )
    set_components = (
        sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(
            edges.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .selectExpr(
            *_SET_KEY,
            "row_key",
            "coalesce(component, set_id) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    canonical_rows = set_components.groupBy("component").agg(
        F.min("row_key").alias("first_row")
    )
    labelled_sets = splittable_join(
        set_components.drop("row_key"), canonical_rows, "component"
    )
    return splittable_join(row_signatures, labelled_sets, _SET_KEY, "left").selectExpr(
        "row_key",
        "n_shingles",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(first_row, row_key) AS first_row",
    )


def _row_key() -> Column:
    """Build a row key from the id and text hash that sorts by id, with nulls last."""
    fields = (
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("row_key")


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for batch_slice in iter_slices(texts):
        for word_hashes in hash_words(texts[batch_slice]):
            yield sorted_distinct(hash_shingles(word_hashes, width).view(np.int64))


def _compute_signature(width: int, hash_fraction: float | None = None) -> Column:
    """Compute a shingle set's key and its ``lowest`` hashes.

    Keeps the five smallest hashes, or all in the bottom ``hash_fraction`` of the hash range if given.
    """

    @F.arrow_udf("fingerprint bigint, n_shingles bigint, lowest array<bigint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        fingerprints, sizes, min_hashes = [], [], []
        for shingles in _iter_shingle_sets(texts, width):
            fingerprints.append(xxhash.xxh3_64_intdigest(shingles) - (1 << 63))
            sizes.append(len(shingles))
            if hash_fraction is None:
                min_hashes.append(shingles[:_NUM_MIN_HASHES].copy())
            else:
                min_hashes.append(shingles[shingles <= (hash_fraction - 0.5) * 2.0**64])
        columns = [
            pa.array(fingerprints),
            pa.array(sizes),
            pa.array(min_hashes, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, [*_SET_KEY, "lowest"])

    return compute_signatures.asNondeterministic()("text")


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    return (
        signatures.where("n_shingles > 0")
        .groupBy(*_SET_KEY)
        .agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            F.first("lowest").alias("lowest"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _count_exclusive_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute ``n_own``, a lower bound on the number of shingles exclusive to each set.

    Only shingles within one hash range are counted, across all documents. Sets that this bound
    cannot prune continue to the similarity search.
    """
    hash_fraction = (100 - percent) / 100 + 0.15
    signatures = texts.select(_compute_signature(width, hash_fraction).alias("set"))
    token_owners = (
        signatures.selectExpr(
            "set.fingerprint", "set.n_shingles", "explode(set.lowest) AS token"
        )
        .groupBy("token")
        .agg(
            *(F.min(key).alias(key) for key in _SET_KEY),
            F.max("fingerprint").alias("last"),
        )
    )
    return (
        token_owners.where("fingerprint = last")
        .groupBy(*_SET_KEY)
        .agg(F.count("*").alias("n_own"))
    )


def _size_band(size: Column | str) -> Column:
    return F.length(F.bin(size))


def _explode_size_bands(min_size_expr: str, max_size_expr: str) -> Column:
    return F.explode(
        F.sequence(_size_band(F.expr(min_size_expr)), _size_band(F.expr(max_size_expr)))
    )


def _with_buckets(sets: DataFrame) -> DataFrame:
    """Assign each set a ``band`` and ``bucket`` shared with similar sets of comparable size.

    Each combination of three of a set's five smallest hashes defines a candidate bucket, and the
    set prefers the most populated one. It is assigned the most populated bucket preferred by any
    candidate member of that one. This keeps a few differing shingles from separating
    near-duplicates, and a common phrase from grouping unrelated sets.
    """
    min_hashes = [F.get("lowest", i) for i in range(_NUM_MIN_HASHES)]
    buckets = F.array(*(F.xxhash64(*triple) for triple in combinations(min_hashes, 3)))
    bands = F.array(
        _size_band("n_shingles"), _size_band(F.expr("n_shingles * 9 DIV 8"))
    )
    candidates = (
        sets.withColumn("band", F.explode(F.array_distinct(bands)))
        .withColumn("bucket", F.explode(F.array_distinct(buckets)))
        .select("set_id", *_FAMILY_KEY)
    )
    candidate_counts = splittable_join(
        candidates, candidates.groupBy(_FAMILY_KEY).count(), _FAMILY_KEY
    )
    scored_buckets = candidate_counts.select(
        "set_id", F.struct("count", *_FAMILY_KEY).alias("voted")
    )
    preferred_buckets = scored_buckets.groupBy("set_id").agg(
        F.max("voted").alias("favourite")
    )
    bucket_mapping = (
        scored_buckets.join(preferred_buckets, "set_id")
        .groupBy("voted")
        .agg(F.max("favourite").alias("leader"))
        .selectExpr("voted AS favourite", "leader.band", "leader.bucket")
    )
    return (
        splittable_join(preferred_buckets, bucket_mapping, "favourite")
        .drop("favourite")
        .join(sets, "set_id")
    )


def _partition_into_groups(sets: DataFrame, all_links: bool) -> DataFrame:
    """Assign sets to groups, where each group is one ``part`` of a bucket's ``family``.

    The anchor is the member with the fewest exclusive shingles. Large families get the highest ids.
    """
    capacity = f"greatest(1, least({GROUP_SETS}, shiftright({GROUP_SHINGLES}L, band)))"
    families = sets.groupBy(_FAMILY_KEY).agg(
        F.expr("min_by(set_id, struct(n_own, -copies, row_key)) AS anchor_id"),
        F.expr("shiftleft(bigint(length(bin(count(*)))), 57) + min(set_id) AS family"),
        F.expr(f"(count(*) - 1) DIV {capacity} AS last_part"),
    )
    numbered_sets = number_rows_per_key(sets, _FAMILY_KEY, "set_id", "set_no")
    is_replicated = f"set_id = anchor_id AND NOT {all_links}"
    parts = f"IF({is_replicated}, sequence(0, last_part), array(set_no DIV {capacity}))"
    return splittable_join(numbered_sets, families, _FAMILY_KEY).selectExpr(
        "row_key",
        "set_id",
        "copies",
        "family",
        "IF(last_part > 0, anchor_id, NULL) AS anchor_id",
        f"explode({parts}) AS part",
    )


def _build_token_groups(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("binary")
    def serialize_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in _iter_shingle_sets(texts, width)],
            pa.binary(),
        )

    def build_group_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return _iter_record_batches(
            (vars(TokenGroup.of(**row)) for row in rows), GROUP_SCHEMA
        )

    member = F.struct("set_id", "copies", serialize_shingles("text").alias("shingles"))
    return (
        splittable_join(
            texts, broadcast_if_small(members, MAX_BROADCAST_BYTES), "row_key"
        )
        .withColumn("member", member)
        .groupBy("family", "anchor_id", "part")
        .agg(F.collect_set("member").alias("members"))
        .mapInArrow(build_group_batches, from_arrow_schema(GROUP_SCHEMA))
        .withColumn("group_id", F.monotonically_increasing_id())
        .withColumns(
            {"min_size": F.array_min("sizes"), "max_size": F.array_max("sizes")}
        )
    )


def _link_similar_sets(
    groups: DataFrame, percent: int, all_links: bool, scratch: Scratch
) -> DataFrame:
    """Return edges, each with a set id, a partial link count and the id of a connected set."""

    def link_within_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = (
                TokenGroup.read(batch, row).links_inside(percent)
                for row in range(len(batch))
            )
            yield from pa.concat_tables(links).combine_chunks().to_batches()

    def link_queries_to_group(queries: pa.Table, group: pa.Table) -> pa.Table:
        if not len(queries):
            return LINKED_SETS_SCHEMA.empty_table()
        return TokenGroup.read(group, 0).links_with(queries, percent)

    matrix = scratch.keep(_build_shared_token_matrix(groups))
    queries = scratch.keep(_build_queries(groups, matrix, percent, all_links))
    candidate_pairs = scratch.keep(_qualifying(queries, matrix, percent, all_links))
    requests = splittable_join(
        candidate_pairs, queries[["set_id", "copies", "size", "tokens"]], "set_id"
    )
    block_fraction = 1 / BLOCK_SETS + F.col("size") / BLOCK_SHINGLES
    cogrouped = cogroup_in_blocks(
        requests, groups, "group_id", "set_id", block_fraction
    )
    schema = from_arrow_schema(LINKED_SETS_SCHEMA)
    intra_group_edges = groups.where("size(set_ids) > 1").mapInArrow(
        link_within_groups, schema
    )
    return intra_group_edges.unionByName(
        cogrouped.applyInArrow(link_queries_to_group, schema)
    )


def _build_shared_token_matrix(groups: DataFrame) -> DataFrame:
    """Build the token-group matrix, excluding tokens that occur in only one group."""
    entries = groups.selectExpr(
        "group_id",
        "family",
        "min_size",
        "max_size",
        "posexplode(tokens) AS (place, token)",
    )
    token_stats = entries.groupBy("token").agg(
        F.count("*").alias("n_groups"), F.max("family").alias("last_family")
    )
    return splittable_join(entries, token_stats.where("n_groups > 1"), "token")


def _build_queries(
    groups: DataFrame, matrix: DataFrame, percent: int, all_links: bool
) -> DataFrame:
    def iter_queries(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, group_id in enumerate(batch["group_id"].to_pylist()):
            group = TokenGroup.read(batch, row)
            shared_tokens = batch["shared"][row].values
            for query in group.queries(shared_tokens, percent, all_links):
                yield query | {"home_id": group_id}

    def build_query_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            (query for batch in batches for query in iter_queries(batch)), QUERY_SCHEMA
        )

    entry = F.struct("place", "n_groups", "last_family")
    entries_by_group = matrix.groupBy("group_id").agg(
        F.collect_list(entry).alias("shared")
    )
    return groups.join(entries_by_group, "group_id").mapInArrow(
        build_query_batches, from_arrow_schema(QUERY_SCHEMA)
    )


def _qualifying(
    queries: DataFrame, matrix: DataFrame, percent: int, all_links: bool
) -> DataFrame:
    """Return the candidate (set, group) pairs whose overlap upper bound meets the threshold.

    The bound is the number of probe tokens found in the group's union plus the unprobed token count.
    """
    min_match_size = f"(size * {percent} + 99) DIV 100"
    max_match_size = f"size * 100 DIV {percent}"
    probes = (
        queries.withColumn("n_unprobed", F.size("tokens") - F.col("n_probes"))
        .withColumn("band", _explode_size_bands(min_match_size, max_match_size))
        .withColumn("token", F.explode(F.slice("tokens", 1, F.col("n_probes"))))
    )
    entries = matrix.withColumn("band", _explode_size_bands("min_size", "max_size"))
    # When every member queries its own family, compare each pair of groups in one direction only.
    group_filter = "home_id < group_id" if all_links else "home_id != group_id"
    min_candidate_size = f"greatest(min_size, {min_match_size})"
    return (
        splittable_join(probes, entries, ["token", "band"])
        .where(
            f"home_family < family OR home_family = family AND asks_family AND {group_filter}"
        )
        .groupBy("set_id", "group_id", "size", "min_size", "n_unprobed")
        .count()
        .where(
            f"{100 + percent} * (count + n_unprobed) >= {percent} * (size + {min_candidate_size})"
        )
        .select("set_id", "group_id")
    )


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of bounded size from rows of scalars and arrays."""
    buffer, n_values = [], 0
    for row in rows:
        buffer.append(row)
        n_values += sum(map(np.size, row.values()))
        if n_values >= _BATCH_TOKENS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_values = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
