"""Approximate cosine nearest neighbour search on balanced posting lists (Chen et al., "SPANN", 2021).

Centroids are fitted on a bounded sample. Each vector is assigned to its nearest posting list, and
vectors near a boundary are replicated to several. A query traverses the centroid graph and probes
the lists whose distance is within a given ratio of the nearest one. This ratio is tuned at build
time against exact neighbours from all rows, so that recall holds for any data size or distribution.

Posting lists are laid out contiguously in equal-sized shards, and a long list can span several
shards. Each query is sent once to every shard that it needs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.centroids import (
    CentroidGraph,
    assign_to_lists,
    fit_balanced_centroids,
)
from orderlake.llm.cosines import MATCH_SCHEMA, Vectors, find_top_k_matches
from orderlake.llm.hot_keys import cogroup_in_blocks
from orderlake.operators.dedupe import first_per_key
from orderlake.sources.scratch import Scratch, materialize

SHARD_POSTINGS = 16_384
BLOCK_QUERIES = 4096

# Candidate pruning ratios. The last one probes every list.
_CANDIDATE_RATIOS = [*(1 + 2 ** np.arange(-7, 8, 1 / 16)), np.inf]


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. Sample sizes only limit fitting and tuning; all rows are indexed and searched."""

    k: int = 5
    target_recall: float = 0.97
    list_size: int = 64
    max_lists: int = 8192
    min_lists_opened: int = 8
    max_replicas: int = 4
    boundary_ratio: float = 1.5
    fitting_sample: int = 65_536
    tuning_sample: int = 256


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``postings``, the broadcast graph, and the ``recall`` measured at ``ratio``."""

    settings: IndexSettings
    postings: DataFrame
    graph: Broadcast
    list_sizes: np.ndarray
    ratio: float
    recall: float

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate nearest neighbours. See ``find_nearest_neighbours``."""
        k = self.settings.k

        def search_shard(probes: pa.Table, postings: pa.Table) -> pa.Table:
            if not len(probes) or not len(postings):
                return MATCH_SCHEMA.empty_table()
            probed_lists = probes["lists"].combine_chunks()
            query_rows = _group_rows_by_key(
                probed_lists.flatten().to_numpy(),
                probed_lists.value_parent_indices().to_numpy(),
            )
            posting_rows = _group_rows_by_key(
                postings["list_no"].to_numpy(), np.arange(len(postings))
            )
            blocks = (
                (query_rows[list_no], posting_rows[list_no])
                for list_no in query_rows.keys() & posting_rows.keys()
            )
            return find_top_k_matches(
                Vectors.of(probes), Vectors.of(postings), blocks, k
            )

        dimension = self.graph.value["centroids"].shape[1]
        probes = materialize(
            self._visits(_deduplicate_by_id(_filter_valid_vectors(queries), dimension))
        )
        block_fraction = F.lit(1 / BLOCK_QUERIES)
        shards = cogroup_in_blocks(
            probes, self._shards(), "shard", "vec_id", block_fraction
        )
        return _rank_matches(
            shards.applyInArrow(search_shard, from_arrow_schema(MATCH_SCHEMA)), k
        )

    def _shards(self) -> DataFrame:
        sizes = F.lit(self.list_sizes)
        starts = F.lit(np.cumsum(self.list_sizes) - self.list_sizes)
        position = starts[F.col("list_no")] + F.pmod(
            F.xxhash64("vec_id"), sizes[F.col("list_no")]
        )
        return self.postings.withColumn("shard", F.floor(position / SHARD_POSTINGS))

    def _visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and target shard, with the ``lists`` to probe in that shard."""
        broadcast_graph = self.graph
        ratio = self.ratio
        min_lists = _min_lists_to_probe(self.settings)
        ends = np.cumsum(self.list_sizes)
        first_shard = (ends - self.list_sizes) // SHARD_POSTINGS
        n_shards = (ends - 1) // SHARD_POSTINGS - first_shard + 1

        @F.arrow_udf("map<bigint, array<int>>")
        def route_queries(vec_ids: pa.Array, embeddings: pa.Array) -> pa.Array:
            graph = CentroidGraph(**broadcast_graph.value)
            routes = []
            for query in _to_unit_vectors(
                pa.table({"vec_id": vec_ids, "embedding": embeddings})
            ):
                lists = np.sort(graph.lists_for(query, ratio, min_lists)).astype(
                    np.int32
                )
                lists = np.repeat(lists, n_shards[lists])
                shards = (
                    first_shard[lists]
                    + np.arange(len(lists))
                    - np.searchsorted(lists, lists)
                )
                routes.append(list(_group_rows_by_key(shards, lists).items()))
            return pa.array(routes, pa.map_(pa.int64(), pa.list_(pa.int32())))

        return queries.select(
            "*", F.explode(route_queries("vec_id", "embedding")).alias("shard", "lists")
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Index and search ``vectors``. Both DataFrames must have ``vec_id`` and ``embedding``.

    Returns up to ``k`` rows per query: ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``,
    the double-precision cosine similarity of the original vectors. Ties are broken by the smaller
    id, and a query never matches its own id. Other columns are ignored. If ``vectors`` is empty,
    the result is empty.

    A row is dropped if its id is null, or if its vector is null, zero, non-finite, contains a null
    or does not have the most common dimension. Rows are deduplicated by id, keeping the vector
    that sorts first.
    """
    index = build_index(vectors, settings)
    if index is None:
        return _rank_matches(
            vectors.sparkSession.createDataFrame(MATCH_SCHEMA.empty_table()), settings.k
        )
    return index.search(queries)


def build_index(vectors: DataFrame, settings: IndexSettings) -> VectorIndex | None:
    """Build an index of all valid vectors, or return None if there are none."""
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    if not (
        most_common := dimension_counts.orderBy(F.desc("count"), "dimension").first()
    ):
        return None

    with Scratch(vectors.sparkSession) as scratch:
        deduplicated = scratch.keep(
            _deduplicate_by_id(valid_vectors, most_common.dimension)
        )
        n_rows = deduplicated.count()
        sample = _to_unit_vectors(
            _sample_by_hash(deduplicated, n_rows, settings.fitting_sample, seed=1)
        )
        n_lists = min(-(-n_rows // settings.list_size), settings.max_lists, len(sample))
        graph = CentroidGraph.over(fit_balanced_centroids(sample, n_lists))
        broadcast_graph = vectors.sparkSession.sparkContext.broadcast(vars(graph))
        postings = materialize(_build_postings(deduplicated, broadcast_graph, settings))
        counts = dict(postings.groupBy("list_no").count().collect())
        sizes = np.array(
            [counts.get(list_no, 0) for list_no in range(len(graph.centroids))]
        )

        tuning_queries = _sample_by_hash(
            deduplicated, n_rows, settings.tuning_sample, seed=2
        )
        exact_neighbours = F.broadcast(
            find_exact_neighbours(deduplicated, tuning_queries, settings.k)
        )
        ground_truth = postings.join(exact_neighbours, "vec_id").groupBy(
            "query_id", "vec_id"
        )
        ground_truth = ground_truth.agg(
            F.collect_list("list_no").alias("lists")
        ).collect()
    return VectorIndex(
        settings,
        postings,
        broadcast_graph,
        sizes,
        *_tune_probe_ratio(graph, tuning_queries, ground_truth, settings),
    )


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find exact neighbours by brute force. ``vectors`` must be valid and match the query dimension."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_vectors = Vectors.of(broadcast_queries.value)
        for batch in batches:
            all_pairs = [(np.arange(len(query_vectors.ids)), np.arange(len(batch)))]
            yield from find_top_k_matches(
                query_vectors, Vectors.of(batch), all_pairs, k
            ).to_batches()

    return _rank_matches(
        vectors.mapInArrow(search_batches, from_arrow_schema(MATCH_SCHEMA)), k
    )


def _tune_probe_ratio(
    graph: CentroidGraph,
    tuning_queries: pa.Table,
    ground_truth: list,
    settings: IndexSettings,
) -> tuple:
    """Return the smallest ratio that reaches the target recall, and the recall measured at it."""
    queries = dict(
        zip(
            tuning_queries["vec_id"].to_pylist(),
            _to_unit_vectors(tuning_queries),
            strict=True,
        )
    )

    def measure_recall(ratio: float) -> float:
        probed_lists = {
            query_id: set(
                graph.lists_for(query, ratio, _min_lists_to_probe(settings)).tolist()
            )
            for query_id, query in queries.items()
        }
        n_missed = sum(
            probed_lists[row.query_id].isdisjoint(row.lists) for row in ground_truth
        )
        return 1 - n_missed / max(len(ground_truth), 1)

    ratio = _CANDIDATE_RATIOS[
        bisect_left(
            _CANDIDATE_RATIOS,
            settings.target_recall,
            hi=len(_CANDIDATE_RATIOS) - 1,
            key=measure_recall,
        )
    ]
    return float(ratio), measure_recall(ratio)


def _min_lists_to_probe(settings: IndexSettings) -> int:
    """Return the minimum number of posting lists to probe per query.

    Each list is the nearest list of some vector, so ``k + 1`` lists contain at least ``k`` vectors
    other than the query.
    """
    return max(settings.min_lists_opened, settings.k + 1)


def _build_postings(
    vectors: DataFrame, graph: Broadcast, settings: IndexSettings
) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = (settings.max_replicas, settings.boundary_ratio)
        for batch in batches:
            row_indices, lists = assign_to_lists(
                _to_unit_vectors(batch), graph.value["centroids"], *limits
            )
            yield batch.take(row_indices).append_column(
                "list_no", pa.array(lists, pa.int32())
            )

    return vectors.mapInArrow(
        assign_batches, vectors.withColumn("list_no", F.lit(0)).schema
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.where(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    return first_per_key(
        vectors.where(F.size("embedding") == dimension), ["vec_id"], ["embedding"]
    )


def _sample_by_hash(vectors: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    """Return the ``size`` rows with the lowest hashes, pre-filtering to keep the sort small."""
    unit_hash = F.pmod(F.xxhash64("vec_id", F.lit(seed)), 1 << 53) / (1 << 53)
    return (
        vectors.where(unit_hash * n_rows < 1.2 * size + 64)
        .orderBy(unit_hash, "vec_id")
        .limit(size)
        .toArrow()
    )


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return Vectors.of(rows).unit().astype(np.float32)


def _group_rows_by_key(keys: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(rows[order], starts[1:])))


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query, deduplicating vectors found in several lists."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()
