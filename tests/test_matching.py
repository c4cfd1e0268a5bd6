"""Tests comparing pair generation, grouping and conflict resolution with brute-force results.

Size limits are lowered so that small inputs exceed them.
"""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from orderlake.operators import components, conflicts, dedupe, pairs
from orderlake.operators.near_matches import find_pairs_within_one_edit
from orderlake.quality.identity import load_customers_skip_any_conflict
from orderlake.sources.scratch import Scratch
from tests.helpers import (
    create_df,
    collect_as_dict,
    sum_plan_metric,
    collect_rows,
    fetch_sql_rows,
)


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(pairs, "TILE", 4)


@pytest.mark.parametrize("salts", [3, dedupe.SALTS])
def test_flags_all_but_first_row_per_key_as_duplicates(spark, monkeypatch, salts):
    monkeypatch.setattr(dedupe, "SALTS", salts)
    rng = random.Random(8)
    keys = [rng.choice([None, 0, 0, rng.randint(1, 150)]) for _ in range(600)]
    df = create_df(spark, list(enumerate(keys)), "row_no", "key")
    flagged_df = dedupe.mark_repeats(df, F.col("key"), "repeat")
    expected = {n: key is not None and key in keys[:n] for n, key in enumerate(keys)}
    assert collect_as_dict(flagged_df, "row_no", "repeat") == expected


def test_flags_duplicates_in_materialized_rows_without_shuffle(spark):
    keys = [7, None, 7, 8, None, 7]
    with Scratch(spark) as scratch:
        df = scratch.keep(create_df(spark, list(enumerate(keys)), "row_no", "key"))
        flagged_df = dedupe.mark_stored_repeats(df, F.col("key"), "repeat", scratch)
        assert sorted(collect_rows(flagged_df.where("repeat"), "row_no")) == [
            (2,),
            (5,),
        ]
        assert sum_plan_metric(flagged_df, "shuffleRecordsWritten") == 0


def test_rows_are_repeated_and_numbered(spark, tiny_tiles):
    rows = [("a", 1), ("b", 4), ("c", 9)]
    repeated_df = pairs.repeat_rows(
        create_df(spark, rows, "name", "times"), "times", "n"
    )
    expected = Counter((name, n + 1) for name, times in rows for n in range(times))
    assert collect_rows(repeated_df, "name", "n") == expected


def test_only_rows_with_many_copies_are_shuffled(spark, tiny_tiles):
    df = spark.range(100).selectExpr("id", "IF(id = 0, 9L, 1L) AS times")
    assert (
        sum_plan_metric(pairs.repeat_rows(df, "times", "n"), "shuffleRecordsWritten")
        == 3
    )


def test_tiled_join_emits_each_pair_once(spark, tiny_tiles):
    left = [(1, n) for n in range(23)] + [(2, 0), (2, 0), (3, 0), (None, 0)]
    right = [(1, n) for n in range(10)] + [(2, 5), (4, 5), (None, 5)]
    joined_df = pairs.many_to_many_join(
        create_df(spark, left, "key", "a"), create_df(spark, right, "key", "b"), ["key"]
    )
    expected = Counter(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    )
    assert collect_rows(joined_df, "key", "a", "b") == expected


@pytest.mark.parametrize("min_count", [1, 3])
def test_large_basket_pruning_preserves_all_frequent_pairs(
    spark, tiny_tiles, min_count
):
    rng = random.Random(9)
    sizes = [40, 30, 30, 12, 9, 9, 5] + [rng.randint(1, 4) for _ in range(80)]
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    rows = [
        (n, item, len(basket)) for n, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    pairs_df = pairs.frequent_pairs(
        create_df(spark, rows, "basket", "item", "size"), min_count
    )
    assert collect_rows(pairs_df) == Counter(
        (*pair, n) for pair, n in counts.items() if n >= min_count
    )


def edit_distance(a: str, b: str) -> int:
    prev_row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def test_finds_all_pairs_within_one_edit(spark, tiny_tiles):
    rng = random.Random(10)
    texts = ["".join(rng.choices("añ🌿 ", k=rng.randint(1, 5))) for _ in range(250)] + [
        "aa"
    ] * 20
    rows = [(n, rng.choice(["x", "y"]), text) for n, text in enumerate(texts)]
    expected = Counter(
        (a, b, edit_distance(text_a, text_b))
        for (a, scope_a, text_a), (b, scope_b, text_b) in combinations(rows, 2)
        if scope_a == scope_b and edit_distance(text_a, text_b) <= 1
    )
    assert (
        collect_rows(
            find_pairs_within_one_edit(create_df(spark, rows, "id", "scope", "text"))
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(11).sample(range(400), 400)
    star = range(2**62, 2**62 + 200)
    edges = [
        *pairwise(chain),
        *((star[7], node) for node in star),
        (-1, -2),
        (-2, -1),
        (-9, -9),
    ]
    labels_df = components.connected_components(create_df(spark, edges, "a", "b"))
    nodes_by_component = {}
    for node, component in collect_as_dict(labels_df, "node", "component").items():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2},
        set(star),
        set(chain),
    ]


def simulate_sequential_inserts(rows: list[tuple]) -> dict[int, int | None]:
    unique_index, blocked_by = {}, {}
    for row_no, *values in sorted(rows):
        keys = list(enumerate(values))
        blocked_by[row_no] = min(
            (unique_index[k] for k in keys if k in unique_index), default=None
        )
        if blocked_by[row_no] is None:
            unique_index |= dict.fromkeys(keys, row_no)
    return blocked_by


def test_conflict_chains_are_resolved_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(conflicts, "BLOCK_ROWS", 151)
    rng = random.Random(12)
    chain = [(2**60 + 2 * n, -n, -(n // 2), -((n + 1) // 2)) for n in range(2, 400)]
    random_rows = [
        (
            2**60 + 2 * n + 1,
            rng.randint(1, 300),
            rng.choice([1, n]),
            rng.randint(1, 200),
        )
        for n in range(1, 400)
    ]
    df = create_df(spark, chain + random_rows, "row_no", "a", "b", "c")
    blocked_by = collect_as_dict(
        conflicts.find_blocked_rows(df, "abc"), "row_no", "blocked_by_row_no"
    )
    assert blocked_by == {
        n: blocker
        for n, blocker in simulate_sequential_inserts(chain + random_rows).items()
        if blocker
    }


@pytest.mark.parametrize("n_blocks", [2, 6])
def test_each_row_in_conflict_chain_is_replayed_at_most_once(
    spark, monkeypatch, n_blocks
):
    original_replay = conflicts._replay
    replay_counts = Counter()

    def track_replay(keys_df):
        replay_counts.update(collect_rows(keys_df.select("row_no").distinct()))
        return original_replay(keys_df)

    monkeypatch.setattr(conflicts, "BLOCK_ROWS", 25)
    monkeypatch.setattr(conflicts, "_replay", track_replay)
    chain = [(n, n // 2, (n + 1) // 2) for n in range(25 * n_blocks)]
    blocked_df = conflicts.find_blocked_rows(
        create_df(spark, chain, "row_no", "a", "b"), "ab"
    )
    assert sorted(collect_rows(blocked_df)) == [
        (n, n - 1) for n in range(1, len(chain), 2)
    ]
    assert set(replay_counts.values()) == {1}


@pytest.mark.parametrize("landing", ["sample", "awkward"], indirect=True)
def test_skip_on_conflict_load_matches_sequential_inserts(spark, landing):
    valid_rows = fetch_sql_rows(
        landing, "SELECT row_no, customer_id, phone, email FROM valid_customers"
    )
    blocked_by = simulate_sequential_inserts(valid_rows)
    expected = Counter(
        (n, customer_id, blocked_by[n] is None, blocked_by[n])
        for n, customer_id, _, _ in valid_rows
    )
    assert collect_rows(load_customers_skip_any_conflict(spark, landing)) == expected
