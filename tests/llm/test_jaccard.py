"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from orderlake.llm import jaccard, jobs
from tests.helpers import collect_rows
from tests.llm.corpora import documents, run_duckdb_statement, words


def brute_force_jaccard(rows: list[tuple], width: int, percent: int) -> Counter:
    shingles = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(1, len(tokens) - width + 1) if tokens else 0)
        shingles.append({tuple(tokens[start : start + width]) for start in starts})
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return Counter(
        (doc_id, len(shingles[i]), min(member_ids[i], default=None), n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def generate_near_duplicates(rng: random.Random) -> list[tuple]:
    """Generate star and chain clusters of near-duplicates of varied size, many with boilerplate."""
    boilerplate, texts = words(rng, 25), []
    for n_copies in (120, 30, *[rng.randint(1, 5) for _ in range(50)]):
        cluster = [
            words(rng, rng.choice([1, 2, 6, 30, 63, 130]))
            + boilerplate * rng.randint(0, 1)
        ]
        for _ in range(n_copies):
            variant = list(rng.choice([cluster[0], cluster[-1]]))
            pos = rng.choice([0, rng.randrange(len(variant) + 1)])
            variant[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
            cluster.append(variant)
        texts += [rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in cluster]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "percent", "group_sets"), [(3, 90, 8), (5, 80, 3), (1, 40, 1)]
)
def test_matches_brute_force_for_any_group_size(
    spark, monkeypatch, width, percent, group_sets
):
    monkeypatch.setattr(jaccard, "GROUP_SETS", group_sets)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_BYTES", 0)
    rows = generate_near_duplicates(random.Random(width))
    docs_df = documents(spark, rows)
    expected = brute_force_jaccard(rows, width, percent)
    assert (
        collect_rows(
            jaccard.jaccard_components(docs_df, width, percent, all_links=True)
        )
        == expected
    )
    actual = collect_rows(jaccard.jaccard_components(docs_df, width, percent))
    assert actual == Counter(row[:3] for row in expected)


def test_large_near_duplicate_cluster_expands_few_groups(spark, monkeypatch):
    original_qualifying = jaccard._qualifying
    expanded_counts = []

    def qualifying_spy(*args):
        expanded_counts.append(original_qualifying(*args).count())
        return original_qualifying(*args)

    monkeypatch.setattr(jaccard, "_qualifying", qualifying_spy)
    # Each variant replaces or inserts a different word, so set sizes straddle a power of two.
    base = words(random.Random(7), 259)
    variants = (
        [*base[: i % 259], f"word{i}", *base[i % 259 + i % 2 :]] for i in range(6_000)
    )
    rows = list(enumerate(map(" ".join, variants)))
    components_df = jaccard.jaccard_components(documents(spark, rows))
    assert collect_rows(components_df, "component_id") == {(0,): 6_000}
    assert expanded_counts[0] < len(rows) / 10


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    short_doc = list("abcdefghijkl")
    long_doc = words(random.Random(8), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (4, "Two WORDS"),
        (5, "two\vwords "),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, "two\xa0words"),
        (None, "é"),
        (None, "alone"),
        (6, "É"),
    ]
    rows += [
        (9, " ".join(short_doc)),
        (10, " ".join(short_doc[:11])),
        (11, " ".join(short_doc[:10])),
    ]
    rows += [(2**62, " ".join(long_doc)), (-(2**62), " ".join(long_doc[9_000:]))]
    docs_df = documents(spark, rows, "row_key", "set", "n_shingles", "component_id")
    actual = collect_rows(jaccard.jaccard_components(docs_df, 3, 90, all_links=True))
    assert actual == brute_force_jaccard(rows, 3, 90)
    assert {(5, 1, 4, 1), (10, 9, 9, 1), (11, 8, 11, 0), (3, 0, 3, 0)} <= set(actual)


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text = " ".join(words(random.Random(9), 100))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, [*rows, (5, "another text")], "row", "row_key", "stays")
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_rows(deduped_df, "doc_id", "text") == Counter(
        [rows[1], *rows[4:], (5, "another text")]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_components(documents(spark, [])).isEmpty()


def test_job_counts_links_per_document(spark, tmp_path):
    rows = generate_near_duplicates(random.Random(12))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    components_df = jobs.near_duplicate_components(spark, str(tmp_path))
    assert components_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert collect_rows(components_df) == brute_force_jaccard(rows, 3, 90)


def test_job_matches_reference_sql_on_sample(spark, sample):
    columns, expected = run_duckdb_statement(
        sample, jobs.statement("near_duplicate_components")
    )
    components_df = jobs.near_duplicate_components(spark, sample)
    assert (components_df.columns, collect_rows(components_df)) == (columns, expected)
