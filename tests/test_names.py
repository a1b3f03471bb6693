"""Test the similarity join against a brute-force pairwise comparison. All names are fictional."""

from __future__ import annotations

import itertools
import random

import pytest

from lapledger import algorithms
from lapledger.names import (
    generate_candidate_pairs,
    driver_name_matches,
    find_similar_sets,
)
from tests.comparing import assert_same_rows, create_df, collect_sorted_rows

SETS_SCHEMA = "id int, tokens array<int>"


@pytest.mark.parametrize(
    ("min_pct", "broadcast_rows"), [(25, 10**6), (60, 0), (100, 10**6)]
)
def test_similarity_join_matches_brute_force_across_set_sizes(
    spark, monkeypatch, min_pct, broadcast_rows
):
    monkeypatch.setattr(algorithms, "BROADCAST_ROWS", broadcast_rows)
    rng, token_sets = random.Random(8), [set(), set()]
    for size in [1, 2, 3, 5, 8, 20, 45, 52, 70, 120] * 3:
        base_tokens = rng.sample(range(3 * size), size)
        for _ in range(6):
            keep_prob = rng.choice([0.6, 0.8, 0.9, 1, 1])
            token_sets.append(
                {
                    t if rng.random() < keep_prob else rng.randrange(5)
                    for t in base_tokens
                }
            )
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(token_sets), 2)
        if a and 100 * len(a & b) >= min_pct * len(a | b)
    ]

    sets_df = create_df(
        spark, SETS_SCHEMA, [(n, list(tokens)) for n, tokens in enumerate(token_sets)]
    )

    assert len(expected) > 20
    assert_same_rows(
        collect_sorted_rows(find_similar_sets(sets_df, min_pct, shard_rows=3)), expected
    )


def test_tokens_common_to_all_sets_generate_no_candidates(spark):
    ordered_sets = [
        (n, [*range(100 + 4 * n, 104 + 4 * n), *range(8)]) for n in range(300)
    ]

    assert generate_candidate_pairs(
        create_df(spark, SETS_SCHEMA, ordered_sets), 60, shard_rows=50
    ).isEmpty()


def test_sets_sharing_only_rarest_tokens_generate_no_candidates(spark):
    ordered_sets = [(n, [0, 1, *range(100 + 18 * n, 118 + 18 * n)]) for n in range(200)]

    assert generate_candidate_pairs(
        create_df(spark, SETS_SCHEMA, ordered_sets), 60, shard_rows=50
    ).isEmpty()


def test_name_matching_normalises_case_accents_ligatures_and_whitespace(
    spark, archive_of
):
    names = [
        ("Édo", "Orlfin"),
        ("ÉDO\xa0", " Orlﬁn\n"),
        ("edo", "orlfine"),
        ("a", "bc"),
        ("a", "bc🏁"),
        ("", "abc"),
        ("abc", "d"),
        ("", " "),
        ("́", ""),
    ]
    drivers = [
        {"driver_id": n, "forename": a, "surname": b}
        for n, (a, b) in enumerate(names, 1)
    ]

    assert collect_sorted_rows(
        driver_name_matches(spark, archive_of(drivers=drivers))
    ) == [
        (1, 1, 2, 2, 1.0),
        (1, 3, 2, 1, 9 / 12),
        (6, 7, 1, 1, 3 / 5),
    ]
