"""Tests for linked-list ranking, both within a single task and by pointer jumping."""

import random

import pytest

from instep.operators.chains import rank_linked_lists
from tests.support import assert_same_rows, frame


def generate_random_linked_lists():
    rng = random.Random(11)
    for list_id in range(40):
        tokens = [str(n) for n in range(rng.randint(1, 20))]
        next_tokens = [*tokens[1:], None]
        yield list_id, {
            token: (
                rng.choice([*tokens, None, "gone"])
                if rng.random() < 0.1
                else next_token
            )
            for token, next_token in zip(tokens, next_tokens)
        }
    yield 40, {str(n): str((n + 1) % 32) for n in range(32)}
    yield 41, {str(n): "5" for n in range(1, 12)}


@pytest.mark.parametrize("max_walked", [0, 8, 100])
def test_positions_match_sequential_traversal(spark, max_walked):
    links, expected = [], []
    for list_id, successors in generate_random_linked_lists():
        positions, token = {}, "0"
        while token in successors and token not in positions:
            positions[token], token = len(positions), successors[token]
        links += [
            (list_id, token, next_token, token == "0")
            for token, next_token in successors.items()
        ]
        expected += [(list_id, token, positions.get(token)) for token in successors]
    links_df = frame(
        spark, "list int, token string, next_token string, is_first boolean", links
    )

    ranked_df = rank_linked_lists(links_df, ["list"], max_walked)

    assert_same_rows(ranked_df.select("list", "token", "position"), expected)
