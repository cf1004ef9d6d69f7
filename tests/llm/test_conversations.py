"""The prefix trie against one built turn by turn; all chats are made up for the tests."""

from __future__ import annotations

import random

import pytest

from avitrend.llm import conversations
from tests.llm import brute

TURNS = "conv_id long, turn int, role string, text string, ids string, range int"


def _rows(chats):
    return [(c, i, role, text, "clash", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def chats():
    draw = random.Random(4)
    found = {c: [(draw.choice(["user", "bot"]), draw.choice(["yes", "no thanks", ""])) for _ in range(draw.choice([0, 1, 2, 3, 8]))]
             for c in range(120)}
    return found | {c: found[3] + [("user", "the same")] * 3 for c in range(200, 320)} | {400: [("user", "ever on")] * 700}


@pytest.mark.parametrize("cells", [4_000_000, 500])
def test_nodes(spark, chats, monkeypatch, cells):
    """Many equal chats fill several ranges, so nodes go on from one to the next."""
    monkeypatch.setattr(conversations, "MATRIX_CELLS", cells)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame(_rows(chats), TURNS).repartition(3)
        everyone = spark.createDataFrame([(c,) for c in [*chats, *chats, None]], "conv_id long")
        found = list(map(tuple, conversations.prefix_nodes(turns, everyone).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(set(found)) and set(found) == brute.prefix_nodes(chats)


def test_odd_turns(spark):
    rows = [(1, None, "user", "a"), (1, 5, None, None), (2, 1, "user", "a"), (2, 2, "", ""), (None, 1, "user", "a"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    found = set(map(tuple, conversations.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()))
    assert found == brute.prefix_nodes({1: [("user", "a"), ("", "")], 2: [("user", "a"), ("", "")], 3: [("user", "a")] * 2})


def test_no_conversations(spark):
    assert conversations.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0
