"""Tries of made-up conversations: packing, borders between shards, odd rows."""

import numpy as np
import pytest

from aerorisk.llm.prefix_trie import FREE, DoubleArray, prefix_nodes, turn_paths, with_path_id

TURNS = "conv_id long, turn int, role string, text string, key string, place int"


def nodes(spark, conversations):
    """Nodes of conversations given as one letter a turn, by their opening."""
    rows = [(c, i, "user", t, "x", 1) for c, text in conversations.items() for i, t in enumerate(text)]
    found = prefix_nodes(with_path_id(turn_paths(spark.createDataFrame(rows, TURNS)))).collect()
    return sorted((r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"]) for r in found)


def expected(conversations):
    openings = {text[:d] for text in conversations.values() for d in range(len(text) + 1)}
    inside = {o: [c for c, text in conversations.items() if text.startswith(o)] for o in openings}
    below = {o: [p for p in openings if p.startswith(o)] for o in openings}
    return sorted(
        (
            min(inside[o]),
            len(o),
            min(inside[o[:-1]]) if o else None,
            len(inside[o]),
            sum(len(p) == len(o) + 1 for p in below[o]),
            sum(len(below[p]) == 1 for p in below[o]),
            sum(len(inside[p]) - 1 for p in below[o] if p),
        )
        for o in openings
    )


def key(row):
    return tuple(-1 if v is None else v for v in row)


@pytest.mark.parametrize("letters, longest", [("ab", 9), ("abcdefghij", 3), ("a", 40)])
def test_random_conversations(spark, letters, longest):
    draw = np.random.default_rng(1)
    made = {c: "".join(draw.choice(list(letters), draw.integers(1, longest + 1))) for c in range(150)}
    assert sorted(nodes(spark, made), key=key) == sorted(expected(made), key=key)


def test_one_conversation_many_times_and_no_conversation(spark):
    assert nodes(spark, dict.fromkeys(range(400), "abc")) == [(0, 0, None, 400, 1, 1, 3 * 399)] + [(0, d, 0, 400, int(d < 3), 1, (4 - d) * 399) for d in (1, 2, 3)]
    assert prefix_nodes(with_path_id(turn_paths(spark.createDataFrame([], TURNS)))).count() == 0


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, None), (1, 1, "user", "b"), (None, 0, "user", "a")]
    paths = turn_paths(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [[t["chars"] for t in p["turns"]] for p in paths] == [[0, 1, 1]]


def test_children_of_many_nodes_share_the_gaps():
    trie, draw = DoubleArray(), np.random.default_rng(2)
    links, slots = {}, np.array([0])
    for _ in range(4):
        pairs = sorted({(int(s), int(t)) for s in slots for t in draw.integers(0, 500, draw.integers(1, 6))})
        parents, turns = np.array(pairs).T
        trie.add(parents, turns)
        slots = trie.step(parents, turns)
        links |= dict(zip(pairs, slots.tolist(), strict=True))
    assert len(set(links.values())) == len(links) and FREE not in links.values()
    absent = [(s, t) for s, _ in list(links)[:300] for t in range(0, 500, 7) if (s, t) not in links]
    assert (trie.step(*np.array(absent).T) == FREE).all()
