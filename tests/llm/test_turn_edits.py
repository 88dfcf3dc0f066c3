from functools import lru_cache

import numpy as np
import pytest

from starloom.llm.turn_edits import END_COST, FOLLOWS, LETTERS, arcs, block_costs, least_edits


def least_by_hand(rows):
    """Cost and least audit of one conversation, trying every edit of every turn."""

    @lru_cache(None)
    def rest(i, state, inserted):
        found = [(0, "")] if i == len(rows) and END_COST[state] == 0 else []

        def add(cost, letter, then):
            found.append((cost + then[0], letter + then[1]))

        if inserted < 3:
            add(2, "I", rest(i, int(FOLLOWS[state]), inserted + 1))
        if i < len(rows):
            role, must_go, cut = rows[i]
            add(3, "D", rest(i + 1, state, 0))
            if not must_go:
                add(2 + cut, "R", rest(i + 1, int(FOLLOWS[state]), 0))
                if role == "-sau"[FOLLOWS[state]] or role == "s" and state == 0:
                    add(cut, "K", rest(i + 1, "-sau".index(role), 0))
        return min(found) if found else (10**9, "")

    for i in range(len(rows), 0, -1):  # from the end, so that no call goes deep
        rest(i, 0, 0)
        rest(i, 3, 0)
    return rest(0, 0, 0)


@pytest.mark.parametrize("split", [99, 3, 1])
def test_edits_equal_trying_all(split):
    """Turns made up at random, in whole conversations and cut into blocks."""
    rng = np.random.default_rng(split)
    convs = []
    for _ in range(600):
        go = rng.random(99) < 0.2
        convs.append([(str(rng.choice(list("suax"))), bool(g), int(rng.random() < 0.3 and not g)) for g in go[: rng.integers(1, 12)]])
    rows = [r for c in convs for r in c]
    to, cost = arcs(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))
    sizes = np.array([min(split, len(c) - i) for c in convs for i in range(0, len(c), split)])
    owner = np.array([k for k, c in enumerate(convs) for _ in range(0, len(c), split)])
    matrix, ends = block_costs(sizes, to, cost), np.repeat(END_COST[None], len(sizes), 0)
    for b in range(len(sizes) - 2, -1, -1):
        if owner[b] == owner[b + 1]:
            ends[b] = (matrix[b + 1] + ends[b + 1]).min(axis=1)
    starts = np.where(np.diff(owner, prepend=-1), 0, -1)
    block, _, letters, _, states = least_edits(starts, ends, sizes, to, cost)
    audits = [""] * len(convs)
    for b, letter in zip(block, letters):
        audits[owner[b]] += LETTERS[letter]
    for b, state in enumerate(states):
        if b + 1 == len(owner) or owner[b + 1] != owner[b]:
            audits[owner[b]] += "I" * (END_COST[state] // 2)
    assert audits == [least_by_hand(tuple(c))[1] for c in convs]
