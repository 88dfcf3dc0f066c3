"""The cheapest edits that turn a conversation into well-formed roles.

Well-formed is an optional system turn and then pairs of a user and an assistant turn.  While
turns are read in order, the repaired conversation is in one of four states, and every edit
leads from one state to one other.  Conversations come in blocks of consecutive turns, many at
a time; of a block it is known what the rest of its conversation costs from each state.

Ties go to the least audit, the edits' letters in order.  Every edit that lies on a cheapest
path is a node.  Nodes are ranked by the first letter of their least audit, then by the first
two, four and so on, while their pointers double in length; the ranks pick the first edit of
a block and the doubled pointers list the others.
"""

from __future__ import annotations

import numpy as np

#: States of the repaired conversation: nothing yet, ended on a system, assistant or user turn.
NOTHING, SYSTEM, ASSISTANT, USER = range(4)
#: The state after one more turn that fits, which an edit can make.
FOLLOWS = np.array([USER, USER, USER, ASSISTANT])
#: Cost of completing the last pair at the end of a conversation.
END_COST = np.array([0, 4, 0, 2])
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
COSTS = np.array([3, 2, 0, 2])
NEVER = 1 << 40


def arcs(initials: np.ndarray, must_go: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State reached and cost of each edit, by turn, state and letter; ``NEVER`` where not allowed."""
    n = len(initials)
    to = np.empty((n, 4, 4), np.int64)
    cost = np.empty((n, 4, 4), np.int64)
    to[:, :, DELETE] = np.arange(4)
    to[:, :, INSERT] = to[:, :, REROLE] = FOLLOWS
    kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
    role = np.select([initials == r for r in kept], list(kept.values()), -1)
    to[:, :, KEEP] = role[:, None]
    cost[:] = COSTS
    cost[:, :, [KEEP, REROLE]] += cut[:, None, None]
    fits = role[:, None] == FOLLOWS
    fits[:, NOTHING] |= role == SYSTEM
    cost[:, :, KEEP][~fits] = NEVER
    cost[must_go, :, KEEP] = cost[must_go, :, REROLE] = NEVER
    return np.where(cost < NEVER, to, 0), cost


def _with_inserts(after: np.ndarray) -> np.ndarray:
    """Costs from each state (second axis) if turns may be inserted first; two are enough."""
    for _ in range(2):
        after = np.minimum(after, after[:, FOLLOWS] + COSTS[INSERT])
    return after


def costs_to(ends: np.ndarray, sizes: np.ndarray, to: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The least cost from each turn and state to the end of its block.

    ``ends`` holds, by block and state, the costs from there on; it may have one more axis for
    several cases.
    """
    last = np.cumsum(sizes) - 1
    out = np.empty((len(to), *ends.shape[1:]), np.int64)
    order = np.argsort(-sizes, kind="stable")
    now = ends[order]
    spread = (slice(None), slice(None), *[None] * (ends.ndim - 2))
    for back in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes[order], -back, side="left"))
        at = last[order[:live]] - back
        rest = now[:live]
        best = np.full(rest.shape, NEVER)
        for letter in (DELETE, KEEP, REROLE):
            reached = rest[np.arange(live)[:, None], to[at, :, letter]]
            best = np.minimum(best, reached + cost[at, :, letter][spread])
        now[:live] = out[at] = np.minimum(_with_inserts(best), NEVER)
    return out


def block_costs(sizes: np.ndarray, to: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """By block, the least cost from each state at its start to each state at its end."""
    only = np.where(np.eye(4, dtype=bool), 0, NEVER)
    every = costs_to(np.repeat(only[None], len(sizes), 0), sizes, to, cost)
    return every[np.cumsum(sizes) - sizes]


def least_edits(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray, to: np.ndarray, cost: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest edits of each block with the least audit.

    ``starts`` has the state before each block; -1 stands for the state that the block before it
    ends in.  ``ends`` are the costs after it by state.  Returns, edit by edit, the block, the turn, the
    letter and the state reached, and the state that each block ends in.
    """
    n, blocks = len(to), len(sizes)
    left = costs_to(ends, sizes, to, cost)
    first = np.cumsum(sizes) - sizes
    after = np.empty_like(left)  # costs after the turn: at the next one, or at the block's end
    after[:-1] = left[1:]
    after[first + sizes - 1] = ends
    turn = np.arange(n)[:, None]
    optimal = np.zeros(to.shape, bool)
    for letter in range(4):
        rest = (left if letter == INSERT else after)[turn, to[:, :, letter]]
        optimal[:, :, letter] = (left < NEVER) & (rest + cost[:, :, letter] == left)
    row, state, letter = np.nonzero(optimal)
    nodes = len(row)

    # Where an edit leads: the first node of the next turn and state, or the end of the block.
    entry = np.full((n + 1, 4), -1)
    place = row * 4 + state
    head = np.flatnonzero(np.diff(place, prepend=-1))  # nodes are in the order of their letters
    entry[row[head], state[head]] = head
    reached = to[row, state, letter]
    then = np.where(letter == INSERT, row, row + 1)
    block = np.repeat(np.arange(blocks), sizes)[row]
    leaves = then == (first + sizes)[block]
    pointer = np.concatenate([np.where(leaves, nodes + 4 * block + reached, entry[then, reached]), nodes + np.arange(4 * blocks)])

    rank = np.concatenate([letter + 1, np.zeros(4 * blocks, np.int64)])
    jumps = [pointer]
    while (jumps[-1][:nodes] < nodes).any():
        far = jumps[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[far], return_inverse=True)[1]
        jumps.append(far[far])

    # Of the nodes at each block's start, the one of least rank begins the block.
    begins = np.full((blocks, 4), nodes + 4 * blocks)
    at_start = np.flatnonzero(row == first[block])
    at_start = at_start[np.lexsort((rank[at_start], place[at_start]))]
    at_start = at_start[np.diff(place[at_start], prepend=-1) != 0]
    begins[block[at_start], state[at_start]] = at_start
    exits = np.append(jumps[-1] - nodes, 0)[begins] % 4
    states, now = [], NOTHING
    begin = np.empty(blocks, np.int64)
    for b, start in enumerate(starts.tolist()):
        now = now if start < 0 else start
        begin[b] = begins[b, now]
        now = int(exits[b, now])
        states.append(now)

    path, step = begin, np.zeros(blocks, np.int64)
    for k, jump in enumerate(jumps):
        path, step = np.concatenate([path, jump[path]]), np.concatenate([step, step + (1 << k)])
        path, step = path[path < nodes], step[path < nodes]
    order = np.lexsort((step, block[path]))
    path = path[order]
    return block[path], row[path], letter[path], reached[path], np.array(states)
