import hashlib

from starloom.llm import conversation_repair
from starloom.llm.conversation_repair import repair_conversations, summarize_repairs
from tests.llm.test_turn_edits import least_by_hand


def figures(turns):
    """The summary of one conversation's rows of turn, role and text, worked out row by row."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, *t) if t[0] is not None else (False, 0, *t[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        rest = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else None)
        seen.add((role, text))
    rows = tuple((r[:1], f in ("blank", "duplicate"), int(f == "truncated")) for (_, r, _), f in zip(turns, faults))
    cost, audit = least_by_hand(rows)
    out, left = [], list(turns)
    for letter in audit:
        _, role, text = left.pop(0) if letter != "I" else (0, None, "")
        follows = "user" if not out or out[-1][0] in ("system", "assistant") else "assistant"
        out += [] if letter == "D" else [(role if letter == "K" else follows, text)]
    numbers = [t for t, _, _ in turns if t is not None]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    )


# Conversations made up for the test.
CONVERSATIONS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi.")],
    2: [(0, "user", "One."), (0, "user", "One."), (4, "user", "no end"), (5, "assistant", " \n")],
    3: [(None, "user", "Lost."), (3, None, None), (3, "assistant", "Yes! \t")],
    4: [(1, "system", "Alone.")],
    5: [(7, "tool", "x" * 5000), (8, "user", "x" * 5000 + "."), (8, "user", "x" * 5000 + "!")],
    None: [(1, "assistant", "Who?"), (2, "assistant", "Me.")],
    6: [(i, ("user", "assistant", "user")[i % 3], f"{i % 40}.") for i in range(200)],
}


def test_repairs_equal_figures_by_hand(spark):
    rows = [(c, *t, 0) for c, turns in CONVERSATIONS.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, fault int").repartition(4)
    more = table.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id int"))
    got = {r.conv_id: tuple(r)[1:] for r in summarize_repairs(repair_conversations(table), more).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: figures(turns) for c, turns in CONVERSATIONS.items()}
    assert repair_conversations(table.limit(0)).collect() == []


def test_a_conversation_in_many_blocks(spark):
    """One conversation over several partitions and blocks gives the same repair as in one."""
    turns = [(i, ("user", "assistant", "user", "system")[i * i % 4], f"{i % 997}{'.' * (i % 5 > 0)}" + " " * (i % 3)) for i in range(3000)]
    table = spark.createDataFrame([(1, *t) for t in turns], "conv_id int, turn int, role string, text string")
    long_texts = conversation_repair.BLOCK_CHARS
    huge = spark.createDataFrame([(2, i, "user", f"{i}" + "y" * long_texts) for i in range(4)], table.schema)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = summarize_repairs(repair_conversations(table.union(huge)), table.union(huge)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {r.conv_id: tuple(r)[1:] for r in rows}
    assert got[1] == figures(turns)
    assert got[2] == figures([(i, "user", f"{i}" + "y" * long_texts) for i in range(4)])
