"""Mix overlapping sources to target weights, repeating documents as little as possible.

Documents that belong to the same sources are alike for the mix, so the corpus is summed up
by membership pattern first.  A min-cost flow then routes words from patterns to sources:
the first pass over a pattern costs nothing and every repetition costs more than the one
before.  What flows out of a pattern decides how often its documents are taken; a seeded
order of documents decides which of them are taken once more than the others.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starloom.llm.staging import staged

DIGIT_BITS, DIGITS = 10, 6


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(total: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Split ``total`` by weight; what exceeds a limit is shared again among the rest."""
    given, open_ = [0.0] * len(weights), set(range(len(weights)))
    while open_:
        rest = total - sum(given[i] for i in range(len(weights)) if i not in open_)
        unit = rest / sum(weights[i] for i in open_)
        over = {i for i in open_ if weights[i] * unit > limits[i]}
        for i in over or open_:
            given[i] = float(limits[i]) if over else weights[i] * unit
        if not over:
            break
        open_ -= over
    return given


class Flow:
    """Least-cost flow from node 0 to node 1 along integer capacities."""

    def __init__(self) -> None:
        self.out: dict[int, list[int]] = {}
        self.edges: list[list[int]] = []  # to, room left, cost; the reverse edge is the neighbour

    def edge(self, a: int, b: int, room: int, cost: int = 0) -> int:
        for start, end, left, price in ((a, b, room, cost), (b, a, 0, -cost)):
            self.out.setdefault(start, []).append(len(self.edges))
            self.edges.append([end, left, price])
        return len(self.edges) - 2

    def run(self) -> None:
        """Send as much as fits, always along the cheapest path left."""
        while True:
            cost, via, queue = {0: 0}, {}, deque([0])
            while queue:
                node = queue.popleft()
                for e in self.out.get(node, ()):
                    end, left, price = self.edges[e]
                    if left and cost[node] + price < cost.get(end, 1 << 60):
                        cost[end], via[end] = cost[node] + price, e
                        queue.append(end)
            if 1 not in cost:
                return
            path, node = [], 1
            while node:
                path.append(via[node])
                node = self.edges[via[node] ^ 1][0]
            amount = min(self.edges[e][1] for e in path)
            for e in path:
                self.edges[e][1] -= amount
                self.edges[e ^ 1][1] += amount

    def sent(self, edge: int) -> int:
        return self.edges[edge ^ 1][1]


def route(patterns: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, int]:
    """Words that each membership pattern gives, when pass n over it costs n and targets are quotas."""
    flow = Flow()
    quota = {s: 2 + i for i, s in enumerate(targets)}
    for source, target in targets.items():
        flow.edge(quota[source], 1, round(target))
    passes = {}
    for i, (pattern, size) in enumerate(patterns.items()):
        node = 2 + len(quota) + i
        passes[pattern] = [flow.edge(0, node, size, n) for n in range(repeats)]
        for source in pattern:
            flow.edge(node, quota[source], size * repeats)
    flow.run()
    return {p: sum(map(flow.sent, edges)) for p, edges in passes.items()}


def _cuts(rows: DataFrame, wanted: dict[str, int]) -> dict[str, int]:
    """For each pattern the order key below which documents hold about the wanted words.

    Keys are searched digit by digit, so only one count per pattern and digit reaches the driver.
    """
    cuts, rest = dict.fromkeys(wanted, 0), dict(wanted)
    searched = set(wanted)
    for level in range(DIGITS):
        if not searched:
            break
        shift = DIGIT_BITS * (DIGITS - 1 - level)
        spark = rows.sparkSession
        at = spark.createDataFrame([(p, cuts[p] >> shift + DIGIT_BITS) for p in searched], "pattern string, head long")
        here = rows.join(F.broadcast(at), "pattern").where(F.shiftright("key", shift + DIGIT_BITS) == F.col("head"))
        digit = F.shiftright("key", shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        sums = here.groupBy("pattern", digit.alias("digit")).agg(F.sum("size"), F.countDistinct("key") if level == DIGITS - 1 else F.count("*"))
        cells: dict[str, list] = {p: [] for p in searched}
        for pattern, number, size, count in sums.collect():
            cells[pattern].append((number, size, count))
        for pattern in list(searched):
            for number, size, count in sorted(cells[pattern]):
                cuts[pattern] = (cuts[pattern] >> shift + DIGIT_BITS << DIGIT_BITS | number) << shift
                if size > rest[pattern]:
                    if count == 1 or level == DIGITS - 1:  # the document on the border: take it if that is nearer
                        cuts[pattern] += (2 * rest[pattern] > size) << shift
                        searched.discard(pattern)
                    break
                rest[pattern] -= size
            else:
                cuts[pattern] += 1 << shift
                searched.discard(pattern)
    return cuts


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How often to take each document so that sources reach their target sizes.

    ``source_col`` is a source or an array of sources that share the document.  Sources in
    code-point order, null last, get ``weights`` in turn and share ``share`` times the words of
    the corpus; none gets more than ``repeats`` times its own words.  Adds to every row its
    ``size`` in words, ``source_size`` and ``target`` (summed over the document's sources),
    ``copies`` (0 to ``repeats``) and ``taken`` (copies times size).

    The order depends on seed, id and text, so reruns agree; repeated rows are taken together.
    Null and empty texts have no words and take none.  All other columns stay;
    ones named like an added column are replaced.  An empty table gives an empty result.  Only sums per
    membership pattern reach the driver, so sources have to be a catalogue, not a key.
    """
    member = F.col(source_col)
    if not isinstance(docs.schema[source_col].dataType, ArrayType):
        member = F.array(member)
    member = F.when(F.size(member) > 0, F.array_sort(F.array_distinct(member))).otherwise(F.array(F.lit(None).cast("string")))
    key = F.shiftright(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - DIGIT_BITS * DIGITS)
    measured = docs.withColumns(
        {
            "_size": word_count(F.col(text_col)),
            "_pattern": F.to_json(member, {"ignoreNullFields": "false"}),
            "_key": key.bitwiseAND((1 << DIGIT_BITS * DIGITS) - 1),
        }
    )
    rows = staged(measured.select(F.col("_size").alias("size"), F.col("_pattern").alias("pattern"), F.col("_key").alias("key")), "sizes")
    names = {r.pattern: (tuple(json.loads(r.pattern)), r.size) for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    patterns = dict(names.values())
    sources = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in patterns.items() if s in p) for s in sources}
    cycle = [weights[i % len(weights)] for i in range(len(sources))]
    limits = [repeats * sizes[s] for s in sources]
    targets = dict(zip(sources, share_out(share * sum(patterns.values()), cycle, limits)))
    given = route(patterns, targets, repeats)
    passes = {name: divmod(given[p], n) if n else (0, 0) for name, (p, n) in names.items()}
    cuts = _cuts(rows, {name: rest for name, (_, rest) in passes.items() if rest})
    plan = [
        (name, sum(sizes[s] for s in p), sum(targets[s] for s in p), passes[name][0], cuts.get(name, 0)) for name, (p, _) in names.items()
    ]
    plan = docs.sparkSession.createDataFrame(plan, "_pattern string, _source_size long, _target double, _whole int, _cut long")
    copies = F.col("_whole") + (F.col("_key") < F.col("_cut")).cast("int")
    added = {
        "size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"), "copies": copies, "taken": copies * F.col("_size"),
    }
    return measured.join(F.broadcast(plan), "_pattern").withColumns(added).drop("_pattern", "_size", "_key", "_source_size", "_target", "_whole", "_cut")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the words the source mix takes from each."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken", "copies")
