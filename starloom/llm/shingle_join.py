"""Near-duplicate documents by the Jaccard similarity of their word shingles, without loss.

Sets that are equal are joined as one.  What remains goes through a size-aware join:

* A set can only be linked if enough of its shingles occur in other sets.  A fixed share of
  all shingles, chosen by hash, shows this for most documents before anything is joined.
* A small set names all its subsets that are as large as an intersection must be; sets with a
  subset in common meet.  A large set meets others on the inverted lists of its rarest
  shingles.  The size at which lists become cheaper than subsets is worked out from the
  lengths of the lists.
* Sets that meet are compared by scanning inverted lists, and only links that connect something
  new are passed on.  In a group too large for one task, all are first compared with one of
  them; only those not linked to it are compared with all others, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.repeats import KEY, keyed
from starloom.llm.sequences import Words, lists, mix, slices, window_names
from starloom.llm.staging import staged

#: The share of shingles that the first look uses; more than 1 - similarity, or it shows nothing.
SAMPLED = 0.32
#: Text whose sampled shingles one task counts: some two million of them.
LETTERS_PER_BUCKET = 50_000_000
BLOCK = 1024
#: Subsets that a small set may name; sets with more use inverted lists at any cost.
SUBSETS = 500


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a shorter text is one shingle as a whole."""
    words = Words(texts, lower=True)
    names = words.names()
    grams = window_names(names, size)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        else:
            out.append(window_names(names[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return out


def set_key(shingles: np.ndarray) -> int:
    """A number for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """A row per document, and the sampled shingles of each batch by bucket."""
    limit = np.uint64(int(SAMPLED * 2**64))
    for batch in batches:
        for rows, texts in slices(batch, "text", 1 << 21):
            sets = [s for part in range(0, len(texts), 64) for s in shingle_sets(texts[part : part + 64], size)]
            keys = np.array([set_key(s) for s in sets], np.int64)
            _, distinct = np.unique(keys, return_index=True)
            some = [sets[i][sets[i] < limit] for i in distinct]
            shingles = np.concatenate([np.zeros(0, np.uint64), *some])
            owner = np.repeat(keys[distinct], [len(s) for s in some])
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            # a shingle of several sets in this batch is sent once, without an owner
            lead = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][: len(shingles)])
            shared = np.diff(np.r_[lead, len(shingles)]) > 1
            shingles, owner = shingles[lead], np.where(shared, 0, owner[lead])
            bucket = (mix(shingles) % np.uint64(buckets)).astype(np.int64)
            names, place = np.unique(owner, return_inverse=True)
            order = np.argsort(bucket, kind="stable")
            filled, first = np.unique(bucket[order], return_index=True)
            cells = np.split(order, first[1:]) if len(filled) else []
            blank = pa.nulls(len(cells), rows.column("id").type)
            columns = {
                "id": pa.chunked_array([rows.column("id"), blank]).combine_chunks(),
                **{k: pa.array([*rows.column(k).to_pylist(), *[None] * len(cells)], rows.column(k).type) for k in KEY},
                "n_shingles": pa.array([*map(len, sets), *[None] * len(cells)], pa.int64()),
                "set_key": pa.array([*keys.tolist(), *[None] * len(cells)], pa.int64()),
                "bucket": pa.array([*[None] * len(texts), *filled.tolist()], pa.int32()),
            }
            packed = [[None] * len(texts) + [x[c].tobytes() for c in cells] for x in (shingles, place.astype(np.int16))]
            owners = [None] * len(texts) + [names.tobytes()] * len(cells)
            arrays = [*columns.values(), *(pa.array(p, pa.binary()) for p in (*packed, owners))]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "shingles", "place", "owners"])


def _lonely(cells: pd.DataFrame) -> pd.DataFrame:
    """How many of a bucket's shingles each set has for itself."""
    shingles = np.frombuffer(b"".join(cells["shingles"]), np.uint64)
    owner = [np.frombuffer(o, np.int64)[np.frombuffer(p, np.int16)] for p, o in zip(cells["place"], cells["owners"])]
    owner = np.concatenate([np.zeros(0, np.int64), *owner])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    lead = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][: len(shingles)])
    if not len(lead):
        return pd.DataFrame({"set_key": [], "lonely": []}).astype("int64")
    least, most = np.minimum.reduceat(owner, lead), np.maximum.reduceat(owner, lead)
    keys, counts = np.unique(least[(least == most) & (least != 0)], return_counts=True)
    return pd.DataFrame({"set_key": keys, "lonely": counts})


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch, "text"):
            sets = shingle_sets(texts, size)
            flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("set_key"), lists(flat, np.array([len(s) for s in sets]), pa.int64())], ["set_key", "shingles"])


def least_overlap(n: Column, percent: int) -> Column:
    """The fewest shingles a set of ``n`` has in common with any set it is linked to."""
    return F.ceil(n * percent / F.lit(100.0) - 1e-9)


def subset_sizes(n: int, percent: int) -> set[int]:
    """Sizes that the intersection of a set of ``n`` with a linked set may have at least."""
    return {-(-percent * most // 100) for most in range(n, 100 * n // percent + 1)}


def _subsets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, owners = [], []
        for owner, n, met in zip(*(batch.column(c).to_pylist() for c in ("set_key", "n", "met"))):
            met = np.sort(np.array(met, np.int64).view(np.uint64))
            for size in subset_sizes(n, percent):
                for chosen in combinations(range(len(met)), size):
                    keys.append(set_key(met[list(chosen)]))
                    owners.append(owner)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(owners, pa.int64())], ["meet", "set_key"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set, as the place of one of its members; scans inverted lists."""
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingle, kind="stable")
    members, ends = owner[order], np.cumsum(np.bincount(shingle))
    starts = np.r_[0, ends[:-1]]
    label, at = np.arange(len(sets)), 0
    for i, n in enumerate(sizes):
        mine = shingle[at : at + n]
        at += n
        if (label == label[i]).all():
            continue
        count = ends[mine] - starts[mine]
        places = np.repeat(starts[mine] - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(members[places], minlength=len(sets))
        near = 100 * common >= percent * (n + sizes - common)
        label[np.isin(label, label[near])] = label[i]
    return label


def _compare(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    rows = rows.drop_duplicates("set_key")
    keys = rows["set_key"].to_numpy()
    roots = keys[linked([np.asarray(s) for s in rows["shingles"]], percent)] if len(keys) else keys
    return pd.DataFrame({"a": keys, "b": roots})[keys != roots]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, size: int = 5) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` % alike.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text with fewer
    words is one shingle as a whole.  Similarity is the size of the intersection over that of the
    union; groups are closed under links.  Returns one row per input row: the id, ``n_shingles``
    and ``component_id``, the least id of the group.

    Null texts and texts without a word have no shingles and are linked with nothing.  Repeated
    rows are copies of each other.  Null ids are kept; they never name a group that has another id.
    Other columns are not read, whatever they are called.  An empty table gives an empty result.
    Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    source = keyed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    kind = source.schema["id"].dataType.simpleString()
    letters = source.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(4 * spark.sparkContext.defaultParallelism, int(letters // LETTERS_PER_BUCKET))
    schema = f"id {kind}, text_key bigint, text_check int, n_shingles bigint, set_key bigint, bucket int, shingles binary, place binary, owners binary"
    described = staged(source.select("id", *KEY, "text").mapInArrow(lambda b: _describe(b, size, buckets), schema), "sets")
    sets = described.where("bucket is null").select("id", *KEY, "n_shingles", "set_key")
    cells = described.where("bucket is not null").select("bucket", "shingles", "place", "owners")

    alone = cells.groupBy("bucket").applyInPandas(_lonely, "set_key bigint, lonely bigint").groupBy("set_key").agg(F.sum("lonely").alias("lonely"))
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"), F.min(F.struct(*KEY)).alias("text")
    )
    spare = F.col("n") - least_overlap(F.col("n"), percent)
    classes = staged(classes.join(alone, "set_key", "left").withColumn("hopeful", F.coalesce("lonely", F.lit(0)) <= spare), "classes")

    hopeful = classes.where("hopeful").select("set_key", "text.*")
    full = source.select(*KEY, "text").join(hopeful, KEY).select("set_key", "text").mapInArrow(lambda b: _full_sets(b, size), "set_key bigint, shingles array<bigint>")
    full = staged(full.dropDuplicates(["set_key"]), "full")
    links = _links(full, percent)
    grouped = components(links)

    named = classes.join(grouped, classes["set_key"] == grouped["node"], "left").select("set_key", "first_id", "copies", F.coalesce("component", "set_key").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("members"))
    labels = named.join(least.where("members > 1"), "component").select("set_key", "component_id")
    result = sets.join(labels, "set_key", "left")
    return result.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _links(full: DataFrame, percent: int) -> DataFrame:
    """Links that connect all sets at least ``percent`` % alike, as pairs of set keys."""
    single = full.select("set_key", F.explode("shingles").alias("shingle"))
    lists_ = staged(single.groupBy("shingle").agg(F.count("*").alias("length"), F.min("set_key").alias("owner")), "lists")
    alone = lists_.where("length = 1").groupBy(F.col("owner").alias("set_key")).agg(F.count("*").alias("lonely"))
    spare = F.col("n") - least_overlap(F.col("n"), percent) - F.coalesce("lonely", F.lit(0))
    hopeful = full.select("set_key", F.size("shingles").alias("n")).join(alone, "set_key", "left").select("set_key", "n", spare.alias("spare")).where("spare >= 0")
    hopeful = full.join(staged(hopeful, "hopeful"), "set_key")

    def met(sets: DataFrame) -> DataFrame:
        """The shingles that these sets share with others; sets are joined whole and only then taken apart."""
        apart = sets.select("set_key", "n", "spare", F.explode("shingles").alias("shingle"))
        return apart.join(lists_.where("length > 1").select("shingle", "length"), "shingle")

    # subsets are cheaper than lists while there are fewer of them than entries to scan
    scanned = lists_.where("length > 1").agg(F.sum(F.col("length") * F.col("length")) / F.sum("length")).first()[0] or 1.0
    large = 1
    while sum(comb(large, c) for c in subset_sizes(large, percent)) <= min(SUBSETS, (large - -(-percent * large // 100) + 1) * scanned):
        large += 1
    small = met(hopeful.where(F.col("n") < large)).groupBy("set_key", "n").agg(F.collect_list("shingle").alias("met"))
    by_subset = small.mapInArrow(lambda b: _subsets(b, percent), "meet bigint, set_key bigint")
    rarest = Window.partitionBy("set_key").orderBy("length", "shingle")
    by_list = met(hopeful.where(100 * F.col("n") >= percent * large)).withColumn("rank", F.row_number().over(rarest))
    by_list = by_list.where("rank <= spare + 1").select(F.col("shingle").alias("meet"), "set_key")
    meets = staged(by_subset.unionByName(by_list), "meets")

    leads = staged(meets.groupBy("meet").agg(F.min("set_key").alias("lead"), F.max("set_key").alias("last")).where("lead < last").drop("last"), "leads")
    # A set has n - lonely shingles to share at most, and so can't be linked to sets above some size.
    shared = F.col("spare") + least_overlap(F.col("n"), percent)
    sizes = hopeful.select("set_key", "n", (F.floor(shared * (100 + percent) / percent + 1e-9) - F.col("n")).alias("most"))
    groups = meets.join(leads, "meet").select("lead", "set_key").distinct().join(sizes, "set_key")
    least = groups.groupBy("lead").agg(F.min("n").alias("least"))
    groups = staged(groups.join(least, "lead").where("most >= least").select("lead", "set_key"), "groups")
    groups = groups.join(groups.groupBy("lead").agg(F.count("*").alias("members"), F.min("set_key").alias("first")), "lead")

    def compared(pairs: DataFrame, by: list[str]) -> DataFrame:
        return pairs.join(full, "set_key").groupBy(*by).applyInPandas(lambda rows: _compare(rows, percent), "a bigint, b bigint")

    found = compared(groups.where((F.col("members") > 1) & (F.col("members") <= BLOCK)).select("lead", "set_key"), ["lead"])

    # The sets of a group too large for one task are compared with one of them first.
    large = staged(groups.where(F.col("members") > BLOCK), "large-groups")
    first = large.select("lead", "first").distinct().join(full, F.col("first") == F.col("set_key")).select("lead", F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("shingles", "others"))
    near = common * (100 + percent) >= percent * (F.size("shingles") + F.size("others"))
    seen = staged(large.join(full, "set_key").join(first, "lead").select("lead", "set_key", "first", "members", near.alias("near")), "compared")
    links = seen.where("near and set_key != first").select(F.col("set_key").alias("a"), F.col("first").alias("b"))

    # Sets not linked to it meet all of their group, a block of them and a block of all at a time.
    left = seen.where("not near").groupBy("lead").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("open_blocks"))
    rest = seen.join(left, "lead").withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))

    def dealt(rows: DataFrame, own: str, other: str, count: str, others: str) -> DataFrame:
        return rows.select("lead", "set_key", F.pmod(F.xxhash64("set_key"), F.col(count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other))

    pairs = dealt(rest, "any", "open", "blocks", "open_blocks").unionByName(dealt(rest.where("not near"), "open", "any", "open_blocks", "blocks"))
    return found.union(links).union(compared(pairs.distinct(), ["lead", "open", "any"]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the size of their shingle set and their group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
