"""Near-duplicate texts: an exact Jaccard join of n-gram sets through prefix trees.

A document is the set of its distinct 5-word shingles. Two documents link when
their sets' intersection is at least 80 percent of their union. All steps are
exact for that rule:

1. At least 80 percent of a linked document's shingles occur in another
   document. Documents with fewer shared shingles leave after one exchange of
   shingle hashes.
2. Shingles have one global order, rarest first. Linked sets share a shingle
   among the first fifth of each, which gives groups of candidates.
3. Each group's sets are stored in a prefix tree in that order. A set is matched
   against the tree from the root, so that sets with a common start share the
   count of what they overlap in, and a branch is left as soon as the shingles
   that remain can't reach the required overlap. Sets found are taken out, so a
   large family of near copies is walked about once, not once per pair.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerofare.llm.components import components
from aerofare.llm.shared_keys import (
    SENT,
    mix,
    received,
    find,
    send_keys,
    shared_keys,
    text_bytes,
    with_shards,
)
from aerofare.llm.stage import Stage
from aerofare.sources.tables import read_table

WORDS = 5

# Shingles of one group of candidates compared by one task; larger groups are split into chunks.
GROUP_SHINGLES = 2_000_000

# Bytes hashed at a time, so that memory doesn't grow with a text's length.
_SLICE = 1 << 20
_BASE = 0x5851F42D4C957F2D
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)[_LOWER]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, words before each document) with letters A to Z lower-cased."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        low = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, low + _SLICE)))
        high = ends[until - 1]
        up, down = _powers(_BASE, high - low), _powers(pow(_BASE, -1, 2**64), high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[data[low:high]] * up, out=sums[1:])
        s, e = starts[at:until] - low, ends[at:until] - low
        out[at:until] = (sums[e] - sums[s]) * down[s]
        at = until
    return mix(out), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of each document in ascending order, offsets by document).

    A document of fewer than five words has one shingle, all its words; one without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    n = len(words)
    rolled = np.zeros(max(0, n - WORDS + 1), np.uint64)
    for k in range(WORDS):
        rolled = rolled * np.uint64(_BASE) + words[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= WORDS:
            own = np.sort(rolled[low:high - WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif high > low:
            whole = hashlib.blake2b(words[low:high].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), ends


def _send_shingles(parts: int):
    def send(key, table):
        every, _ = shingle_sets(*text_bytes(table.column("text")))
        every.sort()
        first = np.flatnonzero(np.concatenate([[len(every) > 0], every[1:] != every[:-1]]))
        return send_keys(key[0].as_py(), every[first], np.diff(first, append=len(every)), parts)

    return send


def _suspects(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document's set size and, if enough of its shingles are shared, those in global order."""
    every, ends = shingle_sets(*text_bytes(texts.column("text")))
    keys, counts = received(answers)
    at = find(keys, every)
    # Rarest first: the count leads, and the hash decides between equals. Up to 127 the numbers stay positive.
    ordered = np.where(at >= 0, (np.minimum(counts, 127)[at].astype(np.uint64) << np.uint64(56) if len(keys) else np.uint64(0))
                       | (every >> np.uint64(8)), np.uint64(0))
    names, shingles = [], []
    for low, high in zip(ends[:-1].tolist(), ends[1:].tolist()):
        shared = ordered[low:high][at[low:high] >= 0]
        if len(shared) and 5 * len(shared) >= 4 * (high - low):
            names.append(hashlib.sha256(every[low:high].tobytes()).digest()[:16])
            shingles.append(np.sort(shared).tobytes())
        else:
            names.append(None)
            shingles.append(None)
    return pa.table({"doc_id": texts.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(np.diff(ends), pa.int64()),
                     "name": pa.array(names, pa.binary()), "shingles": pa.array(shingles, pa.binary())})


def _first_shingles(batches):
    """The shared shingles among the first fifth of each set, of which a linked set shares one."""
    for batch in batches:
        ids, found = [], []
        for doc, n, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_shingles", "shingles"))):
            shared = np.frombuffer(packed, np.int64)
            alone = n - len(shared)
            lead = shared[:max(0, n - -(-4 * n // 5) + 1 - alone)]
            ids.append(np.full(len(lead), doc))
            found.append(lead)
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(ids))],
                                             names=["shingle", "doc_id"])


class _Node:
    """A run of shingles that all sets below begin with after the parent's."""

    __slots__ = ("run", "low", "high", "children", "parent", "sets", "alive", "deepest", "smallest")

    def __init__(self, run, low, high, parent):
        self.run, self.low, self.high, self.parent = run, low, high, parent
        self.children, self.sets, self.alive, self.deepest, self.smallest = [], [], 0, high, 2**62


class PrefixTree:
    """Sets of ascending integers, and their full sizes with what is left out of them."""

    def __init__(self, sets: list[np.ndarray], sizes: list[int]):
        self.sets, self.sizes = sets, sizes
        self.member = np.zeros(1 + max((int(s[-1]) for s in sets), default=0), bool)
        self.root, self.home = _Node(np.empty(0, np.int64), 0, 0, None), [None] * len(sets)
        path, before = [self.root], np.empty(0, np.int64)
        for i in sorted(range(len(sets)), key=lambda k: sets[k].astype(">i8").tobytes()):
            own = sets[i]
            short = min(len(own), len(before))
            differ = np.flatnonzero(own[:short] != before[:short])
            common, below = int(differ[0]) if len(differ) else short, None
            while path[-1].high > common:
                below = path.pop()
            if path[-1].high < common:
                middle = _Node(below.run, path[-1].high, common, path[-1])
                path[-1].children[-1] = middle
                middle.children, below.parent, below.low = [below], middle, common
                middle.alive, middle.deepest, middle.smallest = below.alive, below.deepest, below.smallest
                path.append(middle)
            if len(own) > common:
                path.append(_Node(own, common, len(own), path[-1]))
                path[-2].children.append(path[-1])
            path[-1].sets.append(i)
            self.home[i], before, node = path[-1], own, path[-1]
            while node:
                node.alive += 1
                node.deepest, node.smallest = max(node.deepest, len(own)), min(node.smallest, sizes[i])
                node = node.parent

    def take_out(self, i: int) -> None:
        node = self.home[i]
        node.sets.remove(i)
        while node:
            node.alive -= 1
            node = node.parent

    def linked(self, i: int) -> list[int]:
        """The sets still in the tree that link with set i: 9 x overlap >= 4 x both sizes."""
        own, size, found = self.sets[i], self.sizes[i], []
        self.member[own] = True
        todo = [(self.root, 0)]
        while todo:
            node, overlap = todo.pop()
            if node.high > node.low:
                run = node.run[node.low:node.high]
                overlap += int(np.count_nonzero(self.member[run]))
                left = len(own) - int(np.searchsorted(own, run[-1], "right"))
            else:
                left = len(own)
            if 9 * (overlap + min(left, node.deepest - node.high)) < 4 * (size + node.smallest):
                continue
            found += [k for k in node.sets if 9 * overlap >= 4 * (size + self.sizes[k])]
            if any(not c.alive for c in node.children):
                node.children = [c for c in node.children if c.alive]
            todo += [(c, overlap) for c in node.children]
        self.member[own] = False
        return found


def link_sets(ids: list[int], sets: list[np.ndarray], sizes: list[int]) -> list[tuple[int, int]]:
    """(member, first member) of every group that links connect, without the first members."""
    if len(ids) < 2:
        return []
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    tree = PrefixTree(np.split(places, np.cumsum([len(s) for s in sets])[:-1]), sizes)
    found, waiting = [], set(range(len(ids)))
    while waiting:
        first = waiting.pop()
        tree.take_out(first)
        reached = [first]
        while reached:
            for k in tree.linked(reached.pop()):
                tree.take_out(k)
                waiting.remove(k)
                reached.append(k)
                found.append((ids[k], ids[first]))
    return found


def _link_groups(table: pa.Table) -> pa.Table:
    groups: dict = {}
    for group, doc, n, packed in zip(*(table.column(c).to_pylist() for c in ("component", "doc_id", "n_shingles", "shingles"))):
        groups.setdefault(group, []).append((doc, np.frombuffer(packed, np.int64), n))
    pairs = [pair for rows in groups.values() for pair in link_sets(*map(list, zip(*rows)))]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _links(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("task").applyInArrow(_link_groups, "a long, b long")


def linked_groups(grouped: DataFrame, leads: DataFrame, stage: Stage) -> DataFrame:
    """(node, component) of the sets that links connect within each group of candidates.

    A group that fits one task is settled there. Each chunk of a larger one first
    meets the group's first chunk only, which joins a large family of near copies
    at a cost in proportion to its size. ``compare_families`` then finds the links
    that are left.
    """
    sizes = stage.keep(grouped.groupBy("component").agg(F.sum(F.octet_length("shingles") / 8).cast("long").alias("n")),
                       "sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    spread = max(4 * int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // GROUP_SHINGLES)
    chunks = F.ceil(F.col("n") / GROUP_SHINGLES).cast("int")
    tasks = (grouped.join(sizes.select("component", chunks.alias("chunks")), "component")
             .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int"))
             .withColumn("meets", F.explode(F.when(F.col("chunk") == 0, F.sequence(F.lit(0), F.col("chunks") - 1))
                                            .otherwise(F.array("chunk"))))
             .withColumn("task", F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("component"), F.lit(spread)))
                         .otherwise(F.xxhash64("component", "meets"))))
    families = components(_links(tasks), stage, "families")
    large = sizes.where(F.col("n") > GROUP_SHINGLES).select("component")
    if large.isEmpty():
        return families
    more = compare_families(grouped.join(large, "component", "left_semi"), families, leads, stage)
    return components(more.unionByName(families.select(F.col("node").alias("a"), F.col("component").alias("b"))),
                      stage, "linked")


def compare_families(grouped: DataFrame, families: DataFrame, leads: DataFrame, stage: Stage) -> DataFrame:
    """Links between sets of one group of candidates that ``families`` (node, component) doesn't connect yet.

    Two such sets share a leading shingle, so only sets with one that occurs in
    several families are compared. A large family has chunks of its own, which
    never meet each other; all others share chunks, which meet every chunk.
    """
    named = (grouped.join(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id", "left")
             .withColumn("family", F.coalesce("family", "doc_id")))
    held = leads.join(named.select("doc_id", "component", "family"), "doc_id")
    mixed = held.groupBy("shingle").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    apart = stage.keep(named.join(held.join(mixed, "shingle", "left_semi"), "doc_id", "left_semi"), "apart")

    sizes = (apart.groupBy("component", "family").agg(F.sum(F.octet_length("shingles") / 8).alias("n"))
             .withColumn("alone", F.col("n") > GROUP_SHINGLES)
             .withColumn("owner", F.when(F.col("alone"), F.col("family")).otherwise(0)))
    bundles = (sizes.groupBy("component", "alone", "owner")
               .agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("chunks")))
    others = bundles.select("component", *(F.col(c).alias(f"other_{c}") for c in ("alone", "owner", "chunks")))
    mine, theirs = F.xxhash64("alone", "owner", "chunk"), F.xxhash64("other_alone", "other_owner", "other_chunk")
    tasks = (apart.join(sizes.drop("n"), ["component", "family"]).join(bundles, ["component", "alone", "owner"])
             .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int"))
             .join(others, "component").where("not (alone and other_alone and owner = other_owner)")
             .withColumn("other_chunk", F.explode(F.sequence(F.lit(0), F.col("other_chunks") - 1)))
             .withColumn("task", F.xxhash64("component", F.least(mine, theirs), F.greatest(mine, theirs))))
    return _links(tasks)


def near_texts(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles and component_id for every row.

    component_id is the smallest doc_id reachable by links, the document's own
    included. A null or empty text, or one of white space, has no shingles and
    links with nothing. A row with a null doc_id has a null component_id and
    links with nothing. Rows that share a doc_id count as one node.
    """
    stage = Stage(docs.sparkSession, "near-texts")
    texts, shards = with_shards(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    sent = texts.groupBy("shard").applyInArrow(_send_shingles(shards), SENT)
    answers = stage.keep(shared_keys(sent), "shared")
    sets = stage.keep(texts.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        _suspects, "doc_id long, n_shingles long, name binary, shingles binary"), "sets")
    stage.drop("shared")

    # Equal sets are one from here on, under the smallest doc_id.
    named = sets.where("name is not null and doc_id is not null")
    first = stage.keep(named.groupBy("name").agg(F.min("doc_id").alias("first")), "equal")
    single = stage.keep(named.join(first.select("name", F.col("first").alias("doc_id")), ["name", "doc_id"])
                        .dropDuplicates(["name"]).select("doc_id", "n_shingles", "shingles"), "single")
    leads = stage.keep(single.mapInArrow(_first_shingles, "shingle long, doc_id long"), "leads")
    heads = leads.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = components(leads.join(heads, "shingle").select(F.col("doc_id").alias("a"), "b"), stage, "candidates")

    members = candidates.select(F.col("node").alias("doc_id"), "component").unionByName(
        candidates.select(F.col("component").alias("doc_id"), "component").distinct())
    grouped = stage.keep(single.join(members, "doc_id"), "grouped")
    groups = linked_groups(grouped, leads, stage).select(F.col("node").alias("first"), "component")
    found = (sets.join(first, "name", "left").withColumn("first", F.coalesce("first", "doc_id"))
             .join(groups, "first", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    found = stage.keep(found, "groups")
    stage.drop("sets", "equal", "single", "leads", "grouped")
    return found


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller doc_id in their group."""
    found = near_texts(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_texts(read_table(spark, folder, "documents"))
