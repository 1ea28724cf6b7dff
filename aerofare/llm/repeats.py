"""Removing passages that repeat an earlier document, byte for byte.

A byte goes if a string of 50 bytes that covers it also starts in a document
with a smaller id. Suffix arrays find these strings, one array per shard of
strings that may be equal:

1. Every 50-byte string has an anchor, the 24 bytes in it with the least hash.
   Equal strings have equal anchors, and neighbouring strings mostly share one.
   Anchors that the corpus holds in one document only end their strings' part.
2. The others send the stretch of text around them to the shard of the anchor's
   hash, once for each shard of documents. So all copies of a string meet, and
   no shard of documents has to be compared with every other. Around a very common
   anchor, as in a line that many documents have, the text differs without end.
   Its 50-byte strings go one by one to the shards of their own hashes instead.
3. There, equal stretches become one. Where different stretches have an anchor in
   common, they are put into blocks with a suffix array each. Suffixes next to
   each other that share 50 bytes are the copies of one string; blocks are merged
   by binary search for each other's strings.
4. The answers go back, and each document drops the bytes they cover.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerofare.llm.shared_keys import (
    SENT,
    find,
    key_part,
    mix,
    received,
    send_keys,
    shared_keys,
    text_bytes,
    with_shards,
)
from aerofare.llm.stage import Stage, widened
from aerofare.llm.suffixes import common_prefixes, suffix_array
from aerofare.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
# Anchors that one string may have, and so the most strings in a row that share one.
ANCHORS = LENGTH - ANCHOR + 1
STRETCH = LENGTH + ANCHORS - 1
# A stretch as one row: its anchor's hash, its bytes with zeros after them, the number of its strings.
KEY = 8
ROW = KEY + STRETCH + 1

# Different stretches around one anchor, about 2 KB each while they are compared, from which on
# their strings are spread one by one.
CROWDED = 10_000
# The same for one document alone; below this, its anchors don't count as shared.
CROWDED_DOCUMENT = 100
_COUNT = np.uint16

# Bytes with one suffix array.
BLOCK_BYTES = 1_000_000

_SLICE = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_CODES = np.random.default_rng(24).integers(0, 2**64, 256, np.uint64)
_BASE = 0x5851F42D4C957F2D
# Stands for a null doc_id, which comes before all others.
_NO_ID = -(2**63)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the 24 bytes from each position on."""
    step, reach, hashes, eight = _BASE, 1, _CODES[data], None
    while reach < 16:
        hashes = hashes[:-reach] * np.uint64(step) + hashes[reach:]
        step, reach = step * step % 2**64, reach * 2
        if reach == 8:
            eight, eight_step = hashes, step
    return mix(hashes[:-8] * np.uint64(eight_step) + eight[16:])


def _slices(offsets: np.ndarray):
    """Cut texts into whole documents of up to a slice's size, and longer documents from their start on."""
    low = 0
    while low < offsets[-1]:
        high = int(offsets[np.searchsorted(offsets, low + _SLICE, "right") - 1])
        high = high if high > low else low + _SLICE
        yield low, high
        low = high


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, start of the first, number) of each run of 50-byte strings with a common anchor.

    No string crosses the end of a document. A document's runs don't depend on
    the documents around it.
    """
    found = []
    for low, high in _slices(offsets):
        part = data[low:high + LENGTH - 1]
        if len(part) < LENGTH:
            continue
        hashes = anchor_hashes(part)
        # The leftmost of equal hashes, by the place in the low bits.
        least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while reach < 16:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[:-(ANCHORS - 16)], least[ANCHORS - 16:])
        anchor = (least & _PLACE).astype(np.int64)
        ends = offsets[1:][(offsets[1:] > low) & (offsets[1:] < low + len(part))] - low
        crossing = (ends[:, None] - np.arange(1, LENGTH)).ravel()
        anchor[crossing[(crossing >= 0) & (crossing < len(anchor))]] = -1
        starts = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
        counts = np.diff(starts, append=len(anchor))
        inside = anchor[starts] >= 0
        starts, counts = starts[inside], counts[inside]
        # Least hashes are small ones, so they are spread again.
        found.append((mix(hashes[anchor[starts]]), starts + low, counts))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _cut(padded: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretch of each run, with zeros after its last string."""
    return sliding_window_view(padded, STRETCH)[starts] * (np.arange(STRETCH) < LENGTH - 1 + counts[:, None])


def _hashes(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    words[:, :rows.shape[1]] = rows
    words = words.view(np.uint64)
    return mix((mix(words + _CODES[:words.shape[1]]) * (_CODES[:words.shape[1]] | np.uint64(1))).sum(1, dtype=np.uint64))


def _different(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many different stretches each group of runs has; ``sizes`` are the groups' runs, one group after another."""
    padded = np.concatenate([data, np.zeros(STRETCH, np.uint8)])
    hashes = [_hashes(_cut(padded, starts[k:k + _SLICE // 8], counts[k:k + _SLICE // 8]))
              for k in range(0, len(starts), _SLICE // 8)]
    # A stretch holds its anchor, so groups have no stretch in common.
    _, one = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_index=True)
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes)[one], minlength=len(sizes))


def _send_anchors(parts: int):
    def send(key, table):
        data, offsets = text_bytes(table.column("text"))
        anchors, starts, counts = runs(data, offsets)
        docs = np.searchsorted(offsets, starts, "right")
        order = np.argsort(anchors, kind="stable")
        anchors, docs = anchors[order], docs[order]
        first = np.flatnonzero(np.concatenate([[len(anchors) > 0], anchors[1:] != anchors[:-1]]))
        last = np.append(first[1:], len(anchors)) - 1
        # Runs keep the order of documents, so the ends tell whether there are several.
        several = docs[last] != docs[first] if len(first) else first > 0
        sizes = np.diff(first, append=len(anchors))
        many = sizes > 2
        inside = order[np.repeat(many, sizes)]
        different = _different(data, starts[inside], counts[inside], sizes[many])
        found = 1 + several
        found[many] = np.where(several[many] | (different >= CROWDED_DOCUMENT), np.maximum(different, found[many]), 1)
        return send_keys(key[0].as_py(), anchors[first], found, parts, _COUNT)

    return send


class _Stretches:
    """The stretches of a shard of documents whose anchors occur in other documents too.

    Equal stretches count once, for the smallest document that has them. What is
    sent are these stretches, or the single strings of those with a crowded anchor.
    """

    def __init__(self, texts: pa.Table, answers: pa.Table, parts: int, crowded: int):
        self.data, self.offsets = text_bytes(texts.column("text"))
        ids = texts.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        anchors, starts, counts = runs(self.data, self.offsets)
        shared, totals = received(answers, _COUNT)
        at = find(shared, anchors)
        known = at >= 0
        apart = totals[at[known]] >= crowded
        anchors, self.starts, self.counts = anchors[known], starts[known], counts[known]
        self.docs = ids[np.searchsorted(self.offsets, self.starts, "right") - 1] if len(self.starts) else self.starts
        padded = np.concatenate([self.data, np.zeros(STRETCH, np.uint8)])
        rows = np.empty((len(self.starts), ROW), np.uint8)
        # Zero is for strings without an anchor.
        rows[:, :KEY] = np.maximum(anchors, np.uint64(1)).astype(">u8").view(np.uint8).reshape(-1, KEY)
        rows[:, KEY:-1] = _cut(padded, self.starts, self.counts)
        rows[:, -1] = self.counts
        self.rows, first, self.which = np.unique(rows.view(f"S{ROW}").ravel(), return_index=True, return_inverse=True)
        self.least = np.full(len(self.rows), 2**63 - 1)
        np.minimum.at(self.least, self.which, self.docs)
        self.whole, self.split = np.flatnonzero(~apart[first]), np.flatnonzero(apart[first])
        strings = self._strings()
        self.sent = np.concatenate([self.rows[self.whole], strings.view(f"S{ROW}").ravel()])
        self.sent_least = np.concatenate([self.least[self.whole], self.string_least])
        part = key_part(np.concatenate([anchors[first][self.whole], _hashes(strings[:, KEY:KEY + LENGTH])]), parts)
        self.order = np.argsort(part, kind="stable")
        self.bounds = np.searchsorted(part[self.order], np.arange(parts + 1))

    def _strings(self) -> np.ndarray:
        """The different strings of the split stretches, each as a stretch of one string without an anchor."""
        stretches = self.rows[self.split].view(np.uint8).reshape(-1, ROW)
        counts = stretches[:, -1].astype(np.int64)
        row = np.repeat(np.arange(len(counts)), counts)
        self.place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.row = self.split[row]
        text = np.append(stretches[:, KEY:-1].ravel(), np.zeros(LENGTH, np.uint8))
        strings = sliding_window_view(text, LENGTH)[row * STRETCH + self.place]
        strings, self.string = np.unique(strings.view(f"S{LENGTH}").ravel(), return_inverse=True)
        self.string_least = np.full(len(strings), 2**63 - 1)
        np.minimum.at(self.string_least, self.string, self.least[self.row])
        out = np.zeros((len(strings), ROW), np.uint8)
        out[:, KEY:KEY + LENGTH] = strings.view(np.uint8).reshape(-1, LENGTH)
        out[:, -1] = 1
        return out

    def answered(self, sent: np.ndarray) -> np.ndarray:
        """The bits of each stretch, from those of what was sent."""
        bits = np.zeros(len(self.rows), np.uint32)
        bits[self.whole] = sent[:len(self.whole)]
        # A string may also be in another stretch of this shard, of a smaller document.
        gone = (sent[len(self.whole):] > 0)[self.string] | (self.string_least[self.string] < self.least[self.row])
        np.bitwise_or.at(bits, self.row, gone.astype(np.uint32) << self.place.astype(np.uint32))
        return bits


def _send_stretches(parts: int, crowded: int):
    def send(key, texts, answers):
        own = _Stretches(texts, answers, parts, crowded)
        full = np.flatnonzero(np.diff(own.bounds))
        groups = [own.order[own.bounds[r]:own.bounds[r + 1]] for r in full]
        shard = key[0].as_py()
        return pa.table({
            "part": pa.array(full, pa.int32()), "shard": pa.array([shard] * len(full), pa.int32()),
            "keys": pa.array([own.sent[g].tobytes() for g in groups], pa.binary()),
            "counts": pa.array([own.sent_least[g].tobytes() for g in groups], pa.binary())})

    return send


def first_documents(stretches: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document that holds each string of each stretch: one row per stretch.

    ``stretches`` are rows with equal anchors side by side, ``docs`` the smallest
    document of each. Rows may only be equal if they have no anchor. Places beyond a stretch's strings hold no answer.
    """
    out = np.repeat(docs[:, None], ANCHORS, 1)
    keys = np.ascontiguousarray(stretches[:, :KEY]).view(np.uint64).ravel()
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    several = np.flatnonzero(same[1:] | same[:-1])
    merged, least, waiting = np.empty(0, f"S{LENGTH}"), np.empty(0, np.int64), []
    size = max(1, BLOCK_BYTES // STRETCH)
    for low in range(0, len(several), size):
        rows = several[low:low + size]
        text = stretches[rows, KEY:-1].ravel()
        counts = stretches[rows, -1].astype(np.int64)
        order = suffix_array(text)
        group = np.cumsum(common_prefixes(text, order, LENGTH) < LENGTH) - 1
        row, place = order // STRETCH, order % STRETCH
        own = place < counts[row]
        row, place, group = row[own], place[own], group[own]
        begins = np.concatenate([[True], group[1:] != group[:-1]])
        group = np.cumsum(begins) - 1
        first = np.minimum.reduceat(docs[rows][row], np.flatnonzero(begins))
        at = row[begins] * STRETCH + place[begins]
        strings = sliding_window_view(text, LENGTH)[at].view(f"S{LENGTH}").ravel()
        waiting.append((rows[row], place, group, strings))
        # Binary search for this block's strings among those of the blocks before.
        here = np.searchsorted(merged, strings)
        known = np.zeros(len(strings), bool)
        inside = here < len(merged)
        known[inside] = merged[here[inside]] == strings[inside]
        np.minimum.at(least, here[known], first[known])
        merged = np.insert(merged, here[~known], strings[~known])
        least = np.insert(least, here[~known], first[~known])
    for row, place, group, strings in waiting:
        out[row, place] = least[np.searchsorted(merged, strings)][group]
    return out


def _answer_stretches(table: pa.Table) -> pa.Table:
    """For each stretch, one bit per string: whether a smaller document than the stretch's own has it."""
    packed = table.column("keys").to_pylist()
    rows = np.frombuffer(b"".join(packed), f"S{ROW}")
    docs = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)
    bits = np.zeros(len(rows), np.uint32)
    anchored = rows.view(np.uint8).reshape(-1, ROW)[:, :KEY].any(1)
    whole, single = np.flatnonzero(anchored), np.flatnonzero(~anchored)
    distinct, which = np.unique(rows[whole], return_inverse=True)
    least = np.full(len(distinct), 2**63 - 1)
    np.minimum.at(least, which, docs[whole])
    first = first_documents(distinct.view(np.uint8).reshape(-1, ROW), least)
    for k in range(ANCHORS):
        bits[whole] |= (first[which, k] < docs[whole]).astype(np.uint32) << np.uint32(k)
    # Shards send their strings in order. Mixed, they have no long sequences in common, which sort slowly.
    single = np.random.default_rng(0).permutation(single)
    first = first_documents(rows[single].view(np.uint8).reshape(-1, ROW), docs[single])
    bits[single] = first[:, 0] < docs[single]
    ends = np.cumsum([len(p) // ROW for p in packed])
    return pa.table({"part": table.column("part"), "shard": table.column("shard"), "keys": pa.nulls(len(packed), pa.binary()),
                     "counts": pa.array([b.tobytes() for b in np.split(bits, ends[:-1])], pa.binary())})


def _covered(own: _Stretches, answers: pa.Table) -> np.ndarray:
    """Which bytes of a shard's texts are in a string that a smaller document has."""
    rows = sorted(zip(answers.column("part").to_pylist(), answers.column("counts").to_pylist()))
    sent = np.zeros(len(own.sent), np.uint32)
    sent[own.order] = np.frombuffer(b"".join(r[1] for r in rows), np.uint32)
    bits = own.answered(sent)
    # Another document of this shard with the same stretch and a smaller id has all its strings.
    bits = np.where(own.docs > own.least[own.which], np.uint32(2**ANCHORS - 1), bits[own.which])
    change = np.zeros(len(own.data) + 1, np.int32)
    for k in range(ANCHORS):
        at = own.starts[(bits >> np.uint32(k) & np.uint32(1) > 0) & (k < own.counts)] + k
        np.add.at(change, at, 1)
        np.add.at(change, at + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def _whole_characters(data: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """The covered bytes without those of characters that are covered in part."""
    character = np.cumsum((data & 0xC0) != 0x80)
    kept = np.zeros(len(data) + 1, bool)
    kept[character[~covered]] = True
    return ~kept[character]


def _remove(parts: int, crowded: int, whole_characters: bool, names: list[str]):
    def remove(key, texts, answers):
        asked = pa.compute.is_valid(answers.column("keys"))
        own = _Stretches(texts, answers.filter(asked), parts, crowded)
        covered = _covered(own, answers.filter(pa.compute.invert(asked)))
        if whole_characters:
            covered = _whole_characters(own.data, covered)
        edges = np.zeros(len(covered) + 1, bool)
        edges[own.offsets] = True
        start = covered & (edges[:-1] | ~np.concatenate([[False], covered[:-1]]))
        end = covered & (edges[1:] | ~np.concatenate([covered[1:], [False]]))
        start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
        kept = own.data[~covered]
        before = np.concatenate([[0], np.cumsum(~covered)])[own.offsets]
        spans = np.searchsorted(start, own.offsets)
        base = np.repeat(own.offsets[:-1], np.diff(spans))
        spans = pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(start - base, pa.int64()), pa.array(end - base, pa.int64())], ["start", "end"]))
        kept = pa.Array.from_buffers(pa.binary(), len(before) - 1,
                                     [None, pa.py_buffer(before.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(kept))])
        out = texts.append_column("kept", kept).append_column("removed", spans)
        return out.select(names)

    return remove


def without_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove from each text what repeats a document with a smaller doc_id.

    ``docs`` has doc_id and text. Returns its other columns, doc_id, ``kept`` (the
    remaining bytes of the text in UTF-8) and ``removed``, the (start, end) of each
    removed stretch in the original bytes. With ``whole_characters`` a character
    that is covered in part stays. A null text is empty and stays so. Null ids
    come before all others, and rows with equal ids take nothing from each other.
    Columns named kept, removed or shard are replaced.
    """
    stage = Stage(docs.sparkSession, "repeats")
    texts, parts = with_shards(docs.drop("kept", "removed", "shard"))
    plain = texts.select("shard", "doc_id", "text")
    sent = plain.groupBy("shard").applyInArrow(_send_anchors(parts), SENT)
    anchors = stage.keep(shared_keys(sent, _COUNT), "anchors")
    stretches = plain.groupBy("shard").cogroup(anchors.groupBy("shard")).applyInArrow(_send_stretches(parts, CROWDED), SENT)
    answers = stage.keep(stretches.groupBy("part").applyInArrow(_answer_stretches, SENT), "answers")
    schema = widened(docs.drop("kept", "removed", "shard", "text"), kept="binary",
                     removed="array<struct<start: long, end: long>>")
    return (texts.groupBy("shard").cogroup(anchors.unionByName(answers).groupBy("shard"))
            .applyInArrow(_remove(parts, CROWDED, whole_characters, schema.names), schema))


def trimmed_documents(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left go, but empty ones stay."""
    others = [c for c in docs.columns if c != "text"]
    left = without_repeats(docs.select("doc_id", "text", F.struct(others).alias("doc")), whole_characters=True)
    return (left.where("octet_length(kept) > 0 or size(removed) = 0")
            .select([F.col("kept").cast("string").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document, and a checksum of what stays."""
    left = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
