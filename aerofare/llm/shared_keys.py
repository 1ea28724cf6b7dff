"""Which keys of one shard of a corpus also occur elsewhere.

Documents are grouped into shards of a few megabytes. Instead of a row per
key, a shard sends its sorted 64-bit keys as one packed array for each range of
key values; the task that merges a range answers each shard with those of its
keys that the whole corpus holds more than once. A key of a very common
passage thus moves once per shard, not once per occurrence.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SHARD_BYTES = 8_000_000

SENT = "part int, shard int, keys binary, counts binary"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def with_shards(docs: DataFrame) -> tuple[DataFrame, int]:
    """Documents (doc_id, text and others) with a column ``shard``, and the number of shards.

    A document's shard follows from a hash of its id and text length, so rows
    without an id spread too.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    return docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(shards)).cast("int")), shards


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """(the UTF-8 bytes of all texts of an Arrow column, their offsets); a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * _ODD
    return keys ^ (keys >> np.uint64(29))


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as byte planes of their differences, whose leading zeros compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def key_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range that each key belongs to, of ``parts`` equal ones."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def send_keys(shard: int, keys: np.ndarray, counts: np.ndarray, parts: int, kind=np.uint8) -> pa.Table:
    """Ascending distinct keys of a shard and in how many of its documents each occurs, by range.

    Counts stop at the largest number of their ``kind``.
    """
    bounds = np.searchsorted(key_part(keys, parts), np.arange(parts + 1))
    full = np.flatnonzero(np.diff(bounds))
    counts = np.minimum(counts, np.iinfo(kind).max).astype(kind)
    return pa.table({
        "part": pa.array(full, pa.int32()), "shard": pa.array([shard] * len(full), pa.int32()),
        "keys": pa.array([pack_keys(keys[bounds[r]:bounds[r + 1]]) for r in full], pa.binary()),
        "counts": pa.array([counts[bounds[r]:bounds[r + 1]].tobytes() for r in full], pa.binary())})


def shared_keys(sent: DataFrame, kind=np.uint8) -> DataFrame:
    """Answer each shard with its keys that occur in at least two documents, and in how many (as its ``kind`` allows)."""
    def merge(table):
        lists = [unpack_keys(k) for k in table.column("keys").to_pylist()]
        keys = np.concatenate(lists)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), kind)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        totals = np.minimum(np.add.reduceat(counts.astype(np.int64), first), np.iinfo(kind).max).astype(kind)
        shared = totals > 1
        keys, totals = keys[first][shared], totals[shared]
        answers = []
        for own in lists:
            at = find(keys, own)
            at = at[at >= 0]
            answers.append((pack_keys(keys[at]), totals[at].tobytes()))
        return pa.table({"part": table.column("part"), "shard": table.column("shard"),
                         "keys": pa.array([a[0] for a in answers], pa.binary()),
                         "counts": pa.array([a[1] for a in answers], pa.binary())})

    return sent.groupBy("part").applyInArrow(merge, SENT)


def find(ascending: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands in an ascending array, or -1."""
    if not len(ascending):
        return np.full(len(wanted), -1)
    at = np.searchsorted(ascending, wanted)
    at[at == len(ascending)] = 0
    return np.where(ascending[at] == wanted, at, -1)


def received(table: pa.Table, kind=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """(keys, counts) of the answers to one shard, ascending."""
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("part", "keys", "counts"))))
    if not rows:
        return np.empty(0, np.uint64), np.empty(0, kind)
    return (np.concatenate([unpack_keys(r[1]) for r in rows]),
            np.frombuffer(b"".join(r[2] for r in rows), kind))
