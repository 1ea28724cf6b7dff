"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces; nothing else is cut.
The pieces are then packed into as few sequences as possible by size classes:

1. A piece above one third of the capacity is large; at most two fit a
   sequence. Taken from the longest down, each opens a sequence and is matched
   with the longest other large piece that fits beside it.
2. Smaller pieces follow, longest first, each into the sequence whose remaining
   gap it fills best.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerofare.llm.stage import widened
from aerofare.llm.tokens import encoder, tokenizer_file
from aerofare.sources.tables import read_table

CAPACITY = 4096

# Pieces packed together by one task. Each group of pieces leaves at most about
# one sequence partly empty, so larger groups gain nothing that matters.
GROUP_PIECES = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """The documents' token ids in pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before the
    piece), length and ids (little-endian unsigned 32-bit integers). Each
    document ends with ``end_id``; a null or empty text is that id alone.
    Repeated and null doc_ids are packed like any other row.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                      ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        words, end, step = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py()) + end
                rows += [(doc, k, at // 4, min(step, len(ids) - at) // 4, ids[at:at + step])
                         for k, at in enumerate(range(0, len(ids), step))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows), kind)] if rows
                else [pa.array([], field.type) for field in kind], schema=kind)
        words.forget()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length; sequences count from 0 and have no gaps."""
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i in np.argsort(lengths, kind="stable"):
        waiting[lengths[i]].append(int(i))
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    used: list[int] = []
    large = capacity // 3

    def put(i: int, sequence: int) -> int:
        place[i], offset[i] = sequence, used[sequence]
        used[sequence] += int(lengths[i])
        return capacity - used[sequence]

    partner = large + 1
    longest = capacity
    lengths_left = sum(1 << n for n in range(partner, capacity + 1) if waiting[n])
    while lengths_left:
        longest = lengths_left.bit_length() - 1
        used.append(0)
        gap = put(waiting[longest].pop(), len(used) - 1)
        if not waiting[longest]:
            lengths_left ^= 1 << longest
        fitting = lengths_left & ((1 << (gap + 1)) - 1)
        if fitting:
            second = fitting.bit_length() - 1
            gap = put(waiting[second].pop(), len(used) - 1)
            if not waiting[second]:
                lengths_left ^= 1 << second
        gaps[gap].append(len(used) - 1)

    # Bit g is set while some sequence has a gap of exactly g.
    open_gaps = sum(1 << g for g in range(1, capacity + 1) if gaps[g])
    for n in range(large, 0, -1):
        for i in waiting[n]:
            fitting = open_gaps >> n
            if fitting:
                gap = n + (fitting & -fitting).bit_length() - 1
                sequence = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps ^= 1 << gap
            else:
                used.append(0)
                sequence = len(used) - 1
            left = put(i, sequence)
            if left:
                gaps[left].append(sequence)
                open_gaps |= 1 << left
    return place, offset


def pack(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which must have a column ``length``.

    Lengths lie between 1 and ``capacity``. The pieces are dealt evenly over
    ``groups`` tasks, whatever their keys are, and packed within each.
    """
    schema = widened(pieces, sequence_id="long", offset="long")

    def place(key, table):
        sequence, offset = pack_lengths(table.column("length").to_numpy(), capacity)
        return (table.drop_columns(["packing_group"])
                .append_column("sequence_id", pa.array((key[0].as_py() << 40) + sequence))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All documents cut, packed and placed, with a checksum of each piece's ids.

    An empty table gives no rows.
    """
    groups = 1 + docs.count() // GROUP_PIECES
    pieces = token_pieces(docs, tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, groups)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
