"""A tokenized corpus as flat binary files.

Each part of the corpus is a pair of files: ``.bin`` holds the token ids of its
documents one after another as unsigned integers (16 bits where the vocabulary
fits, else 32), and ``.idx`` holds 64-bit integers: the number of documents n,
n + 1 offsets into the ids, and n document ids. A manifest table lists the
parts in order with the number of ids before each, so a document's place in
the whole corpus is its part's base plus its own offset. Readers map the files
into memory and touch only the documents they need.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerofare.llm.stage import Stage
from aerofare.llm.tokens import encoder, tokenizer_file
from aerofare.sources.tables import read_table

# Stands for a null document id in an .idx file.
NO_ID = -(2**63)

_PART = "part int, name string, width int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      files: int | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into token files in ascending doc_id order.

    ``folder`` must be on storage that all executors share. Every document ends
    with ``end_id``; a null or empty text is that id alone. Rows with a null
    doc_id come first, and repeated ids are all kept, ordered by their texts'
    hashes. Columns other than doc_id and text are not read. Returns the
    manifest (part, name, width, n_docs, n_tokens, base); it has no rows for
    an empty table. A task that runs again writes new files; only those of the
    attempt that succeeded are in the manifest.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .withColumn("tie", F.xxhash64("text"))
            .repartitionByRange(files, "doc_id", "tie")
            .sortWithinPartitions("doc_id", "tie"))

    def write(batches):
        words = encoder(tokenizer)
        kind = np.dtype("<u2") if max(words.vocabulary, end_id + 1) <= 2**16 else np.dtype("<u4")
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}"
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        ids, lengths = [], []
        with store.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in batches:
                ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
                for text in batch.column("text"):
                    tokens = np.frombuffer(words.encode(text.as_py()) + end, "<u4")
                    lengths.append(len(tokens))
                    out.write(tokens.astype(kind).tobytes())
        n, total = len(lengths), sum(lengths)
        with store.open_output_stream(f"{root}/{name}.idx") as out:
            offsets = np.concatenate([[n, 0], np.cumsum(lengths, dtype="<i8"), *ids])
            out.write(offsets.astype("<i8").tobytes())
        if n:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "width": kind.itemsize,
                                               "n_docs": n, "n_tokens": total}],
                                             schema=pa.schema([("part", pa.int32()), ("name", pa.string()),
                                                               ("width", pa.int32()), ("n_docs", pa.int64()),
                                                               ("n_tokens", pa.int64())]))

    parts = Stage(spark, "token-files").keep(rows.mapInArrow(write, _PART), "parts")
    # One row per file, so the running sum is small whatever the corpus holds.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def map_file(store, path: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped where it is local, else read from its store."""
    if store.get_file_info(path).size == 0:
        return np.empty(0, kind)
    if isinstance(store, arrow_fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the token files: doc_id, start (ids before it in the corpus), tokens.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        store, root = arrow_fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            tokens = map_file(store, f"{root}/{row['name']}.bin", f"<u{row['width']}")
            index = map_file(store, f"{root}/{row['name']}.idx", "<i8")
            n = int(index[0])
            offsets, ids = index[1:n + 2], index[n + 2:]
            for first in range(0, n, 2000):
                last = min(n, first + 2000)
                keys = np.array(ids[first:last])
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64(), mask=keys == NO_ID),
                    pa.array(offsets[first:last] + row["base"], pa.int64()),
                    pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in
                              zip(offsets[first:last], offsets[first + 1:last + 1])], pa.binary()),
                ], names=["doc_id", "start", "tokens"])

    spread = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (manifest.repartition(spread, "part")
            .mapInArrow(read, "doc_id long, start long, tokens binary"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then list each as read back from them."""
    out = f"{Stage(spark, 'corpus-tokens').folder}/files"
    manifest = write_token_files(read_table(spark, folder, "documents"), out,
                                 tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(manifest, out).select(
        "doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))
