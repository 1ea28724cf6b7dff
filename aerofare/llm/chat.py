"""Chat transcripts for training, from trees of replies.

Messages that answer each other form trees; every way from a first message to a
last reply is one possible conversation. Self-joins that double their reach in
every round give each message its distance from the root and its path's score,
the best-scored branches of each tree are chosen, and each chosen path is
written as one transcript:

    <turn user>
    text</turn>
    <turn assistant>
    text</turn>

Inside texts, a backslash before every backslash and every turn marker keeps the
markers unambiguous, and reading takes it away again. The loss mask covers the
assistant's texts.
"""

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from aerofare.llm.stage import Stage

ASSISTANT = "assistant"

# Characters of a transcript in one output row, about; longer ones continue in the next part.
PART_CHARS = 1_000_000

_CONTROL = re.compile(r"\\|<(?=/?turn\b)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_MARK = re.compile(r"\\.|<turn ([^\n]*)>\n|</turn>\n", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def role_name(role: str | None) -> str:
    """A role as it stands in a turn's marker: on one line; null is empty."""
    return escape(role or "").replace("\n", " ")


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """(the formatted turn, start and end of its text)."""
    head, body = f"<turn {role_name(role)}>\n", escape(text or "")
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def read_turns(transcript: str):
    """Yield (role, text) of each turn in whole formatted turns."""
    role, start = "", 0
    for mark in _MARK.finditer(transcript):
        if mark[1] is not None:
            role, start = unescape(mark[1]), mark.end()
        elif mark[0][0] == "<":
            yield role, unescape(transcript[start:mark.start()])


def reply_links(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees of one branch each.

    Each message answers the one before it by turn; equal turns follow by role
    and text. The result must be stored before use, as its ids are made here.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", F.xxhash64("text"), "node")
    return (turns.select(F.monotonically_increasing_id().alias("node"), F.col("conv_id").alias("tree"),
                         "turn", "role", "text")
            .withColumn("parent", F.lag("node").over(order)).withColumn("score", F.lit(0.0))
            .select("tree", "node", "parent", "score", "role", "text"))


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each reply tree, one row per message on a path.

    ``messages`` has tree, node (a unique long), parent, score, role and text.
    Returns tree, branch (1 is the best), place (from 1), role and text. A
    path's score is the mean over its messages, a null counting as 0; ties go
    to the smaller leaf. A null parent, or one that isn't in the table, makes a
    root. Messages that answer each other in a circle are on no path.
    """
    stage = Stage(messages.sparkSession, "reply-trees")
    nodes = messages.select("node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select(F.col("node").alias("parent"))
    # up: the message 2^k replies above; total: the scores from the node to just below it.
    step = stage.keep(
        nodes.join(known.withColumn("up", F.col("parent")), "parent", "left")
        .select("node", "up", F.lit(1).cast("long").alias("length"), F.col("score").alias("total")), "reach-0")
    count, jumps = nodes.count(), []
    # Messages that have reached their root are done and only looked up from then on.
    done, going = step.where("up is null"), step.where("up is not null")
    while not going.isEmpty() and 2**len(jumps) <= count:  # beyond that only circles lead on
        jumps.append(going)
        above = done.unionByName(going).select(F.col("node").alias("up"), F.col("up").alias("next"),
                                               F.col("length").alias("more"), F.col("total").alias("gain"))
        step = stage.keep(
            going.join(above, "up").select("node", F.col("next").alias("up"), (F.col("length") + F.col("more")).alias("length"),
                                           (F.col("total") + F.col("gain")).alias("total")), f"reach-{len(jumps)}")
        done, going = done.unionByName(step.where("up is null")), step.where("up is not null")
    leaves = (done.join(nodes.select(F.col("parent").alias("node")), "node", "left_anti")
              .join(messages.select("node", "tree"), "node"))
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("length")), "node")
    paths = (leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
             .select("branch", "node", F.col("length").alias("place")))
    # Each chosen leaf reaches every message above it by one sum of powers of two.
    for k in reversed(range(len(jumps))):
        up = jumps[k].select("node", "up")
        above = paths.join(up, "node").select("branch", F.col("up").alias("node"), (F.col("place") - 2**k).alias("place"))
        paths = stage.keep(paths.unionByName(above), f"paths-{k}")
    return paths.join(messages.select("tree", "node", "role", "text"), "node").drop("node")


def format_chats(paths: DataFrame) -> DataFrame:
    """Each path as a transcript: tree, branch, part, n_turns, text and loss_spans.

    ``loss_spans`` are the (start, end) of the assistant's texts in ``text``, in
    characters. A transcript is one row unless it is very long; then further
    parts follow, cut between turns. Parts come in order and a transcript's parts
    in one partition, so a conversation of any length is never held whole.
    """
    tree = paths.schema["tree"].dataType
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def write(batches):
        current, part, texts, marks, size = None, 0, [], [], 0

        def row(kinds):
            arrays = [pa.array([current[0]], kinds[0]), pa.array([current[1]], pa.int32()), pa.array([part], pa.int32()),
                      pa.array([len(texts)], pa.int64()), pa.array(["".join(texts)], pa.string()),
                      pa.array([marks], spans)]
            return pa.RecordBatch.from_arrays(arrays, names=["tree", "branch", "part", "n_turns", "text", "loss_spans"])

        kinds = None
        for batch in batches:
            kinds = [batch.schema.field("tree").type]
            for key, branch, role, text in zip(*(batch.column(c).to_pylist() for c in ("tree", "branch", "role", "text"))):
                if texts and ((key, branch) != current or size >= PART_CHARS):
                    yield row(kinds)
                    part = part + 1 if (key, branch) == current else 0
                    texts, marks, size = [], [], 0
                current = key, branch
                turn, start, end = format_turn(role, text)
                if role == ASSISTANT:
                    marks.append({"start": size + start, "end": size + end})
                texts.append(turn)
                size += len(turn)
        if texts:
            yield row(kinds)

    number = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (paths.select("tree", "branch", "place", "role", "text").repartition(number, "tree", "branch")
               .sortWithinPartitions("tree", "branch", "place"))
    return ordered.mapInArrow(write, f"tree {tree.simpleString()}, branch int, part int, n_turns long, text string, "
                                     "loss_spans array<struct<start: long, end: long>>")


def transcript_digests(chats: DataFrame) -> DataFrame:
    """What the transcripts of ``format_chats`` say when read back, one row for each.

    turns_sha256 covers role, newline, text and newline of every turn, loss_sha256
    all text under the loss mask, loss_chars its characters and formatted_chars
    those of the transcript.
    """
    tree = chats.schema["tree"].dataType
    names = ["tree", "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches):
        found, current = None, None

        def row(kind):
            n, turns, chars, loss, size = found
            values = [current[0], current[1], n, turns.hexdigest(), chars, loss.hexdigest(), size]
            kinds = [kind, pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        kind = None
        for batch in batches:
            kind = batch.schema.field("tree").type
            for chat in batch.to_pylist():
                if current != (chat["tree"], chat["branch"]):
                    if found:
                        yield row(kind)
                    current, found = (chat["tree"], chat["branch"]), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(chat["text"]):
                    found[0] += 1
                    found[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                for span in chat["loss_spans"]:
                    text = unescape(chat["text"][span["start"]:span["end"]])
                    found[2] += len(text)
                    found[3].update(text.encode("utf-8", "surrogatepass"))
                found[4] += len(chat["text"])
        if found:
            yield row(kind)

    return chats.mapInArrow(digest, f"tree {tree.simpleString()}, branch int, n_turns long, turns_sha256 string, "
                                    "loss_chars long, loss_sha256 string, formatted_chars long")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (conv_id, turn, role, text) and digest the transcripts."""
    messages = Stage(conversations.sparkSession, "messages").keep(reply_links(conversations), "messages")
    found = transcript_digests(format_chats(chosen_paths(messages)))
    return found.withColumnRenamed("tree", "conv_id").drop("branch")
