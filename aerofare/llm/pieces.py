"""SentencePiece encoding and decoding as a shortest path through a transducer.

A model is compiled into two weighted machines: the pieces with their weights, and
a byte fallback for characters that no piece covers. Composed with a text they
span a lattice whose arcs are pieces; the encoding is its lightest path, where
weights along a path add up and the least total wins.

Normalising isn't part of the machines: spaces are replaced by the space mark, and
one mark is put before the text if the model wants it. Only models that ask for no
more are supported. One with a character map, or one that removes extra white
space, raises ValueError.

For a unigram model a piece weighs its negative log probability. A byte-pair
model has no such weights: its pieces come from merges in a fixed order. There
the machine also remembers the last piece and allows a next one only if merging
the two pieces' characters gives just these two pieces. This admits exactly one
path, the one that the merges give, at weight zero, so the first path found from
end to end is the lightest.
"""

import functools
import re
import struct
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from aerofare.llm.stage import in_parts, widened
from aerofare.llm.tokens import tokenizer_file
from aerofare.sources.tables import read_table

SPACE = "▁"

_UNIGRAM = 1
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = 1, 2, 3, 4, 5, 6
# Words in each of a worker's two generations of memory, about 250 bytes a word.
_MEMORY = 100_000
# No piece crosses these places if pieces hold the space mark only before anything else, and no newline.
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


class _WordPieces(dict):
    """Word -> its piece ids as little-endian 32-bit integers.

    When the memory is full it becomes the old generation; words still in use
    move on from there, the others go with the next change.
    """

    def __init__(self, shortest_path):
        super().__init__()
        self.shortest_path, self.old = shortest_path, {}

    def __missing__(self, word: str) -> bytes:
        found = self.old.get(word)
        if found is None:
            ids = self.shortest_path(word)
            found = struct.pack(f"<{len(ids)}i", *ids)
        if len(word) <= 64:
            if len(self) >= _MEMORY:
                self.old = dict(self)
                self.clear()
            self[word] = found
        return found


class PieceTransducer:
    """A compiled SentencePiece model, which must have no character map and keep all white space."""

    def __init__(self, path: str):
        proto = model_format.ModelProto()
        with open(path, "rb") as source:
            proto.ParseFromString(source.read())
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and spaces as they are")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.merges = proto.trainer_spec.model_type != _UNIGRAM
        self.names = [p.piece for p in proto.pieces]
        self.ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER)}
        self.weight = [-p.score for p in proto.pieces]
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.byte_of = {k: b for b, k in self.bytes.items()}
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.silent = {k for k, p in enumerate(proto.pieces) if p.type == _CONTROL}
        # Each node leads on by a character; under the empty string is the id of the piece that ends there.
        self.trie: dict = {}
        for piece, k in self.ids.items():
            node = self.trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = k
        self.surface = [b"" if k in self.silent else name.encode() for k, name in enumerate(self.names)]
        self.surface[self.unknown] = " ⁇ ".encode()
        for k, byte in self.byte_of.items():
            self.surface[k] = bytes([byte])
        self.by_word = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.known = _WordPieces(self.shortest_path)
        self.follows: dict[int, bool] = {}

    def packed(self, text: str | None) -> bytes:
        """The piece ids of a whole text as 32-bit integers; none for a null or empty one."""
        if not text:
            return b""
        marked = self.prefix + text.replace(" ", SPACE)
        return b"".join(map(self.known.__getitem__, _WORD.findall(marked) if self.by_word else [marked]))

    def encode(self, text: str | None) -> list[int]:
        """The piece ids of a whole text."""
        return np.frombuffer(self.packed(text), "<i4").tolist()

    def arcs(self, word: str, start: int) -> list[tuple[int, int]]:
        """(end, piece) of the pieces that start at a place, shortest first; -1 stands for the byte fallback."""
        node, found = self.trie, []
        if word[start] not in self.ids:
            found.append((start + 1, -1))
        for end in range(start, len(word)):
            node = node.get(word[end])
            if node is None:
                break
            if "" in node:
                found.append((end + 1, node[""]))
        return found

    def shortest_path(self, word: str) -> list[int]:
        """The ids on the lightest path over a word's lattice; state i is the place before character i."""
        path, at = [], 0
        for end, piece in self.merged_path(word) if self.merges else self.lightest_path(word):
            path += (piece,) if piece >= 0 else self.fallback(word[at])
            at = end
        return path

    def lightest_path(self, word: str) -> list[tuple[int, int]]:
        """The arcs with the least total weight."""
        # For each state the least weight, the state before and the arc between.
        best: list = [(0.0, -1, None)] + [None] * len(word)
        for start in range(len(word)):
            if best[start] is None:
                continue
            for end, piece in self.arcs(word, start):
                # Unknown characters cost more than any piece, as few are wanted.
                cost = self.weight[piece] if piece >= 0 else 1e6
                self.relax(best, end, (best[start][0] + cost, start, (end, piece)))
        found, at = [], len(word)
        while at:
            _, at, arc = best[at]
            found.append(arc)
        return found[::-1]

    def merged_path(self, word: str) -> list[tuple[int, int]]:
        """The only arcs that the merges admit, searched depth first with long pieces first.

        Each state has at most one admitted way to it, so one that leads nowhere is never tried again.
        """
        size, follows, dead = len(self.names), self.follows, set()
        taken, untried = [], []
        at, left, arcs = 0, self.unknown, self.arcs(word, 0) if word else []
        while at < len(word):
            while arcs:
                end, piece = arcs.pop()
                if end in dead:
                    continue
                if piece < 0 or (follows.get(left * size + piece) or self.may_follow(left, piece)):
                    taken.append((end, piece))
                    untried.append((at, left, arcs))
                    at, left = end, piece if piece >= 0 else self.unknown
                    arcs = self.arcs(word, at) if at < len(word) else []
                    break
            else:
                dead.add(at)
                taken.pop()
                at, left, arcs = untried.pop()
        return taken

    @staticmethod
    def relax(best: list, state: int, path: tuple) -> None:
        """Keep the lighter of the known path to a state and a new one."""
        if best[state] is None or path[0] < best[state][0]:
            best[state] = path

    def fallback(self, character: str) -> tuple[int, ...]:
        """The byte pieces of a character, or the unknown piece if the model has none."""
        if not self.bytes:
            return (self.unknown,)
        return tuple(self.bytes[b] for b in character.encode("utf-8", "replace"))

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces gives these two pieces.

        Nothing merges with an unknown character or the start of a word.
        """
        pair = left * len(self.names) + right
        found = self.follows.get(pair)
        if found is None:
            if len(self.follows) >= 4 * _MEMORY:
                self.follows.clear()
            found = bool(self.edges(right)[0]) if left == self.unknown else self.stay_apart(left, right)
            self.follows[pair] = found
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Replay the merges on both sides of the boundary and see if one ever crosses it."""
        ends, starts = self.edges(left)[1], self.edges(right)[0]
        if not ends or not starts:
            return False
        i = j = 0
        while True:
            (a, gone_a), (b, gone_b) = ends[i], starts[j]
            across = self.ids.get(a + b)
            # Of equal merges the leftmost comes first.
            if across is not None and self.weight[across] < gone_a and self.weight[across] <= gone_b:
                return False
            if gone_a == gone_b == inf:
                return True
            if gone_a <= gone_b:
                i += 1
            else:
                j += 1

    @functools.cache
    def edges(self, piece: int) -> tuple[list, list]:
        """The parts at a piece's start and end while it is merged, each with the weight of the merge that takes it.

        Both lists are empty if merging its characters doesn't give the piece.
        """
        parts, ids, weight = list(self.names[piece]), self.ids, self.weight
        starts, ends = [], []
        while len(parts) > 1:
            pairs = [(weight[k], i) for i in range(len(parts) - 1)
                     if (k := ids.get(parts[i] + parts[i + 1])) is not None]
            if not pairs:
                return [], []
            cost, i = min(pairs)
            if i == 0:
                starts.append((parts[0], cost))
            if i == len(parts) - 2:
                ends.append((parts[-1], cost))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*starts, (parts[0], inf)], [*ends, (parts[0], inf)]

    def decode(self, ids) -> str:
        """The text of piece ids: bytes joined, space marks back to spaces, the mark before the text dropped."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(SPACE, " ")


@functools.lru_cache(maxsize=1)
def transducer(path: str) -> PieceTransducer:
    """This worker's compiled model."""
    return PieceTransducer(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Add ``pieces``, the ids of each whole ``text``, to ``docs``.

    A null or empty text has no pieces. A column named pieces is replaced. A
    text that itself holds the space mark gets ordinary spaces when decoded.
    """
    kept = docs.drop("pieces")
    schema = widened(kept, pieces="array<int>")

    def encode(batches):
        machine = transducer(model)
        for batch in in_parts(batches):
            found = [machine.packed(t.as_py()) for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=schema.names)

    return kept.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``pieces``; null pieces give an empty text."""
    kept = encoded.drop("decoded")
    schema = widened(kept, decoded="string")

    def decode(batches):
        machine = transducer(model)
        for batch in in_parts(batches):
            texts = pa.array([machine.decode(ids.values.to_numpy().tolist() if ids.is_valid else ())
                              for ids in batch.column("pieces")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return kept.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces, and whether they decode to its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode_pieces(encode_pieces(docs, model), model)
    return both.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                       F.sha2("decoded", 256).alias("decoded_sha256"),
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
