import random
import struct
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerofare.llm.packing import pack, pack_lengths, token_pieces
from aerofare.llm.pieces import PieceTransducer, decode_pieces, encode_pieces
from aerofare.llm.token_files import read_token_files, write_token_files
from aerofare.llm.tokens import WordEncoder, tokenizer_file


def odd_texts(seed, count):
    """Made-up strings of white space, marks, letters and strings of special tokens."""
    draw = random.Random(seed)
    parts = [" ", "  ", "\n", "\t", "\r\n", "　", "\x1c", "\x85", "a", "the", "ing", "B's", "é", "́", "12", ".", "Σς", "梦",
             "😀", "▁", "<|endoftext|>", "</s>"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(25))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_the_library(name):
    words, library = WordEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    for text in odd_texts(1, 3000):
        packed = words.encode(text)
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == library.encode(text, add_special_tokens=False).ids
    assert words.encode(None) == b""


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_letters_before_any_mark_equal_the_library(name):
    words, library = WordEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    letters = [chr(k) for k in range(65, 384) if chr(k).isalpha()]
    for mark in [chr(k) for k in range(128)] + ["'s", "'S", ".a", "-1", "\u0301", "\u0338", "²", "º", "İ", "Σ"]:
        text = " ".join(f"{a}{b}{mark}" for a, b in zip(letters, letters[7:] + letters[:7]))
        packed = words.encode(text)
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_go_straight_to_the_model(name):
    """The way through normaliser and patterns takes about half the time of a new word."""
    words, asked = WordEncoder(tokenizer_file(name)), []

    class Recorder:
        def encode(self, text, **options):
            asked.append(text.strip())
            return library.encode(text, **options)

    library = words.first.tokenizer
    words.first.tokenizer = words.inner.tokenizer = Recorder()
    text = "New words, naïve ÉTÉ Straße; then don't 梦 end."
    packed = words.encode(text)
    assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == library.encode(text, add_special_tokens=False).ids
    assert sorted(asked) == sorted([",", ";", ".", "don't", "梦"])


def test_piece_transducer_equals_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    machine, library = PieceTransducer(path), SentencePieceProcessor(model_file=path)
    for text in odd_texts(2, 3000) + [" " * n + "a" for n in range(40)]:
        ids = machine.encode(text)
        assert ids == library.encode(text)
        assert machine.decode(ids) == text.replace("▁", " ")


def test_unigram_weights_give_the_lightest_path():
    """Without merges the least total weight wins, found here by trying all cuts."""
    machine = PieceTransducer(tokenizer_file("piece_bpe_32k.model"))
    machine.merges = False
    machine.weight = [1 + (k * 7919 % 101) / 50 for k in range(len(machine.names))]

    def lightest(word):
        if not word:
            return 0.0
        return min(machine.weight[machine.ids[word[:n]]] + lightest(word[n:])
                   for n in range(1, len(word) + 1) if word[:n] in machine.ids)

    for word in ("▁training", "▁reader", "ation", "▁banana"):
        ids = machine.shortest_path(word)
        assert "".join(machine.names[k] for k in ids) == word
        assert sum(machine.weight[k] for k in ids) == pytest.approx(lightest(word))


def test_pieces_as_columns(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, "y"), (3, "", None)], "doc_id long, text string, pieces string")
    both = decode_pieces(encode_pieces(docs, model), model)
    assert [(r.doc_id, r.decoded) for r in both.collect()] == [(1, "a b"), (None, ""), (3, "")]
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_token_files_round_trip(spark, scratch):
    given = list(enumerate(odd_texts(3, 200))) + [(500, None), (500, "again"), (None, "no id"), (7000, "long " * 50_000)]
    docs = spark.createDataFrame(random.Random(1).sample(given, len(given)), "doc_id long, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    manifest = write_token_files(docs, f"{scratch}/tokens", path, files=5)
    found = read_token_files(manifest, f"{scratch}/tokens").collect()
    words, start = WordEncoder(path), 0
    found = sorted(found, key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((d for d, _ in given), key=lambda d: (d is not None, d))
    texts = {}
    for doc, text in given:
        texts.setdefault(doc, []).append(words.encode(text) + struct.pack("<I", 0))
    for row in found:
        assert row.start == start
        texts[row.doc_id].remove(bytes(row.tokens))
        start += len(row.tokens) // 4
    assert write_token_files(docs.limit(0), f"{scratch}/none", path).count() == 0


def test_packing_is_gapless_and_tight():
    draw = np.random.default_rng(2)
    for high in (4096, 1500, 40):
        lengths = draw.integers(1, high + 1, 3000)
        sequence, offset = pack_lengths(lengths)
        order = np.lexsort((offset, sequence))
        ends = offset + lengths
        for a, b in zip(order, order[1:]):
            assert offset[b] == (ends[a] if sequence[a] == sequence[b] else 0)
        assert ends.max() <= 4096 and sequence.max() + 1 == len(set(sequence))
        large = lengths > 4096 // 3
        assert not large.any() or np.bincount(sequence[large]).max() <= 2
        # No packing can use fewer than the tokens fill or than there are pieces above half.
        least = max(-(-lengths.sum() // 4096), (lengths > 2048).sum())
        assert sequence.max() + 1 <= 1.03 * least + 1


def test_cut_and_packed_documents(spark):
    docs = spark.createDataFrame([(1, "word " * 9000), (2, None), (2, None), (None, ""), (3, "a b")], "doc_id long, text string")
    path = tokenizer_file("word_bpe_49k.json")
    rows = pack(token_pieces(docs, path), 2).collect()
    words = WordEncoder(path)
    whole = words.encode("word " * 9000) + struct.pack("<I", 1)
    own = sorted((r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in rows if r.doc_id == 1)
    assert own == [(k, k * 4096, len(whole[k * 16384:(k + 1) * 16384]) // 4, zlib.crc32(whole[k * 16384:(k + 1) * 16384]))
                   for k in range(-(-len(whole) // 16384))]
    assert sum(r.length == 1 for r in rows) == 3
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack(token_pieces(docs.limit(0), path), 1).count() == 0
