"""Tokenizing whole texts fast: each distinct word is encoded once per worker.

Both kinds of byte-pair tokenizer first split a text into words and never merge
across them, so a text's ids are the ids of its words in order. A worker keeps
the ids of words it has met and asks the tokenizer only for new ones.
"""

import functools
import os
import re
import struct

import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words in each of a worker's two generations of memory, about 250 bytes a word.
MEMORY_WORDS = 500_000

# Letters, then ASCII marks and digits. Both kinds of tokenizer split such a word after its letters,
# which they spell one by one.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\[-`{-~]*)")
_LETTERS = "".join(filter(_PLAIN.fullmatch, map(chr, range(256))))

_AFTER_SPACE = re.compile(r"\s[ \n]")
_WORD_START = re.compile(r"(?<=\S)(?=[ \n])")


class _Ids(dict):
    """Word -> its token ids as little-endian unsigned 32-bit integers.

    When the memory is full it becomes the old generation; words still in use
    move on from there, the others go with the next change.
    """

    def __init__(self, tokenizer: Tokenizer, first: "_Ids | None" = None):
        """Words here follow a space if ``first``, the memory of those that don't, is given."""
        super().__init__()
        self.tokenizer, self.model, self.old = tokenizer, tokenizer.model, {}
        self.spaced = first is not None
        self.first = first if self.spaced else self
        self.spelling = {ord(letter): self.spelled(letter) for letter in _LETTERS}
        self.space = self.spelled(" a")[:-1] if self.spaced else ""

    def spelled(self, text: str) -> str:
        """One word as the tokenizer's model reads it."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def encode(self, word: str) -> bytes:
        """The ids of a word not in memory.

        Most new words are plain. Their letters go straight to the model, which
        takes about half the time of the tokenizer's way through its
        normaliser and patterns.
        """
        plain = _PLAIN.fullmatch(word)
        if plain:
            letters, marks = plain.groups()
            if marks:
                return self[letters] + self.first[marks]
            ids = [token.id for token in self.model.tokenize(self.space + letters.translate(self.spelling))]
        else:
            text = " " + word if self.spaced and not word.startswith("\n") else word
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        found = self.old.get(word)
        if found is None:
            found = self.encode(word)
        if len(word) <= 64:
            if len(self) >= MEMORY_WORDS:
                self.old = dict(self)
                self.clear()
            self[word] = found
        return found


class WordEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library.

    The ids equal ``Tokenizer.encode(text, add_special_tokens=False)``, with the
    strings of special tokens taken as ordinary text.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.keeps_space = isinstance(tokenizer.pre_tokenizer, ByteLevel)
        self.vocabulary = tokenizer.get_vocab_size()
        self.first = _Ids(tokenizer)
        self.inner = _Ids(tokenizer, self.first) if self.keeps_space else self.first

    def encode(self, text: str | None) -> bytes:
        """The text's ids as packed unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if not self.keeps_space:
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        if text[0] in " \n" or _AFTER_SPACE.search(text):
            # Runs of white space: a word starts only where a space or newline follows other text.
            return b"".join(map(self.first.__getitem__, _WORD_START.split(text)))
        words = text.replace("\n", " \n").split(" ")
        return self.first[words[0]] + b"".join(map(self.inner.__getitem__, words[1:]))

    def forget(self) -> None:
        """Free the memory of words, which a reused worker would otherwise hold through later stages."""
        for ids in (self.first, self.inner):
            ids.clear()
            ids.old = {}
        pa.default_memory_pool().release_unused()


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """This worker's encoder of a tokenizer file."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
