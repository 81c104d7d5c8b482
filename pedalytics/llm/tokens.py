"""Token ids of whole texts by a byte-level BPE tokenizer file, with a cache of words.

The tokenizer splits a text into words before it encodes them, always before a
space that is followed by another character and between a letter and what is
none. So the ids of ``a b.`` are those of ``a``, then those of `` b`` and then those of ``.``.
Texts are cut there, many at a time. Every word is encoded once in a stretch of
texts, however often it stands there, and common ones once per process.
(``array`` writes ids as the machine does, little-endian wherever Spark runs.)
"""

from __future__ import annotations

import os
import string
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa

ID = np.dtype("<u4")
#: Words remembered by a process, about 35 MB, as long as it lives; further words are encoded once in every stretch.
CACHED_WORDS = 200_000
CACHED_LENGTH = 64
#: Bytes of text cut into words at a time, in whole texts; takes several times as much memory.
STRETCH = 8 << 20

# What is certain about a character from one byte of it. Other bytes may belong to anything, and no text is cut there.
_BLANK, _VISIBLE, _LETTER, _OTHER = 1, 2, 4, 8
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(string.whitespace.encode())] = _BLANK | _OTHER
_KINDS[list((string.digits + string.punctuation).encode())] = _VISIBLE | _OTHER
_KINDS[list(string.ascii_letters.encode())] = _VISIBLE | _LETTER
_KINDS[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _VISIBLE  # U+00C0 to U+0FFF and from U+4000: no white space
_ID_OF = attrgetter("id")


def default_tokenizer() -> str:
    """The tokenizer file of the corpus jobs, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> str:
    """The letter that byte-level BPE writes for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return "".join(chr(b if b in printable else 256 + others.index(b)) for b in range(256))


def _cuts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where to cut joined texts, given as bytes, into words: at every start of a text and its end, and inside texts."""
    kinds = _KINDS[text]
    cut = np.zeros(len(text) + 1, bool)
    cut[1:-1] = (kinds[:-1] & _LETTER > 0) & (kinds[1:] & _OTHER > 0)
    # The last white space before a word is apart from what precedes it, and belongs to the word if it is a space.
    kinds[starts[starts < len(text)]] = 0
    last = (kinds[:-1] & _BLANK > 0) & (kinds[1:] & _VISIBLE > 0)
    cut[:-2] |= last
    cut[1:-1] |= last & (text[:-1] != ord(" "))
    cut[starts] = True
    return np.flatnonzero(cut)


class Encoder(dict):
    """Maps words, with the space before them, to the bytes of their ids, little-endian and unsigned."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if letters != word and letters.removeprefix(" ").isalpha():
            return self[letters] + self[word[len(letters):]]
        if word.removeprefix(" ").isalpha():  # never split
            ids = map(_ID_OF, self.model.tokenize(charmap_decode(word.encode(), "strict", self.letters)[0]))
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = array("I", ids).tobytes()
        if len(word) <= CACHED_LENGTH and len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def _stretch(self, text: np.ndarray, starts: np.ndarray) -> Iterator[bytes]:
        at = _cuts(text, starts)
        words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(text)).dictionary_encode()
        ids = pa.array(map(self.__getitem__, words.dictionary.to_numpy(False)), pa.large_binary()).take(words.indices)
        _, ends, content = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(at, starts)].tolist()
        return (content[begin:end].to_pybytes() for begin, end in pairwise(ends))

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text; none for a null or empty one."""
        return next(self.ids_of_all(pa.array([text], pa.string())))

    def ids_of_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of every whole text, in order."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, ends, content = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        content = np.frombuffer(content or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(int(np.searchsorted(ends, ends[first] + STRETCH, "right")) - 1, first + 1)
            yield from self._stretch(content[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
            first = last

    @property
    def sentence_ends(self) -> np.ndarray:
        """For every id, whether its text ends a sentence or a line."""
        ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith((".", "!", "?", self.letters[10]))]] = True
        return ends


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)
