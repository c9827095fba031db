"""Fast encoding of whole texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: A space between two white-space characters, or between one and the end: no safe place to cut.
UNSAFE = re.compile(r"\s (?=\s|\Z)")
#: Letters and then perhaps ASCII punctuation, without the apostrophe that may begin an ending.
PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)\Z")
#: Byte-level tokenizers write printable Latin-1 bytes as themselves and the others as the characters from 256 on.
OTHER_BYTES = [*range(33), *range(127, 161), 173]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(OTHER_BYTES)}
SPACE = chr(BYTE_NAMES[32])
#: Kinds of bytes: letters (with all bytes of non-ASCII characters), punctuation as in PLAIN, spaces, line ends and others.
LETTER, MARK, BLANK, LINE_END, OTHER = range(5)
KINDS = np.array([LETTER if b > 127 or chr(b).isalpha() else BLANK if b == 32 else LINE_END if b == 10
                  else MARK if 32 < b < 127 and b != 39 and not chr(b).isdigit() else OTHER for b in range(256)], np.uint8)
#: Which characters of two bytes are letters.
LETTERS = np.array([chr(i).isalpha() for i in range(0x800)])


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file: of a path, or of a name in the folder ``TOKENIZER_DIR``.

    Jobs read it where they are started and send it along, so executors need no copy.
    """
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), encoding="utf-8") as file:
        return file.read()


class Cache(dict):
    """Computes a missing value with ``make``.

    When ``limit`` values are held they become the older half; those still asked
    for move on to the next half and the others are forgotten.
    """

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def runs(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where UTF-8 text can be cut before it is encoded; ``texts`` are the places where a text begins.

    That is before every space, and inside words between letters, punctuation
    and single line ends. Words with digits, apostrophes, other white space or
    characters that may not be letters stay whole.
    """
    kind = KINDS[data]
    at_word = kind == BLANK
    at_word[texts[texts < len(data)]] = True
    words = np.flatnonzero(at_word)
    lead = np.flatnonzero(data >= 0xC0)
    code = (data[lead].astype(np.int64) & 31) << 6 | data[np.minimum(lead + 1, len(data) - 1)] & 63
    lines = np.flatnonzero(kind == LINE_END)
    after = np.minimum(lines + 1, len(data) - 1)
    inside = ~at_word[lines] & ~at_word[after] & (after > lines) & (kind[lines - 1] < BLANK) & (kind[after] < BLANK)
    odd = np.zeros(len(words), bool)
    for places in (np.flatnonzero(kind == OTHER), lead[(data[lead] >= 0xE0) | ~LETTERS[code]], lines[~inside]):
        odd[np.searchsorted(words, places, side="right") - 1] = True
    cuts = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[:-1] != BLANK) & ~at_word[1:]) + 1
    at_word[cuts[~odd[np.searchsorted(words, cuts, side="right") - 1]]] = True
    return np.flatnonzero(at_word)


class Encoder:
    """Encodes texts to ids, each a little-endian unsigned 32-bit integer.

    A byte-level BPE tokenizer splits every text at a space before a word, no
    matter what stands around it. So texts are cut at spaces, each distinct
    word is encoded once, and the results are put together; this gives the ids
    of encoding the whole text, several times faster. Texts with odd white
    space or an added token such as ``<|endoftext|>``, and all texts of other kinds
    of tokenizers, are encoded whole. An added token in a text becomes its own
    id, as the library does by default.
    """

    def __init__(self, content: str, limit: int = 300_000):
        self.tokenizer = Tokenizer.from_str(content)
        kind = json.loads(content)
        self.added = [token["content"] for token in kind.get("added_tokens") or ()]
        pre = kind.get("pre_tokenizer") or {}
        self.by_word = (kind["model"].get("type") == "BPE" and kind.get("normalizer") is None
                        and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                        and not pre.get("add_prefix_space"))
        self.split, self.model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        written = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.pieces = Cache(lambda piece: b"".join([written[t.id] for t in self.model.tokenize(piece)]), limit)
        self.first = Cache(lambda word: self.word("", word), limit)
        self.later = Cache(lambda word: self.word(" ", word), limit)
        self.runs = Cache(self.run, limit // 2)
        self.written = written

    def word(self, lead: str, word: str) -> bytes:
        """Ids of what stands between two spaces; plain words, and two of them around a line end, without a full split."""
        before, line_end, after = word.partition("\n")
        if before and after and not before[-1].isspace() and not after[0].isspace():
            return (self.later if lead else self.first)[before] + self.first[line_end] + self.first[after]
        plain = PLAIN.match(word)
        if plain and plain[1].isalpha():
            name = SPACE + plain[1] if lead else plain[1]
            if not word.isascii():
                name = (lead + plain[1]).encode().decode("latin-1").translate(BYTE_NAMES)
            return self.pieces[name] + (self.pieces[plain[2]] if plain[2] else b"")
        return b"".join([self.pieces[piece] for piece, _ in self.split.pre_tokenize_str(lead + word)])

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def run(self, text: str) -> bytes:
        """Ids of what stands between two of the places that :func:`runs` finds."""
        if not text.removeprefix(" ").isalpha():
            return b"".join([self.written[t.id] for piece, _ in self.split.pre_tokenize_str(text) for t in self.model.tokenize(piece)])
        if not text.isascii():
            name = text.encode().decode("latin-1").translate(BYTE_NAMES)
        else:
            name = SPACE + text[1:] if text[0] == " " else text
        return b"".join([self.written[t.id] for t in self.model.tokenize(name)])

    def can_cut(self, text: str) -> bool:
        return self.by_word and not UNSAFE.search(text) and not any(token in text for token in self.added)

    def parts(self, text: str) -> tuple[list[str], list[bytes]]:
        """The text cut where its ids can be cut as well, and the ids of each part.

        All parts but the first lack the space that they begin with.
        """
        if not self.can_cut(text):
            return [text], [self.whole(text)]
        words = text.split(" ")
        return words, [self.first[words[0]], *map(self.later.__getitem__, words[1:])]

    def encode(self, text: str) -> bytes:
        return b"".join(self.parts(text)[1])

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Ids of many texts, as :meth:`encode` gives them.

        Equal runs of letters or punctuation are found by Arrow, so Python looks only at distinct ones.
        """
        texts = texts.to_pylist()
        cut = [self.can_cut(text) for text in texts]
        data = [text.encode() if ok else b"" for text, ok in zip(texts, cut, strict=True)]
        places = np.cumsum([0, *map(len, data)])
        if not places[-1]:
            return pa.array([b"" if ok else self.whole(text) for text, ok in zip(texts, cut, strict=True)], pa.binary())
        data = np.frombuffer(b"".join(data), np.uint8)
        starts = np.append(runs(data, places[:-1]), len(data))
        found = pa.Array.from_buffers(pa.string(), len(starts) - 1, [
            None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        known = [self.runs[run] for run in found.dictionary.to_numpy(zero_copy_only=False).tolist()]
        ids = pa.array(known, pa.binary()).take(found.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32)[np.searchsorted(starts, places)]
        ids = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])
        if all(cut):
            return ids
        return pa.array([x if ok else self.whole(text) for x, ok, text in zip(ids.to_pylist(), cut, texts, strict=True)], pa.binary())


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder per worker process and tokenizer, so tasks share its cache."""
    return Encoder(content)
