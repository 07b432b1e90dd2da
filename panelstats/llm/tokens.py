"""Token ids of whole texts from a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Words remembered per Python worker; the memory is cleared and refilled beyond it.
REMEMBERED_WORDS = 400_000
# Characters encoded at a time, which bounds the worker's memory.
BLOCK_CHARS = 1_500_000
# Characters that Python counts as white space and the tokenizers do not, and the mark below.
_SEPARATORS = "\0\x1c\x1d\x1e\x1f"
# White space that needs care: all but single spaces and one or two line breaks between words.
_RARE_SPACES = "\t\r\x0b\x0c\x85\xa0"
_WIDE_SPACES = re.compile("[\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SPACE_RUNS = ("  ", " \n", "\n ", "\n\n\n")
_SPACED_WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Put before words that follow no space, since most do.
_NO_SPACE = "\0"


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def spaced_words(text: str) -> list[str]:
    """Cut a text where no byte-level token can reach across; the cuts keep all white space.

    A cut stands for itself with a space before it, unless it starts with a line break or with
    the mark ``_NO_SPACE``.
    """
    if not text:
        return []
    if (
        text[0].isspace()
        or text[-1].isspace()
        or any(x in text for x in _SPACE_RUNS)
        or any(x in text for x in _RARE_SPACES)
        or not _is_latin(text) and _WIDE_SPACES.search(text)
    ):
        found = _SPACED_WORDS.findall(text)
        return [x[1:] if x[0] == " " and not x.isspace() else _NO_SPACE + x for x in found]
    found = text.replace("\n", " \n").split(" ")
    found[0] = _NO_SPACE + found[0]
    return found


def written_out(cut: str) -> str:
    """The text that a cut of :func:`spaced_words` stands for."""
    return cut[1:] if cut[0] == _NO_SPACE else cut if cut[0] == "\n" else " " + cut


def byte_characters() -> dict[int, int]:
    """The character that byte-level tokenizers write for each byte.

    Visible bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | {byte: 256 + i for i, byte in enumerate(hidden)}


_BYTE_CHARACTERS = byte_characters()
_SPACE = chr(_BYTE_CHARACTERS[ord(" ")])
_LAST = object()
_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder(dict):
    """Maps each word to the place of its ids in one flat array.

    Works for tokenizers whose pre-tokenizer never joins text across white space (a leading
    space may belong to a word). The ids of a text are then those of its words in order, and
    words repeat far more often than texts do.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Texts with one of these go to the tokenizer as a whole: strings that stand for control
        # tokens reach across words.
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [*_SEPARATORS, *(x.content for x in special)]
        keeps_spaces = bool(self._ids([" "])[0])
        self.find, self.written_out = str.split, str
        self.space = ""
        if keeps_spaces:
            self.find, self.written_out, self.space = spaced_words, written_out, _SPACE
        self.folds_case = self._ids(["A"]) == self._ids(["a"])
        self.merge = self.tokenizer.model.tokenize
        probes = ["word", "zug", "ñandú"]
        self.merges_words = [self._merge(x) for x in probes] == self._ids(
            [self.written_out(x) for x in probes]
        )
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.pending: list[str] = []
        self.flat, self.starts, self.lengths = array("I"), array("q"), array("q")

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.pending.append(word)
        return place

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _merge(self, word: str) -> list[int] | None:
        """The ids of a word of Latin letters straight from the merge table, else nothing.

        Such a word is one unit to the pre-tokenizer, so only the merges are left to do.
        """
        letters, space = word, self.space
        if word[0] == _NO_SPACE:
            letters, space = word[1:], ""
        if not letters.isalpha():
            return None
        if not letters.isascii():
            if ord(max(letters)) > 255:
                return None
            letters = letters.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return [token.id for token in self.merge(space + letters)]

    def _learn(self) -> None:
        """Encode the pending words; line breaks before a word and a final comma or full stop
        after a letter stand alone."""
        known, folds_case, find, merge = len(self.starts), self.folds_case, self.get, self._merge
        split: list[tuple[str, str]] = []
        stems: dict[str, list[int]] = {}
        alone = dict(zip(".,\n", self._ids([*".,\n"])))
        unknown, broken = [], []
        for word in self.pending:
            tail = word[-1]
            if (tail == "." or tail == ",") and word[-2:-1].isascii() and word[-2:-1].isalpha():
                word = word[:-1]
            else:
                tail = ""
            if word[0] == "\n" and len(word) > 1:
                word = _NO_SPACE + word[1:]
                broken.append(len(split))
            if folds_case and (word.isascii() or ord(max(word)) < 256):
                word = word.lower()
            split.append((word, tail))
            if word in stems:
                continue
            place = find(word, known)
            if place < known:
                start = self.starts[place]
                stems[word] = self.flat[start : start + self.lengths[place]].tolist()
                continue
            ids = merge(word) if self.merges_words else None
            if ids is None:
                unknown.append(word)
                ids = []
            stems[word] = ids
        stems.update(zip(unknown, self._ids([self.written_out(x) for x in unknown])))
        found = [stems[word] + alone[tail] if tail else stems[word] for word, tail in split]
        for i in broken:
            found[i] = alone["\n"] + found[i]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts.frombytes((len(self.flat) + np.cumsum(lengths) - lengths).tobytes())
        self.lengths.frombytes(lengths.tobytes())
        self.flat.extend(chain.from_iterable(found))
        self.pending = []

    def _encode_block(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > REMEMBERED_WORDS:
            self.forget()
        whole: dict[int, list[int]] = {}
        words: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if any(x in text for x in self.whole):
                whole[i] = self._ids([text])[0]
                continue
            found = self.find(text)
            counts[i] = len(found)
            words += found
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.pending:
            # Thousands of short lists make the garbage collector search in vain.
            gc.disable()
            self._learn()
            gc.enable()
        lengths = np.frombuffer(self.lengths, np.int64)[places] if words else places
        starts = np.frombuffer(self.starts, np.int64)[places] if words else places
        word_ends = np.concatenate([[0], np.cumsum(lengths)])
        inside = np.repeat(starts - word_ends[:-1], lengths) + np.arange(word_ends[-1])
        ids = np.frombuffer(self.flat, np.uint32)[inside] if words else inside
        ends = word_ends[np.cumsum(counts)]
        parts, start = [], 0
        for i, end in enumerate(ends):
            parts += [whole.get(i, ids[start:end]), [end_id]]
            start = end
        sizes = [len(parts[i]) + 1 for i in range(0, len(parts), 2)]
        return np.concatenate(parts).astype("<u4"), np.cumsum(sizes)

    def encode(self, texts: Iterable[str | None], end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text followed by ``end_id``; a null text counts as empty."""
        block, size = [], 0
        for text in chain(texts, [_LAST]):
            if block and (text is _LAST or size >= BLOCK_CHARS):
                ids, ends = self._encode_block(block, end_id)
                yield from np.split(ids, ends[:-1])
                block, size = [], 0
            if text is not _LAST:
                block.append(text or "")
                size += len(block[-1])


def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, kept between the tasks of a Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
