"""Token ids of many texts at once."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces of words whose ids a worker remembers, at most.
REMEMBERED = 150_000
#: Letters whose lower-case form doesn't depend on their neighbours.
_LETTERS = string.ascii_letters + "".join(map(chr, [*range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x130)]))
#: Words that must come out equal on both ways, or only the slow one is used.
_PROBES = ["Word", "ÉTÉ,", "(a.b)", "x12y7", "--", "ñandú!?", "A_b", "éÀ", '"Q"', "ÆßØ"]


def _runs(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``ids[start : start + length]`` one after another."""
    before = np.append(0, np.cumsum(length))
    return ids[np.repeat(start - before[:-1], length) + np.arange(before[-1])]


class Encoder:
    """Encodes texts with a tokenizer, given as the JSON text of its file.

    If the tokenizer drops white space, each word has the same ids wherever it stands.  Then every distinct word
    of a batch is encoded once, and its ids are copied to its places.  If it also parts words into runs of letters,
    single digits and runs of marks, words of such characters are parted here, and their pieces go straight to the
    tokenizer's vocabulary model, which is several times as fast.  Both rules are tried out first on a few words.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {"\n": b""}
        self.seen = bytearray(1 << 20)  # by hash: what occurs once takes no room among the known
        probe = ["ab", "Ab.", "'s", "1a"]
        apart = np.concatenate(self._ids(probe))
        self.by_word = all(np.array_equal(self._ids([gap.join(probe)])[0], apart) for gap in (" ", "  ", "\n", "\t \r\n"))
        # Marks of contractions and of special tokens have rules of their own.
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = re.escape("".join(sorted({*string.punctuation} - {"'", *special})))
        self.parted = re.compile(f"[{_LETTERS}]+|[0-9]|[{marks}]+|\n")
        self.plain = f"^[{_LETTERS}0-9{marks}]+$"
        self.forms = {ord(c): self._form(c) for c in _LETTERS}
        self.any_case = all(self.forms[ord(c)] == self.forms[ord(c.lower())] for c in _LETTERS)
        self.by_piece = self.by_word and np.array_equal(self._plain(_PROBES)[0], np.concatenate(self._ids(_PROBES)))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = (self.tokenizer.encode_batch_fast(texts[i : i + 50_000], add_special_tokens=False) for i in range(0, len(texts), 50_000))
        return [np.array(e.ids, np.uint32) for part in found for e in part]

    def _form(self, letter: str) -> str:
        """How the vocabulary model spells a letter."""
        if self.tokenizer.normalizer:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        if self.tokenizer.pre_tokenizer:
            letter = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _new_piece(self, piece: str) -> bytes:
        ids = array("I", [t.id for t in self.tokenizer.model.tokenize(piece.translate(self.forms))]).tobytes()
        place = hash(piece) & (len(self.seen) - 1)
        if self.seen[place] and len(self.known) < REMEMBERED:
            self.known[piece] = ids
        self.seen[place] = 1
        return ids

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters, digits and marks, and the number of each word."""
        joined = "\n".join([*words, ""])
        pieces = pa.array(self.parted.findall(joined.lower() if self.any_case else joined), pa.string()).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        each = [self._new_piece(p) if ids is None else ids for p, ids in zip(distinct, map(self.known.get, distinct), strict=True)]
        length, place = np.array(list(map(len, each)), np.int64) // 4, pieces.indices.to_numpy()
        count = length[place]
        ends = np.cumsum(count)[place == pieces.dictionary.index("\n").as_py()]
        return _runs(np.frombuffer(b"".join(each), np.uint32), (np.cumsum(length) - length)[place], count), np.diff(ends, prepend=0)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words in any order, and where those of each word start and how many they are."""
        plain = np.zeros(len(words), bool)
        if self.by_piece:
            plain = pc.match_substring_regex(words, self.plain).to_numpy(zero_copy_only=False)
        ids, length = [np.zeros(0, np.uint32)], np.zeros(len(words), np.int64)
        if plain.any():
            found, length[plain] = self._plain(words.filter(pa.array(plain)).to_pylist())
            ids.append(found)
        if not plain.all():
            other = self._ids(words.filter(pa.array(~plain)).to_pylist())
            length[~plain] = [len(x) for x in other]
            ids += other
        order = np.argsort(~plain, kind="stable")
        start = np.empty_like(length)
        start[order] = np.cumsum(length[order]) - length[order]
        return np.concatenate(ids), start, length

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text (null: none)."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = self._ids(texts.to_pylist())
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids, start, length = self._words(coded.dictionary)
        place = coded.indices.to_numpy()
        count = length[place]
        before = np.append(0, np.cumsum(count))
        return _runs(ids, start[place], count), np.diff(before[words.offsets.to_numpy()])


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this worker process."""
    return Encoder(tokenizer_json)
