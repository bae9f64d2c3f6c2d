"""Token ids of whole texts, through the tokenizers library.

Tokenizers that drop white space never join text across a space, so a text's ids are
those of its space-separated pieces in turn.  Most pieces repeat; each worker keeps the
ids of the pieces it has met and sends only new ones to the tokenizer.
"""

from __future__ import annotations

import os
from itertools import compress, islice
from typing import Any

import numpy as np
import pyarrow as pa

from floodframe.llm.common import worker_state

#: Pieces that a worker keeps before it starts afresh.
MOST_PIECES = 800_000
#: New pieces that go to the tokenizer as one text, with this mark after each.
_TOGETHER, _MARK, _MODEL_MARK = 1000, "\x00", "Ā"


class _Numbers(dict[str, int]):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


class PieceTokenizer:
    """Encodes texts with a tokenizer file whose tokens never span a space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        if self._ids("a b") != self._ids("a") + self._ids("b"):
            raise ValueError(f"{path} keeps white space in its tokens")
        mark = self._ids(_MARK)
        if len(mark) != 1 or self._ids(f"a {_MARK} b") != [*self._ids("a"), *mark, *self._ids("b")]:
            raise ValueError(f"{path} has no single token for the zero character")
        self._mark = mark[0]
        self._folds = self._ids("Ab") == self._ids("ab")
        #: Points that get a token of their own after a word.
        self._points = {point: own[0] for point in ".," if len(own := self._ids(point)) == 1
                        and self._ids(f"a{point}") == [*self._ids("a"), *own]}
        # Words of small letters need no normalising or splitting: the model alone is faster.
        # It spells the zero character as the byte-level alphabet does.
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        probe = "the {0} quick brown foxes {0} jumped overzealously"
        self._plain = self._model.encode(probe.format(_MODEL_MARK), add_special_tokens=False).ids == (
            self._ids(probe.format(_MARK)))
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._learned = 0
        self._starts = np.zeros(MOST_PIECES // 4, np.int32)  # grow by doubling
        self._sizes = np.zeros(MOST_PIECES // 4, np.int32)
        self._flat = np.zeros(MOST_PIECES, np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self._used = 0

    def _store(self, pieces: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        at = np.array([self._numbers[piece] for piece in pieces], np.int64)
        while len(self._numbers) > self._starts.size:
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._sizes = np.concatenate([self._sizes, np.zeros_like(self._sizes)])
        while self._used + ids.size > self._flat.size:
            self._flat = np.concatenate([self._flat, np.zeros_like(self._flat)])
        self._starts[at] = self._used + np.cumsum(sizes) - sizes
        self._sizes[at] = sizes
        self._flat[self._used: self._used + ids.size] = ids
        self._used += ids.size

    def _store_together(self, tokenizer: Any, mark: str, pieces: list[str]) -> None:
        """Learn pieces that do not hold the mark, many in one text."""
        texts = [f" {mark} ".join([*pieces[at: at + _TOGETHER], ""]) for at in range(0, len(pieces), _TOGETHER)]
        found = [np.array(one.ids, np.uint32) for one in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        marks = np.flatnonzero(ids == self._mark)
        self._store(pieces, np.diff(marks, prepend=-1) - 1, np.delete(ids, marks))

    def _learn(self) -> None:
        """Find the ids of all pieces numbered since the last time."""
        plain, marked, derived, words = [], [], [], []
        points, folds = self._points, self._folds
        for piece in list(islice(self._numbers, self._learned, None)):
            # A piece that is a word, perhaps with a point, has the ids of both.
            word = piece[:-1] if piece[-1:] in points else piece
            if word.isalpha():
                if folds and word.isascii():
                    word = word.lower()
                if word != piece:
                    derived.append(piece)
                    words.append(word)
                    continue
            (marked if _MARK in piece else plain).append(piece)  # marked ones go alone
        known = len(self._numbers)
        of_word = np.array([self._numbers[word] for word in words], np.int64)
        plain += islice(self._numbers, known, None)
        small = [self._plain and piece.isascii() and piece.isalpha() and piece.islower() for piece in plain]
        self._store_together(self._model, _MODEL_MARK, list(compress(plain, small)))
        self._store_together(self._tokenizer, _MARK, [piece for piece, own in zip(plain, small, strict=True) if not own])
        alone = [self._ids(piece) for piece in marked]
        self._store(marked, np.array([len(own) for own in alone], np.int64),
                    np.array([i for own in alone for i in own], np.uint32))
        if derived:
            ids, edges = self._gathered(of_word)
            last = np.array([points.get(piece[-1], -1) for piece in derived])
            pointed = last >= 0
            self._store(derived, np.diff(edges) + pointed, np.insert(ids, edges[1:][pointed], last[pointed]))
        self._learned = len(self._numbers)

    def _gathered(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered pieces in turn, and each piece's first place."""
        sizes = self._sizes[at]
        edges = np.zeros(at.size + 1, np.int64)
        np.cumsum(sizes, out=edges[1:])
        return self._flat[np.repeat(self._starts[at] - edges[:-1], sizes) + np.arange(edges[-1])], edges

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, ``end_id`` after each text, and each text's first place.

        A null text counts as empty.
        """
        if self._learned > MOST_PIECES:
            self._forget()
        pieces: list[str] = []
        counts = np.zeros(len(texts) + 1, np.int64)
        for row, text in enumerate(texts.to_pylist(), 1):
            if text:
                pieces += text.replace("\n", " ").split(" ")
            counts[row] = len(pieces)
        at = np.fromiter(map(self._numbers.__getitem__, pieces), np.int32, len(pieces))
        if len(self._numbers) > self._learned:
            self._learn()
        ids, before = self._gathered(at)
        ends = before[counts[1:]]
        offsets = np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])
        out = np.full(offsets[-1], end_id, np.uint32)
        inner = np.ones(out.size, bool)
        inner[offsets[1:] - 1] = False  # each text's last place
        out[inner] = ids
        return out, offsets


def tokenizer(path: str) -> PieceTokenizer:
    """The worker's tokenizer for a file."""
    return worker_state(("tokenizer", path), lambda: PieceTokenizer(path))
