"""Texts cut into pieces that a tokenizer encodes alone, so that each distinct piece is encoded once.

Pieces begin at white space after text, and at a point or comma after a Latin letter.
Tokens of byte-level and sentencepiece files never go on over such a border, so the
tokens of a text are those of its pieces in turn.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_WHITE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0C))  # some tokens end in a carriage return
_POINT = (_BYTES == ord(".")) | (_BYTES == ord(","))
_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
#: Pieces that go to a tokenizer at once; what it returns for each is large.
TOGETHER = 20_000
#: What sentencepiece writes for a space.
SPACE_MARK = "▁"


def _after_white(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each byte may be white space (some punctuation counts as well)."""
    last = data[at - 1]
    found = last <= 0x20
    high = np.flatnonzero(last >= 0x80)
    last, second, third = (data[np.maximum(at[high] - back, 0)] for back in (1, 2, 3))
    # U+0085 and U+00A0; then the blocks that hold U+1680, U+180E, U+2000 to U+205F and U+3000.
    found[high] = (((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
                   | ((third == 0xE1) & ((second == 0x9A) | (second == 0xA0)))
                   | ((third == 0xE2) & ((second == 0x80) | (second == 0x81)))
                   | ((third == 0xE3) & (second == 0x80)))
    return found


class ByteLevelEncoder:
    """A tokenizers file.  Texts are cut if it splits them by the byte-level rule, else they stay whole.

    With ``plain_specials``, the strings of special tokens inside a text are ordinary text.
    """

    spaced = False  # whether a text is encoded after a space

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        rules = json.loads(self._tokenizer.to_str())
        splits = rules["pre_tokenizer"] or {}
        specials = [token["content"] for token in rules["added_tokens"]]
        self.cuts = (rules["normalizer"] is None and splits.get("type") == "ByteLevel" and splits["use_regex"]
                     and not splits["add_prefix_space"]
                     and not any(c.isspace() or c in ".," for text in specials for c in text))

    def ids(self, pieces: list[str]) -> list[list[int]]:
        return [one.ids for one in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def lengths(self, pieces: list[str]) -> list[int]:
        return [len(one) for one in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, in id order."""
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # stand for themselves
        alphabet = {chr(byte): byte for byte in shown}
        alphabet |= {chr(0x100 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*shown}))}
        names = (self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size()))
        return [bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode()
                for name in names]


class SentencePieceEncoder:
    """A sentencepiece model that puts a space before each text and keeps all white space."""

    spaced = cuts = True  # texts come with the space that the model would add

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        if "".join(self._model.encode("a  b ", out_type=str)) != "_a__b_".replace("_", SPACE_MARK):
            raise ValueError(f"{path} does not keep white space")
        border = re.compile(rf"[^{SPACE_MARK}]{SPACE_MARK}|[A-Za-z][.,]|.[\t\n\v\f]|\n.", re.DOTALL)
        if any(border.search(name) for name in names):
            raise ValueError(f"{path} has tokens that go on over white space, points or commas")
        # A line break is a token of its own, so what comes after it gets no further space.
        self._before = len(self._model.encode("\n"))

    def ids(self, pieces: list[str]) -> list[list[int]]:
        found = self._model.encode(["\n" + piece for piece in pieces], num_threads=1)
        return [ids[self._before:] for ids in found]

    def lengths(self, pieces: list[str]) -> list[int]:
        return [len(ids) for ids in self.ids(pieces)]

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, in id order."""
        model = self._model
        return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                else model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in range(model.vocab_size())]


Encoder = ByteLevelEncoder | SentencePieceEncoder


def load_encoder(path: str, plain_specials: bool = False) -> Encoder:
    """sentencepiece for a ``.model`` file, else tokenizers."""
    return SentencePieceEncoder(path) if path.endswith(".model") else ByteLevelEncoder(path, plain_specials)


def piece_edges(data: np.ndarray, offsets: np.ndarray, cuts: bool = True) -> np.ndarray:
    """First byte of every piece of every row, and the end of the last one; without ``cuts``, a row is a piece."""
    edge = np.zeros(data.size + 1, bool)
    if cuts:
        edge[1:-1] = _POINT[data[1:]] & _LETTER[data[:-1]]
        at = np.flatnonzero(_WHITE[data[1:]]) + 1
        edge[at] = ~_after_white(data, at)
    edge[offsets] = True
    return np.flatnonzero(edge)


def byte_windows(edges: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """The edges of consecutive pieces that hold about ``limit`` bytes together, at least a piece each."""
    first = 0
    while first < edges.size - 1:
        last = max(int(np.searchsorted(edges, edges[first] + limit, side="right")) - 1, first + 1)
        yield edges[first: last + 1]
        first = last


def distinct_pieces(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The number of each piece among the distinct ones, and those."""
    pieces = pa.Array.from_buffers(pa.large_string(), edges.size - 1, [
        None, pa.py_buffer(np.ascontiguousarray(edges, np.int64)), pa.py_buffer(data)])
    found = pieces.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_pylist()


def token_lengths(encoder: Encoder, pieces: list[str]) -> np.ndarray:
    """The number of tokens of each piece."""
    parts = (encoder.lengths(pieces[at: at + TOGETHER]) for at in range(0, len(pieces), TOGETHER))
    return np.fromiter(chain.from_iterable(parts), np.int64, len(pieces))


def token_ids(encoder: Encoder, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces in turn, and the number of each piece's."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at in range(0, len(pieces), TOGETHER):
        found = encoder.ids(pieces[at: at + TOGETHER])
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(sizes[-1].sum())))
    return np.concatenate(ids), np.concatenate(sizes)


def spaced(texts: pa.Array) -> pa.Array:
    """Each text after a space; null and empty ones are empty."""
    return pa.array([f" {text}" if text else "" for text in texts.to_pylist()], pa.large_string())
