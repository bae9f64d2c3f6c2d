"""Language identification by cross-parsing entropy.

Each language gets a reference text, made of short pieces of labelled documents, and
the suffix automaton of it.  A document is parsed greedily into the longest phrases
that occur in the reference: text of the same language needs few phrases.  The
language with the fewest phrases per letter, each phrase costing the logarithm of the
reference's length, wins.

The automaton is a transition table.  A missing transition ends a phrase, which makes
the parse a walk over a complete table, done for many text blocks at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodframe.llm.common import fresh_name, steps, text_buffer, worker_state
from floodframe.llm.words import FOLDED
from floodframe.session import materialized

#: The prediction for texts that are null or have no letter.
UNDETERMINED = "und"
#: Letters in a block; a phrase also ends at the end of a block.
BLOCK = 256
#: Bytes of automata that a worker holds at once; more languages take several passes.
PASS_BYTES = 1 << 28
#: A text that costs no more bits, about four phrases, is too short to tell whether its language is known.
SHORT_BITS = 72.0
_PHRASE_END = np.int32(1 << 30)

#: Bytes as the automata see them: folded letters, and a space for all others.
_SEEN = np.where((FOLDED == 0) | ((FOLDED >= 0x30) & (FOLDED <= 0x39)), 0x20, FOLDED).astype(np.uint8)


def _suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transition table of the automaton that accepts every substring; -1: none."""
    table = np.full((2 * len(symbols) + 2, width), -1, np.int32)
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    for state, out in enumerate(moves):
        for symbol, target in out.items():
            table[state, symbol] = target
    return table[: len(moves)]


def _parser(symbols: list[int], width: int) -> np.ndarray:
    """The automaton as one flat table: entry state * width + symbol holds the next
    state times ``width``, plus a marker where a phrase ends before the symbol."""
    table = _suffix_automaton(symbols, width)
    restart = np.where(table[0] >= 0, table[0], 0) * width + _PHRASE_END
    return np.where(table >= 0, table * width, restart[None, :]).astype(np.int32).ravel()


class LanguageProfiles:
    """Reference texts of the learned languages, and their automata once needed."""

    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        self.texts = tuple(texts[name] for name in self.languages)

    def shares(self, most_bytes: int) -> list[LanguageProfiles]:
        """The languages in order, in groups whose automata take up to ``most_bytes`` (one language at least)."""
        groups: list[dict[str, str]] = []
        size, letters = 0, set()
        for language, text in zip(self.languages, self.texts, strict=True):
            data = _SEEN[np.frombuffer(text.encode(), np.uint8)].tolist()
            size, letters = size + len(data), letters | set(data)
            if not groups or 8 * size * len(letters) > most_bytes:  # two states a byte, four bytes a transition
                groups.append({})
                size, letters = len(data), set(data)
            groups[-1][language] = text
        return [LanguageProfiles(group) for group in groups]

    def parsers(self) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        return worker_state(("languages", self.texts), lambda: _parsers(self.texts))


def _parsers(texts: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Symbol of each byte, a parser per text, and the bits that a phrase costs in each."""
    seen = [_SEEN[np.frombuffer(text.encode(), np.uint8)] for text in texts]
    known = np.unique(np.concatenate([*seen, np.array([0x20], np.uint8)]))
    symbol = np.zeros(256, np.uint8)  # 0 stands for bytes that no reference holds
    symbol[known] = np.arange(1, known.size + 1)
    width = known.size + 1
    costs = np.log2([max(len(part), 2) for part in seen])
    return symbol[_SEEN], [_parser(symbol[part].tolist(), width) for part in seen], costs


def phrase_counts(data: np.ndarray, offsets: np.ndarray, symbol: np.ndarray,
                  parsers: list[np.ndarray]) -> np.ndarray:
    """Phrases that each row needs in each language, as a (languages, rows) array."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK)
    row = np.repeat(np.arange(sizes.size), blocks)
    nth = np.arange(row.size) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = offsets[row] + nth * BLOCK
    lengths = np.minimum(sizes[row] - nth * BLOCK, BLOCK)
    order = np.argsort(-lengths, kind="stable")  # long blocks first: those still running lead
    starts, lengths, row = starts[order], lengths[order], row[order]
    running = np.searchsorted(-lengths, -np.arange(BLOCK), side="left")
    codes = symbol[data].astype(np.int32)
    state = np.zeros((len(parsers), row.size), np.int32)
    ended = np.zeros((len(parsers), row.size), np.int32)
    for step in range(BLOCK):
        n = running[step]
        if not n:
            break
        letter = codes[starts[:n] + step]
        for language, parser in enumerate(parsers):
            move = parser.take(state[language, :n] + letter)
            ended[language, :n] += move >> 30
            state[language, :n] = move & (_PHRASE_END - 1)
    return np.stack([np.bincount(row, weights=part + 1, minlength=sizes.size) for part in ended])


def _ranked(part: pa.RecordBatch, profiles: LanguageProfiles, earlier: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """Best language of every row, its bits and those of the next best.

    ``earlier`` names the columns that hold the same for the languages of earlier passes.
    """
    symbol, parsers, costs = profiles.parsers()
    data, offsets = text_buffer(part.column("text"))
    bits = phrase_counts(data, offsets, symbol, parsers) * costs[:, None]
    names = np.array(profiles.languages, object)[bits.argmin(axis=0)]  # ties go to the language that sorts first
    least = bits.min(axis=0)
    if earlier:
        before, *held = (part.column(name).to_numpy(zero_copy_only=False) for name in earlier)
        names = np.where(held[0] <= least, before, names)
        bits = np.concatenate([held, bits])
    second = np.partition(bits, 1, axis=0)[1] if len(bits) > 1 else np.full(len(least), np.inf)
    return names, bits.min(axis=0), second


def _judged(part: pa.RecordBatch, profiles: LanguageProfiles, lettered: str,
            earlier: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """Language, score, bits per byte and bits of every row."""
    names, least, second = _ranked(part, profiles, earlier)
    sizes = np.diff(text_buffer(part.column("text"))[1])
    second = np.where(np.isinf(second), np.maximum(sizes * 8.0, least), second)  # a single language
    known = part.column(lettered).to_numpy(zero_copy_only=False).astype(bool)
    score = np.where(known, 1 - least / np.maximum(second, 1e-9), 0.0)
    return (np.where(known, names, UNDETERMINED), np.clip(score, 0.0, 1.0),
            np.where(known, least / np.maximum(sizes, 1), np.inf), np.where(known, least, np.inf))


def _last_pass(documents: DataFrame, profiles: LanguageProfiles,
               pass_bytes: int) -> tuple[DataFrame, LanguageProfiles, tuple[str, ...]]:
    """Documents scored in all languages but those of the last pass, these, and the scores' columns."""
    *shares, last = profiles.shares(pass_bytes)
    columns, fields = documents.columns, documents.schema.fields
    names = tuple(fresh_name(documents, name) for name in ("best", "least", "second"))
    schema = T.StructType([*fields, T.StructField(names[0], T.StringType()),
                           *(T.StructField(name, T.DoubleType()) for name in names[1:])])
    for number, share in enumerate(shares):
        def scored(batches: Iterator[pa.RecordBatch], share: LanguageProfiles = share,
                   earlier: tuple[str, ...] = names if number else ()) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in steps(batch):
                    best, least, second = _ranked(part, share, earlier)
                    yield pa.RecordBatch.from_arrays(
                        [*part.select(columns).columns, pa.array(best, pa.string()), pa.array(least), pa.array(second)],
                        names=[*columns, *names])

        documents = materialized(documents.mapInArrow(scored, schema), "language-scores")
    return documents, last, names if shares else ()


def learn_profiles(labelled: DataFrame, pieces: int = 128, piece_chars: int = 512) -> LanguageProfiles:
    """Reference texts from a bounded sample of ``labelled`` (doc_id, text, lang).

    A language gets at most ``pieces`` pieces of ``piece_chars`` characters: the
    documents fall into ``pieces`` groups by hash, and the smallest hash of each group
    gives a piece.  Rows with a null text or label are left out.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        "text", "lang", F.xxhash64("doc_id", F.length("text")).alias("pick"))
    chosen = materialized(rows.groupBy("lang", F.pmod("pick", F.lit(pieces)).alias("piece")).agg(
        F.min("pick").alias("pick")).select("lang", "pick"), "language-pieces")
    found = rows.join(F.broadcast(chosen), ["lang", "pick"]).groupBy("lang", "pick").agg(
        F.min(F.substring("text", 1, piece_chars)).alias("piece"))
    texts: dict[str, dict[int, str]] = {}
    for row in found.collect():
        texts.setdefault(row["lang"], {})[row["pick"]] = row["piece"]
    joined = {lang: " ".join(text for _, text in sorted(own.items())) for lang, own in texts.items()}
    return LanguageProfiles({lang: text for lang, text in joined.items() if re.search(r"[^\W\d_]", text)})


def predict_languages(documents: DataFrame, profiles: LanguageProfiles,
                      keep: tuple[str, ...] = ("doc_id",), pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The language of every whole text, next to the columns named in ``keep``.

    ``lang_pred`` is a learned language, or ``und`` where the text is null or has no
    letter, or nothing was learned.  ``score`` is 0 for a tie and nears 1 as the next
    best language needs more bits; ``bits_per_byte`` is the winner's cost.  Equal
    rows give equal results; an empty table gives an empty one.
    """
    if not profiles.languages:
        return documents.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"),
                                F.lit(0.0).alias("score"), F.lit(float("inf")).alias("bits_per_byte"))

    kept = ", ".join(f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in keep)
    rows, last, earlier = _last_pass(
        documents.select(*keep, "text", _has_letter().alias("lettered")), profiles, pass_bytes)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                names, score, cost, _ = _judged(part, last, "lettered", earlier)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(names, pa.string()), pa.array(score), pa.array(cost)],
                    names=[*keep, "lang_pred", "score", "bits_per_byte"])

    return rows.mapInArrow(predicted, f"{kept}, lang_pred string, score double, bits_per_byte double")


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def keep_known_languages(documents: DataFrame, profiles: LanguageProfiles, most_bits: float = 8.0,
                         pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``documents`` without those in no learned language.

    A document goes if its text is null or has no letter, or if even the best language
    needs more than ``most_bits`` per byte, as text in another script or random data does.
    A text of a few letters stays: a phrase costs the same however short it is.
    Its columns stay as they are.  With nothing learned every document with a letter stays.
    """
    if not profiles.languages:
        return documents.where(_has_letter())
    lettered, columns = fresh_name(documents, "lettered"), documents.columns
    rows, last, earlier = _last_pass(documents.withColumn(lettered, _has_letter()), profiles, pass_bytes)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                _, _, cost, bits = _judged(part, last, lettered, earlier)
                yield part.select(columns).filter(pa.array((cost <= most_bits) | (bits <= SHORT_BITS)))

    return rows.mapInArrow(known, documents.schema)


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))
