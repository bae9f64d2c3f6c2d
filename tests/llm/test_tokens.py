"""Token counts and alignments against the tokenizer libraries on whole texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from floodframe.llm import sparse, token_alignment, token_counts

ODD_TEXTS = [
    None, "", " ", "  ", "a", "a b", " a  b   c ", "tail \n", "\n\n x\t\ty \r\n z\r", "it's we'll I'M o'clock's.", "end.Next,word. .",
    "<|endoftext|>", "x <|endoftext|> y<|endoftext|>z", "<s> </s> <unk> <0x0A>", "naïve café. Ünï, 世界　和平 。 x", "a  b  c   d\u0085 e",
    "under▁score ▁", "zero\x00byte \x00 \x1f x", "🙂 🙂🙂 ok​ .", "12,345.67 8 .9", "x" * 5000, "ab. " * 3000, "é ́ ."]


def path_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    alphabet = ["a", "b", "The", "ing", "'s", "'", ".", ",", " ", " ", "  ", "\n", "\t", "\r", "é", "　", "世", "7", "42", "-", "<|endoftext|>", " ", "’"]
    return ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(400)] + ["same words here."] * 3


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, n_tokens string, batch int").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("batch_bytes", [64, 8 << 20])
def test_counts_equal_those_of_whole_texts(documents, texts, name, batch_bytes):
    if name.endswith(".model"):
        import sentencepiece
        encode = sentencepiece.SentencePieceProcessor(model_file=path_of(name)).encode
    else:
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path_of(name))
        encode = lambda text: library.encode(text, add_special_tokens=False).ids
    found = {row.doc_id: (row.n_bytes, row.n_tokens)
             for row in token_counts.count_tokens(documents, path_of(name), batch_bytes).collect()}
    assert found == {i: (len((text or "").encode()), len(encode(text or ""))) for i, text in enumerate(texts)}


def test_no_texts_have_no_counts(documents):
    assert token_counts.count_tokens(documents.limit(0), path_of("byte_bpe_50k.json")).collect() == []
    assert token_alignment.align_tokens(documents.limit(0), path_of("byte_bpe_50k.json"),
                                        path_of("piece_bpe_32k.model")).collect() == []


def test_products_of_sparse_rows():
    rng = np.random.default_rng(1)
    left, right = rng.random((40, 30)) < 0.2, rng.random((30, 50)) < 0.2
    rows = [sparse.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in (left, right)]
    found = sparse.product(*rows)
    dense = np.zeros((40, 50), bool)
    dense[np.repeat(np.arange(40), np.diff(found.starts)), found.columns] = True
    assert (dense == (left.astype(int) @ right.astype(int) > 0)).all()
    turned = rows[0].transposed()
    assert turned.height == 30 and (np.nonzero(left.T)[1] == turned.columns).all()


def token_bytes(library, ids):
    """Byte-level names decoded by a table written out the other way round."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    decode = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return [bytes(decode[c] for c in library.id_to_token(i)) for i in ids]


def aligned_by_hand(text, first, second):
    """Tokens with their byte ranges; None where the bytes differ."""
    if not text:
        return None
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    a_bytes = token_bytes(first, a)
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
               else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    whole = (" " + text).encode()
    if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return None
    spans = []
    for ids, parts in ((a, a_bytes), (b, b_bytes)):
        at, own = 0, []
        for i, part in zip(ids, parts, strict=True):
            own.append((i, at, at + len(part)))
            at += len(part)
        spans.append(own)
    return spans


def test_alignment_equals_brute_force(documents, texts):
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(path_of("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=path_of("piece_bpe_32k.model"))
    aligned = {i: aligned_by_hand(text, first, second) for i, text in enumerate(texts)}
    links, groups, held = {}, {}, Counter()
    for i, spans in aligned.items():
        if spans:
            a, b = spans
            links[i] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 2000 else None
            if links[i] is None:  # overlaps of a long text, found by walking along both
                links[i] = [(x[0], y[0]) for x in a for y in b[max(0, len(b) * x[1] // a[-1][2] - 3000):][:6000]
                            if x[1] < y[2] and y[1] < x[2]]
            held.update(set(links[i]))
            ends = sorted({x[2] for x in a} & {y[2] for y in b})
            parts = defaultdict(lambda: ([], []))
            for side, tokens in enumerate(spans):
                for token, _, end in tokens:
                    parts[next(e for e in ends if e >= end) if len(tokens) < 2000 else ends[np.searchsorted(ends, end)]][side].append(token)
            groups[i] = [parts[end] for end in ends]
    most = defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    found = token_alignment.align_tokens(documents, path_of("byte_bpe_50k.json"), path_of("piece_bpe_32k.model")).collect()
    assert len(found) == len(texts)
    for row in found:
        spans, own, cut = aligned[row.doc_id], links.get(row.doc_id, []), groups.get(row.doc_id, [])
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in cut)
        assert (row.n_a, row.n_b) == ((len(spans[0]), len(spans[1])) if spans else (0, 0)), texts[row.doc_id]
        assert (row.n_groups, row.n_links) == (len(cut), len(own))
        assert row.n_shared == sum(len(a) * len(b) for a, b in cut)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert row.count_sum == sum(held[pair] for pair in own)
        assert row.n_best == sum(held[pair] == most[pair[0]] for pair in own)
    assert sum(spans is None for spans in aligned.values()) > 2


def test_a_document_keeps_each_linked_pair_once_however_long_it_is(spark):
    # Made-up documents: few words that come often, none, and a repeated id.
    texts = ["over and over again, " * 400, "", None, "again"]
    documents = spark.createDataFrame([(i % 3, text) for i, text in enumerate(texts)], "doc_id long, text string").coalesce(1)
    paths = path_of("byte_bpe_50k.json"), path_of("piece_bpe_32k.model")
    rows = token_alignment.aligned_batches(documents, *paths).where("linked is not null").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert len(set(row.linked)) == len(row.linked) == len(row.n_linked) < 40
        assert sum(row.n_linked) == row.n_links
    assert max(row.n_links for row in rows) > 1500
    found = token_alignment.align_tokens(documents, *paths).collect()
    assert sorted((row.doc_id, row.count_sum > 0, row.groups_sha256 != "") for row in found) == [
        (0, True, True), (0, True, True), (1, False, False), (2, False, False)]
