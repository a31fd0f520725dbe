import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from nestflow.llm.alignment import align_tokenizers
from nestflow.llm.tokens import _byte_of_character


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def tokens_of(text, files):
    """(id, end offset) of both kinds, or nothing if they don't spell the text."""
    byte_level, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    to_byte = _byte_of_character()
    left = [(i, bytes(to_byte[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    right = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        right.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    raw = (" " + text).encode()
    if not text or any(b"".join(t for _, t in side) != raw for side in (left, right)):
        return None
    sides = []
    for side in (left, right):
        end, out = 0, []
        for i, token in side:
            end += len(token)
            out.append((i, end))
        sides.append(out)
    return sides


def expected(rows, files):
    groups = {}
    for text in {t for _, t in rows if t}:
        sides = tokens_of(text, files)
        groups[text] = []
        if sides:
            cuts = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
            for low, high in zip([0, *cuts], cuts):
                groups[text].append(tuple([i for i, e in side if low < e <= high] for side in sides))
    counts = Counter()
    for _, text in rows:
        counts.update({(a, b) for left, right in groups.get(text, []) for a in left for b in right})
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for i, text in rows:
        own = groups.get(text, [])
        links = [(a, b) for left, right in own for a in left for b in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own)
        out.append(
            (i, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(links), sum(counts[x] == best[x[0]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if own else "")
        )
    return sorted(out, key=str)


def made_up_rows():
    rnd = random.Random(5)
    parts = ["the", "Tokenizers", "don't", " ", "  ", "\n", "\t", "　", " ", "é", "日本語", "🙂", "\x00", "\x85", "<|endoftext|>", "</s>", "<0x41>", "▁", "12345", "...", "a" * 40, "ﬁ", "é", "​", "\x1c"]
    texts = ["".join(rnd.choice(parts) + rnd.choice([" ", " ", ""]) for _ in range(rnd.randint(1, 40))) for _ in range(150)]
    return [*enumerate([None, "", " ", "   ", "x", "x", "x ", " x", *texts, *texts[:9]]), (None, "x"), (3, "   ")]


def test_alignment_equals_brute_force(spark, files, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "y") for i, t in rows], "doc_id long, text string, print int, pairs string")
    assert sorted((tuple(r) for r in align_tokenizers(docs, *files).collect()), key=str) == expected(rows, files)
    # Pair counts that take several blocks give the same.
    monkeypatch.setattr("nestflow.llm.alignment.PAIRS_PER_BLOCK", 200)
    assert sorted((tuple(r) for r in align_tokenizers(docs, *files).collect()), key=str) == expected(rows, files)


def test_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
