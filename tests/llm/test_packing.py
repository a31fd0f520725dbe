import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from nestflow.llm.bin_plan import plan_bins
from nestflow.llm.packing import pack_documents
from nestflow.llm.tokens import ByteTokenizer


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_plan_holds_every_piece_in_few_bins():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 65, 3000), rng.integers(3, 50, 5000), np.full(10, 64), np.array([1])):
        histogram = Counter(lengths.tolist())
        plan, held = plan_bins(dict(histogram), 64), Counter()
        for filling in plan:
            assert sum(n * count for n, count in filling.parts) <= 64
            for n, count in filling.parts:
                held[n] += count * filling.times
        assert held == histogram
        least = max(-(-int(lengths.sum()) // 64), int((lengths > 32).sum()))
        assert sum(f.times for f in plan) <= least * 1.02 + 1
    assert plan_bins({}, 64) == []


def test_ids_equal_the_tokenizer_library(tokenizer_path):
    own, library = ByteTokenizer(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    for text in ("", "it's  12a\n\n été", "x<|endoftext|> y", "<|endof", "İ 😀\t \r\n z" * 50):
        assert own.ids(text) == library.encode(text, add_special_tokens=False).ids


def test_sequences_unpack_to_the_documents(spark, tokenizer_path):
    texts = [None, "", "a", *(f"word{i} and more of it " * (i % 37) for i in range(120)), "very long text, " * 900, "same", "same"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, offset int")
    rows = pack_documents(docs, tokenizer_path, capacity=256).collect()
    library, pieces, sequences = Tokenizer.from_file(tokenizer_path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids) and all(r.length == 256 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0
