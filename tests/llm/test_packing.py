import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from sigfuse.llm.packing import WordTokenizer, best_fit, pack_documents

SCHEMA = "doc_id long, text string, length int, offset int"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(spark, tokenizer, rows, **options):
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], SCHEMA)
    return pack_documents(docs, tokenizer, **options).collect()


def test_pieces_hold_the_ids_of_the_tokenizer(spark, tokenizer):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer)
    texts = ["It's a Test, isn't it?", "É́ ΟΔΟΣ\x1cΣ ΣΑΣ.", "a b c\x85d", "x<|endoftext|>y <|startoftext|>",
             "12½ ３４ 漢字かな　混じり 👩‍👩‍👧 ‍", None, "", " \n", "word " * 700, "İstanbul ǅ ß \x00\x07 a\x1fb"]
    rows = packed(spark, tokenizer, list(enumerate(texts)), tokens=100)
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(pieces[i]) == list(range(-(-len(ids) // 100)))
        for k, r in pieces[i].items():
            cut = ids[100 * k:100 * k + 100]
            assert (r.start, r.length) == (100 * k, len(cut))
            assert r.ids_crc32 == zlib.crc32(np.array(cut, "<u4").tobytes())


def test_words_of_any_letters_have_the_ids_of_the_tokenizer(tokenizer):
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    rng = np.random.default_rng(3)
    picked = np.array(letters)[rng.integers(len(letters), size=(20_000, 6))]
    mixed = ["".join(row[:k % 6 + 1]) + ("", ".", "!?")[k % 3] for k, row in enumerate(picked)]
    words = [*letters, *(f"a{c}b" for c in letters), *mixed, "\u0130stanbul", "\u0938\u095c\u0915"]
    texts = [" ".join(words[k:k + 50]) for k in range(0, len(words), 50)]
    mine = WordTokenizer(tokenizer)
    found = mine(texts)
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == mine.tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_are_gapless_and_nearly_full(spark, tokenizer):
    rng = np.random.default_rng(1)
    rows = packed(spark, tokenizer, [(i, "the " * n) for i, n in enumerate(rng.geometric(0.02, 800).tolist())],
                  tokens=256)
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for items in bins.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= 256
    assert len(bins) <= -(-sum(r.length for r in rows) // 256) + 1


@pytest.mark.parametrize("by", ["dot", "norm"])
def test_every_capacity_holds(by):
    lengths = np.sort(np.random.default_rng(2).integers(1, 60, 500))[::-1]
    bins, _ = best_fit(lengths, (100, 4, 5000), by)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own**2).sum() <= 5000


def test_empty_table_and_missing_ids(spark, tokenizer):
    assert packed(spark, tokenizer, []) == []
    assert packed(spark, tokenizer, [(None, "a")]) == []
