"""Ranked search, fill-in-the-middle and stored token ids against plain re-statements, on small made-up documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from decadal.llm import ranked_search, token_shards
from decadal.llm.fill_in_middle import add_fill_in_middle, fit_index, original_text
from decadal.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " ", "\n", "\n\n", "no end", "end\n", "a\nb\nc", "é\nñandú 你好\n\n😀", "has <P> in it\nx\n", "<\nS>\nM>\n", "word " * 3000]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_plainly(docs, items, best=10):
    """Score every document for every item."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if no_id else doc, -score) for rank, (score, no_id, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def made_up_documents(n, seed=1):
    """Random words of a skewed vocabulary, with exact copies and families that share most words."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(n):
        if i % 5 == 4:
            texts.append(texts[draw.randrange(len(texts))])
        else:
            texts.append(" ".join(words[int(120 * draw.random() ** 3)] for _ in range(draw.randrange(1, 60))))
    return list(enumerate(texts))


@pytest.mark.parametrize("leaf, tree_bytes", [(64, 1 << 26), (2, 1 << 14)])
def test_best_documents_equal_scoring_every_document(spark, documents, monkeypatch, leaf, tree_bytes):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "TREE_BYTES", tree_bytes)
    rows = made_up_documents(400) + [(400 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "w1 w2"), (7, "w3 w119"), (7, "w3 w119")]
    items = [(i, text) for i, text in made_up_documents(30, seed=2)] + [(3, "W5, w6"), (3, "W5, w6"), (50, None), (51, "?!"), (None, "ñandú w9"), (52, "nowhere")]
    found = best_documents(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranked_plainly(rows, items)


def test_items_are_searched_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 4)
    rows, items = made_up_documents(60), made_up_documents(10, seed=3)
    found = best_documents(documents(rows), spark.createDataFrame(items, "item_id long, text string"), best=3)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_plainly(rows, items, best=3)


def test_best_documents_of_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(documents([]), items).count() == 0
    assert best_documents(documents([(1, "a")]), items.where("false")).count() == 0


def cut_plainly(doc_id, text):
    """The form, lengths and new text of a document."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_cuts_between_lines_and_is_undone(documents):
    draw = random.Random(5)
    texts = ODD_TEXTS + ["".join(draw.choices("ab é\n<", k=draw.randrange(200))) for _ in range(200)] + ["x\n" * 20_000 + "y" * 5_000 + "\nz"]
    rows = [*enumerate(texts), (None, "a\nb"), (3, "a\nb\nc"), (3, "a\nb\nc")]
    made = add_fill_in_middle(documents(rows))
    found = made.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "fim_text", original_text(made.fim_text, made.form)).collect()
    assert len(found) == len(rows)
    for doc_id, text, *cut, rebuilt in found:
        assert tuple(cut) == cut_plainly(doc_id, text)
        assert rebuilt == (text or "")
    assert {"key", "component"} < set(made.columns)
    assert add_fill_in_middle(documents([])).count() == 0


def test_index_gives_every_offset_exactly():
    draw = np.random.default_rng(2)
    for longest in (2, 80, 30_000):
        offsets = np.cumsum(draw.integers(1, longest, 5_000))
        index = fit_index(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
        assert len(index.first) < len(offsets)


@pytest.fixture(scope="module")
def word_tokenizer():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), "rb") as file:
        return file.read()


def test_stored_ids_are_those_of_the_tokenizer(spark, documents, word_tokenizer, tmp_path):
    from tokenizers import Tokenizer

    draw = random.Random(9)
    pieces = ["The ", "cats", "'LL", "n't ", "42", " ", "\n", " ", "É", "é", "≠", "Σ", "ß.", "!!", "<|endoftext|>", "你好", "😀"]
    texts = ODD_TEXTS + ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (5, "a"), (5, "b")]
    draw.shuffle(rows)
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(documents(rows), path, word_tokenizer, shard_ids=500)
    tokenizer = Tokenizer.from_buffer(word_tokenizer)
    tokenizer.encode_special_tokens = True
    start, expected, corpus = 0, [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        corpus += ids
    found = sorted(map(tuple, token_shards.read_documents(spark, path).collect()), key=lambda row: row[1])
    assert found == expected
    assert spark.read.parquet(path).count() > 3
    for begin, end in [(0, 1), (490, 2_600), (start - 3, start + 50), (start, start + 1)]:
        window = token_shards.read_ids(spark, path, begin, end).orderBy("start").collect()
        assert [i for row in window for i in row.ids] == corpus[begin:end]


def test_words_are_encoded_once_whatever_surrounds_them(word_tokenizer):
    encoder = token_shards.WordEncoder(word_tokenizer)
    texts = ["cat Cat\n(cat) cat's, 12 cat", "  ", "", "été. Été 'été' İl 21!", "cat\u0301 .cat=\u0338"]
    ids, sizes = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert sizes.tolist() == [len(own) for own in expected]
    assert ids.tolist() == [i for own in expected for i in own]
    assert [word for word in encoder.known if "cat" in word] == ["cat", "cat\u0301"]
    assert {"1", "2", "(", ")", ",", "'s", "été"} <= set(encoder.known)


def test_known_short_words_are_not_looked_up_again(word_tokenizer, monkeypatch):
    encoder = token_shards.WordEncoder(word_tokenizer)
    looked_up = []
    look_up = encoder._looked_up
    monkeypatch.setattr(encoder, "_looked_up", lambda words: looked_up.append(words) or look_up(words))
    # made-up words of 7, 8, 9, 15 and 16 bytes, some with zero bytes at their ends
    text = "abcdefg abcdefgh abcdefghi abcdefghijklmno abcdefghijklmnop été \0 \0\0 !\0 !"
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array([text.upper()], pa.large_string()))
        assert ids.tolist() == expected and sizes.tolist() == [len(expected)]
    assert "abcdefgh" in looked_up[0]
    assert looked_up[1] == ["abcdefghijklmnop"]


def test_frequent_words_stay_known_when_others_are_forgotten(word_tokenizer, monkeypatch):
    monkeypatch.setattr(token_shards, "_CACHED_WORDS", 40)
    encoder = token_shards.WordEncoder(word_tokenizer)
    for i in range(20):
        text = "the cat " + " ".join(chr(97 + i) * n + "!" * n for n in range(1, 12))
        ids, sizes = encoder.encode(pa.array([text], pa.large_string()))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert sizes.tolist() == [len(ids)]
        assert list(encoder.known)[:2] == ["the", "cat"]
    assert len(encoder.known) < 70


def test_an_empty_table_stores_no_shards(spark, documents, word_tokenizer, tmp_path):
    token_shards.write_token_shards(documents([]), str(tmp_path / "none"), word_tokenizer)
    assert token_shards.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_compression_keeps_every_id():
    draw = np.random.default_rng(3)
    phrases = [draw.integers(0, 50, 12) for _ in range(20)]
    for ids in (np.concatenate([phrases[i] for i in draw.integers(0, 20, 2_000)]), np.zeros(100_000), np.arange(5), np.zeros(0)):
        ids = ids.astype(np.uint32)
        grammar = token_shards.compress(ids, 50)
        assert (grammar.ids() == ids).all()
        assert all((grammar.ids(a, a + 37) == ids[a : a + 37]).all() for a in range(0, max(len(ids) - 37, 0), 997))
    assert len(token_shards.compress(np.zeros(100_000, np.uint32), 50).sequence) < 100
