"""Token ids and their files: exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import range_coder, token_files, tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(encode: Tokenizer, text: str) -> bytes:
    return np.array(encode.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("largest", [1, 3, 1000, 49_408, 200_000])
def test_blocks_round_trip(largest):
    rng = np.random.default_rng(largest)
    for n in (0, 1, 5, 300, 70_000):
        ids = rng.zipf(1.3, n) % largest
        assert (range_coder.decode_block(range_coder.encode_block(ids)) == ids).all()


def test_repeats_cost_little_and_damage_is_noticed():
    ids = np.tile(np.random.default_rng(1).integers(0, 49_408, 500), 400)
    block = range_coder.encode_block(ids)
    assert len(block) < len(ids) / 2  # 32 bits each before
    first = range_coder.HEADER.size + 4 * int.from_bytes(block[6:8], "little") + 3  # the highest byte of the first lane's stream
    for broken in (block[:-4], block[:first] + bytes([block[first] ^ 64]) + block[first + 1:], b"x" + block[1:]):
        with pytest.raises(ValueError):
            range_coder.decode_block(broken)


def test_ids_are_the_tokenizers(monkeypatch):
    encode, fast, rng = Tokenizer.from_file(VOCABULARY), tokenizer.WordTokenizer(VOCABULARY), random.Random(3)
    letters = "ab'sStTdDmlLveRE  \n\t\r\x0b\x1c\x85\xa0ßÉé×÷_-<|>09²½İσΣς☃’“é中ﬁ́​"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(5000)] + ["a<|endoftext|>b", "<|StartOfText|>"]
    assert fast(texts) == [ids_of(encode, t) for t in texts]
    assert fast(pa.array(texts).slice(100, 50)) == fast(texts[100:150]) and fast(pa.array(["", ""])) == [b"", b""]
    monkeypatch.setattr(tokenizer, "REMEMBERED", 10)
    fast.forget()
    assert fast(texts[:50]) + fast(texts[50:99]) == [ids_of(encode, t) for t in texts[:99]]


def test_words_are_cut_into_parts():
    texts = ["Don't STOP,\nI'LL'S", "", "'", "sÉ×é_42 It’s b<|C ''s"]
    parts, first = tokenizer.word_parts(pa.array(texts, pa.large_string()))
    assert parts.to_pylist() == ["don", "'t", "stop", ",", "i", "'ll", "'s", "'", "sé", "×", "é", "_", "4", "2", "It’s", "b<|C", "''", "s"]
    assert first.tolist() == [0, 7, 7, 8, 18]


def test_remembered_parts_take_little_memory():
    fast, rng = tokenizer.WordTokenizer(VOCABULARY), random.Random(6)
    text = " ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(50_000))
    fast(["a first call"])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    fast([text])
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 80 * len(fast.parts)


def test_the_next_task_knows_long_words(monkeypatch):
    fast = tokenizer.WordTokenizer(VOCABULARY)
    fast(["extraordinarily short words"])
    fast.forget()
    assert "extraordinarily" in fast.parts
    monkeypatch.setattr(tokenizer, "REMEMBERED", 4)
    fast.forget()
    assert set(fast.parts) == {"short", "words"}


def test_documents_come_back_from_their_files(spark, scratch):
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choices("the quick brown fox jumps over a lazy dog's 42 éclairs".split(), k=rng.choice([0, 3, 50, 3000])))) for i in range(200)]
    texts += [(None, "no id"), (None, "no id"), (None, None), (7, "again"), (500, None), (501, "")]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, tie string, file int")
    token_files.write_token_files(docs, f"{scratch}/files", VOCABULARY, block_ids=2000)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found)])[:-1].tolist()
    encode = Tokenizer.from_file(VOCABULARY)
    end = np.array([2], "<u4").tobytes()
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted((str(i), ids_of(encode, t or "") + end) for i, t in texts)
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", VOCABULARY)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
