"""Word by word encoding equals the tokenizer on whole texts, and the word memory stays small."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from cohortscope.llm import tokens
from cohortscope.llm.tokens import WordEncoder, WordMemo, encode, tokenizer_path

PARTS = [" ", "  ", "\n", ".", ",", "'", "s", "ll", "A", "É", "ß", "é", "1", "<|endoftext|>", "中", "\t", "!", "the", "д", "́"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    from tokenizers import Tokenizer

    path, rng = tokenizer_path(name), random.Random(1)
    whole = Tokenizer.from_file(path)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        assert np.frombuffer(encode(path, text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_memory_keeps_frequent_words_and_forgets_long_ones():
    asked: list[str] = []

    def compute(words: list[str]) -> list[int]:
        asked.extend(words)
        return [len(w) for w in words]

    memo = WordMemo(compute, room=100_000)
    for i in range(300):
        text = f"often 中{i}" + "文" * 5000
        assert sum(memo.values(text)) == len(text)
        assert sum(map(len, [*memo.recent, *memo.earlier])) < 40_000
    assert asked.count("often") == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_are_encoded_many_at_a_time(name, monkeypatch):
    from tokenizers import Tokenizer

    path, rng = tokenizer_path(name), random.Random(2)
    whole, encoder, texts = Tokenizer.from_file(path), WordEncoder(path), []
    words = sorted({" " * rng.randint(0, 1) + "".join(rng.choices("aàÀâbeéthßnTÿ", k=rng.randint(1, 9))) for _ in range(3000)})
    expected = [np.array(whole.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes() for w in words]
    monkeypatch.setattr(WordEncoder, "_ids", staticmethod(lambda tokenizer, own: texts.extend(own) or [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(own, add_special_tokens=False)]))
    assert encoder(words) == expected
    assert not [t for t in texts if t.startswith(" ")]


def test_encoded_words_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(tokens, "_ENCODERS", {})
    memo = tokens.encoder(tokenizer_path("byte_bpe_50k.json"), room=corpus_pipeline.WORD_ROOM)
    monkeypatch.setattr(memo, "compute", lambda words: [b"1234"] * len(words))
    for i in range(0, 800_000, 1000):
        memo.values(" ".join(f"word{j}" for j in range(i, i + 1000)))
    assert len(memo.recent) + len(memo.earlier) < 600_000
