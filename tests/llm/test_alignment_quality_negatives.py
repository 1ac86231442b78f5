"""Aligned tokenizers, quality rules and hard negatives against plain brute-force versions. All texts and vectors are made up."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortscope.llm import negatives
from cohortscope.llm.alignment import align_tokenizers, byte_level, word_pieces
from cohortscope.llm.negatives import hard_negatives, packed_products
from cohortscope.llm.quality_rules import RULES, Rule, judge_quality
from cohortscope.llm.tokens import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
LARGE = 2**60 + 1
TEXTS = [
    (1, "the mortgage was switched, the lender said"),
    (2, "the  mortgage\nwas \t switched in München — 東京 "),
    (3, ""),
    (4, None),
    (None, "Ünïcödé words and the end"),
    (LARGE, "the mortgage was switched, the lender said"),
    (LARGE, "another text under the same id"),
    (5, " leading space"),
    (6, "a <|endoftext|> b <s> \x00 \r\n c"),
    (7, "holds ▁ itself"),
    (8, " ".join(["tokenization"] * 1500) + "x" * 3000),
]


def _aligned(rows: list[tuple]) -> list[tuple]:
    """Whole texts encoded at once, tokens compared one by one."""
    plain = Tokenizer.from_file(tokenizer_path(A))
    plain.encode_special_tokens = True
    bytes_a, (encode_b, bytes_b) = byte_level(tokenizer_path(A))[1], word_pieces(tokenizer_path(B))

    def encode_a(texts: list[str]) -> list[list[int]]:
        return [plain.encode(t, add_special_tokens=False).ids for t in texts]

    found, counts = [], Counter()
    for doc_id, text in rows:
        cut = []
        for encode, table, full in ((encode_a, bytes_a, " " + (text or "")), (encode_b, bytes_b, text or "")):
            ids = encode([full])[0] if text else []
            ends = np.cumsum([len(table[i]) for i in ids]).tolist()
            cut.append((ids, [0, *ends], b"".join(table[i] for i in ids) == (" " + (text or "")).encode()))
        (a, at_a, whole_a), (b, at_b, whole_b) = cut
        if not (text and whole_a and whole_b):
            found.append((doc_id, [], [], [], ""))
            continue
        links, first = [], 0
        for i in range(len(a)):
            while at_b[first + 1] <= at_a[i]:
                first += 1
            j = first
            while j < len(b) and at_b[j] < at_a[i + 1]:
                links.append((a[i], b[j]))
                j += 1
        both = sorted(set(at_a[1:]) & set(at_b[1:]))
        groups, i, j = [], 0, 0
        for end in both:
            ni, nj = at_a.index(end), at_b.index(end)
            groups.append(",".join(map(str, a[i:ni])) + "|" + ",".join(map(str, b[j:nj])))
            i, j = ni, nj
        counts.update(links)
        found.append((doc_id, a, b, links, ";".join(groups)))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (d, len(a), len(b), g.count("|"), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), sha256(g.encode()).hexdigest() if g else "")
        for d, a, b, links, g in found
    ]


def test_alignment_equals_token_by_token_comparison(spark, monkeypatch):
    docs = spark.createDataFrame([(*r, "x") for r in TEXTS], "doc_id long, text string, chunk string").repartition(3)
    got = align_tokenizers(docs, tokenizer_path(A), tokenizer_path(B)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(_aligned(TEXTS), key=repr)


def test_alignment_of_nothing(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(A), tokenizer_path(B)).collect() == []


def _measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    places = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(places) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(places), failed


PROSE = (
    "The house by the river was sold to a family that had lived in the town for years. They painted its door green, mended "
    "the roof before winter came, and planted two apple trees where an old shed once stood. Nobody could say who had built "
    "it, but a date over the gate told visitors that it was older than the bridge."
)
QUALITY = [
    (1, PROSE),
    (2, ""),
    (3, None),
    (4, "one two"),
    (5, "a b c d a b c x a b c"),
    (6, "same line\nsame line\r\nsame line\n\n \nsame line"),
    (None, "Zurück 🙂 # * | < und & \x0b weiter so"),
    (LARGE, " ".join(f"word{i}" for i in range(200))),
    (LARGE, " ".join(["the river ran dry"] * 5000)),
    (9, " ".join(f"{w}###" for w in PROSE.split())),
]


def test_quality_measures_equal_brute_force(spark):
    docs = spark.createDataFrame([(*r, 0) for r in QUALITY], "doc_id long, text string, n_words int")
    rows = judge_quality(docs).collect()
    got = [(r["doc_id"], *(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))) for r in rows]
    assert sorted(got, key=repr) == sorted([(d, *_measures(t)) for d, t in QUALITY], key=repr)
    assert [r["doc_id"] for r in rows if r["kept"]] == [1]
    broken = {r["n_words"]: r["broken_rules"] for r in rows}
    assert broken[200] == ["stop_words"]


def test_quality_limits_are_inclusive(spark):
    docs = spark.createDataFrame([(1, QUALITY[0][1])], "doc_id long, text string")
    assert judge_quality(docs, (Rule("symbols_per_word", 0, 0),)).first()["kept"]
    assert not judge_quality(docs, (Rule("symbols_per_word", at_least=0.01),)).first()["kept"]
    assert judge_quality(docs.limit(0), RULES).collect() == []


@pytest.mark.parametrize("size", [3, 150, 5000, 10**6, 10**9, 1e300])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(0)
    a, c = (np.floor(rng.uniform(-size, size, (n, 64))) for n in (7, 11))
    expected = [[min(max(sum(int(x) * int(y) for x, y in zip(u, v, strict=True)), -(2**63)), 2**63 - 1) for v in c] for u in a]
    assert packed_products(a, c).tolist() == expected


def _mined(rows: list[tuple], asks) -> list[tuple]:
    usable = [r for r in rows if r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]

    def order(pairs):
        return sorted(pairs, key=lambda p: (-p[0], p[1]))

    def score(u, v):
        return sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(u, v, strict=True))

    out = []
    for i, (own, v, label) in enumerate(usable):
        if not asks(own):
            continue
        scored = [(score(v, w), d, m) for j, (d, w, m) in enumerate(usable) if j != i and len(w) == len(v)]
        for p, positive, _ in order(s for s in scored if s[2] == label)[:5]:
            near = order(s for s in scored if s[2] != label and 30 * p <= 100 * s[0] <= 90 * p)[:10]
            out += [(own, positive, rank, d, p, n) for rank, (n, d, _) in enumerate(near, 1)]
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(1)
    centre = rng.normal(size=8)
    rows = [(int(i), (centre + rng.normal(size=8)).round(2).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(LARGE, rows[0][1], 0), (LARGE, rows[0][1], 1), rows[10], rows[10]]  # ties, repeated ids and rows
    rows += [(401, None, 1), (402, [1.0] * 7 + [None], 1), (403, [float("nan")] * 8, 1), (410, rows[1][1], None), (420, [0.5, 1.0], 1), (421, [0.5, 0.9], 1), (422, [0.4, 0.5], 2)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, row int").repartition(4)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(_mined(rows, lambda i: i % 10 == 0))


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
