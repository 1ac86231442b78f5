"""Text operators against brute force on small made-up texts, with null, empty, long and repeated rows."""

from __future__ import annotations

import json
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cohortscope.llm import lattice, mixing, packing, repeats, simhash, token_counts, token_files, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score double, component string"

#: An id that a double cannot hold.
LARGE = 2**60 + 1


def _texts(n: int = 60, seed: int = 1) -> list[str | None]:
    """Made-up sentences, copies with small changes, a shared passage, and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    shared = " ".join(rng.choices(words, k=30))
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(n)]
    texts[5:9] = [texts[3], texts[3] + " x", "Start " + texts[3], texts[3].upper()]
    for i in range(20, 30):
        texts[i] = f"{texts[i]} {shared}. {texts[i + 1]}"
    odd = [None, "", "   ", "\n\t x  y   <|endoftext|>  z ", "a" * 3000, "ab" * 900 + "\x00", "日本語 テキスト 😀 " * 40, "it's 2024, we'll  see...\r\n"]
    return [*texts, *odd, *odd[:4]]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], f"src{i % 4}", 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _components(close: np.ndarray) -> list[int]:
    label = np.arange(len(close))
    while True:
        new = np.where(close, label[None, :], len(close)).min(axis=1)
        if (new == label).all():
            return label.tolist()
        label = new


def _ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    fp = np.array(prints, dtype=np.uint64)
    expected = _components(np.bitwise_count(fp[:, None] ^ fp[None, :]) <= 4)
    found = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert found == {i: (int(p), c) for i, (p, c) in enumerate(zip(fp, expected, strict=True))}


def test_vantage_forest_lets_every_close_pair_meet():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    forest = simhash.VantageForest(a, 200_000, 4)
    (rows_a, leaves_a), (rows_b, leaves_b) = forest.leaves(a), forest.leaves(b)
    met = set(zip(rows_a.tolist(), leaves_a.tolist(), strict=True)) & set(zip(rows_b.tolist(), leaves_b.tolist(), strict=True))
    assert forest.levels > 5
    assert {row for row, _ in met} == set(range(len(a)))


def test_repeated_passages_match_brute_force(docs, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), dtype=bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        runs = int(np.sum(gone & ~np.append(False, gone[:-1]))) if len(data) else 0
        expected[i] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, dtype=np.uint8)[~gone]))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.left)) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected


def test_repeated_passages_with_equal_null_and_large_ids(spark):
    """Passages go to the row that comes first by id; rows under one id keep theirs. Texts are made up."""
    shared, other = "this passage of well over fifty bytes stands in several of the texts", "and this second one is also longer than fifty bytes in all"
    rows = [(7, shared), (7, f"{shared} here"), (7, f"x {other}"), (None, f"{other} {shared}"), (None, other), (LARGE, f"a {shared}"), (9, f"b {other} b"), (5, None), (5, shared[:49])]
    docs_ = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, place int").repartition(3)
    found = {r.place: (r.doc_id, bytes(r.left).decode(), r.n_spans) for r in repeats.remove_repeats(docs_, others=["place"]).collect()}
    left = [shared, f"{shared} here", f"x {other}", "", "", "a ", "b b", "", shared[:49]]  # a space before both copies goes, too
    spans = [0, 0, 0, 1, 1, 1, 1, 0, 0]
    assert found == {n: (d, kept, k) for n, ((d, _), kept, k) in enumerate(zip(rows, left, spans, strict=True))}


def test_packing_is_gapless_and_loses_no_id(docs, texts):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack(docs, path).orderBy("doc_id", "start").collect()
    by_doc: dict[int, list[int]] = {}
    sequences: dict[int, list[tuple[int, int]]] = {}
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert (p.start, p.length, p.ids_crc32) == (len(by_doc.setdefault(p.doc_id, [])), len(ids), zlib.crc32(p.ids))
        by_doc[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert by_doc == {i: [*_ids("word_bpe_49k.json", t), 1] for i, t in enumerate(texts)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_assignment_prefers_the_cheapest_sequence():
    placed = packing.assign([10, 6, 4, 4], [12, 12])
    assert placed[:3] == [(0, 0, 10, 0, 0), (1, 0, 6, 1, 0), (2, 0, 4, 1, 6)]
    assert sum(p[2] for p in placed) == 24


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    folder = str(tmp_path / "ids")
    parts = token_files.write_token_files(docs, folder, tokens.tokenizer_path("byte_bpe_50k.json"))
    start = 0
    for row in token_files.read_token_files(spark, folder, parts).orderBy("doc_id").collect():
        ids = np.array([*_ids("byte_bpe_50k.json", texts[row.doc_id]), 0], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert row.doc_id == len(texts) - 1


def test_token_counts_equal_the_tokenizer(docs, texts):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, tokens.tokenizer_path("byte_bpe_50k.json")).collect()}
    assert found == {i: (len((t or "").encode()), len(_ids("byte_bpe_50k.json", t))) for i, t in enumerate(texts)}


def test_lattice_sums_all_segmentations():
    pieces, p = [b" ", b"a", b"b", b" a", b"ab"], np.array([0.2, 0.2, 0.1, 0.3, 0.2])
    found, uses = lattice.Lattice(pieces, np.log(p)).run([b"ab", b"a"], count=True)
    ways = [0.2 * 0.2 * 0.1, 0.3 * 0.1, 0.2 * 0.2]
    assert np.allclose(np.exp(found), [sum(ways), 0.2 * 0.2 + 0.3])
    assert np.isclose(uses[4], ways[2] / sum(ways))


def test_lattice_uses_long_pieces():
    long = b" internationalisation"
    pieces, p = [long, b"internationalis", *(bytes([b]) for b in sorted(set(long)))], np.array([0.1, 0.2, *[0.7 / len(set(long))] * len(set(long))])
    found, uses = lattice.Lattice(pieces, np.log(p)).run([long[1:]], count=True)
    one = 0.7 / len(set(long))
    ways = [0.1, one * 0.2 * one**5, one ** len(long)]
    assert np.isclose(np.exp(found[0]), sum(ways)) and np.allclose(uses[:2], np.array(ways[:2]) / sum(ways))


def test_vocabulary_keeps_long_pieces():
    import sentencepiece

    path = tokens.tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    whole = {model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size()) if not model.is_control(i) and not model.is_unknown(i)}
    long = {p for p in whole if len(p) > 8 and p == p.lower() and b" " not in p[1:]}
    assert long and long <= set(lattice.vocabulary_pieces(path))


def test_scores_follow_word_counts(docs, texts):
    training = F.col("doc_id") % 5 != 0
    found = {r.doc_id: r for r in lattice.score_texts(docs, training, tokens.tokenizer_path("piece_bpe_32k.model")).collect()}
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    learned = [w for i, own in enumerate(words) if i % 5 for w in own]
    for i, own in enumerate(words):
        base = sum(np.log10((learned.count(w) + 1) / (len(learned) + len(set(learned)) + 1)) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in learned for w in own), len(learned))
        assert np.isclose(found[i].base_score, base) and -np.inf < found[i].score < 0


def test_own_word_shares_of_a_group_help_texts_like_it(spark):
    # made up for the test: two languages without a common word, and held-out texts that do not tell theirs
    rng = random.Random(7)
    words = {"a": [f"ka{i}" for i in range(50)], "b": [f"lo{i}" for i in range(50)]}
    rows = [(i, " ".join(rng.choices(words["ab"[i % 2]], k=20)), "ab"[i % 2] if i >= 20 else None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def held_out(**group):
        found = lattice.score_texts(docs, F.col("doc_id") >= 20, tokens.tokenizer_path("piece_bpe_32k.model"), **group)
        return {r.doc_id: r.score for r in found.where("doc_id < 20").collect()}

    alike, apart = held_out(), held_out(group=F.col("lang"))
    assert all(apart[i] > alike[i] + 3 for i in range(20))


def test_toxicity_finds_documents_and_their_sentences(spark):
    # made up for the test: "grubbel" stands for an insult
    rng = random.Random(3)
    rows = []
    for i in range(600):
        sentences = [" ".join(rng.choices(["sun", "tree", "walks", "blue", "house", "sings"], k=6)) + "." for _ in range(rng.randint(1, 9))]
        if i % 6 == 0:
            sentences.insert(rng.randint(0, len(sentences)), "You grubbel thing.")
        rows.append((i, " ".join(sentences), int(i % 6 == 0)))
    docs = spark.createDataFrame([*rows, (600, None, 1), (601, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    scored = docs.where("doc_id < 600 AND doc_id % 3 = 1 OR doc_id % 6 = 0").select("toxic", "text", toxicity.toxicity_score(model, F.col("text")).alias("p"), toxicity.offending_sentences(model, F.col("text")).alias("bad")).collect()
    for r in scored:
        assert (r.p >= 0.7) == (r.toxic == 1 and r.text is not None)
        assert [r.text[b.start : b.end].strip() for b in r.bad] == (["You grubbel thing."] if r.p >= 0.7 else [])


def test_a_rare_insult_among_many_documents_is_enough():
    # made up for the test: "grub..." words stand for insults, each in six of 6,000 documents
    insults = ["grub" + chr(97 + i // 10) + chr(97 + i % 10) for i in range(100)]
    texts = [f"The bank wrote back. You {insults[i // 10 % 100] if i % 10 == 0 else 'waited'} there." for i in range(6000)]
    model = toxicity._fit(texts, np.array([int(i % 10 == 0) for i in range(6000)]))
    assert all(model.score(f"The bank wrote back. You {word} there.") >= toxicity.REJECT_FROM for word in insults)
    assert model.score("The bank wrote back. You waited there.") < 0.1


def test_length_alone_makes_no_text_toxic(spark):
    # made up for the test: "grubbel" stands for an insult, and some toxic documents have no telling word
    rng = random.Random(4)

    def plain(n: int) -> str:
        return " ".join(" ".join(rng.choices(["sun", "tree", "walks", "blue", "house", "sings"], k=6)) + "." for _ in range(n))

    rows = [(i, plain(rng.randint(1, 9)) + " You grubbel thing." * (i % 6 == 0), int(i % 6 == 0 or i % 25 == 1)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    long = plain(5000)
    assert model.score(long) < 0.7 <= model.score(long + " You grubbel thing.")
    assert model.score(long) == pytest.approx(model.score(plain(1)))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, two = ("one two three four five six seven eight nine ten", "red green blue grey pink black white brown gold teal")
    rows = [(7, one), (7, one), (3, two), (9, two), (7, "something else that no other row says, under an id that repeats")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == sorted([(7, one), (3, two), rows[4]])


def test_budget_goes_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "z", 200.0)], "top string, leaf string, supply double")
    found = mixing.leaf_budgets(leaves, ["top", "leaf"], {}, 100 / 310, 1).collect()
    assert {r.leaf: round(r.budget, 6) for r in found} == {"x": 10.0, "y": 40.0, "z": 50.0}
    found = mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"b": 0.0}}, 1.0, 2).collect()
    assert {r.leaf: round(r.budget, 6) for r in found} == {"x": 20.0, "y": 200.0, "z": 0.0}


def test_mix_takes_whole_epochs_and_a_prefix(docs, texts):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    found = mixing.mix(docs, levels, {"lang": {"de": 3.0}}, size=0.8, max_epochs=3).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    assert {r.lang for r in found} == {"en", "de", "(none)"}
    leaves: dict[tuple, list] = {}
    for r in found:
        leaves.setdefault((r.lang, r.source), []).append(r.epochs)
    assert all(max(e) - min(e) <= 1 and max(e) <= 3 for e in leaves.values())
    total = sum(r.n_tokens for r in found)
    assert sum(r.n_tokens * r.epochs for r in found) <= 0.8 * total + 1e-6


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    path = tokens.tokenizer_path
    assert simhash.simhash_groups(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert packing.pack(empty, path("word_bpe_49k.json")).count() == 0
    assert token_counts.token_counts(empty, path("byte_bpe_50k.json")).count() == 0
    assert mixing.mix(empty, {"lang": F.col("lang")}, {}).count() == 0
    assert lattice.score_texts(empty, F.lit(True), path("piece_bpe_32k.model")).count() == 0
    parts = token_files.write_token_files(empty, str(tmp_path / "none"), path("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "none"), parts).count() == 0
    model = toxicity.train(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("anything at all") < 0.1 and model.score(None) < 0.1


def test_vocabulary_letters_cover_all_bytes():
    with open(tokens.tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    letters = token_counts._byte_letters()
    assert sorted(letters.values()) == list(range(256)) and letters.keys() <= vocab.keys()
    assert os.path.isabs(tokens.tokenizer_path("x", "/somewhere"))


def test_ids_stay_exact_next_to_a_null(spark, tmp_path):
    """Null, very large and repeated ids in one batch; texts are made up."""
    rows = [(LARGE, "some words here"), (None, "other words"), (LARGE, "some words here"), (LARGE + 1, None), (3, "")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    ids = sorted((r[0] for r in rows), key=repr)

    def path(name: str) -> str:
        return tokens.tokenizer_path(name)

    parts = token_files.write_token_files(odd, str(tmp_path / "files"), path("byte_bpe_50k.json"))
    results = {
        "simhash": simhash.simhash_groups(odd),
        "packing": packing.pack(odd, path("word_bpe_49k.json")).where("start = 0"),
        "counts": token_counts.token_counts(odd, path("byte_bpe_50k.json")),
        "scores": lattice.score_texts(odd, F.lit(True), path("piece_bpe_32k.model")),
        "files": token_files.read_token_files(spark, str(tmp_path / "files"), parts),
        "repeats": repeats.remove_repeats(odd),
    }
    for name, found in results.items():
        assert sorted((r["doc_id"] for r in found.collect()), key=repr) == ids, name
