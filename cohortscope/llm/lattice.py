"""Language-model scores from a subword lattice: a word's probability is the sum over all ways to build it from pieces.

The pieces come from an existing vocabulary; their scores start from its order and are fitted to the
corpus by expectation-maximisation over the distinct words of the training texts. A word seen in
training is also a piece of its own. Its probability is its discounted share of the tokens plus the
discounts' mass times the lattice's probability, so unseen words get a sensible share and all add up to 1.

Texts repeat their own words: a document draws each token from these probabilities, weighted as
``CONCENTRATION`` tokens, together with the tokens that it has drawn before. The order of tokens cancels
out, so a text's probability follows from its word counts.

Training texts may come in groups, such as languages. A text is then a mixture: it belongs to one group,
nobody knows which, and all groups' probabilities are added up by their share of the training texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.components import kept

ROUNDS = 3
DISCOUNT = 0.75
#: Words that make up at least one in this many tokens are sent to every task, so never more than this many.
FREQUENT = 1_000_000
CONCENTRATION = 1000.0
#: Texts whose words a task holds at once, and cells of the tables in which it adds up words' segmentations.
TEXTS, LATTICE_CELLS = 500, 800_000
#: Groups of training texts with word shares of their own; smaller groups share the last.
MOST_GROUPS = 8
SPACE, END = b" ", b""


def vocabulary_pieces(path: str) -> list[bytes]:
    """Lower-case pieces of a sentencepiece model in its order, a word's start marked by a space, then every single byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in usual]
    fit = [p for p in pieces if p and p == p.lower() and SPACE not in p[1:]]
    return list(dict.fromkeys([*fit, *(bytes([b]) for b in range(256))]))


class Lattice:
    """Forward and backward sums over the segmentations of many words at once."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.log_p = log_p
        # Beginnings of pieces by length. One is known by the place of itself without its last byte, and that byte.
        self.codes, self.ids = [], []
        of, places = {p: i for i, p in enumerate(pieces)}, {b"": 0}
        for n in range(1, max(map(len, pieces), default=0) + 1):
            begun = sorted({p[:n] for p in pieces if len(p) >= n})
            self.codes.append(np.array([places[p[:-1]] << 8 | p[-1] for p in begun], dtype=np.int64))
            self.ids.append(np.array([of.get(p, len(pieces)) for p in begun], dtype=np.int64))
            places = {p: i for i, p in enumerate(begun)}
        self.scores = np.append(log_p, -np.inf)  # the last entry stands for "no such piece"

    def _arcs(self, block: np.ndarray) -> np.ndarray:
        """Piece ids by word, end position and length; ``len(log_p)`` where there is none."""
        words, n = block.shape
        word, start = (x.ravel() for x in np.indices((words, n)))
        place, found = np.zeros(words * n, dtype=np.int64), []
        for k, (codes, ids) in enumerate(zip(self.codes[:n], self.ids, strict=False)):
            inside = start + k < n
            word, start, place = word[inside], start[inside], place[inside]
            code = place << 8 | block[word, start + k]
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            begun = codes[place] == code
            word, start, place = word[begun], start[begun], place[begun]
            if not len(word):
                break
            found.append((word, start + k + 1, ids[place]))
        arcs = np.full((words, n + 1, max(len(found), 1)), len(self.log_p), dtype=np.int64)
        for k, (word, end, piece) in enumerate(found):
            arcs[word, end, k] = piece
        return arcs

    def _sums(self, scores: np.ndarray) -> np.ndarray:
        """Log-probability of each prefix."""
        words, ends, longest = scores.shape
        alpha = np.full((words, ends + longest), -np.inf)  # shifted, so that a piece may reach before the start
        alpha[:, longest - 1] = 0.0
        for end in range(1, ends):
            paths = alpha[:, end - 1 : end + longest - 1][:, ::-1] + scores[:, end]
            top = np.maximum(paths.max(axis=1), -1e300)
            alpha[:, end + longest - 1] = top + np.log(np.exp(paths - top[:, None]).sum(axis=1))
        return alpha[:, longest - 1 : ends + longest - 1]

    def run(self, words: list[bytes], count: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of each word and, if asked for, the expected uses of each piece over all of them."""
        result, uses = np.zeros(len(words)), np.zeros(len(self.log_p) + 1)
        lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
            n = int(lengths[own[0]])
            step = max(1, LATTICE_CELLS // (n * max(8, min(n, len(self.codes)))))
            for at in range(0, len(own), step):
                part = own[at : at + step]
                block = np.frombuffer(b"".join(SPACE + words[i] for i in part), dtype=np.uint8).reshape(len(part), n)
                arcs = self._arcs(block)
                scores = self.scores[arcs]
                alpha = self._sums(scores)
                result[part] = alpha[:, -1]
                if count:
                    # pieces by start instead of end, read backwards, turn the same sums into suffix sums
                    turned = np.full_like(scores, -np.inf)
                    for k in range(arcs.shape[2]):
                        turned[:, k + 1 :, k] = scores[:, k + 1 :, k][:, ::-1]
                    beta = self._sums(turned)[:, ::-1]
                    for k in range(arcs.shape[2]):
                        share = np.exp(alpha[:, : n - k] + scores[:, k + 1 :, k] + beta[:, k + 1 :] - alpha[:, -1:])
                        uses += np.bincount(arcs[:, k + 1 :, k].ravel(), np.nan_to_num(share).ravel(), len(uses))
        return result, uses[:-1]


def _words(text: bytes | None) -> Counter:
    """Tokens of a text: its words in lower case (A-Z only), and one end."""
    found = Counter((text or b"").lower().split())
    found[END] = 1
    return found


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from seven steps further up."""
    y = x + 7
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6))


def _again(score: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Log10 weight of drawing words ``times`` times, from the log10 of their probabilities."""
    result, repeated = score + math.log10(CONCENTRATION), times > 1
    weight = CONCENTRATION * 10 ** score[repeated]
    result[repeated] += (_log_gamma(weight + times[repeated]) - _log_gamma(weight + 1)) / math.log(10)
    return result


def _again_column(score: Column, times: Column) -> Column:
    """:func:`_again` as a column expression."""
    weight = CONCENTRATION * F.pow(F.lit(10.0), score)
    more = F.when(times > 1, F.sequence(F.lit(1).cast("long"), times - 1)).otherwise(F.array().cast("array<long>"))
    return score + math.log10(CONCENTRATION) + F.aggregate(more, F.lit(0.0), lambda total, j: total + F.log10(weight + j))


def _numbered(docs: DataFrame, training: Column, group: Column) -> tuple[Column, int]:
    """A number from 0 for each document's group, and how many there are; the smallest groups share the last."""
    name = F.coalesce(group.cast("string"), F.lit(""))
    sizes = docs.where(training).groupBy(name.alias("name")).count()
    names = [r["name"] for r in sizes.orderBy(F.desc("count"), "name").limit(MOST_GROUPS).collect()]
    number = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), name)
    return F.when(number > 0, number - 1).otherwise(max(len(names) - 1, 0)).cast("int"), max(len(names), 1)


def _word_counts(docs: DataFrame, training: Column, group: Column, groups: int) -> DataFrame:
    """Every distinct token with ``c``, its count in the training texts (0 if only others have it), and ``c0``, ``c1``... by group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: list[Counter] = [Counter() for _ in range(groups)]

        def flush() -> Iterator[pd.DataFrame]:
            for g, own in enumerate(counts):
                yield pd.DataFrame({"word": list(own), "g": g, "n": list(own.values())})
                own.clear()

        for b in batches:
            for text, learn, g in zip(b["text"], b["learn"], b["g"], strict=True):
                words = _words(text)
                counts[g].update(words if learn else dict.fromkeys(words, 0))
                if sum(map(len, counts)) > 500_000:
                    yield from flush()
        yield from flush()

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), training.alias("learn"), group.alias("g"))
    by_group = [F.sum(F.when(F.col("g") == g, F.col("n")).otherwise(0)).alias(f"c{g}") for g in range(groups)]
    return texts.mapInPandas(run, "word binary, g int, n long").groupBy("word").agg(F.sum("n").alias("c"), *by_group)


def fit_pieces(words: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> np.ndarray:
    """Log-probabilities of the pieces, fitted to each distinct ``word`` once; only sums per piece reach the driver."""
    p = 1.0 / np.arange(10, len(pieces) + 10)
    log_p = np.log(p / p.sum())
    for _ in range(rounds):
        lattice = Lattice(pieces, log_p)

        def run(batches: Iterator[pd.DataFrame], lattice: Lattice = lattice) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(lattice.log_p))
            for b in batches:
                total += lattice.run(b["word"].tolist(), count=True)[1]
            yield pd.DataFrame({"piece": np.arange(len(total)), "n": total})

        uses = words.select("word").mapInPandas(run, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        n = np.full(len(pieces), 0.01)
        n[uses["piece"].to_numpy()] += uses["n"].to_numpy()
        log_p = np.log(n / n.sum())
    return log_p


def score_texts(docs: DataFrame, training: Column, vocabulary: str, group: Column | None = None) -> DataFrame:
    """Log10 probability of every whole text under the lattice model and under plain word shares.

    ``training`` tells which rows to learn from, and ``group`` which of them are alike, such as those of
    one language. Each group has word shares of its own, which fall back on those of all texts. A text's
    probability is the sum over all groups, so its own group is never looked at when it is scored.

    Returns a row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word shares) and ``score``. Null and empty texts consist of
    one end; an empty table gives an empty result; without training texts every word is scored by its
    pieces alone. Null groups are one group; those beyond the ``MOST_GROUPS`` largest join the last of these.

    Frequent words, whose number is bounded by their share, are scored where the texts are read. The
    others meet their counts in a join.
    """
    number, groups = _numbered(docs, training, F.lit("") if group is None else group)
    counts = kept(_word_counts(docs, training, number, groups))
    each = range(groups)
    is_word = F.col("word") != END
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("c", *(f"c{g}" for g in each))]
    kinds = [F.count(F.when(F.col(c) > 0, 1)) for c in ("c", *(f"c{g}" for g in each))]
    ends = [F.coalesce(F.sum(F.when(~is_word, F.col(f"c{g}"))), F.lit(0)) for g in each]
    found = counts.agg(F.count(F.when((F.col("c") > 0) & is_word, 1)), *sums, *kinds, *ends).first()
    types, total, distinct = found[0], found[1], found[groups + 2]
    group_total, group_types = np.array(found[2 : groups + 2], dtype=float), np.array(found[groups + 3 : 2 * groups + 3], dtype=float)
    prior = np.array(found[2 * groups + 3 :], dtype=float) + 1 / groups
    prior = np.log10(prior / prior.sum())
    pieces = vocabulary_pieces(vocabulary)
    lattice = Lattice(pieces, fit_pieces(counts.where((F.col("c") > 0) & is_word), pieces))
    spare = np.log(DISCOUNT * types / total if types else 0.5)
    group_spare = np.where(group_total > 0, DISCOUNT * group_types / np.maximum(group_total, 1), 1.0)

    def run_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            c = b["c"].to_numpy(dtype=np.float64)
            ends = (b["word"] == END).to_numpy()
            built = np.where(ends, -np.inf, spare + lattice.run(b["word"].tolist())[0])
            with np.errstate(divide="ignore"):
                own = np.log(np.where(ends, np.maximum(c, 0.5), np.maximum(c - DISCOUNT, 0)) / max(total, 1))
                general = np.logaddexp(own, built)
                out = {"word": b["word"], "c": b["c"], "base": np.log10((c + 1) / (total + distinct + 1))}
                for g in each:
                    share = np.log(np.maximum(b[f"c{g}"].to_numpy() - DISCOUNT, 0) / max(group_total[g], 1))
                    out[f"s{g}"] = np.logaddexp(share, np.log(group_spare[g]) + general) / np.log(10)
            yield pd.DataFrame(out)

    scores = [f"s{g}" for g in each]
    values = kept(counts.mapInPandas(run_scores, "word binary, c long, base double, " + ", ".join(f"{s} double" for s in scores)))
    often = values.where(F.col("c") * FREQUENT >= max(total, 1)).toPandas()
    places = {word: i for i, word in enumerate(often["word"])}
    common = docs.sparkSession.sparkContext.broadcast((places, often["base"].to_numpy(), often["c"].to_numpy() > 0, often[scores].to_numpy()))
    parts_of = ["doc_id", "row", "word", "times", "n", "seen", "base0", *(f"p{g}" for g in each)]

    def run_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (known, bases, learned, table), row = common.value, TaskContext.get().partitionId() << 40
        for b in (b.iloc[at : at + TEXTS] for b in batches for at in range(0, len(b), TEXTS)):
            rare, at, times, owner, sizes = [], [], [], [], []
            for i, text in enumerate(b["text"]):
                words = _words(text)
                sizes.append(words.total())
                for word, n in words.items():
                    place = known.get(word)
                    if place is None:
                        rare.append((None, row + i, word, n))
                    else:
                        at.append(place)
                        times.append(n)
                        owner.append(i)
            at, owner, times, sizes = (np.array(x, dtype=np.int64) for x in (at, owner, times, sizes))
            # no word holds byte 255, so these keys meet nothing and spread the rows
            whole = {"doc_id": b["doc_id"].to_numpy(), "row": row + np.arange(len(b)), "word": [b"\xff%d" % (row + i) for i in range(len(b))], "times": 0, "n": sizes}
            whole["seen"] = np.bincount(owner, times * learned[at], len(b)).astype(np.int64)
            whole["base0"] = np.bincount(owner, times * bases[at], len(b))
            drawn = (_log_gamma(CONCENTRATION + sizes) - math.lgamma(CONCENTRATION)) / math.log(10)
            for g in each:
                whole[f"p{g}"] = np.bincount(owner, _again(table[at, g], times), len(b)) - drawn
            yield pd.DataFrame(whole)
            yield pd.DataFrame(rare, columns=parts_of[:4]).reindex(columns=parts_of, fill_value=0).astype({"doc_id": object})
            row += len(b)

    # ids travel as text, as pandas would round large ones next to a null
    texts = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = texts.mapInPandas(run_texts, "doc_id string, row long, word binary, times long, n long, seen long, base0 double, " + ", ".join(f"p{g} double" for g in each))
    met = parts.join(values, "word", "left")
    base = F.coalesce(F.col("times") * F.col("base"), F.lit(0.0))
    sums = met.groupBy("row").agg(
        F.max("doc_id").cast("long").alias("doc_id"),  # only a text's first row names it
        F.sum("n").alias("n_tokens"),
        F.sum(F.col("seen") + F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base0") + base).alias("base_score"),
        *[F.sum(F.col(f"p{g}") + F.coalesce(_again_column(F.col(f"s{g}"), F.col("times")), F.lit(0.0))).alias(f"p{g}") for g in each],
    )
    by_group = F.array(*[F.col(f"p{g}") + float(prior[g]) for g in each])
    top = F.array_max(by_group)
    score = top + F.log10(F.aggregate(by_group, F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - top)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", score.alias("score"))
