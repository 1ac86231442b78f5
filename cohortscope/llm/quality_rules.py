"""Rules that keep readable prose, stated as a table of thresholds and compiled into Spark expressions.

All measures are column expressions over the whole text, so nothing leaves the JVM. Repeated windows are
found by sorting a text's own windows, which keeps very long texts cheap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
#: Percent of words that may lie in repeated three-word windows.
MOST_REPEATED = 50

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it was on as with be by are this at from or an not have but which you his they were "
    "der die und den von das zu mit sich des auf für ist nicht im dem eine ein als auch es an werden aus er hat dass "
    "de la le et les en un du une que pour est par dans qui pas sur au avec ce il ne plus se sont "
    "el y los del las por su con no para al lo como más pero sus o este sí porque esta entre"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` lies between the two limits, each of which may be absent."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


#: Widely used limits for web text. Shares are of words or of lines that hold a word.
RULES = (
    Rule("mean_word_length", 3, 10),
    Rule("symbols_per_word", at_most=0.1),
    Rule("lettered_words", at_least=0.8),
    Rule("stop_words", at_least=0.06),
    Rule("repeated_lines", at_most=0.3),
    Rule("unfinished_lines", at_most=0.3),
    Rule("bullet_lines", at_most=0.9),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice among ``words``.

    Windows are compared by 64-bit hashes.
    """
    windows = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def places(s: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            return (x["h"] == F.get(s, i + 1)["h"]) | (x["h"] == F.get(s, i - 1)["h"])

        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(again(x, i), F.lit(False))), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        reach = F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x)

    full = F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _with(_with(F.sort_array(full), places), covered)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules are stated in; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"), worded.alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace("text", SPACES, "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(words),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        "n_lettered": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))),
        "n_unfinished": F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)[\x20\x09-\x0D]*$"))),
        "n_bullets": F.size(F.filter(lines, lambda x: x.rlike(r"^[\x20\x09-\x0D]*[-*•]"))),
    }
    return split.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


def shares() -> dict[str, Column]:
    """What each measure of a rule means, in terms of the counts of :func:`measured`."""
    by_word = {"mean_word_length": "word_chars", "symbols_per_word": "n_symbols", "lettered_words": "n_lettered", "stop_words": "n_stop_words"}
    by_line = {"repeated_lines": "n_dup_lines", "unfinished_lines": "n_unfinished", "bullet_lines": "n_bullets"}
    return {m: F.try_divide(F.col(c), F.col("n_words")) for m, c in by_word.items()} | {
        m: F.try_divide(F.col(c), F.col("n_lines")) for m, c in by_line.items()
    }


def broken(rules: tuple[Rule, ...]) -> Column:
    """The measures whose rule a text breaks, as an array of names."""
    known, names = shares(), []
    for r in rules:
        limits = [known[r.measure] < r.at_least] if r.at_least is not None else []
        limits += [known[r.measure] > r.at_most] if r.at_most is not None else []
        names.append(F.when(reduce(Column.__or__, limits), F.lit(r.measure)))
    return F.array_compact(F.array(*names))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every whole text and decide whether it is worth keeping.

    Words are runs of characters other than spaces, tabs and line breaks. Returns per row its ``doc_id``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows found again in the text), ``base_failed`` (under 50 words,
    or more than half of them repeated), ``kept`` and ``broken_rules``.

    Null and empty texts have no words and are not kept. A value on a limit passes. Repeated rows and null
    ids are judged like any other, other columns are ignored, and an empty table gives an empty result.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured(docs).select("*", failed.alias("base_failed"), broken(rules).alias("broken_rules"))
    kept = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "broken_rules"
    )
