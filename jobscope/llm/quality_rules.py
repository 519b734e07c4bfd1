"""Text quality rules: one table of thresholds compiled into one Spark projection.

Every measure is a built-in Spark expression over the text of a row, so the rules
run inside the scan of the table: no user functions, no shuffle, and the cost of a
row depends on its own length only.

Words are runs of characters other than ASCII white space.  A missing text has no
words, fails the minimum length and is rejected; missing values in other columns and
columns with the names used here do not matter (see ``with_quality``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

#: Frequent function words of English, Spanish, French and German.
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "with",
              "de", "la", "el", "que", "y", "en", "los", "las", "por", "con",
              "le", "les", "des", "et", "est", "une", "un", "pour", "dans", "du",
              "der", "die", "das", "und", "ist", "von", "den", "ein", "eine", "mit")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_stop_words", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """``low <= measure / per <= high``; without ``per`` the measure itself is compared.
    The rule holds for texts whose divisor is zero."""

    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


#: A text must pass these to be worth any further look.
BASE_RULES = (Rule("n_words", low=20), Rule("n_repeat_words", per="n_words", high=0.30))

#: Limits of running prose: word length, symbols, shouting, repeated lines, function words.
DEFAULT_RULES = (
    Rule("word_chars", per="n_words", low=2.0, high=15.0),
    Rule("n_symbols", per="n_words", high=0.25),
    Rule("n_capitals", per="word_chars", high=0.40),
    Rule("n_dup_lines", per="n_lines", high=0.50),
    Rule("n_stop_words", per="n_words", low=0.02),
)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column already."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside a run of ``window`` words that occurs twice or more in the text.

    Runs are compared by a 64-bit hash.  Only texts with equal hashes go on to order
    them and measure what the equal runs cover."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(
            F.lit(window), F.coalesce(s - F.get(starts, k - 1), F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def equal_starts(order: Column) -> Column:
        same = F.transform(order, lambda x, k: F.when(
            (x["h"] == F.get(order, k - 1)["h"]) | (x["h"] == F.get(order, k + 1)["h"]), x["i"]))
        return F.array_sort(F.array_compact(same))

    def measure(h: Column) -> Column:
        order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            bound(bound(order, equal_starts), covered))

    return F.when(F.size(words) < window, 0).otherwise(bound(hashes, measure))


def measures(text: Column) -> Column:
    """A struct of all ``MEASURES`` of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE)) != "")

    def of_words(words: Column) -> Column:
        stops = F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))
        return F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated"),
                        F.size(stops).alias("stops"))

    def of_lines(kept: Column) -> Column:
        return F.struct(F.size(kept).alias("n"), F.size(F.array_distinct(kept)).alias("distinct"))

    def pack(w: Column) -> Column:
        return bound(bound(lines, of_lines), lambda ln: F.struct(*[
            value.cast("long").alias(name) for name, value in {
                "n_words": w["n"], "word_chars": F.char_length(F.translate(text, WHITE, "")),
                "n_symbols": count_of(text, SYMBOLS), "n_lines": ln["n"],
                "n_dup_lines": ln["n"] - ln["distinct"], "n_repeat_words": w["repeated"],
                "n_stop_words": w["stops"], "n_capitals": count_of(text, CAPITALS)}.items()]))

    return bound(bound(split_words(text), of_words), pack)


def passes(rules: tuple[Rule, ...], value: Callable[[str], Column]) -> Column:
    """The rules as one condition; ``value`` gives the column of a measure."""
    verdict = F.lit(True)
    for rule in rules:
        amount, per = value(rule.measure), value(rule.per) if rule.per else F.lit(1)
        if rule.low is not None:
            verdict = verdict & (amount >= rule.low * per)
        if rule.high is not None:
            verdict = verdict & (amount <= rule.high * per)
    return verdict


def with_quality(docs: DataFrame, text: str = "text", out: str = "quality",
                 rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Add the struct column ``out``: every measure, ``base_failed`` and ``kept``.

    All other columns stay as they are; a column that is already called ``out`` is replaced."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != out]
    # The one-element generator keeps the measures from being computed once per use.
    found = docs.select(*rest, F.explode(F.array(measures(F.col(f"`{text}`")))).alias(out))

    def value(name: str) -> Column:
        return F.col(f"`{out}`")[name]

    base = passes(BASE_RULES, value)
    return found.withColumn(out, F.struct(*[value(m).alias(m) for m in MEASURES],
                                          (~base).alias("base_failed"),
                                          (base & passes(rules, value)).alias("kept")))
