"""Quality rules: a threshold table compiled into one Spark projection.

Every rule bounds one measure of a text. Measures are built-in column functions
over the text's words and lines, so judging a table is a single scan without a
shuffle and without user functions.

Null and empty texts have no words: all counts are 0, all ratios are 0, and the
length rule rejects them. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the be to of and that have with is in for it was on are as by this "
    "der die das und ist nicht mit von zu den ein eine auf für im dem sich "
    "le la les de des et est que un une dans pour pas sur au en qui "
    "el los las y del se por con una no su para al lo como"
).split()


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; an open side is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("word_length", "mean_word_length", low=2, high=15),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.02),
    Rule("repeated_words", "repeat_word_ratio", high=0.5),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
    Rule("bullet_lines", "bullet_line_ratio", high=0.9),
    Rule("ellipsis_lines", "ellipsis_line_ratio", high=0.3),
)


def _repeated_window_words(hashes: Column) -> Column:
    """Number of words inside three-word windows that occur more than once.

    ``hashes`` holds one 64-bit hash per window. Windows are sorted with their
    places, so equal ones are neighbours; the places then cover three words each.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(found: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(found, j)["h"] == x["h"], F.lit(False))
        repeated = F.filter(found, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    # The one-element array binds the sorted windows to a name, so they are sorted once.
    places = F.get(F.transform(F.array(placed), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), places).otherwise(0)


def judge(
    docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """One row per input row: ``row`` (all its columns), the measures, ``failed`` and ``kept``.

    ``failed`` lists the names of the broken rules in table order; ``kept`` is true
    if there are none. Input columns stay inside ``row``, so any names are allowed.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = lambda line: F.length(F.trim(F.translate(line, "\t\r\x0b\x0c", "    "))) > 0
    starts = lambda line, marks: F.substring(F.ltrim(line), 1, 1).isin(*marks)
    stops = sorted({form for word in stop_words for form in (word, word.capitalize())})
    split = docs.select(
        F.struct("*").alias("row"),
        F.filter(F.split(text, SPACES), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    words, lines = F.col("words"), F.col("lines")
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    counted = split.select(
        "row",
        "n_symbols",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.size(F.filter(words, lambda w: w.isin(*stops))).cast("long").alias("n_stop_words"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(lines, lambda x: starts(x, "-•*"))).cast("long").alias("n_bullet_lines"),
        F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))).cast("long").alias("n_ellipsis_lines"),
        F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    measured = counted.withColumn("n_repeat_words", _repeated_window_words(F.col("windows")).cast("long")).drop("windows")
    measured = measured.select(
        "*",
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "n_words").alias("symbol_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeat_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        ratio("n_bullet_lines", "n_lines").alias("bullet_line_ratio"),
        ratio("n_ellipsis_lines", "n_lines").alias("ellipsis_line_ratio"),
    )
    broken = [F.when(~_within(rule), F.lit(rule.name)) for rule in rules]
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    judged = measured.withColumn("failed", failed).withColumn("kept", F.size("failed") == 0)
    # Generating each row once more keeps later filters from being pushed down, where they would repeat all measures.
    return judged.select(F.inline(F.array(F.struct("*"))))


def _within(rule: Rule) -> Column:
    value, inside = F.col(rule.measure), F.lit(True)
    if rule.low is not None:
        inside = inside & (value >= rule.low)
    if rule.high is not None:
        inside = inside & (value <= rule.high)
    return inside


def keep_good(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with their columns unchanged."""
    return judge(docs, text_col, rules).filter("kept").select("row.*")
