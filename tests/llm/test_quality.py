"""Quality rules against plain Python, on rows built here."""

from __future__ import annotations

import random
import re
from collections import Counter

from catalog_analytics.llm import quality

PROSE = "the old man went to the sea and with him went the dog that he had found in the hills "


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["a", "b", "c", "#tag", "d...", "é", "x|y"]
    mixed = ["".join(rng.choice(words) + rng.choice([" ", "\n", "\t", "\x0b", "  "]) for _ in range(rng.randrange(200))) for _ in range(60)]
    return [None, "", " \n\t ", "one", "a b a b a b", "x\nx\n\n \nx", "a b c", PROSE * 3000, *mixed, mixed[0]]


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_python(spark):
    rows = list(enumerate(texts()))
    judged = quality.judge(spark.createDataFrame(rows, "n_words int, text string"))  # an input column named like a measure
    found = {r["row"]["n_words"]: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged.collect()}
    assert found == {k: expected(text) for k, text in rows}


def test_good_prose_stays_and_junk_goes(spark):
    rng = random.Random(5)
    good = " ".join(rng.choice(PROSE.split()) + "abcdefgh"[rng.randrange(8)] * (k % 3 == 0) for k in range(300))
    junk = [None, "", "too short", " ".join(f"{w}###" for w in good.split()), good.upper(), "word " * 100]
    docs = spark.createDataFrame([(0, good, "x"), *[(k + 1, text, "x") for k, text in enumerate(junk)]], "id int, text string, kept string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [row.id for row in kept.collect()] == [0]


def test_empty_table(spark):
    assert quality.keep_good(spark.createDataFrame([], "text string")).count() == 0
