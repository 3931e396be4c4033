"""Licence scan on small texts."""

from __future__ import annotations

import textwrap

from catalog_analytics.llm import licences


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {(r.doc_id, r.line_no): (r.licence, round(r.dice, 3)) for r in licences.scan(docs).collect()}


def test_notices_are_found_by_line(spark):
    found = scan(spark, ["Some prose.\nreleased UNDER the  MIT License!\nMore prose.", "Licensed under the Apache License, Version 2.0.", None, "", "prose only"])
    assert found == {(0, 2): ("MIT notice", 1.0), (1, 1): ("Apache-2.0 notice", 1.0)}


def test_a_broken_text_is_found_whole(spark):
    words = licences.TEMPLATES["MIT permission"].split()
    text = "\n".join(" ".join(words[k : k + 9]) for k in range(0, len(words), 9))
    assert scan(spark, [text]) == {(0, 0): ("MIT permission", 1.0)}


def test_every_template_finds_itself_and_long_texts_are_cheap(spark):
    names = sorted(licences.TEMPLATES)
    found = scan(spark, [licences.TEMPLATES[name] for name in names] + ["plain words again " * 50_000])
    assert {key: value[0] for key, value in found.items()} == {(k, 1): name for k, name in enumerate(names)}


def test_dice_below_the_threshold_is_no_match(spark):
    # Six template bigrams, of which the line shares three of its six: 2 * 3 / 12.
    assert scan(spark, ["released under the mit of old times"]) == {}


def test_notices_within_longer_lines_and_texts(spark):
    mit = "\n".join(textwrap.wrap(licences.TEMPLATES["MIT text"], 70))
    wrapped = "\n".join(textwrap.wrap(licences.TEMPLATES["GPL header"], 60))
    found = scan(spark, [
        "Copyright (c) 2020 Example Inc. All rights reserved.",
        f"MIT License\n\nCopyright (c) 2020 Example Inc.\n\n{mit}",
        "#!/bin/sh\n# Copies the files of a day.\n" + textwrap.indent(wrapped, "# ") + "\nset -e\n" + "cp from to\n" * 300,
    ])
    assert found == {(0, 1): ("All rights reserved", 1.0), (1, 0): ("MIT text", 1.0), (2, 0): ("GPL header", 1.0)}


def test_a_line_may_name_several_licences(spark):
    docs = spark.createDataFrame([(1, "Code: released under the MIT License. Texts: licensed under CC BY 4.0. All rights reserved.")], "doc_id int, text string")
    assert {row.licence for row in licences.scan(docs).collect()} == {"MIT notice", "CC-BY-4.0 notice", "All rights reserved"}
