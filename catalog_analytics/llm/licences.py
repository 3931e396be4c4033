"""Licence scan: windows of a text's words compared with licence templates.

Text and templates are normalised to lower-case words. Their similarity is the
Dice coefficient of their sets of word pairs, ``2 * shared / (a + b)``. A window as
long as a template is laid wherever one of the template's rare pairs stands in the
text, so that both have the pair at the same place. Each template has so many rare
pairs that no match can lack them all; texts without any are not looked at further.
Templates that are too long for a line to reach the least coefficient are left out by size.

The scan is a projection: no shuffle, no user functions. Null and empty texts have no
pairs and never match. Of matches at one place the one that shares most pairs counts.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _full_texts() -> dict[str, str]:
    """The complete licences in ``licence_texts``, each as one line."""
    texts = (file for file in files(__package__).joinpath("licence_texts").iterdir() if file.name.endswith(".txt"))
    return {f"{file.name.removesuffix('.txt')} text": " ".join(file.read_text("utf-8").split()) for file in texts}


#: Notices by which texts name their licence, and licence texts in part and in full.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT notice": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD permission": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version."
    ),
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version."
    ),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 sentence": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "All rights reserved": "All rights reserved.",
    **_full_texts(),
}
MIN_DICE = 0.8
_TEMPLATE_TYPE = "array<struct<licence:string,length:int,size:int,pairs:array<string>,fewest:int,rare:array<string>,places:array<int>,least:int>>"


def _describe(licence: str, text: str, min_dice: float) -> dict | None:
    """A template's word pairs and the rare ones among them, of which every match has ``least``."""
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    if not pairs:
        return None
    counts = Counter(pairs)
    fewest = max(1, math.ceil(min_dice * len(counts) / (2 - min_dice) - 1e-9))  # shared pairs of any match
    least = min(1 + len(counts) // 20, fewest)
    rare = sorted(counts, key=lambda pair: (counts[pair], -len(pair), pair))[: len(counts) - fewest + least]
    return {
        "licence": licence, "length": len(pairs), "size": len(counts), "pairs": sorted(counts),
        "fewest": fewest, "rare": rare, "places": [pairs.index(pair) for pair in rare], "least": least,
    }


def _pairs(words: str) -> Column:
    """Each word of a column with the next one."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1))
    )


def scan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """One row per line and licence found in it: ``id_col, line_no, licence, dice``.

    Lines count from 1. Line 0 has what runs over several lines.
    """
    table = [found for name, text in sorted(templates.items()) if (found := _describe(name, text, min_dice))]
    known = F.from_json(F.lit(json.dumps(table)), _TEMPLATE_TYPE)
    rare = ", ".join(f"'{pair}'" for pair in sorted({pair for t in table for pair in t["rare"]})) or "NULL"

    # A filter would be pushed below the projections and split each text many times over; a generator is not.
    words = F.split(F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{N}]+", " "), " ")
    paired = docs.select(id_col, F.col(text_col).alias("text"), words.alias("words")).select(id_col, "text", _pairs("words").alias("pairs"))
    likely = paired.select(id_col, F.explode(F.when(F.expr(f"exists(pairs, p -> p IN ({rare}))"), F.array("text"))).alias("text"))

    plain = F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", " "), "\n")
    lines = likely.select(id_col, F.transform(plain, lambda line: F.filter(F.split(line, " "), lambda w: w != "")).alias("lines"))
    # ``at`` has the line of each word of the whole text; in single lines it is not needed.
    line_of = F.flatten(F.transform("lines", lambda line, no: F.array_repeat(no, F.size(line))))
    whole = F.when(F.size("lines") > 1, F.struct(F.flatten("lines").alias("words"), line_of.alias("at")))
    single = F.transform("lines", lambda line: F.struct(line.alias("words"), F.lit(None).cast("array<int>").alias("at")))
    parts = lines.select(id_col, F.posexplode(F.concat(F.array(whole), single)).alias("line_no", "part")).select(id_col, "line_no", "part.*")
    placed = parts.select(id_col, "line_no", "at", _pairs("words").alias("pairs")).select(
        "*", F.expr(f"filter(transform(pairs, (p, i) -> struct(p AS pair, i AS place)), h -> h.pair IN ({rare}))").alias("hits")
    )

    def windows(t: Column) -> Column:
        """Where the template may stand, as first pair and length; the whole part is tried as well."""

        def start(hit: Column) -> Column:
            number = F.array_position(t["rare"], hit["pair"]).cast("int")
            return F.when(number > 0, F.greatest(hit["place"] - F.get(t["places"], number - 1), F.lit(0)))

        starts = F.filter(F.array_distinct(F.transform("hits", start)), lambda s: s.isNotNull())
        laid = F.transform(starts, lambda s: F.struct(s.alias("start"), t["length"].alias("length")))
        return F.concat(laid, F.array(F.struct(F.lit(0).alias("start"), F.size("pairs").alias("length"))))

    def compare(t: Column, window: Column) -> Column:
        own = F.slice("pairs", window["start"] + 1, window["length"])
        return F.struct(window["start"].alias("start"), own.alias("own"), F.array_intersect(own, t["pairs"]).alias("shared"))

    def match(t: Column, found: Column) -> Column:
        n, place = F.size(found["shared"]), lambda k: found["start"] + F.array_position(found["own"], F.element_at(found["shared"], k)).cast("int") - 1
        dice = 2 * n / (F.size(F.array_distinct(found["own"])) + t["size"])
        rank = F.struct(n.alias("shared"), dice.alias("dice"), t["licence"].alias("licence"))
        return F.when(dice >= min_dice, F.struct(rank.alias("rank"), place(1).alias("first"), place(-1).alias("last")))

    def matches(t: Column) -> Column:
        enough = F.filter(F.transform(windows(t), lambda w: compare(t, w)), lambda found: F.size(found["shared"]) >= t["fewest"])
        return F.filter(F.transform(enough, lambda found: match(t, found)), lambda m: m.isNotNull())

    fitting = F.filter(known, lambda t: F.size("pairs") >= t["fewest"])
    present = F.filter(fitting, lambda t: F.size(F.array_intersect(F.col("hits")["pair"], t["rare"])) >= t["least"])
    all_found = placed.select(id_col, "line_no", "at", F.when(F.size("hits") > 0, F.flatten(F.transform(present, matches))).alias("found"))
    in_one_line = lambda m: F.get("at", m["first"]) == F.get("at", m["last"] + 1)
    own = all_found.select(id_col, "line_no", F.filter("found", lambda m: (F.col("line_no") > 0) | ~in_one_line(m)).alias("found"))

    def outdone(m: Column) -> Column:
        middle = (m["first"] + m["last"]) / 2
        return F.exists("found", lambda o: (o["rank"] > m["rank"]) & (o["first"] <= middle) & (o["last"] >= middle))

    best = own.select(id_col, "line_no", F.filter("found", lambda m: ~outdone(m))["rank"].alias("best"))
    of = lambda name: F.array_max(F.filter("best", lambda rank: rank["licence"] == name)["dice"])
    named = F.transform(F.array_distinct(F.col("best")["licence"]), lambda name: F.struct(name.alias("licence"), of(name).alias("dice")))
    return best.select(id_col, "line_no", F.inline(named)).select(id_col, "line_no", "licence", "dice")
