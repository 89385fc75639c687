"""Find licence notices by the word pairs that they share with templates.

Text is normalised to lower-case words.  Each line, sentence and paragraph is
compared with licence templates by the Dice coefficient of their sets of word
pairs, and so is each window of a template's length that lines up with it.

Two sets can only be similar if they share many pairs.  So of each template a
few pairs, preferably rare ones, are enough to tell which texts and passages
to look at: whatever holds none of them is not similar.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil
from pathlib import Path

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.fields import once
from clickweave.sources.tables import read_table

TEXTS = Path(__file__).with_name("licence_texts")
_GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
        "by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
#: Licence names and the notices by which texts refer to them; full texts are in ``licence_texts``.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", _GNU.format("program", ":", "General", ",", "3")),
    ("GPL-2.0", _GNU.format("program", ";", "General", ";", "2")),
    ("LGPL-3.0", _GNU.format("library", ":", "Lesser General", ",", "3")),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser General", ";", "2.1")),
    ("AGPL-3.0", _GNU.format("program", ":", "Affero General", ",", "3")),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("All rights reserved", "All rights reserved."),
)


def _pair_hashes(notice: str) -> list[int]:
    """What ``xxhash64`` makes of each two neighbouring words, in order."""
    words = [w.encode() for w in re.findall(r"[^\W_]+", notice.lower())]
    hashes = [xxhash.xxh64_intdigest(b, xxhash.xxh64_intdigest(a, 42)) for a, b in zip(words, words[1:])]
    return [h - (h >> 63 << 64) for h in hashes]


def _rare_pairs(notice: str, least: float) -> set[int]:
    """So many pairs that each passage similar to the notice holds one; long words are rare.

    Pairs that the notice does not repeat come first, as they tell where it starts.
    """
    words, hashes = re.findall(r"[^\W_]+", notice.lower()), _pair_hashes(notice)
    length, times = dict(zip(hashes, (len(a) + len(b) for a, b in zip(words, words[1:])))), Counter(hashes)
    return set(sorted(length, key=lambda h: (times[h] > 1, -length[h]))[:len(length) - ceil(len(length) * least / (2 - least) - 1e-9) + 1])


def _places(hashes: list[int]) -> list[int]:
    """The pairs in order, with 0 for those that repeat."""
    times = Counter(hashes)
    return [h if times[h] == 1 else 0 for h in hashes]


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<bigint>")


def _spans(ends: str) -> Column:
    """Start and stop of the stretches of words that end with one of the marks ``ends``."""
    stops = F.array_distinct(F.concat(F.array_compact(F.transform(
        "marked", lambda w, i: F.when(F.right(w, F.lit(1)).isin(*ends), i + 1))), F.array(F.size("words"))))
    return F.transform(stops, lambda stop, k: F.struct(
        F.when(k > 0, F.get(stops, k - 1)).otherwise(0).alias("start"), stop.alias("stop")))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Licences that each text refers to.

    Returns for every row of ``docs``: ``doc_id`` and ``notices``, an array of
    ``licence``, ``dice`` (at least ``least``) and ``passage`` (normalised), in the
    order of the text.  Where similar passages overlap, the one that shares the most pairs
    with a template counts, then the closest, then the first by name.  A passage that
    repeats is listed once.  NULL and empty texts have none.  Repeated rows are
    kept; other columns are ignored.
    """
    notices = [*TEMPLATES, *((f.stem, f.read_text()) for f in sorted(TEXTS.glob("*.txt")))]
    templates = F.array(*(F.struct(F.lit(name).alias("name"), _longs(_places(h)).alias("order"), _longs(sorted(set(h))).alias("pairs"))
                          for name, h in ((name, _pair_hashes(notice)) for name, notice in notices)))
    rare = ",".join(f"{h}L" for h in sorted(set().union(*(_rare_pairs(notice, least) for _, notice in notices))))
    share = least / (2 - least)

    plain = F.trim(F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ")))
    pairs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    hits = F.expr(f"array_compact(transform(pairs, (p, i) -> if(p in ({rare}), i, null)))")
    # One mark after the last word of each paragraph (|), line (/), sentence (;) or line and sentence (:).
    marked = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n.!?]+", " ")
    for pattern, mark in ((r"[.!?]{2,}", "."), (r"^[ \n.!?]+|[ \n.!?]+$", ""), (r"[ .!?]*\n[ .!?]*\n[ \n.!?]*", "| "),
                          (r"[ .!?]*[.!?][ .!?]*\n[ .!?]*", ": "), (r"[ .!?]*\n[ .!?]*", "/ "), (r"[ .!?]*[.!?] [ .!?]*", "; "),
                          (r"[ .!?]+", " ")):
        marked = F.regexp_replace(marked, pattern, mark)

    likely = F.filter(templates, lambda t: F.size(F.array_intersect(t["pairs"], F.col("pairs"))) >= share * F.size(t["pairs"]))

    def windows(t: Column) -> Column:
        at = lambda i: F.array_position(t["order"], F.get("pairs", i)).cast("int")
        starts = F.array_distinct(F.transform(F.filter("hits", lambda i: at(i) > 0), lambda i: i - at(i) + 1))
        return F.transform(starts, lambda s: F.struct(F.greatest(s, F.lit(0)).alias("start"),
                                                      F.least(s + F.size(t["order"]) + 1, F.size("words")).alias("stop")))

    spans = F.array_distinct(F.concat(_spans("|"), _spans("|/:"), _spans("|;:"), F.flatten(F.transform("likely", windows))))
    most = F.array_max(F.transform("likely", lambda t: F.size(t["pairs"]))) / share
    # A long passage may repeat its pairs, so twice the bound.
    passages = F.filter(spans, lambda s: (s["stop"] - s["start"] <= 2 * most + 1)
                        & F.exists("hits", lambda i: (i >= s["start"]) & (i < s["stop"] - 1)))
    with_pairs = F.transform(passages, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.array_distinct(
        F.slice("pairs", s["start"] + 1, s["stop"] - s["start"] - 1)).alias("pairs")))

    def closest(p: Column) -> Column:
        shared = F.transform("likely", lambda t: F.struct(
            F.size(F.array_intersect(p["pairs"], t["pairs"])).alias("n"), (F.size(p["pairs"]) + F.size(t["pairs"])).alias("of"),
            t["name"].alias("name")))
        return F.array_min(F.transform(F.filter(shared, lambda m: 2.0 * m["n"] / m["of"] >= least), lambda m: F.struct(
            (-m["n"]).alias("less"), (-2.0 * m["n"] / m["of"]).alias("far"), m["name"].alias("licence"),
            p["start"].alias("start"), p["stop"].alias("stop"))))

    found = F.array_sort(F.array_compact(F.transform("passages", closest)))
    apart = F.aggregate("found", F.slice("found", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["start"] < m["stop"]) & (m["start"] < k["stop"])), kept).otherwise(F.concat(kept, F.array(m))))
    in_order = F.array_sort(F.transform(apart, lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"), m["licence"].alias("licence"),
                                                                  (-m["far"]).alias("dice"))))
    listed = F.array_distinct(F.transform(in_order, lambda m: F.struct(
        m["licence"].alias("licence"), m["dice"].alias("dice"),
        F.array_join(F.slice("words", m["start"] + 1, m["stop"] - m["start"]), " ").alias("passage"))))
    if_hit = lambda value: F.when(F.size("hits") > 0, value)
    return (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .select("doc_id", "text", once(F.split(plain, " ")).alias("words"))
            .select("doc_id", "text", "words", once(pairs).alias("pairs"))
            .select("doc_id", "text", "words", "pairs", once(hits).alias("hits"))
            .select("doc_id", "text", "words", "pairs", "hits", once(if_hit(likely)).alias("likely"))
            .select("doc_id", "words", "pairs", "likely", "hits",
                    once(F.when(F.size("likely") > 0, F.split(marked, " "))).alias("marked"))
            .select("doc_id", "words", "likely", once(F.when(F.size("likely") > 0, with_pairs)).alias("passages"))
            .select("doc_id", "words", once(found).alias("found"))
            .select("doc_id", F.coalesce(listed, F.array().cast("array<struct<licence: string, dice: double, passage: string>>"))
                    .alias("notices")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))
