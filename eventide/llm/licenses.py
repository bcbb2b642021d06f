"""Licences of files in a tree: similarity to known notices, then inheritance by directory.

Whole files and passages that could be a notice are compared with the full texts, headers
and names of licences by the cosine of their sparse TF-IDF vectors. A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file. All of it is DataFrame work.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

from .common import small_side
from .decontamination import plain_words

# Notices by SPDX identifier. The full texts of licences lie in ``licence_texts``, one file each.
NAMED = [
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
RESERVED = [("Proprietary", "Copyright. All rights reserved.")]
_GNU = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""
_GNU_WARRANTY = """ This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more
details. You should have received a copy of the GNU {kind}General Public License along with this {what}"""
_CC = """Creative Commons {kind} 4.0 International Public License. By exercising the Licensed Rights (defined below), You accept
and agree to be bound by the terms and conditions of this Creative Commons {kind} 4.0 International Public License ("Public
License"). To the extent this Public License may be interpreted as a contract, You are granted the Licensed Rights in
consideration of Your acceptance of these terms and conditions"""
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
     with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
     applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
     WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
     permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
     distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((f"{name}-{version}", text.format(what=what, kind=kind, version=version.removesuffix(".0")))
      for text in (_GNU, _GNU + _GNU_WARRANTY) for name, kind, what, version in [
          ("GPL", "", "program", "2.0"), ("GPL", "", "program", "3.0"), ("LGPL", "Lesser ", "library", "2.1"),
          ("LGPL", "Lesser ", "library", "3.0"), ("LGPL", "Library ", "library", "2.0"), ("AGPL", "Affero ", "program", "3.0")]),
    ("AGPL-3.0", """GNU Affero General Public License Version 3, 19 November 2007. Copyright (C) 2007 Free Software Foundation, Inc.
     Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.
     Preamble. The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
     specifically designed to ensure cooperation with the community in the case of network server software."""),
    *((f"CC-{name}-4.0", _CC.format(kind=kind)) for name, kind in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial")]),
]
#: A full text of more words is compared with whole files, and its first ``HEAD_WORDS`` with passages.
PASSAGE_WORDS = 300
HEAD_WORDS = 120
#: Every template has one of these words, and a passage is laid against a template where they share one.
NOTICE_WORDS = ["license", "licensed", "copyright", "permission"]
NOTICE = "licen[cs]e|copyright|permission"
#: The years and the owner's name in between differ from file to file.
OWNER = r"copyright[\s\S]{0,100}?all rights reserved"
LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"
SIMILARITY = 0.75


def _words(text: Column) -> Column:
    """Words without comment marks, punctuation and owners of reserved rights, in one spelling of licence."""
    return plain_words(F.regexp_replace(F.regexp_replace(F.lower(text), OWNER, "copyright all rights reserved"), "licence", "license"))


def _templates() -> list[tuple[str, int, bool, list[str]]]:
    """``licence``, ``rank`` (spelled-out terms before names before reserved rights), ``whole`` and the words of all templates."""
    split = lambda text: re.findall("[a-z0-9]+", text.lower().replace("licence", "license"))
    found = [(name, rank, False, split(text)) for rank, group in enumerate((RESERVED, NAMED, HEADERS)) for name, text in group]
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        words = split(file.read_text(encoding="utf-8"))
        found.append((file.stem, 2, len(words) > PASSAGE_WORDS, words))
        if len(words) > PASSAGE_WORDS:
            found.append((file.stem, 2, False, words[:HEAD_WORDS]))
    return found


def _damped(count: int) -> float:
    return 1 + math.log(count)


def notice_licences(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``key``, ``licence`` and ``cosine`` of the best template for each ``key`` whose ``text`` has a notice.

    Full texts of licences are compared with whole texts. Headers, short licences and
    the heads of long ones are compared with passages of their own length, wherever
    lines break, laid so that a notice word of both falls on the same place.
    """
    spark, templates = texts.sparkSession, _templates()
    spread = Counter(term for *_, words in templates for term in set(words))
    rarity = {term: math.log(len(templates) / n) + 1 for term, n in spread.items()}
    anchors, wholes, weights = [], [], []
    for i, (name, rank, whole, words) in enumerate(templates):
        vector = {term: _damped(n) * rarity[term] for term, n in Counter(words).items()}
        norm = math.sqrt(sum(w * w for w in vector.values()))
        weights += [(i, term, w / norm) for term, w in vector.items()]
        # Shared terms carry at least similarity ** 2 of a template's squared norm, so fewer of them than this never do.
        squares = accumulate(sorted(((w / norm) ** 2 for w in vector.values()), reverse=True))
        least = 1 + sum(s < similarity ** 2 - 1e-9 for s in squares)
        row = (i, name, rank, len(words), least, list(vector))
        if whole:
            wholes.append(row)
        else:
            anchors += [(*row, word, words.index(word)) for word in NOTICE_WORDS if word in vector]
    fields = "template int, licence string, rank int, length int, least int, terms array<string>"
    passages = F.broadcast(spark.createDataFrame(anchors, fields + ", anchor string, place int"))
    full = F.broadcast(spark.createDataFrame(wholes, fields))
    reach = max(row[3] for row in anchors)

    split = texts.select("key", _words(F.col("text")).alias("words"))
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).isin(NOTICE_WORDS))
    near = (split.where(F.size("words") > 0).select("key", "words", F.explode(at).alias("at"))
            .select("key", "at", F.get("words", F.col("at")).alias("anchor"), F.least("at", F.lit(reach)).alias("before"),
                    F.slice("words", F.greatest(F.col("at") - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("around")))
    begin = F.col("before") - F.col("place")
    laid = near.join(passages, "anchor").select(
        "key", "template", "licence", "rank", "least", "terms", (F.col("at") - F.col("place")).alias("start"),
        F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.col("length") + F.least(begin, F.lit(0))).alias("words"))
    entire = split.crossJoin(full).select("key", "template", "licence", "rank", "least", "terms", F.lit(0).alias("start"), "words")
    terms = (laid.unionByName(entire).where(F.size(F.array_intersect("words", "terms")) >= F.col("least"))
             .select("key", "template", "licence", "rank", "start", F.explode("words").alias("term"))
             .groupBy("key", "template", "licence", "rank", "start", "term").agg((F.log(F.count("*")) + 1).alias("damped")))
    rare = F.broadcast(spark.createDataFrame(list(rarity.items()), "term string, rarity double"))
    known = F.broadcast(spark.createDataFrame(weights, "template int, term string, t_weight double"))
    weight = F.col("damped") * F.coalesce("rarity", F.lit(math.log(len(templates)) + 1))
    cosine = (terms.join(rare, "term", "left").join(known, ["template", "term"], "left")
              .groupBy("key", "template", "licence", "rank", "start")
              .agg((F.sum(weight * F.coalesce("t_weight", F.lit(0.0))) / F.sqrt(F.sum(weight * weight))).alias("cosine")))
    best = F.max_by(F.struct("licence", "cosine"), F.struct("rank", F.round("cosine", 9), -F.col("template"))).alias("best")
    return cosine.where(F.col("cosine") >= similarity).groupBy("key").agg(best).select("key", "best.*")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licences(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per file: ``doc_id``, ``path``, ``licence``, ``origin``, ``from_directory`` and ``cosine``.

    ``files`` has ``doc_id``, ``path`` (with ``/``) and ``text``. ``origin`` is ``own`` for a
    notice in the file, ``inherited`` for the nearest licence file above it or beside
    it, or ``none``. Of several notices, terms spelled out count before a
    licence's name, and that before reserved rights, then the most similar; a directory with
    several licence files takes the most similar, then the first by name. Files
    without a path cannot inherit; null and empty texts have no notice.
    """
    rows = files.select(F.col("doc_id").cast("long").alias("doc_id"), "path", "text", F.xxhash64("doc_id", "path", "text").alias("key"))
    own = materialize(notice_licences(rows.where(F.lower("text").rlike(NOTICE)).select("key", "text").distinct(), similarity))
    placed = materialize(rows.select("doc_id", "path", "key", _directory(F.col("path")).alias("directory"))
                         .join(small_side(own), "key", "left"))
    name = F.regexp_extract("path", "[^/]*$", 0)
    granting = (placed.where(F.col("licence").isNotNull() & name.rlike(LICENCE_FILE)).groupBy(F.col("directory").alias("from_directory"))
                .agg(F.min(F.struct((-F.col("cosine")).alias("order"), "path", "licence")).alias("best")).select("from_directory", F.col("best.licence").alias("granted")))
    parts = F.split("directory", "/")
    above = (placed.where("directory is not null").select("directory").distinct()
             .select("directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
             .select("directory", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("from_directory")))
    nearest = (above.join(granting, "from_directory").groupBy("directory")
               .agg(F.max_by(F.struct("from_directory", "granted"), "depth").alias("n")).select("directory", "n.*"))
    origin = F.when(F.col("licence").isNotNull(), "own").when(F.col("granted").isNotNull(), "inherited").otherwise("none")
    return placed.join(small_side(materialize(nearest)), "directory", "left").select(
        "doc_id", "path", F.coalesce("licence", "granted").alias("licence"), origin.alias("origin"),
        F.when(F.col("licence").isNull(), F.col("from_directory")).alias("from_directory"), "cosine")
