"""Licences of files: TF-IDF similarity to known notices and texts, then inheritance along directories.

One pass keeps the passages around words such as "licence", whatever lines they are broken into, and
the notice words each text has. Their document frequencies over all texts weigh the words. Each
passage is compared with every template through a window of the template's length. A file without a
notice inherits from the nearest directory above it that has a licence file, found by joining
directories with the licence files' directories.
"""

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tickforge.llm.common import map_column, stored

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. Neither the name of the copyright
holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission."""
GPL_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

# Licence, and how its notices and texts usually read.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", MIT_TEXT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND "
                   "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", GPL_HEADER.format(3)),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", GPL_HEADER.format(2)),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-clause license"),
    ("BSD-3-Clause", BSD_TEXT),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
NOTICE = re.compile(r"licen[cs]|copyright|permission is|redistribution and use|public domain", re.IGNORECASE)
WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)?")
# The names under which a directory holds its licence.
LICENCE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_.][^/]*)?$"
FULL_TEXT = 60  # words; a file mostly made of so long a template is a licence file whatever its name


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


VOCABULARY = frozenset(w for _, t in TEMPLATES for w in words_of(t))
REACH = max(len(words_of(t)) for _, t in TEMPLATES)


def passages(text: str) -> tuple[list[str], int]:
    """Runs of words within REACH words of a notice word, and the number of words of the text."""
    lower = text.lower()
    marks, at = [m.start() for m in NOTICE.finditer(text)], 0
    found = list(WORD.finditer(lower)) if marks and len(lower) == len(text) else []
    if not found:
        return ([" ".join(words_of(text))] if marks else []), len(words_of(text))
    near, out = [], []
    for mark in marks:
        while at + 1 < len(found) and found[at].end() <= mark:
            at += 1
        if near and at - REACH <= near[-1][1]:
            near[-1][1] = at + REACH
        else:
            near.append([max(0, at - REACH), at + REACH])
    for start, end in near:
        out.append(" ".join(m[0] for m in found[start:end]))
    return out, len(found)


def notice_passages(files: DataFrame) -> DataFrame:
    """Adds the notice passages, notice words and word count of each text, in place of the text."""
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for raw in texts.cast(pa.binary()).to_pylist():
            text = (raw or b"").decode("utf-8", "replace")
            near, n_words = passages(text)
            rows.append({"passages": near, "known": sorted(VOCABULARY.intersection(words_of(text))),
                         "n_words": n_words})
        return pa.array(rows, pa.struct([("passages", pa.list_(pa.string())),
                                         ("known", pa.list_(pa.string())), ("n_words", pa.int64())]))

    kind = StructType().add("passages", ArrayType(StringType())).add(
        "known", ArrayType(StringType())).add("n_words", LongType())
    return map_column(files, "text", "found", kind, scan).drop("text").select("*", "found.*").drop(
        "found")


def weights(known: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each notice word over all texts."""
    n = known.count()
    counts = known.select(F.explode("known").alias("word")).groupBy("word").count().collect()
    seen = {r.word: r["count"] for r in counts}
    return {w: math.log((n + 1) / (seen.get(w, 0) + 1)) + 1 for w in sorted(VOCABULARY)}


def closest_window(words: list[str], template: Counter, idf: dict[str, float]) -> float:
    """Highest TF-IDF cosine between a template and as many consecutive words.

    Words that no template has weigh as much as the rarest one that some template has.
    """
    size, rarest = min(template.total(), len(words)), max(idf.values())
    own = math.sqrt(sum((n * idf[w]) ** 2 for w, n in template.items()))
    counts, square, dot, best = Counter(), 0.0, 0.0, 0.0
    for i, word in enumerate(words):
        changes = ((word, 1), (words[i - size], -1)) if i >= size else ((word, 1),)
        for w, step in changes:
            weight = idf.get(w, rarest) ** 2
            square += weight * (2 * counts[w] * step + 1)
            dot += weight * template.get(w, 0) * step
            counts[w] += step
        if i >= size - 1:
            best = max(best, dot / own / math.sqrt(max(square, 1e-9)))
    return best


def licences(files: DataFrame, id_col: str, path_col: str = "path", text_col: str = "text",
             similar: float = 0.75) -> DataFrame:
    """(id, path, licence, similarity, inherited_from) for every file.

    A file's own notice counts first: the most similar window at or above `similar`. A file named as
    licence files are, or mostly made of a full licence text, speaks for its directory and those below.
    licence is NULL where neither is found, as for NULL and empty texts outside such directories.
    Repeated rows are judged each for itself; a NULL path inherits nothing and passes nothing on.
    """
    rows = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"),
                        F.col(text_col).alias("text"))
    found = stored(notice_passages(rows), "notice-passages")
    idf = weights(found)
    templates = [(name, Counter(words_of(text))) for name, text in TEMPLATES]

    def best(lists: pa.Array) -> pa.Array:
        out = []
        for near in lists.to_pylist():
            scores = [(round(closest_window(words, t, idf), 9), t.total(), name)
                      for words in map(str.split, near) if words for name, t in templates]
            score, size, name = max(scores, default=(0.0, 0, None))
            out.append({"licence": name if score >= similar else None, "similarity": score,
                        "size": size})
        return pa.array(out, pa.struct([("licence", pa.string()), ("similarity", pa.float64()),
                                        ("size", pa.int64())]))

    kind = StructType().add("licence", "string").add("similarity", "double").add("size", "long")
    own = map_column(found.select("id", "path", "passages", "n_words"), "passages", "own", kind, best)
    own = stored(own.select("id", "path", "n_words", "own.*").withColumn(
        "folder", F.regexp_replace("path", "/?[^/]*$", "")), "own-licences")

    full = (F.col("size") >= FULL_TEXT) & (F.col("size") * 2 >= F.col("n_words"))
    speaks = own.filter(F.col("licence").isNotNull() & (F.col("path").rlike(LICENCE_FILE) | full))
    by_folder = speaks.groupBy("folder").agg(F.max(F.struct("similarity", "licence", "path"))
                                             .alias("file"))
    parts = F.split("folder", "/")
    above = own.select("folder").filter("folder is not null").distinct().select(
        F.col("folder").alias("below"), F.posexplode(F.transform(
            F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
        .alias("depth", "folder"))
    nearest = above.join(by_folder, "folder").groupBy(F.col("below").alias("folder")).agg(
        F.max_by("file", "depth").alias("file"))
    given = F.col("licence").isNull()
    return own.join(stored(nearest, "inherited-licences"), "folder", "left").select(
        F.col("id").alias(id_col), F.col("path").alias(path_col),
        F.coalesce("licence", "file.licence").alias("licence"),
        F.when(given, F.col("file.similarity")).otherwise(F.col("similarity")).alias("similarity"),
        F.when(given, F.col("file.path")).alias("inherited_from"))
