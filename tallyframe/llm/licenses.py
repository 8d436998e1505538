"""Licences of files, from their own words or the nearest folder above them.

Lines of a file are compared with short statements, lines in a row with headers
and short licences, and licence files as a whole with full licence texts, by the
cosine of sparse TF-IDF vectors. A file that names no licence takes that of
the nearest folder, its own or one above, that holds a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.hashing import byte_class, joined, word_bounds, word_parts
from tallyframe.llm.storage import materialise, small_side

#: Short statements that stand in file headers, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only": "This program is free software under the GNU General Public License, version 2.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This source code form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "Proprietary": "All rights reserved.",
}
#: Says nothing about the terms, so any licence that is named goes before it.
RESERVED = "Proprietary"

_GPL = """{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public
License as published by the Free Software Foundation, {2}.
{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details.
You should have received a copy of the GNU {1}General Public License along with {0}. If not, see
<https://www.gnu.org/licenses/>."""
_CC = "Creative Commons Attribution{} 4.0 International"
#: Notices that stand in file headers over several lines, and titles of licences.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
     an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
     specific language governing permissions and limitations under the License."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
     permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
     was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((f"{short}-{n}.0-{end}", _GPL.format("This program", kind, f"{said} {n} of the License{more}"))
      for short, kind, numbers in (("GPL", "", (2, 3)), ("LGPL", "Lesser ", (3,)), ("AGPL", "Affero ", (3,)))
      for n in numbers
      for end, said, more in (("only", "version", ""),
                              ("or-later", "either version", ", or (at your option) any later version"))),
    *((f"CC-BY{short}-4.0", text) for short, kind in (("", ""), ("-NC", "-NonCommercial"), ("-SA", "-ShareAlike"))
      for text in (_CC.format(kind) + " Public License", f"This work is licensed under the {_CC.format(kind)} License.")),
]
#: Licences short enough to stand whole in file headers.
SHORT = ("MIT", "BSD-2-Clause", "BSD-3-Clause")
#: Every header has one of these; numbers of lines that are compared with headers.
LEADS, WINDOWS = ("licen", "redistribution"), (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27)
THRESHOLD = 0.8
#: Classes that words are hashed into for counting and weighing.
CLASSES = 1 << 18
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"

_GAP = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_LINE = 10


def _terms(texts: list[str | None], whole: list[bool]):
    """Yields ``(term, unit, which)``: a class per word, the unit (a line, or a
    whole text) it belongs to, and each unit's text."""
    raw = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    for data, starts, which, _ in joined(raw, _GAP):
        start, end = word_bounds(data, _GAP)
        if len(start):
            doc = np.searchsorted(starts, start, side="right") - 1
            line = np.cumsum(data == _LINE)[start]
            line = np.where(np.array(whole)[which[doc]], -1, line)
            new = np.append(True, (np.diff(doc) != 0) | (np.diff(line) != 0))
            term = (word_parts(data, start, end, ())[:, 0] % np.uint64(CLASSES)).astype(np.int64)
            yield term, np.cumsum(new) - 1, which[doc[new]]


def document_frequency(files: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each class of words occurs, over all files, and the
    number of files. Tasks send one sparse count each."""
    def count(batches):
        total = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for term, unit, which in _terms(texts, [True] * len(texts)):
                total += np.bincount(np.unique(which[unit] * CLASSES + term) % CLASSES, minlength=CLASSES)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["term", "n"])

    rows = files.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(CLASSES, dtype=np.int64)
    out[rows["term"]] = rows["n"]
    return out, files.count()


def full_texts() -> dict[str, str]:
    """Full licence texts by SPDX identifier."""
    found = {f.name.removesuffix(".txt"): f.read_text("utf-8")
             for f in package_files("tallyframe.llm").joinpath("licence_texts").iterdir()}
    gpl = found["GPL-3.0-only"]  # the Affero licence differs in its name and one section
    found["AGPL-3.0-only"] = gpl.replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    return found


class Templates:
    """Unit vectors of named texts, over the classes of words that they have."""

    def __init__(self, named: list[tuple[str, str]], weight: np.ndarray):
        self.names, self.weight = [name for name, _ in named], weight
        terms = [np.concatenate([term for term, _, _ in _terms([text], [True])]) for _, text in named]
        there = np.unique(np.concatenate(terms))
        self.row = np.full(CLASSES, -1, dtype=np.int32)
        self.row[there] = np.arange(len(there))
        self.vectors = np.zeros((len(there), len(named)))
        for i, term in enumerate(terms):
            np.add.at(self.vectors[:, i], self.row[term], weight[term])
        self.vectors /= np.maximum(np.sqrt((self.vectors ** 2).sum(axis=0)), 1e-12)

    def matches(self, texts: list[str | None], whole: bool) -> list[tuple[str | None, float]]:
        """Per text the best template over its lines, or over the whole text,
        and the cosine. The name is null below the threshold."""
        best, chosen = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
        for term, unit, which in _terms(texts, [whole] * len(texts)):
            cell, tf = np.unique(unit * CLASSES + term, return_counts=True)
            unit, term = cell // CLASSES, cell % CLASSES
            value = tf * self.weight[term]
            first = np.flatnonzero(np.append(True, np.diff(unit) != 0))
            size = np.sqrt(np.add.reduceat(value * value, first))
            known = np.flatnonzero(self.row[term] >= 0)
            cosine = np.zeros((len(first), len(self.names)))
            np.add.at(cosine, unit[known], value[known, None] * self.vectors[self.row[term[known]]])
            cosine /= size[:, None]
            for u in np.flatnonzero(cosine.max(axis=1) > 0):
                top = int(cosine[u].argmax())
                if cosine[u, top] > best[which[u]]:
                    best[which[u]], chosen[which[u]] = cosine[u, top], top
        return [(self.names[c] if b >= THRESHOLD else None, float(b)) for b, c in zip(best, chosen)]


def _windows(text: str, longest: int):
    """Lines in a row of up to ``longest`` characters around those with a lead."""
    text = text.lower()
    if not any(lead in text for lead in LEADS):
        return
    lines = [line for line in text.split("\n") if any(map(str.isalnum, line))]
    ends = np.cumsum([0] + [len(line) + 1 for line in lines])
    done = dict.fromkeys(WINDOWS, 0)
    for i, line in enumerate(lines):
        if any(lead in line for lead in LEADS):
            for n in WINDOWS:
                for at in range(max(done[n], i - n + 1), min(i, len(lines) - n) + 1):
                    if ends[at + n] - ends[at] <= longest:
                        yield "\n".join(lines[at:at + n])
                done[n] = max(done[n], i + 1)


class Matcher:
    """Names the licence that a file's own words give."""

    def __init__(self, statements: dict[str, str], weight: np.ndarray):
        texts = full_texts()
        headers = HEADERS + [(name, texts[name]) for name in SHORT] + [x for x in statements.items() if x[0] != RESERVED]
        self.lines = Templates(sorted(statements.items()), weight)
        self.headers = Templates(headers, weight)
        self.files = Templates(sorted(texts.items()) + headers + list(statements.items()), weight)
        self.longest = 2 * max(len(text) for _, text in headers)

    def __call__(self, texts: list[str | None], is_licence: list[bool]) -> list[tuple[str | None, float]]:
        found = self.lines.matches(texts, False)
        whole = [i for i, licence in enumerate(is_licence) if licence]
        for i, match in zip(whole, self.files.matches([texts[i] for i in whole], True)):
            found[i] = match if match[0] else max(found[i], match, key=lambda m: m[1])
        named = [name not in (None, RESERVED) for name, _ in found]
        windows = ((i, w) for i, text in enumerate(texts) if text and not named[i] for w in _windows(text, self.longest))
        while some := list(islice(windows, 2000)):
            for (i, _), match in zip(some, self.headers.matches([w for _, w in some], True)):
                if match[0] and found[i][0] in (None, RESERVED) or match[1] > found[i][1] and found[i][0] != RESERVED:
                    found[i] = match
        return found


def licences(files: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """``files`` (``path``, ``text`` and others) with ``license``, ``license_score``
    (the best cosine of its own words) and ``license_from``: ``own``, the path of
    the folder it is inherited from, or null if no licence applies.

    ``templates`` are short statements to use instead of ``TEMPLATES``. Null texts
    have no words; null paths inherit nothing; of several licence files in a folder
    the best match counts, then the first path. Rows are neither merged nor dropped,
    and columns of the three names are replaced."""
    df, n = document_frequency(files)
    weight = np.log((n + 1) / (df + 1)) + 1
    matcher = Matcher(templates or TEMPLATES, weight)
    kept = [c for c in files.columns if c not in ("license", "license_score", "license_from")]

    def match(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, score = zip(*matcher(part.column("text").to_pylist(), part.column("is_licence").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in own), pa.array(found, pa.string()), pa.array(score)],
                    [*own, "license", "license_score"])

    own = [c for c in kept if c != "text"] + ["is_licence"]
    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", r"/?[^/]*$", "")
    staged = files.select(*kept, F.coalesce(name.rlike(LICENCE_FILE), F.lit(False)).alias("is_licence"))
    schema = staged.select(*own).schema.add("license", "string").add("license_score", "double")
    matched = materialise(staged.mapInArrow(match, schema).withColumn("folder", folder), "licences")

    rules = (matched.where("is_licence and license is not null").groupBy("folder")
             .agg(F.min_by("license", F.struct(-F.col("license_score"), F.col("path"))).alias("inherited"))
             .withColumnRenamed("folder", "holder"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    nearest = (matched.where("folder is not null").select("folder").distinct()
               .select("folder", F.explode(F.array_distinct(above)).alias("holder"))
               .join(small_side(rules), "holder").groupBy("folder")
               .agg(F.max_by(F.struct("holder", "inherited"), F.length("holder")).alias("from")))
    return matched.join(small_side(nearest), "folder", "left").select(
        *[c for c in own if c != "is_licence"], F.coalesce("license", "from.inherited").alias("license"), "license_score",
        F.when(F.col("license").isNotNull(), "own").otherwise(F.col("from.holder")).alias("license_from"))

