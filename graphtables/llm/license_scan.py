"""Finding licence texts and notices by templates with optional and replaceable wording.

A template is the licence's wording with marked regions: ``[[...]]`` may be left out, ``{{n}}``
stands for up to ``n`` words of the author's own, such as names and years.  Case and punctuation
do not matter; every other word has to be there, in order.  Each template becomes a token
automaton.  It runs only around places where its longest fixed run of words stands, so texts
without licences cost one search of their bytes for each template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Letters, digits and all characters beyond ASCII belong to words, A-Z counting as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))

# Short references that name a licence beyond doubt.
REFERENCES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Notices and full texts of common licences.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
        THE USE OR OTHER DEALINGS IN THE SOFTWARE"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {{12}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: [[1.]] Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. [[ [[3.]] Neither the name of {{15}} nor the names of
        {{5}} contributors may be used to endorse or promote products derived from this software without specific prior
        written permission. ]] THIS SOFTWARE IS PROVIDED BY {{15}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""),
    ("apache-2", """Licensed under the Apache License, Version 2[[.0]] [[(the "License"); you may not use this file except
        in compliance with the License. [[You may obtain a copy of the License at {{12}} Unless required by applicable law
        or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. [[See the License for the specific language
        governing permissions and limitations under the License.]] ]] ]]"""),
    ("gpl-2", "GNU General Public License [[as published by the Free Software Foundation]] [[; either]] version 2"),
    ("gpl-3", "GNU General Public License [[as published by the Free Software Foundation]] [[, either]] version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License [[as published by the Free Software Foundation]] [[; either]] version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License [[as published by the Free Software Foundation]] [[, either]] version 3"),
    ("agpl-3", "GNU Affero General Public License [[as published by the Free Software Foundation]] [[, either]] version 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2", "under the Mozilla Public License [[,]] version 2.0"),
    ("cc-by", "licensed under [[a]] [[the]] Creative Commons Attribution [[4.0]] [[3.0]] [[International]] [[Unported]] License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "Creative Commons Attribution[[-]]ShareAlike"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-nc", "Creative Commons Attribution[[-]]NonCommercial"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class Template:
    """The automaton of one template: state ``i`` waits for ``words[i]``, None standing for any word.

    From a state one can also go on, without reading a word, to the states in ``skips``.
    """

    label: str
    words: list[bytes | None] = field(default_factory=list)
    skips: dict[int, list[int]] = field(default_factory=dict)
    anchor: bytes = b""  # the longest run of words that no match lacks, with a space on either side
    anchor_at: int = 0

    @classmethod
    def compile(cls, label: str, markup: str) -> Template:
        made, opened, runs = cls(label), [], [[]]
        for mark, gap, text in re.findall(r"(\[\[|\]\])|\{\{(\d+)\}\}|((?:(?!\[\[|\]\]|\{\{).)+)", markup, re.DOTALL):
            if mark == "[[":
                opened.append(len(made.words))
            elif mark:
                made.skips.setdefault(opened.pop(), []).append(len(made.words))
            for _ in range(int(gap or 0)):
                made.skips.setdefault(len(made.words), []).append(len(made.words) + 1)
                made.words.append(None)
            if text and not opened:
                runs[-1] += range(len(made.words), len(made.words) + len(_words(text.encode())))
            elif mark or gap:
                runs.append([])
            made.words += _words(text.encode())
        longest = max(runs, key=len)
        if not longest:
            raise ValueError(f"a template needs words that every text must have: {markup!r}")
        made.anchor, made.anchor_at = b" " + b" ".join(made.words[i] for i in longest) + b" ", longest[0]
        return made

    def _reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """End of the longest match that begins at word ``start``."""
        states, end, at = self._reached({0}), None, start
        while states:
            if len(self.words) in states:
                end = at
            if at == len(words):
                break
            word = words[at]
            states = self._reached({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
            at += 1
        return end

    def places(self, text: bytes, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """First and last word of every match, of matches with a common end the longest.

        ``text`` holds the words with a space before, between and after them.
        """
        at, counted, word, tried, ends = text.find(self.anchor), 0, 0, 0, 0
        while at >= 0:
            word += text.count(b" ", counted, at)
            counted = at
            for start in range(max(tried, word - self.anchor_at), word + 1):
                end = self.match(words, start)
                if end is not None and end > ends:
                    yield start, end - 1
                    ends = end
            tried = word + 1
            at = text.find(self.anchor, at + 1)


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   templates: list[tuple[str, str]] = REFERENCES + TEMPLATES) -> DataFrame:
    """``doc_id, n_words, places`` for every document; a place is ``label, template, first, last``.

    ``template`` is the number of the template in the list; ``first`` and ``last`` number the words
    of the place from 0.  Places of different templates may overlap.  Null and empty texts have
    no words and no places, repeated rows give repeated results, an empty table an empty one.
    """
    compiled = [Template.compile(label, markup) for label, markup in templates]
    place = pa.struct([("label", pa.string()), ("template", pa.int32()), ("first", pa.int64()), ("last", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                words = _words(text.as_py())
                joined = b" " + b" ".join(words) + b" "
                counts.append(len(words))
                found.append([{"label": t.label, "template": n, "first": first, "last": last}
                              for n, t in enumerate(compiled) for first, last in t.places(joined, words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(place))],
                ["doc_id", "n_words", "places"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, n_words bigint, places "
                                 "array<struct<label string, template int, first bigint, last bigint>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and the share of its words that do so."""
    found = license_places(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    named = F.filter("places", lambda place: place["template"] < len(REFERENCES))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    # Words in places, those in several places once: every place counts from where earlier ones ended.
    covered = F.aggregate(
        F.array_sort(F.transform("places", lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last")))),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda seen, p: F.struct(
            F.greatest(seen["end"], p["last"] + 1).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), p["last"] + 1 - F.greatest(seen["end"], p["first"]))).alias("n")),
        lambda seen: seen["n"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(F.transform(named, lambda place: place["first"])).alias("first_word"),
        F.array_max(F.transform(named, lambda place: place["first"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"))
