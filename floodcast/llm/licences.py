"""Licence scan of files: TF-IDF cosine to templates, then inheritance from the nearest folder above.

A file's own licence comes from its lines, from blocks of adjacent lines and from its text as a whole,
whichever is most like a template. Files without one take the licence of the nearest folder above them that
has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed

FREE = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
PUBLISHED = "as published by the Free Software Foundation"
LATER = "of the License, or (at your option) any later version"
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
NO_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
AS_IS = "This software is provided by the copyright holders and contributors as is"
#: Notices by which files and licence files state their licence, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD style license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("GPL-3.0", f"This program {FREE} General Public License {PUBLISHED}, either version 3 {LATER}"),
    ("GPL-3.0", f"This program {FREE} General Public License version 3 {PUBLISHED}"),
    ("GPL-2.0", f"This program {FREE} General Public License {PUBLISHED}; either version 2 {LATER}"),
    ("GPL-2.0", f"This program {FREE} General Public License version 2 {PUBLISHED}"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", f"This library {FREE} Lesser General Public License {PUBLISHED}; either version 3 {LATER}"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", f"This library {FREE} Lesser General Public License {PUBLISHED}; either version 2.1 {LATER}"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.0", f"This library {FREE} Library General Public License {PUBLISHED}; either version 2 {LATER}"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("AGPL-3.0", f"This program {FREE} Affero General Public License {PUBLISHED}, either version 3 {LATER}"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-2-Clause", BSD + AS_IS),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", BSD + NO_NAMES + AS_IS),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Boost Software License Version 1.0, August 17th, 2003"),
)
WORD = re.compile(r"[a-z0-9]+")
VOCABULARY = frozenset(w for _, text in TEMPLATES for w in WORD.findall(text.lower()))
#: Words up to which adjacent lines are a block: the longest template and some words around it.
BLOCK_WORDS = 20 + max(len(WORD.findall(text.lower())) for _, text in TEMPLATES)
SECTION_LINES = 512
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def term_documents(files: DataFrame, text_col: str) -> tuple[Counter, int]:
    """In how many files each word of the templates occurs, over all files, and the number of files."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(VOCABULARY.intersection(WORD.findall((text or "").lower())))
                found[""] += 1
        yield pd.DataFrame(found.items(), columns=["word", "files"])

    counts = files.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, files bigint")
    found = Counter({r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("files").alias("n")).collect()})
    return found, found.pop("", 0)


class Matcher:
    """Cosine of TF-IDF vectors to the templates. Words that no template has count with the highest weight."""

    def __init__(self, files_with: Counter, files: int):
        self.highest = math.log(files + 1) + 1
        self.idf = {w: math.log((files + 1) / (files_with[w] + 1)) + 1 for w in VOCABULARY}
        self.place = {w: n for n, w in enumerate(sorted(VOCABULARY))}
        self.parts = np.zeros((len(self.place) + 1, len(TEMPLATES)))  # the last row is for words that no template has
        for i, (_, text) in enumerate(TEMPLATES):
            for w, n in Counter(WORD.findall(text.lower())).items():
                self.parts[self.place[w], i] = n * self.idf[w]
        self.parts /= np.linalg.norm(self.parts, axis=0)
        self.weights = np.array([*(self.idf[w] for w in self.place), self.highest])

    def best(self, words: list[str]) -> tuple[float, str | None]:
        """The score and licence of the nearest template; the first one on ties."""
        known = Counter(w for w in words if w in self.idf)
        if not known:
            return 0.0, None
        weights = np.array([n * self.idf[w] for w, n in known.items()])
        scores = weights @ self.parts[[self.place[w] for w in known]]
        top = int(scores.argmax())
        square = (len(words) - known.total()) * self.highest**2 + float(weights @ weights)
        return min(1.0, float(scores[top]) / math.sqrt(square)), TEMPLATES[top][0]

    def best_block(self, lines: list[list[str]], least: float) -> tuple[float, str | None]:
        """The best score above ``least`` of two or more adjacent lines, and its licence; lines without words don't part others.

        A block's length is at least what it would be if all its words differed. That bound comes from running
        sums; only blocks that can pass by it are scored.
        """
        top: tuple[float, str | None] = (least, None)
        present = [self.place[w] for w in VOCABULARY & set().union(*lines)]
        if (self.parts[present] ** 2).sum(axis=0).max() <= least**2:
            return top
        lines = [line[: BLOCK_WORDS + 1] for line in lines if line]
        for first in range(0, len(lines), SECTION_LINES):
            part = lines[first : first + SECTION_LINES + BLOCK_WORDS]
            ends = np.cumsum([0, *map(len, part)])
            words = np.array([self.place.get(w, -1) for line in part for w in line])
            running = lambda x: np.concatenate([np.zeros_like(x[:1]), np.cumsum(np.add.reduceat(x, ends[:-1]), axis=0)])
            products = running(self.parts[words] * self.weights[words, None])
            squares = running(self.weights[words] ** 2)
            start = np.arange(min(SECTION_LINES, len(part)))
            for count in range(2, len(part) + 1):
                start = start[start + count <= len(part)]
                start = start[ends[start + count] - ends[start] <= BLOCK_WORDS]
                if not len(start):
                    break
                bound = (products[start + count] - products[start]).max(axis=1) / np.sqrt(squares[start + count] - squares[start])
                for i in start[bound > top[0]]:
                    top = max(top, self.best([w for line in part[i : i + count] for w in line]), key=lambda x: x[0])
        return top

    def scan(self, text: str | None, least: float) -> tuple[str | None, float]:
        lines = [WORD.findall(line) for line in (text or "").lower().split("\n")]
        found = max(map(self.best, [*lines, [w for line in lines for w in line]]), key=lambda x: x[0])
        block = self.best_block(lines, max(found[0], least))
        found = block if block[1] else found
        return (found[1] if found[0] >= least else None), found[0]


def scan_licences(files: DataFrame, least_cosine: float = 0.7, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """``files`` with ``own_licence``, ``cosine``, ``licence`` and ``inherited_from``.

    ``own_licence`` is what the text states, null if no line or block of lines and not the whole is at least ``least_cosine``
    like a template. ``cosine`` is the highest of these; blocks count in it only above ``least_cosine``. ``licence`` is that or else the licence of the nearest folder above, then
    named by ``inherited_from`` (the top folder is an empty string). If a folder has several licence files, the
    first by name with a licence counts. Null or empty texts state nothing; null paths inherit nothing. Repeated
    rows get equal results.
    """
    matcher = Matcher(*term_documents(files, text_col))

    @F.pandas_udf("own string, cosine double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.scan(t, least_cosine) for t in texts], columns=["own", "cosine"])

    folder = F.regexp_replace(F.col(path_col), r"/?[^/]*$", "")
    scanned = files.withColumns({"__own": scan(text_col), "__folder": folder})
    stated = scanned.filter(F.col(path_col).rlike(LICENCE_FILE)).select("__folder", F.col(path_col).alias("file"), F.col("__own")["own"].alias("own"))
    granted = checkpointed(stated.filter("own is not null").groupBy("__folder").agg(F.min_by("own", "file").alias("granted")))
    # Every folder meets the folders above it once, however many files it has.
    depth = F.size(F.split("folder", "/"))
    above = F.transform(F.sequence(F.lit(0), depth), lambda n: F.array_join(F.slice(F.split("folder", "/"), F.lit(1), n), "/"))
    folders = files.select(folder.alias("folder")).filter("folder is not null").distinct()
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("__folder"))
        .join(granted, "__folder")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("__folder").alias("length"), F.col("__folder").alias("name"), "granted")).alias("nearest"))
    )
    nearest = nearest.select(F.col("folder").alias("__of"), F.col("nearest").alias("__nearest"))
    own = F.col("__own")["own"]
    found = {
        "own_licence": own,
        "cosine": F.col("__own")["cosine"],
        "licence": F.coalesce(own, F.col("__nearest")["granted"]),
        "inherited_from": F.when(own.isNull(), F.col("__nearest")["name"]),
    }
    return scanned.join(nearest, F.col("__folder") == F.col("__of"), "left").withColumns(found).drop("__own", "__folder", "__of", "__nearest")
