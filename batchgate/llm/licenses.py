"""Finding licence notices in documents by banded MinHash and exact containment.

Texts are compared as sets of five-word shingles.  Overlapping windows slide
over a document; each band is the smallest hash of a window under one hash
function, and a template is retrieved when a band of it equals the window's.
The window length follows the template's, so a window that holds the template
shares at least a fifth of its shingles with it, and the number of bands makes
a miss less likely than one in ten thousand.  Retrieved templates are then
verified: a match needs 80 % of the template's shingles within the window.
Related licences share most of their wording, so where several templates match
one place, only the one with the highest containment counts.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from batchgate.llm.tables import read_table

SHINGLE = 5
CONTAINED = 0.8
MISS = 1e-4
#: Least share of common shingles between a template and the window around it.
OVERLAP = CONTAINED / 4
BANDS = math.ceil(math.log(MISS) / math.log(1 - OVERLAP))

#: Usual notices of public licences, by SPDX name.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation"""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License version 2 as published by the Free Software Foundation"""),
    ("BSD-2-Clause", "provided with the distribution. THIS SOFTWARE IS PROVIDED"),
    ("BSD-3-Clause", "provided with the distribution. Neither the name of"),
    ("BSD-3-Clause", "provided with the distribution. 3. Neither the name of"),
    ("BSD-4-Clause", """All advertising materials mentioning features or use of this software must display the following
        acknowledgement"""),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: Licences as short notices name them; a name without a version stands for versions that are not listed.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "EPL": ["Eclipse Public License"],
    **{f"EPL-{v}.0": [f"Eclipse Public License{x}{v}.0" for x in (" ", " v", " v. ", ", version ")] for v in (1, 2)},
}
for _short, _long, _versions in (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
):
    NAMES.setdefault(_short, []).append(_long)
    for _version in _versions:
        _brief = _version.removesuffix(".0")
        NAMES.setdefault(f"{_short}-{_version}", []).extend(
            f"{_long}{x}" for x in (f", version {_brief}", f" version {_version}", f" v{_brief}", f" v{_version}", f" {_version}")
        )
        TEMPLATES.append((f"{_short}-{_version}-or-later", f"""you can redistribute it and/or modify it under the terms of the {_long} as
            published by the Free Software Foundation, either version {_brief} of the License, or (at your option) any later version"""))
    if _short != "GPL":
        TEMPLATES.append((_short, f"""you can redistribute it and/or modify it under the terms of the {_long} as published by the
            Free Software Foundation"""))
for _short, _long in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"Creative Commons {_long} {_version} {_scope} License"]
TEMPLATES += [
    (license, f"{verb} under {article}{name}")
    for license, names in NAMES.items() for name in names
    for verb in ("Licensed", "Released", "Distributed", "Available")
    for article in ("the ", "a ", "") if article != "a " or name.startswith("Creative")
]
TEMPLATES += [("EPL" + v, f"This program and the accompanying materials are made available under the terms of the Eclipse Public License{x}")
              for v, x in (("", ""), ("-1.0", " v1.0"), ("-2.0", " 2.0"), ("-2.0", " v. 2.0"), ("-2.0", " v2.0"))]

_WORD = re.compile(r"\w+")
_MIXERS = np.random.default_rng(5).integers(1, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's five-word shingles in order; a shorter text has one, of all its words."""
    words = _WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    known: dict[str, int] = {}
    for w in words:
        if w not in known:
            known[w] = xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass"))
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return runs


def mixed(runs: np.ndarray, band: int | np.ndarray) -> np.ndarray:
    found = runs * _MIXERS[band]
    return found ^ (found >> np.uint64(32))


class Templates:
    """Templates by window step, with their bands in sorted arrays."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.sets = [np.unique(shingles(text)) for _, text in templates]
        self.steps: dict[int, list[int]] = defaultdict(list)
        for i, own in enumerate(self.sets):
            if len(own):
                self.steps[1 << (len(own) - 1).bit_length()].append(i)
        # A window can share a band with a template only if it holds the template's shingle behind that band.
        self.told: dict[int, set[int]] = defaultdict(set)
        least = np.zeros((len(self.sets), BANDS), np.uint64)
        for i, own in enumerate(self.sets):
            if len(own):
                values = mixed(own, np.arange(BANDS)[:, None])
                least[i] = values.min(axis=1)
                for x in own[values.argmin(axis=1)].tolist():
                    self.told[x].add(i)
        self.bands = {(step, band): least[held, band] for step, held in self.steps.items() for band in range(BANDS)}
        self.telling = np.array(sorted(self.told), np.uint64)

    def find(self, text: str) -> list[tuple[str, int, float]]:
        """(name, first shingle's word, containment) of each licence found, the best window each."""
        runs = shingles(text)
        place = np.searchsorted(self.telling, runs)
        if not len(self.telling) or not (hits := self.telling.take(place, mode="clip") == runs).any():
            return []
        likely = set().union(*(self.told[x] for x in np.unique(runs[hits]).tolist()))
        steps = {step: [(k, i) for k, i in enumerate(held) if i in likely] for step, held in self.steps.items()}
        near: dict[int, set[int]] = defaultdict(set)
        for band in range(BANDS):
            values = mixed(runs, band)
            for step, held in steps.items():
                if held:
                    least = np.minimum.reduceat(values, np.arange(0, len(values), step))
                    least = np.minimum(least, np.append(least[1:], least[-1]))  # windows of two steps
                    for k, i in held:
                        near[i].update((np.flatnonzero(least == self.bands[step, band][k]) * step).tolist())
        matches = []
        for i, starts in near.items():
            step, size = 1 << (len(self.sets[i]) - 1).bit_length(), len(self.sets[i])
            for start in starts:
                places = start + np.flatnonzero(np.isin(runs[start : start + 2 * step], self.sets[i]))
                share = len(np.unique(runs[places])) / size
                if share >= CONTAINED:
                    # Wide windows may hold parts of several notices, so matches rank by their densest stretch.
                    dense = int((np.searchsorted(places, places + size) - np.arange(len(places))).max()) / size
                    matches.append((dense, size, -int(places[0]), -i, share, places))
        return self.best(runs, matches)

    def best(self, runs: np.ndarray, matches: list[tuple]) -> list[tuple[str, int, float]]:
        """The licences of ``matches`` that hold without the places of better ones; of equal matches the longest is best."""
        taken = np.zeros(len(runs), bool)
        best: dict[str, tuple[float, int]] = {}
        for _, size, first, i, share, places in sorted(matches, key=lambda m: m[:4], reverse=True):
            free = places[~taken[places]]
            if len(np.unique(runs[free])) / size < CONTAINED:
                continue
            ends = np.searchsorted(free, free + size)
            densest = int((ends - np.arange(len(free))).argmax())
            taken[free[densest] : free[ends[densest] - 1] + 1] = True
            name = self.names[-i]
            best[name] = max(best.get(name, (0.0, first)), (share, first))
        return [(name, -first, share) for name, (share, first) in sorted(best.items())]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) and licence found in it.

    ``first_word`` is where the best match begins, ``containment`` the share of
    the template found there.  Null, empty and wordless texts have no licence.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for batch in batches:
            found = [(i, *x) for i, text in enumerate(batch.column(1)) for x in known.find(text.as_py() or "")]
            owner, names, first, share = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(names, pa.string()), pa.array(first, pa.int64()),
                 pa.array(share, pa.float64())],
                ["doc_id", "license", "first_word", "containment"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, license string, first_word long, containment double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents"))
