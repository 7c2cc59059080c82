"""Licence notices in documents, whole or slightly changed.

MinHash signatures of overlapping text windows are compared in bands with those of the templates. A
window is little longer than the template, so one that holds the notice is similar to it at least to a
known degree, and the number of bands follows from that degree. The templates that the bands retrieve are
then checked exactly: a notice is found where a window contains at least 80 % of the template's five-word
shingles. Templates that need more shingles than a text shares with all of them together are not looked for.

Tags like ``SPDX-License-Identifier: MIT`` are too short for shingles and read as they stand.

Licences share passages (BSD with two and three clauses, GPL and AGPL). A passage counts for the template
that explains it best.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.arrays import blocks, text_bytes
from caudal.llm.syncmers import mixed

SHINGLE = 5
CONTAINED = 0.8
MISSED = 1e-4  # chance at most that no band of a window with the notice agrees

# Short notices by SPDX name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

WARRANTY = (
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the"
)
GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
    "Free Software Foundation; either version {2} of the License, or (at your option) any later version. "
    "This {0} " + WARRANTY + " GNU {1} for more details. You should have received a copy of the GNU {1}"
)
ONLY = "under the terms of the GNU {0} version {1} as published by the Free Software Foundation"
GPL, LGPL, AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"

# Headers of source files and the lines by which works name a licence. What follows the SPDX name tells variants apart.
HEADERS = {
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "GPL-2.0 header": GNU.format("program", GPL, "2"),
    "GPL-2.0 only": ONLY.format(GPL, "2"),
    "GPL-3.0 header": GNU.format("program", GPL, "3"),
    "GPL-3.0 only": ONLY.format(GPL, "3"),
    "LGPL-2.0 header": GNU.format("library", "Library General Public License", "2"),
    "LGPL-2.1 header": GNU.format("library", LGPL, "2.1"),
    "LGPL-3.0 header": GNU.format("library", LGPL, "3"),
    "AGPL-3.0 header": GNU.format("program", AGPL, "3"),
    "AGPL-3.0 only": ONLY.format(AGPL, "3"),
} | {
    f"{name} line": f"licensed under the {title}"
    for name, title in {
        "MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
        "Apache-2.0": "Apache License 2.0", "MPL-2.0": "Mozilla Public License 2.0", "GPL-2.0": "GNU General Public License v2.0",
        "GPL-3.0": "GNU General Public License v3.0",
    }.items()
} | {
    f"CC-{short}-{version} {kind}": text
    for short, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
    for version in ("3.0", "4.0")
    for kind, text in (("name", f"Creative Commons {name} {version}"), ("line", f"licensed under CC {short} {version}"))
}


@lru_cache(1)
def standard_templates() -> dict[str, str]:
    """Short notices, headers and full texts of the common licences."""
    texts = {f"{x.name.removesuffix('.txt')} text": x.read_text("utf-8") for x in (files("caudal.llm") / "license_texts").iterdir()}
    return NOTICES | HEADERS | dict(sorted(texts.items()))

_rng = np.random.default_rng(7)
BYTES = _rng.integers(1, 1 << 63, 256, np.uint64)
PLACES = _rng.integers(0, 1 << 62, 64, np.uint64) * np.uint64(2) + np.uint64(1)
PERMUTATIONS = _rng.integers(0, 1 << 62, 256, np.uint64) * np.uint64(2) + np.uint64(1)
WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
TAG = re.compile(rb"SPDX-License-Identifier:[ \t]*([A-Za-z0-9][A-Za-z0-9.+-]*)")


def words_of(text: bytes) -> list[bytes]:
    """ASCII letters and digits in lower case and all other non-ASCII bytes make words."""
    return re.findall(rb"[a-z0-9\x80-\xff]+", text.lower())


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte position (exclusive) of every word, and a hash of the five words from it on.

    ``offsets`` part the texts. The last four words have no full shingle and no hash."""
    inside, parted = WORD[data], np.zeros(len(data) + 1, bool)
    parted[offsets] = True
    starts = np.flatnonzero(inside & (parted[:-1] | ~np.append(False, inside)[:-1]))
    ends = np.flatnonzero(inside & (parted[1:] | ~np.append(inside, False)[1:])) + 1
    if len(starts) < SHINGLE:
        return starts, ends, np.zeros(0, np.uint64)
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    values = BYTES[LOWER[data[starts[0] :]]] * PLACES[place & 63] * inside[starts[0] :]
    words = mixed(np.add.reduceat(values, starts - starts[0]))
    count = len(words) - SHINGLE + 1
    return starts, ends, mixed(sum(words[i : i + count] * PLACES[i] for i in range(SHINGLE)))


def window_minima(hashes: np.ndarray, permutation: int, size: int, stride: int) -> np.ndarray:
    """Smallest permuted hash of the windows that begin at every ``stride``-th shingle."""
    least = ((hashes * PERMUTATIONS[permutation]) >> np.uint64(32)).astype(np.uint32)
    least = np.append(least, np.full(size - 1, np.iinfo(np.uint32).max, np.uint32))
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least[::stride]


@dataclass(frozen=True)
class Band:
    """Templates of similar length: window size and stride in shingles, number of bands of two minima, and
    the fewest shingles that a text must share to hold one of them."""

    names: list[str]
    size: int
    stride: int
    bands: int
    fewest: int

    def keys(self, hashes: np.ndarray, band: int) -> np.ndarray:
        first, second = (window_minima(hashes, 2 * band + i, self.size, self.stride).astype(np.uint64) for i in (0, 1))
        return first << np.uint64(32) | second


def plan(templates: dict[str, str]) -> list[Band]:
    """Group templates by length and choose windows and bands so that the chance to miss one that is
    there is at most ``MISSED``.

    A window has room for a whole template, or for its distinct shingles if it repeats itself a lot."""
    groups = defaultdict(list)
    for name, text in templates.items():
        words = shingles(words_of(text.encode()))
        if not words:
            raise ValueError(f"{name} has fewer than {SHINGLE} words")
        distinct = len({*words})
        length = len(words) if distinct >= 0.8 * len(words) else distinct
        step = max(1, 2 ** int(math.log2(length)) // 4)
        groups[math.ceil(length / step) * step].append((name, distinct))
    found = []
    for longest, members in groups.items():
        stride = max(1, longest // 8)
        size = math.ceil(longest + stride - 1)
        held = [(n, math.ceil(CONTAINED * n)) for _, n in members]
        similar = min(h / (size + n - h) for n, h in held)
        bands = 1 if similar == 1 else math.ceil(math.log(MISSED) / math.log(1 - similar**2))
        found.append(Band([name for name, _ in members], size, stride, bands, min(h for _, h in held)))
    return found


def shingles(words: list[bytes]) -> list[tuple[bytes, ...]]:
    return list(zip(*(words[i:] for i in range(SHINGLE))))


class Templates:
    """Templates made ready for the search: their shingles, the hashes of these, and the minima by band."""

    def __init__(self, templates: dict[str, str]):
        self.groups = plan(templates)
        self.shingles = {name: {*shingles(words_of(text.encode()))} for name, text in templates.items()}
        self.hashes = {name: np.unique(shingle_hashes(np.frombuffer(text.encode(), np.uint8), np.zeros(1, int))[2]) for name, text in templates.items()}
        self.every = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.hashes.values()]))
        self.seen = np.zeros(1 << 22, bool)  # by the upper bits of a hash: whether a template may have it
        self.seen[self.every >> np.uint64(42)] = True
        self.marks = {}
        for group in self.groups:
            for name in group.names:
                least = [((self.hashes[name] * p) >> np.uint64(32)).min() for p in PERMUTATIONS[: 2 * group.bands]]
                self.marks[name] = [first << np.uint64(32) | second for first, second in zip(least[::2], least[1::2])]


@lru_cache(2)
def prepared(templates: tuple[tuple[str, str], ...]) -> Templates:
    return Templates(dict(templates))


@dataclass(frozen=True)
class Find:
    """A template found in a text, and the places of the shingles that it shares with it."""

    license: str
    containment: float
    places: list[int]
    weight: int  # shared shingles less those that only the template or only the passage has

    def repeats(self, other: Find) -> bool:
        """Whether ``other`` already explains this passage."""
        if self.license == other.license:
            return self.places[0] < other.places[-1] + SHINGLE and other.places[0] < self.places[-1] + SHINGLE
        return 2 * len({*self.places} & {*other.places}) > len(self.places)


def find_notices(data: np.ndarray, offsets: np.ndarray, known: Templates) -> list[list[dict]]:
    """The notices in each of some texts that lie end to end."""
    found = [tagged(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
    starts, ends, hashes = shingle_hashes(data, offsets)
    hits = np.flatnonzero(known.seen[hashes >> np.uint64(42)])
    hits = hits[np.isin(hashes[hits], known.every)]
    shared = np.bincount(np.searchsorted(offsets, starts[hits], "right") - 1, minlength=len(found))
    for text in np.flatnonzero(shared):
        first, end = np.searchsorted(starts, offsets[text : text + 2])
        if end - first >= SHINGLE:
            finds = search(data, starts[first:end], ends[first:end], hashes[first : end - SHINGLE + 1], known, int(shared[text]))
            found[text] += described(finds, data, int(offsets[text]), starts[first:end], ends[first:end])
            found[text].sort(key=lambda x: (x["start"], x["license"]))
    return found


def tagged(text: bytes) -> list[dict]:
    """The licences that SPDX tags in a text name."""
    return [
        {"license": x[1].decode(), "containment": 1.0, "start": len(text[: x.start()].decode()), "passage": x[0].decode()}
        for x in TAG.finditer(text)
    ]


def search(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, known: Templates, shared: int) -> list[Find]:
    """Templates that the bands retrieve for one text and that prove to be there, given its words, the hashes of
    its shingles, and how many of these any template has."""
    text = shingles([data[a:b].tobytes().lower() for a, b in zip(starts, ends)])
    found = []
    for group in (g for g in known.groups if g.fewest <= shared):
        candidates = set()
        for band in range(group.bands):
            keys, marks = group.keys(hashes, band), {name: known.marks[name][band] for name in group.names}
            for at in np.flatnonzero(np.isin(keys, [*marks.values()])):
                candidates |= {(name, int(at) * group.stride) for name, mark in marks.items() if mark == keys[at]}
        for name, first in sorted(candidates):
            wanted = known.shingles[name]
            places = [i for i in range(first, min(first + group.size, len(text))) if text[i] in wanted]
            held = len({text[i] for i in places})
            if held >= CONTAINED * len(wanted):
                alien = places[-1] - places[0] + 1 - len(places)
                found.append(Find(name.partition(" ")[0], held / len(wanted), places, 2 * held - len(wanted) - alien))
    return found


def described(found: list[Find], data: np.ndarray, start: int, starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """One entry per notice and place: of finds that share a passage the one with the most weight, then the first."""
    kept: list[Find] = []
    for one in sorted(found, key=lambda x: (-x.weight, x.places[0], x.license)):
        if not any(one.repeats(other) for other in kept):
            kept.append(one)
    spans = [(int(starts[x.places[0]]), int(ends[x.places[-1] + SHINGLE - 1]), x) for x in kept]
    return [
        {"license": x.license, "containment": x.containment, "start": len(data[start:a].tobytes().decode()), "passage": data[a:b].tobytes().decode()}
        for a, b, x in sorted(spans, key=lambda s: (s[:2], s[2].license))
    ]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, str] | None = None) -> DataFrame:
    """One row per notice found: the document's id, ``license``, ``containment`` (0.8 to 1), ``start`` in
    code points from 0, and the ``passage`` itself.

    Documents without a notice, with a null or an empty text, have no row. Repeated rows repeat their
    finds, and a null id stays null. Further columns are ignored.

    ``templates`` are by default those of the common licences. A template needs five words. Its name up to
    the first blank is the licence; what follows tells several templates of one licence apart."""
    chosen = tuple((standard_templates() if templates is None else templates).items())
    plan(dict(chosen))

    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        found, known = [], prepared(chosen)
        for first, end in blocks(offsets):
            found += find_notices(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first], known)
        return pa.array(found, pa.list_(pa.struct({"license": pa.string(), "containment": pa.float64(), "start": pa.int64(), "passage": pa.string()})))

    notices = F.arrow_udf(compute, "array<struct<license:string,containment:double,start:bigint,passage:string>>")
    return docs.select(F.col(id_col).alias(id_col), F.explode(notices(F.col(text_col))).alias("found")).select(id_col, "found.*")
