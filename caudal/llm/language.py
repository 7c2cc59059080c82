"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of three letters in a row binds (multiplies)
the letters' vectors, each shifted by its place, so that order counts. A text's profile bundles (adds)
the vectors of all its letter triples; a language's prototype bundles the profiles of its texts. The
language of a text is that of the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.arrays import blocks, text_bytes

SYMBOLS = 256
TRIPLES = 1 << 14  # distinct letter triples that are bound at once, some 64 MB
UNKNOWN = "und"


@lru_cache(1)
def symbols() -> np.ndarray:
    """A symbol for every code point: 0 for what is no letter, the same for both cases of a letter.

    Lower-case letters take symbols in turn, so those of one alphabet differ."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(len(table)):
        if (letter := chr(code)).isalpha():
            table[code] = 1 + ord(letter.lower()[0]) % (SYMBOLS - 1)
    return table


@lru_cache(4)
def letters(size: int) -> np.ndarray:
    """Letter vectors by place and symbol; a place shifts the vector of a symbol by one step."""
    base = np.random.default_rng(0).choice(np.array([-1, 1], np.int8), (SYMBOLS, size))
    return np.stack([np.roll(base, place, 1) for place in range(3)])


def profiles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The bundled vectors of the texts, in blocks of rows; zero for a text without letters."""
    data, offsets = text_bytes(texts)
    table, vectors = symbols(), letters(size)
    for first, end in blocks(offsets):
        found, block = [], np.zeros((end - first, size), np.float32)
        for a, b in zip(offsets[first:end], offsets[first + 1 : end + 1]):
            codes = np.frombuffer(data[a:b].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            marks = np.concatenate([[0], table[codes], [0]]).astype(np.int32)
            marks = marks[(marks > 0) | np.append(True, marks[:-1] > 0)]  # one gap between words
            triples = (marks[:-2] << 16) | (marks[1:-1] << 8) | marks[2:]
            found.append(np.unique(triples, return_counts=True))
        known, places = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
        ends = np.cumsum([len(x[0]) for x in found])
        for low in range(0, len(known), TRIPLES):
            part = known[low : low + TRIPLES]
            bound = (vectors[0][part >> 16] * vectors[1][part >> 8 & 255] * vectors[2][part & 255]).astype(np.float32)
            for row, (end, (triples, counts)) in enumerate(zip(ends, found)):
                own = places[end - len(triples) : end] - low  # ascending
                a, b = np.searchsorted(own, (0, len(part)))
                if a < b:
                    block[row] += counts[a:b].astype(np.float32) @ bound[own[a:b]]
        yield block


def unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Prototypes of the learnt languages, as unit vectors in the order of ``names``."""

    names: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Column of structs ``lang`` and ``score``, the cosine with that language's prototype (0 to 1).

        A text without letters, an empty or null one, and any text where no language was learnt, gets
        ``und`` and 0. Equal cosines go to the name that sorts first."""
        names, prototypes = np.array([*self.names, UNKNOWN]), self.prototypes

        def compute(texts: pa.Array) -> pa.Array:
            langs, scores = [np.zeros(0, names.dtype)], [np.zeros(0)]
            for block in profiles(texts, prototypes.shape[1]):
                cosines = np.zeros((len(block), len(names)), np.float32)
                cosines[:, :-1] = unit(block) @ prototypes.T
                best = np.where(block.any(1) & (len(names) > 1), cosines[:, :-1].argmax(1) if len(names) > 1 else 0, len(names) - 1)
                langs.append(names[best])
                scores.append(np.clip(cosines[np.arange(len(block)), best].astype(float), 0, 1))
            return pa.StructArray.from_arrays([pa.array(np.concatenate(langs).tolist(), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"])

        return F.arrow_udf(compute, "lang string, score double")(text)


def learn_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 1024, sample_rows: int | None = None
) -> LanguageModel:
    """Learn a prototype for every language named in ``lang_col``; rows with a null there are left out.

    All rows count, unless ``sample_rows`` bounds the cost: then about so many rows of each language are
    drawn by chance with a fixed seed, and all rows of a language that has no more. Tasks add up their
    profiles per language, so only one vector for a task and language leaves them. A text counts by its
    direction, not its length."""
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    if sample_rows is not None:
        docs = docs.sampleBy("lang", {r.lang: min(1.0, sample_rows / r["count"]) for r in docs.groupBy("lang").count().collect()}, seed=1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = np.array(batch["lang"].to_pylist(), object), 0
            for block in profiles(batch["text"], size):
                units, named = unit(block), langs[at : at + len(block)]
                at += len(block)
                for lang in set(named):
                    sums[lang] = sums.get(lang, 0) + units[named == lang].sum(0, dtype=float)
        names = sorted(sums)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([sums[x] for x in names], pa.list_(pa.float64()))], ["lang", "part"])

    parts = docs.mapInArrow(add_up, "lang string, part array<double>")
    whole = parts.select("lang", F.posexplode("part")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    rows = whole.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("v")).orderBy("lang").select("lang", "v.value").collect()
    names = [r.lang for r in rows]
    return LanguageModel(names, unit(np.array([r.value for r in rows], np.float32).reshape(len(rows), size)))
