"""Held-out accuracy of the language and quality models, and their odd rows. Texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from caudal.llm import language, quality

COMMON = {"en": "the and of to in is that for with was", "de": "der die und in den von zu das mit sich", "es": "el la de que y en los se del las"}


def made_up_text(rng, lang, size):
    words = COMMON[lang].split()
    return " ".join(rng.choice(words) if rng.random() < 0.7 else "".join(rng.choices("aeinrst", k=5)) for _ in range(size))


def test_language_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, lang, rng.randint(8, 80)), lang, 0.5) for i, lang in enumerate(rng.choices(list(COMMON), k=900))]
    docs = spark.createDataFrame(rows + [(900, "x", None, 0.0)], "doc_id long, text string, lang string, score double")
    model = language.learn_languages(docs.where("doc_id < 600"), sample_rows=500)
    assert model.names == sorted(COMMON)
    held_out = docs.where("doc_id between 600 and 899").select("lang", model.predict("text").alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.p.score <= 1 for r in held_out)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?\n",), ("THE AND OF",)], "text string").select(model.predict("text").alias("p")).collect()
    assert [r.p.lang for r in odd] == ["und", "und", "und", "en"]
    nothing = language.learn_languages(docs.limit(0))
    assert docs.select(nothing.predict("text").lang.alias("lang")).distinct().collect() == [("und",)]


def test_profiles_do_not_depend_on_how_many_triples_are_bound_at_once(monkeypatch):
    rng = random.Random(7)
    texts = pa.array(["".join(chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(n)) for n in (0, 5, 900, 40)])
    (whole,) = language.profiles(texts, 64)
    monkeypatch.setattr(language, "TRIPLES", 37)
    (parts,) = language.profiles(texts, 64)
    assert np.array_equal(whole, parts) and whole.any(1).tolist() == [False, True, True, True]


def test_rare_languages_are_learnt_from_all_their_rows(spark):
    rng = random.Random(5)
    rare = [(made_up_text(rng, "de", 30), "de") for _ in range(3)]
    docs = spark.createDataFrame([(made_up_text(rng, "en", 3), "en") for _ in range(30_000)] + rare, "text string, lang string")
    alone = language.learn_languages(spark.createDataFrame(rare, docs.schema)).prototypes[0]
    for model in (language.learn_languages(docs), language.learn_languages(docs, sample_rows=100)):
        assert model.names == ["de", "en"]
        assert model.prototypes[0] @ alone > 0.99999


def test_quality_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        text = made_up_text(rng, rng.choice(list(COMMON)), rng.randint(20, 200))
        good = rng.random() < 0.8
        if not good:
            text = rng.choice([text.upper().replace(" ", "!! "), " ".join([text.split()[0]] * 40), text.replace(" ", " ### ")])
        rows.append((i, text, int(good), 0.1))
    docs = spark.createDataFrame(rows + [(901, None, 1, 0.1), (902, "x", None, 0.1)], "doc_id long, text string, quality int, score double")
    labels = docs.select("doc_id", "quality")
    model = quality.learn_quality(docs, labels.where("doc_id < 600 or doc_id > 900"), sample_rows=500)
    held_out = docs.where("doc_id between 600 and 899").select("quality", model.score("text").alias("s")).collect()
    assert sum((r.s >= 0.5) == (r.quality == 1) for r in held_out) >= 0.98 * len(held_out)
    odd = spark.createDataFrame([(None,), ("",), ("a",)], "text string").select(model.score("text").alias("s")).collect()
    assert len({r.s for r in odd}) == 1 and 0 <= odd[0].s <= 1
    one_class = quality.learn_quality(docs, labels.where("quality = 1"))
    assert docs.where(one_class.score("text") < 0.5).count() == 0
    assert docs.limit(0).select(quality.learn_quality(docs, labels.limit(0)).score("text")).count() == 0


def test_longest_run():
    assert [quality.longest_run(t) for t in (b"", b"a", b"a b", b"a a", b"b a a a c c", b"x x x x")] == [1, 1, 1, 2, 3, 4]
