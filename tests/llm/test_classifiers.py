"""Held-out accuracy of the trained models on made-up languages and insults."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from surveyspark.llm import language_id, toxicity

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "en", "ung", "ü"], "xc": ["ya", "ño", "que", "ll"]}
INSULTS = ["grobnak", "fizzwort", "dumbelo"]


def sentence(rng: random.Random, lang: str, words: int = 40) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(sentence(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(5, 300))), lang, "old") for k in range(600)]
    odd = [(600, None, "xa", ""), (601, "", None, ""), (602, "123 !?", "xa", ""), (603, " ".join(sentence(rng, "xb", 60_000)), None, ""), (603, "schenung", None, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string").repartition(3)
    net = language_id.fit(docs, F.col("doc_id") % 3 != 1)
    found = language_id.with_language(docs, net).collect()
    held_out = [r for r in found if r.doc_id < 600 and r.doc_id % 3 == 1]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.98 * len(held_out)
    assert {(r.doc_id, r.lang_pred) for r in found if r.doc_id >= 600} == {(600, "und"), (601, "und"), (602, "und"), (603, "xb")}
    assert all(0 <= r.score <= 1 for r in found) and len(found) == len(rows + odd)
    assert language_id.fit(docs.limit(0), F.lit(True)) is None
    assert {r.lang_pred for r in language_id.with_language(docs, None).collect()} == {"und"}


def test_insults_with_inserted_letters_are_found(spark):
    rng = random.Random(6)
    insult = lambda: (w := rng.choice(INSULTS))[:(k := rng.randint(2, len(w) - 2))] + rng.choice(["", "", "-", "x", "."]) + w[k:]
    rows, labels = [], []
    for k in range(800):
        words, toxic = sentence(rng, rng.choice(list(SYLLABLES)), rng.randint(10, 200)), k % 5 == 0
        for _ in range(rng.randint(1, 3) * toxic):
            words.insert(rng.randrange(len(words)), insult())
        rows.append((k, " ".join(words), 0))
        labels.append((k, int(toxic)))
    rows += [(800, None, 0), (801, "", 0), (802, "grobnak " + "ka to " * 50_000, 0), (802, "GROBNAK!", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(3)
    marks = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    machine = toxicity.fit(docs, marks, F.col("doc_id") % 4 != 2)
    found = toxicity.score(docs, machine).collect()
    held_out = [(r.predicted, int(r.doc_id % 5 == 0)) for r in found if r.doc_id < 800 and r.doc_id % 4 == 2]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert sorted((r.doc_id, r.predicted) for r in found if r.doc_id >= 800) == [(800, 0), (801, 0), (802, 1), (802, 1)]
    assert toxicity.score(docs, toxicity.fit(docs, marks.limit(0), F.lit(True))).filter("predicted = 1").count() == 0


def insulting_texts(quotes: int) -> tuple[list[list[str]], list[list[str]]]:
    """Made-up toxic and clean texts; so many clean ones quote each insult."""
    rng = random.Random(7)
    toxic, clean = ([sentence(rng, rng.choice(list(SYLLABLES))) for _ in range(300)] for _ in range(2))
    for k, text in enumerate(toxic):
        text.append(INSULTS[k % 3])
    for k in range(quotes * 3):
        clean[k].append(INSULTS[k % 3])
    return toxic, clean


def test_a_quoted_insult_stays_an_insult():
    machine = toxicity.train(*insulting_texts(quotes=1))
    assert (machine.probability(machine.margins(INSULTS)) >= toxicity.THRESHOLD).all()


def test_spaces_do_not_hide_an_insult(spark):
    machine = toxicity.train(*insulting_texts(quotes=0))
    # Made-up insults with inserted spaces between made-up words.
    texts = ["kato miruka g r o b n a k torumi", "schenung fiz zwo rt ungen", "tomika\nd u m b e l o", "kato mi ru ka to torumi", "g r o"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.predicted for r in toxicity.score(docs, machine).orderBy("doc_id").collect()] == [1, 1, 1, 0, 0]
