"""Languages, phrases and ranked search on small rows built here, against plain versions of the same rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from galley.llm import collocations, languages, search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Columns that the operators don't ask for, with names that they use inside.
SCHEMA = "doc_id long, text string, lang string, chunk string, own string, `key` string, item string, score string, words string"


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x", "x", "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: shared passages, copies, set phrases, line ends and odd blanks, nulls and a very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 4))) for _ in range(60)]

    def write(n):
        out = []
        while len(out) < n:
            out += ["New", "York", "city"] if rng.random() < 0.08 else rng.choices(words, k=rng.randint(1, 9))
            out[-1] += rng.choice(["", "", "", ".", ",\n", "\t", "  ", ";"])
        return " ".join(out)

    passage = write(300)
    texts = [write(rng.randint(1, 200)) for _ in range(60)] + [write(5) + "\n" + passage] * 5 + [write(7) + " " + passage]
    texts += ["one two " * 4_000, None, "", " \n ", ".,;", "a", "A b", "漢"]
    made = [(i, t, rng.choice(["en", "en", "de", None])) for i, t in enumerate(texts)]
    return [*made, made[3], made[3], (None, passage, "en"), (None, None, None)]


def test_phrases_are_counted_and_scored_like_all_phrases_of_all_texts(spark, rows):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    want = set()
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= 6}
        held = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        scored = []
        for p in found.keys() - held:
            score, _, left, right = min(
                (2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p))
            )
            scored.append((-score, -count[p], " ".join(p).encode(), left, right))
        want |= {(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:40], 1)}
    got = collocations.collocations(_frame(spark, rows).repartition(3), at_least=6, most=40).collect()
    assert len(got) == len(want) > 60 and {tuple(r) for r in got} == want


def test_a_shared_passage_is_one_set_of_chunks(spark, rows):
    chunks = collocations.dictionary(_frame(spark, [r for r in rows if r[0] is not None and 60 <= r[0] < 66]).withColumn("lang", F.lit("en")))
    found = chunks.agg(F.sum("times"), F.count("*"), F.sum(F.col("own") * F.col("times"))).first()
    assert found[1] < found[0] / 2
    assert found[2] == sum(len([w for w in re.split(r"[\s.,;:!?]+", r[1]) if w]) for r in rows if r[0] is not None and 60 <= r[0] < 66)


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(_frame(spark, [])).count() == 0
    assert collocations.collocations(_frame(spark, [(1, None, None), (2, " ", "en")]), at_least=1).count() == 0


def _ranked(rows, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(i, c) for i, t, _ in rows if (c := Counter(term.findall((t or "").translate(LOWER))))]
    total, words = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    for item, text in items:
        scored = []
        for key, count in docs:
            m = 100 - 90 + 90 * sum(count.values()) * total // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m))
                for t in set(term.findall((text or "").translate(LOWER))) if t in count
            )
            if score > 0:
                scored.append((-score, key is None, key))
        yield from ((item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1))


@pytest.mark.parametrize("at_once", [1_000, 2])
def test_search_equals_scoring_every_text(spark, rows, at_once):
    texts = [r[1] for r in rows if r[1]]
    items = [(1, texts[4][:200]), (2, "new YORK"), (3, None), (4, "..."), (5, "one"), (6, "missing"), (7, texts[62][:400])]
    asked = spark.createDataFrame([*items, items[1]], "item_id long, text string")
    got = search.search(_frame(spark, rows).repartition(3), asked, k=4, at_once=at_once, most_broadcast=at_once).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _ranked(rows, items, 4)))


def test_search_without_documents_or_items_is_empty(spark, rows):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(_frame(spark, []), asked).count() == 0
    assert search.search(_frame(spark, rows), asked.limit(0)).count() == 0


# Made-up sentences from a few common words of two languages.
_COMMON = {"en": "the of and to in that was for with his they this have from".split(), "de": "der die und das ist nicht mit sich auf eine auch werden für".split()}


def test_languages_are_told_apart_and_other_text_is_rejected(spark):
    rng = random.Random(2)
    write = lambda lang: " ".join(rng.choices(_COMMON[lang], k=rng.randint(12, 60)))
    known = [(i, write(lang), lang) for i, lang in enumerate(["en", "en", "de"] * 80)]
    model = languages.train(_frame(spark, [*known, (None, None, "en"), (900, "", "en"), (901, "x", None), known[0]]), per_language=60)
    assert set(model.languages) == {"en", "de"}
    held_out = [(1000 + i, write(lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    odd = [(1, None, None), (2, "", None), (3, "12 %%", None), (4, "漢字仮名交じり文" * 9, None), (None, write("en").upper(), None)]
    got = {r.doc_id: r for r in languages.identify(_frame(spark, held_out + odd), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in held_out)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [(got[i].lang_pred, got[i].score, got[i].rejected) for i in (1, 2, 3)] == [("und", 0, True)] * 3
    assert got[4].rejected and got[None].lang_pred == "en"
    assert sum(got[i].rejected for i, _, _ in held_out) < 20


def test_without_known_languages_all_texts_are_undetermined(spark):
    model = languages.train(_frame(spark, [(1, "the", None)]))
    assert [r.lang_pred for r in languages.identify(_frame(spark, [(1, "the", "en")]), model).collect()] == ["und"]
