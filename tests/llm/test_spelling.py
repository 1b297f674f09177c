"""Spelling variants against all pairs of a small vocabulary."""

import random
from collections import Counter

from pyspark.sql import functions as F

from fleetplan.llm.spelling import near_words, spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words():
    """A family with one prefix, edits of its members, and repeated letters."""
    r = random.Random(4)
    stems = ["interna" + "".join(r.choices("aeiltn", k=r.randint(0, 4))) for _ in range(150)] + ["aaaaaaa", "aaaaaaaa", "abababab", "ñandúes", "straßenbahn"]
    out = set(stems)
    for s in stems * 2:
        i = r.randrange(len(s) + 1)
        out |= {s[:i] + r.choice("aeé") + s[i:], s[:i] + s[i + 1 :], s[:i] + "z" + s[i + 1 :]}
    return sorted(w for w in out if len(w) >= 6)


def test_near_words_equal_all_pairs(spark):
    words = made_up_words()
    given = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    for crowd in (2, 10_000):
        got = [(r["word"], r["other"]) for r in near_words(given, crowd).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_forms_and_roots(spark):
    r = random.Random(5)
    counts = {w: r.choice([1, 2, 3, 30, 40, 500]) for w in made_up_words()}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = {x["word"]: x for x in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    kept = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    assert got.keys() == kept.keys()
    forms = {}
    for w, n in kept.items():
        near = [o for o in kept if one_edit(w, o)]
        best = min(near, key=lambda o: (-kept[o], o), default=None)
        forms[w] = best if best and kept[best] >= 10 * n else None
        assert (got[w]["n"], got[w]["n_near"], got[w]["form"], got[w]["form_n"]) == (n, len(near), forms[w], kept.get(forms[w]))
    for w in kept:
        last = w
        while forms[last]:
            last = forms[last]
        assert got[w]["root"] == last
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_keep_accented_capitals(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ Voilà, x2y"), (2, None), (None, "")], "doc_id long, text string").withColumn("word", F.lit("other"))
    assert Counter(r["word"] for r in words_of(docs).collect()) == Counter(["ÉtÉ", "voilà", "x", "y"])
