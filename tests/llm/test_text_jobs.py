"""Operators on texts against brute force, on small made-up rows that include odd ones."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetplan.llm import decontamination, graph, language, mixing, near_duplicates, personal_data, quality

ODD = [(None, "a text without an id", None, None), (9001, None, "en", "a"), (9002, "", "en", None), (9003, " \n\t ", None, "b"), (9004, "one", "en", "a"), (9004, "one", "en", "a")]
SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, n, words="abcdefghijklmnopqrstuvwxyz"):
    pick = random.Random(seed)
    return [pick.choice(words) + pick.choice(words) + pick.choice("aeiou") for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    pick, rows = random.Random(1), list(ODD)
    for i in range(60):
        words = prose(i // 3, 80 + i // 3)
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), "en" if i % 2 else "fr", "abc"[i % 3]))
    rows.append((100, "word " * 50_000, "en", "a"))
    return spark.createDataFrame(rows, SCHEMA).withColumn("component", F.lit("a clashing name")).cache()


def test_near_duplicates_equal_brute_force(documents):
    rows = documents.where("doc_id < 9000").collect()
    sets = {}
    for r in rows:
        w = r["text"].split()
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    first = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    first[i] = min(first[i], first[j])
    got = near_duplicates.near_duplicates(documents).collect()
    assert len(got) == documents.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None and r["doc_id"] < 9000} == {i: (len(sets[i]), first[i]) for i in sets}
    assert [r["kept"] for r in got if r["doc_id"] == 9001] == [True]
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted({*first.values(), 9001, 9002, 9003, 9004})


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mixed_texts(none).count() == 0
    assert personal_data.redacted(none, personal_data.fit_spans(none)).count() == 0
    assert quality.judge_quality(none, quality.fit_rules(none, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
    assert language.in_known_language(none, language.fit_languages(none)).count() == 0
    assert decontamination.benchmark_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_columns_with_other_names_stay_as_they_are(spark):
    # Names that the operators use themselves, one of each.
    names = "slot start epoch row_key parts part row id key text_key set_key kept _id _set _key _held held spans strict _email _judged found lang_pred node band component".split()
    rows = [(i, " ".join(prose(i // 2, 60)), "en" if i % 2 else "fr", "a", *names) for i in range(12)]
    docs = spark.createDataFrame(rows, ", ".join([SCHEMA, *(f"`{n}` string" for n in names)]))
    benchmark = spark.createDataFrame([(1, rows[0][1])], "item_id long, text string")
    results = [
        near_duplicates.without_near_duplicates(docs), decontamination.without_benchmark_passages(docs, benchmark),
        personal_data.redacted(docs, personal_data.fit_spans(docs)), language.in_known_language(docs, language.fit_languages(docs)),
    ]
    assert [r.count() for r in results[:3]] == [6, 10, 12]
    for result in results:
        assert result.columns == docs.columns and set(result.select(*names).distinct().collect()) <= {tuple(names)}
    mixed = mixing.mixed_texts(docs)
    assert sorted(mixed.columns) == sorted(docs.columns) and set(mixed.select(*names[3:]).distinct().collect()) == {tuple(names[3:])}


def test_a_large_family_below_the_threshold_equals_brute_force(spark):
    # Copies of one text that each changed many words, some from a copy.
    pick, base, texts = random.Random(8), prose(77, 160), []
    for i in range(150):
        words = list(base if i % 5 else texts[-1] if texts else base)
        for _ in range(pick.choice([1, 3, 5, 6, 7, 9])):
            words[pick.randrange(len(words))] = "".join(prose(pick.random(), 2))
        texts.append(words)
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in texts]
    first = list(range(len(sets)))
    for _ in range(6):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    first[i] = first[j] = min(first[i], first[j])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(sets))] == first and 1 < len(set(first)) < 150


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 4), (None, 1)]
    got = dict(graph.components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_components_after_more_edges(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(200), pick.randrange(200)) for _ in range(160)]
    early, late = (spark.createDataFrame(rows, "a long, b long") for rows in (edges[:80], [*edges[80:], (900, 901), (None, 3)]))
    got = graph.merged_components(graph.components(early, "a", "b"), late, "a", "b").collect()
    assert sorted(got) == sorted(graph.components(early.union(late), "a", "b").collect())


def test_mix_meets_its_targets_and_keeps_texts_whole(documents):
    totals, _ = mixing.mix(documents, mixing.rotating_weights(documents), block=64)
    rows = totals.collect()
    assert len(rows) == documents.count()
    by_source = {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        by_source.setdefault(r["source"], [r["target"], r["source_size"], 0])[2] += r["taken"]
    for target, size, taken in by_source.values():
        assert abs(taken - target) <= 1 and target <= 3 * size
    texts = {r["doc_id"]: r["text"] for r in documents.where("text is not null").collect()}
    runs = {}
    for r in mixing.mixed_texts(documents, block=64).orderBy("start").collect():
        runs.setdefault((r["doc_id"], r["epoch"]), []).append(r["text"])
    assert runs and all("".join(parts) in texts[doc] for (doc, _), parts in runs.items() if doc != 9004)


def test_languages_on_held_out_texts(spark):
    # Made-up languages that share letters but not words.
    rows = [(i, " ".join(prose(i, 60, "abcdef" if i % 2 else "defghi")), "xx" if i % 2 else "yy") for i in range(80)]
    model = language.fit_languages(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    judge = language.language_of(spark, model)
    held = spark.createDataFrame([*rows[60:], (1, None, "und"), (2, "12 + 3", "und"), (3, "½ ² ①", "und")], "doc_id long, text string, lang string")
    got = held.select("lang", judge("text").alias("j")).select("lang", "j.*").toDF("lang", "found", "score").collect()
    assert all(r["lang"] == r["found"] and 0 <= r["score"] <= 1 for r in got)


def test_a_language_without_a_repeated_word_leaves_the_others_their_words(spark):
    # Made-up languages; the third has one short text.
    rows = [(i, " ".join(prose(i, 60, "abcdef" if i % 2 else "defghi")), "xx" if i % 2 else "yy") for i in range(80)]
    model = language.fit_languages(spark.createDataFrame([*rows[:60], (100, "kluz", "zz")], "doc_id long, text string, lang string"))
    assert model.languages == ["xx", "yy", "zz"] and {w for _, text, _ in rows[:4] for w in text.split()} & set(model.words)
    held = spark.createDataFrame(rows[60:], "doc_id long, text string, lang string")
    got = held.select("lang", language.language_of(spark, model)("text")["lang"].alias("found")).collect()
    assert all(r["lang"] == r["found"] for r in got)


def test_executors_pick_the_words_that_a_language_model_keeps(spark, monkeypatch):
    # Made-up languages. A collected top n has every partition send n candidates to Spark's driver.
    texts = spark.createDataFrame([(i, " ".join(f"{'ab'[i % 2]}{'xyz'[(i + j) % 3] * (j + 1)}" for j in range(4)), "ab"[i % 2]) for i in range(12)], "doc_id long, text string, lang string")

    def collect(self):
        raise AssertionError("rows were collected")

    monkeypatch.setattr(type(texts), "collect", collect)
    model = language.fit_languages(texts, max_entries=8)
    assert len(model.words) == len(model.grams) == 4 and model.table.shape == (8, 2)


def test_a_rare_language_is_learned_beside_large_ones(spark):
    # Made-up languages; the third has three texts among 600.
    letters = {"xx": "abcdef", "yy": "defghi", "zz": "jklmn"}
    rows = [(i, " ".join(prose(i, 60, letters[lang])), lang) for i, lang in enumerate(["xx", "yy"] * 300 + ["zz"] * 6)]
    model = language.fit_languages(spark.createDataFrame(rows[:603], "doc_id long, text string, lang string"), max_texts=20, max_entries=300)
    assert sum(w[0] in letters["zz"] for w in model.words) > 30
    held = spark.createDataFrame(rows[590:], "doc_id long, text string, lang string")
    got = held.select("lang", language.language_of(spark, model)("text")["lang"].alias("found")).collect()
    assert all(r["lang"] == r["found"] for r in got)


def test_text_counts_and_learned_rules(spark, documents):
    text = "a b c x a b c\n\n#tag a\n#tag a\n"
    counts = spark.createDataFrame([(text,), (None,)], "text string").select(quality.text_counts("text").alias("c")).select("c.*").collect()
    assert counts[0][:5] == (11, 17, 2, 1, 6) and set(counts[1]) == {0}
    rows = [(i, " ".join(w + ("%%%" if i % 4 == 0 else "") for w in prose(i, 70))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rules = quality.fit_rules(docs, docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality")).where("doc_id < 90"))
    assert {r["doc_id"] for r in quality.judge_quality(docs, rules).where("kept").collect()} == {i for i in range(120) if i % 4}


def test_personal_data_equals_plain_patterns(spark):
    # Made-up addresses and numbers, some damaged on purpose.
    texts = ["mail é a.b@c-d.org, or x@y", "a@b.cc@d.ee 1.2.3.4.5.6.7.8 300.1.1.1", "card 4111 1111 1111 1111 and 4111111111111112", "+49 (30) 1234-567.8) +1 2", "9" * 5000, "", None]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.fit_spans(docs)
    found = personal_data.find_personal_data(docs, model).select("text", personal_data.spelled("strict").alias("s")).collect()
    for r in found:
        spans = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, r["text"] or "") if valid(k, m[0])]
        assert r["s"] == ",".join(s for *_, s in sorted(spans))
    assert personal_data.redacted(docs, model).first()["text"] == "mail é [EMAIL], or x@y"


def test_personal_data_in_a_long_text(spark):
    """A made-up log of several pieces: every address is found at its place, and nothing else changes."""
    lines = [f"é host 10.{i % 250}.{i // 250}.7 and a{i}@example.org" for i in range(8000)]
    text, at, expected = "\n".join(lines), 0, []
    for line in lines:
        ip, mail = line.split()[2], line.split()[4]
        expected += [(at + line.index(ip), at + line.index(ip) + len(ip), 1), (at + line.index(mail), at + len(line), 0)]
        at += len(line) + 1
    model = personal_data.SpanModel([], [float("inf")] * 4)
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(rows, model).collect()}
    assert found == {1: expected, 2: [], 3: []}
    texts = {r["doc_id"]: r["text"] for r in personal_data.redacted(rows, model).collect()}
    assert texts == {1: "\n".join(["é host [IP] and [EMAIL]"] * 8000), 2: None, 3: ""}


def test_looser_forms_are_found_and_plain_numbers_left(spark):
    # Made-up numbers and addresses.
    pick = random.Random(3)
    rows = [f"Call +{pick.choice(['1 ', '44 ', '49 '])}{pick.randrange(200, 999)} {pick.randrange(200, 999)} {pick.randrange(1000, 9999)} or write to {w}@{w}.org today" for w in prose(4, 400)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    texts = ["Call (212) 555-0199 today", "Call 0171 5551234 today", "write to ann (at) home (dot) org", "On 2024-01-15 10:30 it was 1.234.567.890", "order 48213377120"]
    found = personal_data.redacted(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), personal_data.fit_spans(docs))
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == ["Call [PHONE] today", "Call [PHONE] today", "write to [EMAIL]", *texts[3:]]


def test_edited_benchmark_passages_are_found(spark):
    items = [(i, " ".join(prose(500 + i, 30))) for i in range(20)] + [(90, None), (91, "the of")]
    pick, rows = random.Random(2), []
    for i, text in items[:20]:
        words = text.split()
        for _ in range(i % 5):
            words[pick.randrange(len(words))] = "other"
        rows.append((i, ", ".join([*prose(i, 50), *words, *prose(-i, 50)]).upper()))
    rows += [(1000 + i, " ".join(prose(900 + i, 300))) for i in range(20)] + [(2000, None), (2001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_passages(docs, benchmark, items_per_pass=7).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(i, i) for i in range(20)]
    assert decontamination.without_benchmark_passages(docs, benchmark).count() == 22
