"""Personal data: strict patterns, and boosted trees over wider candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers that are valid in form, and these always count. Wide generators then
propose every span that might be one of them, written otherwise: spelled-out
addresses, numbers without a plus sign or with odd separators. Boosted trees
score each proposal by its format and the words before it. They learn from
the corpus: positive examples are the spans that a strict pattern confirms, as
they are and rewritten into the looser forms. A proposal that no strict pattern
confirms is a negative example, unless it has one of those forms itself and so
may well be right. For each kind the threshold is the lowest at which enough of
the held-out proposals above it are rewritten spans.

Everything but the fit to a bounded table of numbers runs in Spark SQL
functions, row by row and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.llm.boosting import Split, fit_trees, log_odds, score_sql
from fleetplan.llm.tables import drawn, saved

TRAINING_TEXTS = 20_000
TRAINING_SPANS = 50_000
KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "[A-Za-z0-9._%+-]"
# Each pattern finds the leftmost matches that do not overlap. Possessive
# quantifiers, and starts only where a run of characters starts or the last
# match ended, keep the time linear in the text.
STRICT = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9]){11,}+", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
_WIDE_EMAIL = r"(?i)(?<![\w.+-])[\w.+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}+){1,8}+"
_WIDE_NUMBER = r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"
_HINTS = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": r"\bip\b|host|server|address|adresse",
    "card": "card|karte|carte|tarjeta|visa|master",
    "phone": "phone|tel|call|mobil|fax|handy|móvil",
}
FEATURES = ["kind_no", "digits", "signs", "groups", "longest", "plus", "dots", "hinted", "glued", "trunk", "figure", "luhn"]
# Dates, amounts with grouped thousands, decimal numbers, and four short numbers with dots.
_FIGURE = (
    r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"
    r"|\A[1-9][0-9]{0,2}(?:([. ])[0-9]{3})(?:\3[0-9]{3})*\z|\A[0-9]+\.[0-9]+\z|\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z|\A(?:19|20)[0-9]{2}(?: ?[-/ ] ?(?:19|20)[0-9]{2})+\z"
)
# Made-up numbers that are no personal data, for corpora that have few of them.
PLAIN_NUMBERS = [
    text
    for i in range(40)
    for text in (f"on 20{i % 30:02}-0{i % 9 + 1}-{i % 18 + 10} {i % 14 + 10}:30", f"am {i % 18 + 10}.0{i % 9 + 1}.20{i % 30:02} 1{i % 9}", f"sum {i + 1}.{i + 200}.{i + 300}.{i + 400}", f"id {73_914_287_651 * (i + 1)}", f"ratio {i}.{918_273_645 + i}", f"from {1950 + i}-{1960 + i} {1970 + i}")
]
# At least 1,024 characters, up to one that is in no match: a rare sign, or a space between two letters.
_PIECE = r"(?s).{1024,}?(?:[^\w.%+@()\[\]\x20/-]|(?<=[A-Za-z])\x20(?=[A-Za-z])|\z)|.+"
_SPAN = "array<struct<start: int, end: int, value: string>>"


def _matches(text: Column, pattern: str, needs: str = "") -> Column:
    """Start, end and text of all matches, in code points; the gaps between them tell where they are."""
    hits = F.regexp_extract_all(text, F.lit(pattern), 0)
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def add(so_far, step):
        start = so_far["at"] + step["gap"]
        end = start + F.length(step["hit"])
        return F.struct(end.alias("at"), F.array_append(so_far["found"], F.struct(start.alias("start"), end.alias("end"), step["hit"].alias("value"))).alias("found"))

    none = F.array().cast(_SPAN)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])
    return F.when(text.contains(needs), found).otherwise(none) if needs else found


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit at the end of a string of digits is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), passes_luhn(_digits(value))).otherwise(False)
    return F.length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(text: Column) -> Column:
    """The text cut where no pattern can match across: ``at``, ``text`` and the end of the ``lead`` before it.

    Work on the matches of one piece grows with their number squared, so it has to be bounded.
    """
    cut = F.regexp_extract_all(text, F.lit(_PIECE), 0)

    def add(so_far, piece):
        one = F.struct(so_far["at"].alias("at"), piece.alias("text"), so_far["lead"].alias("lead"))
        return F.struct((so_far["at"] + F.length(piece)).alias("at"), F.right(piece, F.lit(24)).alias("lead"), F.array_append(so_far["found"], one).alias("found"))

    none = F.array().cast("array<struct<at: int, text: string, lead: string>>")
    return F.aggregate(cut, F.struct(F.lit(0).alias("at"), F.lit("").alias("lead"), none.alias("found")), add, lambda done: done["found"])


def _candidates(piece: Column) -> Column:
    """``strict``, the confirmed spans of a piece by kind, and ``wide``, the proposals with their features."""
    text = piece["text"]

    def before(s):
        near = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
        return F.right(F.concat(piece["lead"], near), F.lit(24))

    def of_kind(kind, spans):
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind_no"), s["value"].alias("value"), before(s).alias("before")))

    def features(strict, s):
        value, kind = s["value"], s["kind_no"]
        hinted = F.coalesce(*(F.when(kind == i, F.lower(s["before"]).rlike(_HINTS[k])) for i, k in enumerate(KINDS)))
        runs = F.filter(F.split(value, "[^0-9]+"), lambda r: r != "")
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), kind.alias("kind_no"),
            F.length(_digits(value)).alias("digits"), F.length(F.regexp_replace(value, r"[\w]", "")).alias("signs"), F.size(runs).alias("groups"),
            F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)).alias("longest"), value.startswith("+").cast("int").alias("plus"),
            (F.length(value) - F.length(F.replace(value, F.lit("."), F.lit("")))).alias("dots"), hinted.cast("int").alias("hinted"),
            F.right(s["before"], F.lit(1)).rlike(r"\w").cast("int").alias("glued"),
            value.rlike(r"\A(?:0[1-9]|\()").cast("int").alias("trunk"), value.rlike(_FIGURE).cast("int").alias("figure"),
            F.when((kind == KINDS.index("card")) & _valid("card", s), 1).otherwise(0).alias("luhn"),
            value.rlike(r"(?i)[(\[](?:at|dot)[)\]]").alias("spelled_out"),
            F.exists(strict, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]) & (b["kind_no"] == kind)).alias("confirmed"),
            F.exists(strict, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])).alias("taken"),
        )

    strict = F.concat(*(of_kind(k, F.filter(_matches(text, p, needs), partial(_valid, k))) for k, (p, needs) in STRICT.items()))
    numbers = _let(_matches(text, _WIDE_NUMBER), lambda found: F.concat(*(of_kind(k, found) for k in KINDS[1:])))
    wide = F.concat(of_kind("email", _matches(text, _WIDE_EMAIL)), numbers)
    return _let(strict, lambda sure: F.struct(sure.alias("strict"), F.transform(wide, partial(features, sure)).alias("wide")))


def _with_candidates(documents: DataFrame) -> DataFrame:
    """Add ``_strict`` and ``_wide``, the candidates of all pieces, with offsets in the whole text."""
    found = F.transform(_pieces(F.coalesce("text", F.lit(""))), lambda p: F.struct(p["at"].alias("at"), _candidates(p).alias("found")))

    def shifted(name):
        def move(p, s):
            return s.withField("start", s["start"] + p["at"]).withField("end", s["end"] + p["at"])

        return F.flatten(F.transform("_found", lambda p: F.transform(p["found"][name], partial(move, p))))

    return documents.withColumn("_found", found).withColumns({"_strict": shifted("strict"), "_wide": shifted("wide")}).drop("_found")


@dataclass
class SpanModel:
    """Trees, and for each kind the log odds from which a proposal counts."""

    trees: list[Split | float]
    thresholds: list[float]


def _loosened(kind: Column, value: Column, form: Column) -> Column:
    """A strict match written in one of six looser forms; null for IP addresses, which have none."""
    digits, name, host = _digits(value), F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    local = F.right(digits, F.lit(10))
    phone = (
        F.when(form == 0, F.substring(value, 2, 100)).when(form == 1, F.regexp_replace(local, r"\A(.{2,3})(.{3})(.{4})\z", "($1) $2-$3")).when(form == 2, F.regexp_replace(local, r"\A(.{2,3})(.{3})(.{4})\z", "$1-$2-$3"))
        .when(form == 3, F.concat(F.lit("0"), F.regexp_replace(local, r"\A(.{3})", "$1 "))).when(form == 4, F.concat(F.lit("0"), F.regexp_replace(local, r"\A(.{2})(.{4})", "$1/$2 "))).otherwise(F.concat(F.lit("0"), F.regexp_replace(F.right(digits, F.lit(9)), r"\A(.)(..)(..)(..)", "$1.$2.$3.$4.")))
    )
    mail = F.when(form < 2, F.concat(name, F.lit("(at)"), host)).when(form < 4, F.concat(name, F.lit(" [at] "), F.replace(host, F.lit("."), F.lit(" [dot] ")))).otherwise(F.concat(name, F.lit(" (at) "), F.replace(host, F.lit("."), F.lit(" (dot) "))))
    card = F.regexp_replace(digits, "(.{4})(?=.)", "$1.")
    return F.when(kind == KINDS.index("phone"), phone).when(kind == KINDS.index("email"), mail).when(kind == KINDS.index("card"), card)


def fit_spans(documents: DataFrame, max_texts: int = TRAINING_TEXTS, max_spans: int = TRAINING_SPANS, precision: float = 0.98) -> SpanModel:
    """Learn from the proposals of at most ``max_texts`` documents with an id, and at most ``max_spans`` of those.

    A kind without enough confirmed spans to rewrite gets an infinite threshold: only strict matches count.
    """
    def proposals(found, *more):
        return found.select("doc_id", F.explode("_wide").alias("s"), *more)

    found = _with_candidates(drawn(documents.select("doc_id", "text"), "doc_id", max_texts))
    sure = F.transform("_strict", lambda s: F.struct(s["start"].alias("at"), s["kind_no"].alias("kind"), s["value"].alias("value"), s["before"].alias("before")))
    found = saved(found.select("doc_id", "_wide", sure.alias("sure")))
    loose = found.select("doc_id", F.explode("sure").alias("c")).select("doc_id", "c.*")
    loose = loose.withColumn("value", _loosened(F.col("kind"), F.col("value"), F.pmod(F.xxhash64("doc_id", "at"), F.lit(6)))).where("value is not null")
    loose = _with_candidates(loose.withColumn("text", F.concat("before", "value")))
    loose = proposals(loose, "kind", "at", F.length("before").alias("from")).where("s.kind_no = kind and s.start = from and not s.confirmed")
    plain = _with_candidates(documents.sparkSession.createDataFrame(list(enumerate(PLAIN_NUMBERS)), "doc_id long, text string"))
    maybe = "not s.taken and CASE s.kind_no WHEN 0 THEN s.spelled_out WHEN 2 THEN s.luhn = 1 WHEN 3 THEN s.digits between 9 and 15 and s.figure = 0 and (s.trunk = 1 or s.groups between 2 and 5) ELSE false END"
    given = proposals(found).where(f"not ({maybe})").unionByName(proposals(plain))
    rows = given.withColumns({"at": F.col("s.start"), "rewritten": F.lit(False)}).unionByName(loose.select("doc_id", "s", "at", F.lit(True).alias("rewritten")))
    rows = rows.select("doc_id", *(F.col(f"s.{f}") for f in [*FEATURES, "confirmed"]), "at", "rewritten").orderBy(F.xxhash64("doc_id", "at"), "doc_id", "kind_no", "rewritten").limit(max_spans).collect()
    x = np.array([[float(r[f]) for f in FEATURES] for r in rows], np.float64).reshape(-1, len(FEATURES))
    right, sure = np.array([r["confirmed"] or r["rewritten"] for r in rows], bool), np.array([r["confirmed"] for r in rows], bool)
    held = np.arange(len(rows)) % 3 == 2
    trees = fit_trees(x[~held], FEATURES, right[~held].astype(float))
    odds, thresholds = log_odds(trees, x, FEATURES), []
    for kind in range(len(KINDS)):
        mine = held & ~sure & (x[:, 0] == kind) & (odds > 0)
        order = np.argsort(-odds[mine], kind="stable")
        values, good = odds[mine][order], np.cumsum(right[mine][order])
        last = np.flatnonzero(np.append(np.diff(values) != 0, True)[: len(values)] & (good >= precision * (np.arange(len(good)) + 1)) & (good >= 20))
        thresholds.append(float(values[last[-1]]) if len(last) else float("inf"))
    return SpanModel(trees, thresholds)


def _judged(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``_parts``: the pieces of ``text`` with their ``strict`` spans and all ``spans``, by start and then kind."""
    limits = " ".join(f"WHEN {i} THEN {t - 1e-6!r}D" for i, t in enumerate(model.thresholds) if np.isfinite(t))
    chosen = "cast(array() as array<struct<start: int, end: int, kind_no: int, score: double>>)"
    if limits:
        scored = f"transform(filter(p.found.wide, c -> not c.taken), c -> struct(c.start, c.end, c.kind_no, {score_sql(model.trees, 'c')} as score))"
        chosen = f"filter({scored}, c -> c.score >= CASE c.kind_no {limits} END)"
    beaten = "exists(more, d -> d.start < c.end and c.start < d.end and (d.score > c.score or d.score = c.score and struct(d.start, d.kind_no) < struct(c.start, c.kind_no)))"
    plain = "c -> struct(c.start, c.end, c.kind_no)"
    order = "(a, b) -> CASE WHEN struct(a.start, a.kind_no) < struct(b.start, b.kind_no) THEN -1 WHEN struct(a.start, a.kind_no) > struct(b.start, b.kind_no) THEN 1 ELSE 0 END"
    strict = f"transform(p.found.strict, {plain})"
    added = f"transform(array({chosen}), more -> transform(filter(more, c -> not {beaten}), {plain}))[0]"
    found = documents.withColumn("_parts", F.transform(_pieces(F.coalesce("text", F.lit(""))), lambda p: F.struct(p["at"].alias("at"), p["text"].alias("text"), _candidates(p).alias("found"))))
    return found.withColumn("_parts", F.expr(f"transform(_parts, p -> struct(p.at, p.text, array_sort({strict}, {order}) as strict, array_sort(concat({strict}, {added}), {order}) as spans))"))


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with ``strict`` and ``spans``: arrays of ``start, end, kind_no``, by start and then kind.

    Offsets count code points from 0, the end exclusive; ``kind_no`` is the
    place in ``KINDS``. ``spans`` holds the strict matches, and of the
    proposals above their threshold those that touch no strict match, the
    likeliest where they overlap. A null or empty text has none.
    """
    whole = "flatten(transform(_parts, p -> transform(p.{0}, s -> struct(s.start + p.at as start, s.end + p.at as end, s.kind_no))))"
    return _judged(documents, model).withColumns({name: F.expr(whole.format(name)) for name in ("strict", "spans")}).drop("_parts")


def spelled(spans: str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def redacted(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    A span that overlaps the one before it adds its own mark for its rest. All
    other columns are kept as they are.
    """
    found = _judged(documents.select(F.struct("*").alias("row"), "text"), model)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def add(so_far, s):
        gap = F.substring(so_far["text"], so_far["reach"] + 1, F.greatest(s["start"] - so_far["reach"], F.lit(0)))
        mark = F.when(s["end"] > so_far["reach"], F.get(names, s["kind_no"])).otherwise("")
        return F.struct(so_far["text"].alias("text"), F.greatest(so_far["reach"], s["end"]).alias("reach"), F.array_append(so_far["out"], F.concat(gap, mark)).alias("out"))

    def rest(done):
        return F.concat(F.array_join(done["out"], ""), F.substring(done["text"], done["reach"] + 1, F.length(done["text"])))

    def marked(p):
        start = F.struct(p["text"].alias("text"), F.lit(0).alias("reach"), F.array().cast("array<string>").alias("out"))
        return F.when(F.size(p["spans"]) > 0, F.aggregate(p["spans"], start, add, rest)).otherwise(p["text"])

    text = F.when(F.col("text").isNotNull(), F.array_join(F.transform("_parts", marked), ""))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: strict matches by kind, and all spans to redact."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, fit_spans(documents))
    counts = (F.expr(f"cast(size(filter(strict, s -> s.kind_no = {i})) as bigint) as n_{k}") for i, k in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(spelled("strict"), 256).alias("base_sha256"), spelled("spans").alias("spans"))
