"""Token alignment against two plain loops over bytes."""

import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetplan.llm.alignment import aligned_tokens, document_alignments, gallop

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Made up for the test, with odd characters and control strings.
TEXTS = [
    "A plain sentence, with commas; and 12.5 numbers.", "  two  spaces \n and\ttabs  ", "naïve café déjà vu 東京 \U0001f600 ok", "<|endoftext|> is text </s>", "a", " ", "don't  stop",
    "the▁mark is not a space", "x y ​ z", "word " * 3000 + "end", "ab" * 5000, "é \x1c \x00 \x85 odd", "", None, "A plain sentence, with commas; and 12.5 numbers.",
]


def plain(text):
    """Token ids of both tokenizers with their byte ranges; none if a tokenizer changes the text."""
    if not text:
        return [], []
    a, b = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    a.encode_special_tokens = True
    shown = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174]
    code = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    one = [(i, bytes(code[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    two = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if any(b"".join(t for _, t in x) != f" {text}".encode() for x in (one, two)):
        return [], []
    out = []
    for tokens in (one, two):
        at, ranges = 0, []
        for i, t in tokens:
            ranges.append((i, at, at + len(t)))
            at += len(t)
        out.append(ranges)
    return out


def groups(a, b):
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    cut = [[",".join(str(i) for i, _, e in x if lo < e <= hi) for x in (a, b)] for lo, hi in zip([0, *ends], ends, strict=False)]
    return ";".join("|".join(c) for c in cut), len(ends)


def test_groups_and_links_equal_plain_loops(spark, tmp_path):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, (None, "a", None)], "doc_id long, text string, tokens string")
    got = {r["doc_id"]: r["tokens"] for r in aligned_tokens(docs, FIRST, SECOND).collect()}
    expected, held = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = plain(text)
        links = Counter((x, y) for x, s, e in a for y, f, g in b if s < g and f < e) if len(a) < 4000 else None
        expected[i] = a, b, links
        assert (got[i]["n_a"], got[i]["n_b"], got[i]["groups"], got[i]["n_groups"]) == (len(a), len(b), *groups(a, b)), text
        if links is not None:
            assert {(p["pair"] // 32000, p["pair"] % 32000): p["times"] for p in got[i]["links"]} == links
            assert got[i]["n_links"] == links.total()
    assert got[7]["n_a"] == 0 and got[3]["n_a"] > 0

    few = [(i, t) for i, t in enumerate(TEXTS) if expected[i][2] is not None]
    spark.createDataFrame(few, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for i, _ in few:
        held.update(set(expected[i][2]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    for r in document_alignments(spark, str(tmp_path)).collect():
        links = expected[r["doc_id"]][2]
        assert r["count_sum"] == sum(n * held[p] for p, n in links.items())
        assert r["n_best"] == sum(n for p, n in links.items() if held[p] == best[p[0]])
        assert (len(r["groups_sha256"]) == 64) == (r["n_a"] > 0)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").repartition(2)
    assert aligned_tokens(docs, FIRST, SECOND).where(F.col("tokens.n_a") >= 0).count() == 0


def test_gallop_equals_binary_search():
    random = np.random.default_rng(1)
    ends = np.unique(random.integers(0, 10_000, 800))
    wanted = np.sort(random.integers(0, ends[-1] + 1, 500))
    for guess in (np.zeros(500, int), np.full(500, len(ends) - 1), random.integers(0, len(ends), 500)):
        assert (gallop(ends, wanted, guess) == np.searchsorted(ends, wanted)).all()
