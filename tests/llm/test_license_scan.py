"""Licence notices against a plain scan of every block, on small rows made up for the tests, odd ones included."""

import math
import random
import re

from summitry.llm.license_scan import find_notices

PHRASES = [("a", "x1 x2 x3"), ("b", "X2"), ("none", "-- !")]
TEMPLATES = [("long", "x1 x2 x3 x4 x5 x6 x2"), ("short", "x7 x8"), ("one", "é9"), ("none", "...")]


def words_of(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def texts():
    draw = random.Random(7)
    pool = [f"x{i}" for i in range(1, 12)] + ["é9", "w", "w", "w"]
    out = [" ".join(draw.choice(pool) for _ in range(draw.choice([1, 3, 8, 30, 200]))) for _ in range(60)]
    out += ["X1-x2_X3", "x1 x2", "x3 x4 x5", None, "", " . ", "x7" + " w" * 5000 + " x8", "x1 " * 3000 + "x2 x3 x4 x5"]
    return out + out[:3]


def expected(words, threshold):
    exact = sorted((label, i) for label, phrase in PHRASES if (p := words_of(phrase))
                   for i in range(len(words)) if words[i:i + len(p)] == p)
    labels, best = set(), 0.0
    for label, template in TEMPLATES:
        own, width = set(words_of(template)), math.ceil(1.5 * len(words_of(template)))
        shares = [len(own & set(words[i:i + width])) / len(own) for i in range(len(words)) if own]
        if max(shares, default=0) >= threshold - 1e-9:
            labels.add(label)
            best = max(best, *shares)
    return exact, labels, best


def test_notices_equal_a_scan_of_every_block(spark):
    rows = [(i % 50, t, "own") for i, t in enumerate(texts())]
    documents = spark.createDataFrame(rows, "doc_id long, text string, phrases string").repartition(3)
    for threshold in (0.8, 0.5, 1.0):
        found = find_notices(documents, PHRASES, TEMPLATES, threshold).collect()
        assert len(found) == len(rows)
        got = sorted(((r.doc_id, r.n_words, sorted((p.label, p.start) for p in r.phrases), sorted({p.label for p in r.templates}),
                       round(max((p.containment for p in r.templates), default=0), 9)) for r in found), key=repr)
        want = []
        for i, text, _ in rows:
            exact, labels, best = expected(words_of(text), threshold)
            want.append((i, len(words_of(text)), exact, sorted(labels), round(best, 9)))
        assert got == sorted(want, key=repr)


def test_a_match_says_where_it_stands(spark):
    text = "w " * 40 + "x2 x1 w x4 x5 x3" + " w" * 40 + " x7 w x8"
    row = find_notices(spark.createDataFrame([(1, text)], "doc_id long, text string"), PHRASES, TEMPLATES).first()
    assert {(p.label, p.start, p.end) for p in row.templates} == {("long", 40, 46), ("short", 86, 89)}


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_notices(empty).count() == 0
    assert [list(r) for r in find_notices(spark.createDataFrame([(1, "x")], "doc_id long, text string"), [], []).collect()] == [[1, 1, [], []]]
