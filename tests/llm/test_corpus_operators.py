"""Corpus operators against brute-force versions, on small rows made up for the tests, odd ones included."""

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from summitry.llm import (class_lm, decontaminate, html_blocks, jaccard_join, main_text, mixing, surrogates, token_codec,
                          token_counts, toxicity, vector_graph)
from summitry.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, score string, items string"


def rows():
    """Texts with near copies, exact copies, repeated rows and keys, nulls, and columns with clashing names."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(30):
        base = [draw.choice(words) for _ in range(draw.choice([1, 2, 5, 40, 120]))]
        texts.append(" ".join(base))
        if i % 3 == 0 and len(base) > 30:
            texts += [" ".join(base[:-1] + ["Other"]), " \n".join(base).upper(), " ".join(base[5:] + ["x", "y"])]
    texts += ["", None, " \t ", "same", "same", "long" * 3000]
    out = [(i, t, f"s{i % 3}" if i % 7 else None, "own", "own") for i, t in enumerate(texts)]
    return out + [out[3], (3, "another text with the same key", "s1", None, None), (None, "no key at all", "s1", None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def test_components_are_named_by_their_smallest_node(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(90, 80), (80, 85), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {80: 80, 85: 80, 90: 80}


@pytest.mark.parametrize("size,share", [(3, 0.9), (2, 0.6)])
def test_near_duplicates_equal_all_pairs(documents, size, share):
    sets = []
    for i, text, *_ in rows():
        words = (text or "").encode().lower().split()
        sets.append((i, {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()))
    group = list(range(len(sets)))
    for (a, (_, x)), (b, (_, y)) in itertools.combinations(enumerate(sets), 2):
        if x and y and len(x & y) >= share * len(x | y) - 1e-9 and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(x), smallest[g] if x else i) for (i, x), g in zip(sets, group))
    found = jaccard_join.near_duplicates(documents, size, share).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == want


def test_benchmark_windows_equal_a_plain_scan(spark, documents):
    benchmark = spark.createDataFrame(
        [(1, " ".join(rows()[0][1].split()[:1])), (2, "w1 w2 w3"), (3, None), (4, "--"), (5, rows()[-7 - 2][1])], "item_id long, text string")
    items = {i: (t or "").lower().split() for i, t in benchmark.collect() if t and t != "--"}
    want = Counter()
    for i, text, *_ in rows():
        words, hit, found = (text or "").lower().split(), set(), set()
        for item, x in items.items():
            width = min(10, len(x))
            windows = {tuple(x[j:j + width]) for j in range(len(x) - width + 1)} if x else set()
            for j in range(len(words) - width + 1):
                if tuple(words[j:j + width]) in windows:
                    hit |= set(range(j, j + width))
                    found.add(item)
        want[i, len(words), len(hit), tuple(sorted(found))] += 1
    got = decontaminate.contamination(documents, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got) == want
    clean = decontaminate.remove_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == sum(n for k, n in want.items() if not k[2])


def test_mix_meets_its_targets(documents):
    taken = mixing.words_taken(mixing.mix(documents, block_words=16)).collect()
    assert len(taken) == len(rows())
    assert all(r.taken <= 3 * r["size"] for r in taken)
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert sum(r["size"] for r in own) == own[0].source_size


def test_token_files_give_every_id_back(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for i, text in sorted(((r[0], r[1]) for r in rows()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_codec.tokens_written(documents).collect()), key=lambda r: r[1]) == want


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0] + [2 ** i for i in range(30)])
    lengths = token_codec.code_lengths(counts, 8)
    assert lengths[0] == 0 and lengths.max() <= 8 and sum(2.0 ** -int(x) for x in lengths[1:]) == 1
    assert list(token_codec.code_lengths(np.array([5, 2, 1, 1]), 8)) == [1, 2, 3, 3]


def test_token_counts_equal_the_library(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["it's  DON'T", "<|endoftext|>x", "ΟΔΟΣ é 日本語 ½ 12", "\x1c a b"]
    with open(path, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read())
    for text in odd + [r[1] or "" for r in rows()]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(documents).where("n_tokens is null").count() == 0


def test_language_model_counts_and_beats_the_base(documents):
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    texts = [(i, (t or "").encode().lower().split() + [b""], i is not None and i % 5 == 0) for i, t, *_ in rows()]
    seen = Counter(w for _, words, held in texts if not held for w in words)
    total = sum(seen.values())
    want = Counter((i, held, len(w), sum(x in seen for x in w), total,
                    round(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in w), 6)) for i, w, held in texts)
    found = class_lm.score_documents(documents, held_out, classed_words=50, classes=4, nearby=80).collect()
    assert Counter((*r[:5], round(r.base_score, 6)) for r in found) == want
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_rare_words_have_the_class_of_their_neighbours(spark):
    draw = random.Random(3)
    texts = [" ".join(f"the {kind}{draw.randrange(200)} {verb}" for kind, verb in draw.choices([("cat", "runs"), ("sea", "shines")], k=20))
             for _ in range(100)]
    new = ["the cat7 runs", "the cat7 shines", "the sea7 shines", "the sea7 runs"]
    documents = spark.createDataFrame(list(enumerate(texts + new)), "doc_id long, text string").repartition(3)
    # Of the frequent words only two tell the kinds apart, so the others must find their class by their neighbours.
    found = {r.doc_id - 100: r.score for r in class_lm.score_documents(
        documents, F.col("doc_id") >= 100, classed_words=20, classes=6, nearby=100).collect()}
    assert found[0] > found[1] + 0.5 and found[2] > found[3] + 0.5


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 12))
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400 + i, vectors[0].tolist()) for i in range(9)]
    table += [(500, None), (550, [0.0] * 12), (600, [float("nan")] * 12), (650, [None] * 12)]
    found = vector_graph.nearest_neighbours(spark.createDataFrame(table, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    answers = {}
    for r in found.orderBy("query_id", "rank").collect():
        answers.setdefault(r.query_id, []).append(r.vec_id)
    assert set(answers) == {0, 50, 100, 150, 200, 250, 400} and answers[0] == [400, 401, 402, 403, 404]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = sum(len({*answers[q]} & {*np.argsort(-(unit @ unit[q]))[1:6]}) for q in range(50, 300, 50))
    assert hits >= 0.9 * 25


def test_toxic_words_are_learnt_and_others_left_alone(spark):
    draw = random.Random(2)
    plain = [f"word{i}" for i in range(60)]
    texts = [(i, " ".join(draw.choices(plain, k=30) + ["grumbak", "grumbax"] * (i % 4 == 0))) for i in range(400)]
    documents = spark.createDataFrame(texts + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents, labels).collect()}
    assert all(found[i] == (i % 4 == 0) for i in range(300, 400)) and found[900] == found[901] == 0


def test_rare_toxic_words_are_learnt_from_many_labels(spark):
    draw = random.Random(5)
    plain = [f"word{i}" for i in range(60)]
    # Invented words; one toxic text in 250 has the rare one.
    texts = [(i, " ".join(draw.choices(plain, k=8) + (["zilfrop"] if i % 500 == 0 else ["grumbak"]) * (i % 2 == 0))) for i in range(6000)]
    texts.append((9000, "word1 zilfrop word2"))
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(6000)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(documents, labels).where("doc_id = 9000").first().predicted == 1


def test_surrogates_keep_identity_and_format(spark):
    # Invented people, addresses and numbers.
    texts = [(1, "Mr. Tom Hall, 81.2.3.4, tom@hall.example.org. Mr. Tom Hall!"), (2, "Frau Berg or Mr. Tom Hall? 4000 1234 5678 9010"),
             (3, None), (4, "plain, 3.14 and 2024-01-02"), (4, "")]
    found = surrogates.replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").collect()
    new = {(r.doc_id, r.n_replaced): r.text for r in found}
    assert len(found) == 5 and new[3, 0] is None and {r.text for r in found if r.doc_id == 4} == {texts[3][1], ""}
    name = new[1, 4].split(",")[0]
    assert new[1, 4].count(name) == 2 and name in new[2, 3] and "Hall" not in new[1, 4] + new[2, 3]
    assert "hall.example" not in new[1, 4] and new[2, 3][-19:].replace(" ", "").isdigit() and "4000 1234" not in new[2, 3]


def test_surrogates_follow_a_person_through_a_text(spark):
    # Invented people.
    texts = [(1, "Mr. Tom Hall came. Tom Hall left. Mr. Hall slept. Hall's dog, Tom's cat."), (2, "Dr. Tim Hall, Mrs. Ann O'Brien; O'Brien"),
             (3, "The Hall was empty in 2024."), (4, "Mr. Tom.Hall@example.org")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").collect()}
    given, family = found[1].text.split()[1:3]
    assert found[1].text == f"Mr. {given} {family} came. {given} {family} left. Mr. {family} slept. {family}'s dog, {given}'s cat."
    assert found[1].n_replaced == 5 and found[2].n_replaced == 3 and {given, family}.isdisjoint({"Tom", "Hall"})
    other = found[2].text.replace(",", "").replace(";", "").split()
    assert other[2] == family and other[1] != given and other[5] == other[6] != "O'Brien"
    assert found[3].text == texts[2][1] and "Hall" not in found[4].text and found[4].n_replaced == 1


def test_personal_numbers_and_keys_are_told_from_others(spark):
    # All invented; the keys are letters and digits in a row, and open nothing.
    run = "abcdefghij0123456789ABCDEFGHIJ0123456789"
    private = ["415-555-2671", "415.555.2671", "415 555 2671", "1-415-555-2671", "030 1234567", "0171-2345678", "020 7946 0958",
               "01 23 45 67 89", "089/1234567", "07911123456", "0049 30 1234567", "3782 822463 10005", "3782-822463-10005",
               "2001:db8::8a2e:370:7334", "fe80::1", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "AKIA" + "ABCDEFGHIJKLMNOP",
               "ghp_" + run[:36], "sk_live_" + run[:24], "xoxb-" + run[:20], "AIza" + run[:35], "glpat-" + run[:20],
               "eyJ" + run + ".eyJ" + run + "." + run]
    other = ["2024-01-02", "01.02.2024 12:30", "01-02-2024", "12:30:45", "x[1::2]", "std::vector", "face::add", "3.14159", "1,234,567.89",
             "version 10.2.1", "0-13-110362-8", "0131103628", "978-0-13-110362-7", "1990-2005", "100 200 300", "sk-learn-is-a-python-library",
             "0.123456789", "pages 415-555", "00:01:02"]
    texts = [(i, f"See {x}, please.") for i, x in enumerate(private + other)]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").collect()}
    assert [x for i, x in enumerate(private) if found[i].n_replaced != 1 or x in found[i].text or found[i].text[-9:] != ", please."] == []
    assert [x for i, x in enumerate(other, len(private)) if found[i].text != texts[i][1]] == []


def test_main_text_without_its_surroundings():
    # An invented page; the labeller has only seen composed ones.
    page = ("<body><div id='header'><a href='/'>Home</a></div><div class='entry-content'><h1>Fish &amp; chips</h1><p>A first"
            "<br>paragraph  of words.<p>And a second one.</div><section class='comments'><p>I liked this text a lot.</p></section>"
            "<script>var x = '</p>';</script><footer>Imprint</footer>")
    sample = ["<nav><a>Start</a></nav><article><p>Some sentences about the sea and ships.</p><p>More of them follow here.</p></article>"]
    labeller = main_text.train(sample, 600)
    found = [(b, b.text) for b in main_text.blocks(page)]
    kept = [t for (_, t), keep in zip(found, labeller([main_text.features(found)])[0]) if keep]
    assert kept == ["Fish & chips", "A first paragraph of words.", "And a second one."]


def test_text_after_a_self_closing_drawing_stays():
    page = "<p>Before <svg class='icon'/> and after.</p><svg viewBox='0 0 1 1'><path d='M0'/><text>drawn</text></svg><p>The end.</p>"
    assert [b.text for b in html_blocks.blocks(page)] == ["Before and after.", "The end."]
