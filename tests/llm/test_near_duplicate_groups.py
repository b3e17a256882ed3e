"""Which texts near-duplicate detection compares, and how often they are copied for it; all texts are made up for the test."""

import random

import numpy as np

from summitry.llm import jaccard_join


def test_a_common_phrase_brings_no_unlike_sets_together():
    draw = np.random.default_rng(5)
    phrase = draw.integers(0, 2**64, 1, dtype=np.uint64)
    sets = [np.unique(np.append(draw.integers(0, 2**64, 60, dtype=np.uint64), phrase)) for _ in range(300)]
    keys = np.concatenate([jaccard_join.part_keys(x, 0.8) for x in sets])
    assert len(keys) > 300 * 20 and len(np.unique(keys)) == len(keys)


def test_turns_find_the_same_components(spark, monkeypatch):
    draw = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:draw.randint(0, 30)] + [f"x{i}"] + base[30:]) for i in range(60)]
    texts += [" ".join(base[:12] + [f"y{i}-{j}" for j in range(i)]) for i in range(20)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    def found():
        return sorted(jaccard_join.near_duplicates(documents, 2, 0.7).select("doc_id", "component_id").collect())

    whole = found()
    assert 1 < len({r.component_id for r in whole}) < 80
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 9)
    monkeypatch.setattr(jaccard_join, "TURN_HASHES", 4000)
    assert found() == whole


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "g h i j k l"), (3, None), (3, None), (None, "m n o")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, set(rows)))
