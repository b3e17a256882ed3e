"""Surrogates of names in scripts without capitals, and room for any number of people. All names are made up."""

import re

from pyspark.sql import functions as F

from summitry.llm import surrogates


def test_names_in_scripts_without_capitals_are_replaced(spark):
    texts = [(1, "Mr. 王伟 came late. Then 王伟 left."), (2, "We met Dr. محمد علي, and محمد sang."),
             (3, "Mrs. कमला, Mr. สมชาย"), (4, "王伟 has no title here."), (5, None), (6, "")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(
        spark.createDataFrame(texts, "doc_id long, text string"), "key").collect()}
    name = re.fullmatch("Mr. ([\u4e00-\u9fff]{2}) came late. Then ([\u4e00-\u9fff]{2}) left.", found[1].text)
    assert name and name[1] == name[2] != "王伟"
    people = re.fullmatch("We met Dr. ([\u0600-\u06ff]{4}) ([\u0600-\u06ff]{3}), and ([\u0600-\u06ff]{4}) sang.", found[2].text)
    assert people and people[1] == people[3] != "محمد" and people[2] != "علي"
    assert not re.search("कमला|สมชาย|[a-z]{4}", found[3].text)
    assert [found[i].text for i in (4, 5, 6)] == [texts[3][1], None, ""]
    assert [found[i].n_replaced for i in range(1, 7)] == [2, 2, 2, 0, 0, 0]


def test_each_attempt_has_more_names_and_addresses_to_choose_from(spark):
    rows = spark.range(9).select(
        F.col("id").cast("int").alias("attempt"), F.explode(F.array(*map(F.lit, ["family", "male", "ip"]))).alias("kind"))
    seed = F.sha2(F.lit("seed"), 256)
    found = {(r.kind, r.attempt): r.new for r in rows.select(
        "*", surrogates._surrogate(F.col("kind"), F.lit("Hall"), seed, F.col("attempt")).alias("new")).collect()}
    for kind in ("family", "male"):
        sizes = [len(found[kind, i]) for i in range(9)]
        assert sizes == sorted(set(sizes))
    assert found["ip", 0].startswith("10.") and 240 <= int(found["ip", 1].split(".")[0]) < 255
