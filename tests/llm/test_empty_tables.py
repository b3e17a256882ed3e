"""Operators give no rows, and don't fail, for tables without rows."""

import pytest

from summitry.llm import decontaminate, jaccard_join, mixing, surrogates, token_codec, toxicity

OPERATORS = {
    "toxicity": lambda docs, labels, items: toxicity.score_toxicity(docs, labels),
    "near duplicates": lambda docs, labels, items: jaccard_join.keep_one_of_each(docs),
    "benchmark passages": lambda docs, labels, items: decontaminate.remove_contaminated(docs, items),
    "source mix": lambda docs, labels, items: mixing.mixed_documents(docs),
    "token files": lambda docs, labels, items: token_codec.tokens_written(docs),
    "personal data": lambda docs, labels, items: surrogates.replace_personal_data(docs, "key"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_no_documents_give_no_rows(spark, name):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    assert OPERATORS[name](docs, labels, items).count() == 0
