"""Finding licence notices in documents, whole or slightly reworded.

Two searches share one reading of the texts. Phrases are found where their words stand one after another. Templates are
found by an exact set-similarity join: a block of text matches a template when it has at least ``THRESHOLD`` of the
template's distinct words, in any order. Blocks are all runs of half as many words again as the template has.

The join compares few blocks. A template's words are ordered by how many there are in all documents, rarest first. A
block that has enough of them has one of the first few (prefix filter). Texts shorter than the words needed are left out
(length filter), and so are words around which too few words of the template stand (positional filter). What is left is
counted exactly. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.llm.tasks import send_package
from summitry.llm.words import LETTERS_AND_DIGITS, word_hashes

THRESHOLD = 0.8
#: Words of all templates together, which every task receives.
MAX_TEMPLATE_WORDS = 1_000_000
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
#: Customary wordings of notices, by label.
TEMPLATES = PHRASES + [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the Apache License"),
    ("gnu", "licensed under the GNU General Public License"),
    ("gnu", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mozilla", "This source code form is subject to the terms of the Mozilla Public License"),
    ("creative-commons", "licensed under a Creative Commons Attribution International License"),
]

_PLACES = "array<struct<label: string, start: long, end: long, containment: double>>"
_PLACES_ARROW = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                    ("containment", pa.float64())]))


def _hashes(text: str) -> np.ndarray:
    found = [words for _, _, words in word_hashes(pa.array([text]), LETTERS_AND_DIGITS)]
    return found[0] if found else np.zeros(0, dtype=np.uint64)


@dataclass
class _Template:
    label: str
    words: np.ndarray  # places in the vocabulary, rarest first
    width: int  # words in a block
    needed: int

    @property
    def prefix(self) -> np.ndarray:
        return self.words[:len(self.words) - self.needed + 1]


class TemplateIndex:
    """The templates of a join, with their words ordered by ``counts`` (hash to number in all documents)."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[int, int], threshold: float):
        hashed = [(label, _hashes(text)) for label, text in templates]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(words for _, words in hashed)]))
        order = np.array([counts.get(int(x), 0) for x in self.vocabulary], dtype=np.int64)
        self.templates, self.by_word = [], {}
        for label, words in hashed:
            if not len(words):
                continue
            own = np.searchsorted(self.vocabulary, np.unique(words))
            own = own[np.lexsort((own, order[own]))]
            template = _Template(label, own, math.ceil(1.5 * len(words)), max(1, math.ceil(threshold * len(own) - 1e-9)))
            for word in template.prefix.tolist():
                self.by_word.setdefault(word, []).append(len(self.templates))
            self.templates.append(template)
        self.is_prefix = np.zeros(len(self.vocabulary) + 1, dtype=bool)
        self.is_prefix[list(self.by_word)] = True

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places of the words that templates have, their places in the vocabulary)."""
        if not len(self.vocabulary):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        found = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[found] == words)
        return at, found[at]

    def search(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, dict]]:
        """Yield (row, place) for every stretch of blocks that match a template; rows are cut at ``offsets``."""
        at, word = self.known(words)
        rows = np.searchsorted(offsets, at, "right") - 1
        rare = self.is_prefix[word]
        for number in sorted({t for w in np.unique(word[rare]).tolist() for t in self.by_word[w]}):
            template = self.templates[number]
            long_enough = np.diff(offsets)[rows] >= template.needed
            own = np.flatnonzero(np.isin(word, template.words) & long_enough)
            # Rows lie a block apart, so that no block reaches from one into the next.
            place = at[own] + rows[own] * template.width
            begins = place[np.isin(word[own], template.prefix)]
            near = (np.searchsorted(place, begins + template.width) - np.searchsorted(place, begins - template.width, "right")
                    >= template.needed)
            begins = begins[near]
            if not len(begins):
                continue
            # Only words within a block's reach of such a word can be in a matching block.
            after = np.searchsorted(begins, place - template.width, "right")
            close = (after < len(begins)) & (begins[np.minimum(after, len(begins) - 1)] < place + template.width)
            own, place = own[close], place[close]
            for first, last, most in _full_blocks(place, word[own], template.width, template.needed):
                row = int(rows[own[first]])
                yield row, {"label": template.label, "start": int(at[own[first]] - offsets[row]),
                            "end": int(at[own[last]] - offsets[row]) + 1, "containment": most / len(template.words)}


def _full_blocks(place: np.ndarray, word: np.ndarray, width: int, needed: int) -> Iterator[tuple[int, int, int]]:
    """(first, last, most): runs of blocks with ``needed`` distinct words, by their outermost words, and the most in one.

    A word counts for the blocks that end between it and its next occurrence, ``width`` places on at most.
    """
    order = np.lexsort((place, word))
    until = place + width
    again = word[order][1:] == word[order][:-1]
    until[order[:-1][again]] = np.minimum(until[order[:-1][again]], place[order[1:][again]])
    events = np.concatenate([place, until])
    change = np.concatenate([np.ones(len(place), dtype=np.int64), -np.ones(len(place), dtype=np.int64)])
    ends, which = np.unique(events, return_inverse=True)
    distinct = np.cumsum(np.bincount(which, change).astype(np.int64))
    full = np.concatenate([[False], distinct >= needed, [False]])
    for a, b in np.flatnonzero(full[1:] != full[:-1]).reshape(-1, 2).tolist():
        first = int(np.searchsorted(place, ends[a] - width, "right"))
        last = int(np.searchsorted(place, ends[b])) - 1
        yield first, last, int(distinct[a:b].max())


def find_notices(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                 templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, n_words, phrases, templates) for every row: the places where licence notices stand in its text.

    Places have a label, the numbers of their first word and of the word after their last, from 0, and the share of the
    template's distinct words that they have (1 for phrases). ``phrases`` and ``templates`` are (label, text) pairs; one
    without words is never found. A-Z count as lower case. A null text has no words; repeated rows and keys stay apart;
    other columns are ignored.
    """
    spark = documents.sparkSession
    send_package(spark)
    sequences = [(label, _hashes(text)) for label, text in phrases]
    vocabulary = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(_hashes(text) for _, text in templates)]))
    if len(vocabulary) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"The templates have {len(vocabulary)} distinct words; at most {MAX_TEMPLATE_WORDS} are allowed")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in batches:
            for _, _, words in word_hashes(batch["text"], LETTERS_AND_DIGITS):
                at = np.searchsorted(vocabulary, words)
                at[at == len(vocabulary)] = 0
                total[:-1] += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[used].view(np.int64)), pa.array(total[used])], ["word", "n"])

    counts = {}
    if len(vocabulary):
        # One row for each word of the templates.
        for row in (documents.select("text").mapInArrow(count, "word long, n long").groupBy("word")
                    .agg(F.sum("n").alias("n")).collect()):
            counts[row["word"] % (1 << 64)] = row["n"]
    index = spark.sparkContext.broadcast(TemplateIndex(templates, counts, threshold))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), dtype=np.int64)
            exact, similar = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for first, offsets, words in word_hashes(batch["text"], LETTERS_AND_DIGITS):
                sizes[first:first + len(offsets) - 1] = np.diff(offsets)
                for label, sequence in sequences:
                    for at in _runs(words, sequence).tolist():
                        row = int(np.searchsorted(offsets, at, "right")) - 1
                        if at + len(sequence) <= offsets[row + 1]:
                            start = int(at - offsets[row])
                            exact[first + row].append(
                                {"label": label, "start": start, "end": start + len(sequence), "containment": 1.0})
                for row, place in index.value.search(words, offsets):
                    similar[first + row].append(place)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(exact, _PLACES_ARROW), pa.array(similar, _PLACES_ARROW)],
                ["doc_id", "n_words", "phrases", "templates"])

    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, phrases {_PLACES}, templates {_PLACES}")


def _runs(words: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """Places where ``sequence`` stands in ``words``."""
    if not len(sequence):
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(words[:max(0, len(words) - len(sequence) + 1)] == sequence[0])
    for i in range(1, len(sequence)):
        at = at[words[at + i] == sequence[i]]
    return at


def license_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names, by exact phrases and by similar wordings."""
    found = find_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def labels(places) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(places)), ",")

    places = F.concat("phrases", "templates")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"), labels(F.transform(places, lambda x: x["label"])).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda x: x["containment"])), F.lit(0.0)).alias("score"))
