"""Corpus language model over word classes, and every document's probability under it.

The most frequent words are put into classes by exchange clustering (Brown et al., 1992; Martin et al., 1998): a word
moves to the class that raises the likelihood of the corpus's word pairs most, until none gains. Every other word then
joins the class under which its own neighbours are most likely. The end of a text is a class of its own. A text's
probability is the product over its tokens of P(class | two classes before) and P(word | class).

Counts cover the whole training corpus, and every word of it has a class. What a task or the driver holds is bounded by
the parameters below; words outside the ``NEARBY`` most frequent find their class and count by a join.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.llm.tasks import freed_shuffles, send_package
from summitry.llm.words import word_hashes
from summitry.session import cut_lineage

#: Words that the exchange moves; all others join the classes that it finds.
CLASSED_WORDS = 1000
CLASSES = 64
NEARBY = 200_000
ROUNDS = 8
#: Observations that the next shorter history counts for.
BACKOFF = 20.0
#: Stands for the end of a text among word hashes.
END = np.uint64(0)
#: Words whose neighbours a task counts at a time, and texts whose classes it reads at a time.
HELD_WORDS = 1 << 20
HELD_TEXTS = 256


@dataclass
class Words:
    """The most frequent words as sorted hashes with their counts and classes, and sums over all words."""

    words: np.ndarray
    counts: np.ndarray
    word_class: np.ndarray
    class_totals: np.ndarray
    #: Share of each class that is left to words never seen: what words seen once have of it, and none at a text's end.
    unseen: np.ndarray
    #: The class that a word never seen counts as for the words after it.
    likely_new: int
    n_tokens: int
    n_distinct: int

    def base(self, count: np.ndarray) -> np.ndarray:
        """log10 of the add-one unigram probability of words with these counts."""
        return np.log10((count + 1) / (self.n_tokens + self.n_distinct + 1))

    def emitted(self, count: np.ndarray, of: np.ndarray) -> np.ndarray:
        """log10 P(word | its class), and 0 for words never seen."""
        of = np.where(count > 0, of, 0)
        return np.where(count > 0, np.log10((1 - self.unseen[of]) * np.maximum(count, 1) / np.maximum(self.class_totals[of], 1)), 0.0)


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """A class for each word from the counts of word pairs; the last two rows and columns keep classes of their own."""
    n = len(pairs) - 2
    classes = max(1, min(classes, n))
    of = np.concatenate([np.arange(n) % classes, [classes, classes + 1]])
    member = np.eye(classes + 2)[of]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    own = np.stack([pairs.sum(axis=1), pairs.sum(axis=0)])

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for w in range(n):
            old, loop = of[w], pairs[w, w]
            out, back = after[w].copy(), before[w].copy()
            out[old] -= loop
            back[old] -= loop
            table[old] -= out
            table[:, old] -= back
            table[old, old] -= loop
            rows, columns = table[:classes], table[:, :classes].T
            totals = np.stack([rows.sum(axis=1), columns.sum(axis=1)])
            gain = (f(rows + out) - f(rows)).sum(axis=1) + (f(columns + back) - f(columns)).sum(axis=1)
            diagonal = table.diagonal()[:classes]
            gain += (f(diagonal + out[:classes] + back[:classes] + loop) - f(diagonal + out[:classes])
                     - f(diagonal + back[:classes]) + f(diagonal))
            gain -= (f(totals + own[:, w:w + 1]) - f(totals)).sum(axis=0)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += out
            table[:, new] += back
            table[new, new] += loop
            if new != old:
                moved += 1
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return of[:n]


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``word_hashes``, with ``END`` after the words of each text."""
    for first, offsets, words in word_hashes(column):
        yield first, offsets + np.arange(len(offsets)), np.insert(words, offsets[1:], END)


def _look_up(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the sorted ``known``, whether it is there) for each word."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def _counted(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    """(key, n): how often each key comes up; ``keys`` yields those of a batch of rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            if not held:
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
            every = np.concatenate([k for k, _ in held])
            found, at = np.unique(every, return_inverse=True)
            return found, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

        for batch in batches:
            for some in keys(batch):
                held.append(np.unique(some, return_counts=True))
                if len(held) >= 64:
                    held[:] = [merged()]
                    if len(held[0][0]) > 2_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], ["key", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["key", "n"])

    return rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _gains(table: np.ndarray) -> np.ndarray:
    """What one neighbour adds to the log-likelihood of a word in each class.

    ``table`` counts pairs of classes, of which the last two, other words and the end, take no words. Rows are the
    classes of the word after, then those of the word before.
    """
    total, first, second = max(table.sum(), 1), table.sum(axis=1), table.sum(axis=0)
    after = (table + BACKOFF * (second + 1) / total) / (first[:, None] + BACKOFF)
    before = (table + BACKOFF * (second + 1) / total) / (second + 1)
    return np.log(np.concatenate([after[:-2].T, before[:, :-2]]))


def word_classes(documents: DataFrame, classed_words: int = CLASSED_WORDS, classes: int = CLASSES) -> tuple[DataFrame, int]:
    """The table (key, n, class) of all words of ``documents`` by hash, and the number of classes; the last is the end's."""
    spark = documents.sparkSession
    texts = documents.select("text")
    with freed_shuffles(spark):
        counts = _counted(texts, lambda batch: (words.view(np.int64) for _, _, words in _texts(batch["text"])))
        top = counts.where(F.col("key") != int(END)).orderBy(F.desc("n"), "key").limit(classed_words).toArrow()
        frequent = np.sort(top["key"].to_numpy().view(np.uint64))
        size = len(frequent) + 2
        shared = spark.sparkContext.broadcast(frequent)

        def places(found: np.ndarray) -> np.ndarray:
            known = shared.value
            if not len(known):
                return np.where(found == END, 1, 0)
            at, there = _look_up(found, known)
            return np.where(there, at, np.where(found == END, len(known) + 1, len(known)))

        def pairs_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for _, _, found in _texts(batch["text"]):
                at = places(found)
                yield np.concatenate([[size - 1], at[:-1]]) * size + at

        table = _counted(texts, pairs_of).toArrow()
        pairs = np.bincount(table["key"].to_numpy(), table["n"].to_numpy(), size * size).reshape(size, size)
        of = exchange_classes(pairs, classes)
        n_own = int(of.max(initial=0)) + 1
        start = np.concatenate([of, [n_own, n_own + 1]])
        member = np.eye(n_own + 2)[start]
        gains = _gains(member.T @ pairs @ member)
        width = len(gains)

        def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """For each other word the classes beside it, each as a number with how often it stands there."""
            held: list[tuple[np.ndarray, np.ndarray]] = []

            def merged() -> pa.RecordBatch:
                words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
                keys, n = np.unique(at * width + np.concatenate([c for _, c in held]), return_counts=True)
                at, beside = np.divmod(keys, width)
                starts = np.searchsorted(at, np.arange(len(words) + 1)).astype(np.int32)
                held.clear()
                return pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.ListArray.from_arrays(pa.array(starts), pa.array(n * width + beside))],
                    ["key", "beside"])

            for batch in batches:
                for _, _, found in _texts(batch["text"]):
                    at = places(found)
                    # A slice starts with a text and ends with an end.
                    other, beside = np.flatnonzero(at == size - 2), start[at]
                    held += [(found[other], beside[other + 1]), (found[other], beside[other - 1] + width // 2)]
                    if sum(len(w) for w, _ in held) >= 2 * HELD_WORDS:
                        yield merged()
            if held:
                yield merged()

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Rows come sorted by word; the last word of a batch may go on in the next one."""
            keys = beside = np.zeros(0, np.int64)
            for batch in itertools.chain(batches, [None]):
                ready = len(keys)
                if batch is not None:
                    lengths = batch["beside"].value_lengths().to_numpy()
                    keys = np.concatenate([keys, np.repeat(batch["key"].to_numpy(), lengths)])
                    beside = np.concatenate([beside, batch["beside"].flatten().to_numpy()])
                    ready = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
                if not ready:
                    continue
                words, at = np.unique(keys[:ready], return_inverse=True)
                n, which = np.divmod(beside[:ready], width)
                seen = np.bincount(at * width + which, n, len(words) * width).reshape(-1, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words), pa.array(seen[:, :width // 2].sum(axis=1).astype(np.int64)),
                     pa.array((seen @ gains).argmax(axis=1).astype(np.int32))], ["key", "n", "class"])
                keys, beside = keys[ready:], beside[ready:]

        others = (texts.mapInArrow(neighbours, "key long, beside array<long>").repartition("key")
                  .sortWithinPartitions("key").mapInArrow(choose, "key long, n long, class int"))
        # The exchange has counted its own words and the ends already.
        own = pa.table({"key": np.append(frequent, END).view(np.int64),
                        "n": np.delete(pairs.sum(axis=0), size - 2).astype(np.int64),
                        "class": np.append(of, n_own).astype(np.int32)})
        return cut_lineage(others.union(spark.createDataFrame(own)).where("n > 0")), n_own + 1


def _nearby(words: DataFrame, n_classes: int, nearby: int) -> Words:
    totals, singles = np.zeros(n_classes), np.zeros(n_classes)
    n_distinct = 0
    for of, n, distinct, single in words.groupBy("class").agg(
            F.sum("n"), F.count(F.lit(1)), F.count(F.when(F.col("n") == 1, 1))).collect():
        totals[of], singles[of] = n, single
        n_distinct += distinct
    unseen = np.minimum((singles + 1) / (totals + 2), 0.5)
    unseen[-1] = 0
    top = words.orderBy(F.desc("n"), "key").limit(nearby).toArrow()
    hashes = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    found = [hashes[order], top["n"].to_numpy()[order], top["class"].to_numpy()[order]]
    if not len(order):
        found = [np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, n_classes - 1)]
    return Words(*found, totals, unseen, int(singles[:-1].argmax()), int(totals.sum()), n_distinct)


def _lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def _classed_texts(documents: DataFrame, words: DataFrame, near: Words) -> DataFrame:
    """(doc_id, held_out, n_known, base_score, score, classes); ``score`` is that of the words within their classes.

    A word never seen has the number of classes for a class.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(near)
    sums = "doc_id long, held_out boolean, n_known long, base_score double, score double, classes array<short>"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words that aren't nearby have class -1; ``far`` lists them once for each text, ``places`` says where in it."""
        known = shared.value
        for batch in batches:
            for first, offsets, found in _texts(batch["text"]):
                at, here = _look_up(found, known.words)
                count, of = np.where(here, known.counts[at], 0), np.where(here, known.word_class[at], -1)
                size, starts = len(offsets) - 1, offsets[:-1]
                row, far = np.repeat(np.arange(size), np.diff(offsets))[~here], found[~here]
                order = np.lexsort((far, row))
                new = np.ones(len(far), dtype=bool)
                new[1:] = (np.diff(far[order]) != 0) | (np.diff(row[order]) != 0)
                n_far = np.bincount(row[order][new], minlength=size)
                places = np.empty(len(far), np.int32)
                places[order] = np.cumsum(new) - 1
                places -= (np.cumsum(n_far) - n_far)[row].astype(np.int32)
                some = batch.slice(first, size)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["held_out"], pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(np.where(here, known.base(count), 0.0), starts)),
                     pa.array(np.add.reduceat(known.emitted(count, of), starts)), _lists(np.diff(offsets), of.astype(np.int16)),
                     _lists(np.bincount(row, minlength=size), places), _lists(n_far, far[order][new].view(np.int64))],
                    ["doc_id", "held_out", "n_known", "base_score", "score", "classes", "places", "far"])

    def fill_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first in range(0, len(batch), HELD_TEXTS):
                some = batch.slice(first, HELD_TEXTS)
                lengths, of = some["classes"].value_lengths().to_numpy(), some["classes"].flatten().to_numpy().copy()
                n_far = some["far_class"].value_lengths().fill_null(0).to_numpy()
                row = np.repeat(np.arange(len(some)), some["places"].value_lengths().to_numpy())
                at = (np.cumsum(n_far) - n_far)[row] + some["places"].flatten().to_numpy()
                far_class, count = some["far_class"].flatten().to_numpy()[at], some["far_n"].flatten().to_numpy()[at]
                of[of < 0] = far_class
                more = [np.bincount(row, x, len(some)) for x in (count > 0, known.base(count), known.emitted(count, far_class))]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["held_out"], pa.array(some["n_known"].to_numpy() + more[0].astype(np.int64)),
                     pa.array(some["base_score"].to_numpy() + more[1]), pa.array(some["score"].to_numpy() + more[2]),
                     _lists(lengths, of)], ["doc_id", "held_out", "n_known", "base_score", "score", "classes"])

    with freed_shuffles(spark):
        texts = cut_lineage(documents.mapInArrow(look_up, f"{sums}, places array<int>, far array<long>")
                            .withColumn("row", F.monotonically_increasing_id()))
        far = (texts.select("row", F.posexplode("far").alias("place", "key")).join(words, "key", "left")
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                   "place", F.coalesce("class", F.lit(len(near.class_totals))).cast("short").alias("class"),
                   F.coalesce("n", F.lit(0)).alias("n")))).alias("found"))
               .select("row", F.col("found.class").alias("far_class"), F.col("found.n").alias("far_n")))
        return cut_lineage(texts.drop("far").join(far, "row", "left").drop("row").mapInArrow(fill_in, sums))


def _histories(classes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Each token's two classes before it as one number; before a text's start stand ends."""
    one, two = np.full(len(classes), n - 1), np.full(len(classes), n - 1)
    one[1:], two[2:] = classes[:-1], classes[:-2]
    second = offsets[:-1][np.diff(offsets) > 1] + 1
    one[offsets[:-1]] = n - 1
    two[offsets[:-1]] = n - 1
    two[second] = n - 1
    return two * n + one


def _class_lists(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(some rows, offsets, classes) for a few texts at a time."""
    for first in range(0, len(batch), HELD_TEXTS):
        some = batch.slice(first, HELD_TEXTS)
        offsets = np.concatenate([[0], np.cumsum(some["classes"].value_lengths().to_numpy())])
        yield some, offsets, some["classes"].flatten().to_numpy().astype(np.int64)


def _transitions(texts: DataFrame, n: int) -> np.ndarray:
    """P(class | two classes before), a row for each history."""
    def triples_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, offsets, classes in _class_lists(batch):
            yield _histories(classes, offsets, n) * n + classes

    with freed_shuffles(texts.sparkSession):
        table = _counted(texts.select("classes"), triples_of).toArrow()
    triples = np.bincount(table["key"].to_numpy(), table["n"].to_numpy(), n ** 3).reshape([n] * 3)
    single = (triples.sum(axis=(0, 1)) + 1) / (triples.sum() + n)
    double = triples.sum(axis=0)
    double = (double + BACKOFF * single) / (double.sum(axis=1, keepdims=True) + BACKOFF)
    return ((triples + BACKOFF * double) / (triples.sum(axis=2, keepdims=True) + BACKOFF)).reshape(n * n, n)


def score_documents(documents: DataFrame, held_out: Column, classed_words: int = CLASSED_WORDS, classes: int = CLASSES,
                    nearby: int = NEARBY) -> DataFrame:
    """Train on the documents that aren't held out, and score all of them.

    Columns: doc_id, held_out, n_tokens, n_known (tokens that training texts have), train_tokens, base_score (log10 of
    an add-one unigram model) and score (log10 of the class model). Words are runs of characters other than white
    space, A-Z in lower case; the end of a text is a token, so a null or empty text has one. Words never seen count as
    one word, which any class may have.
    """
    spark = documents.sparkSession
    send_package(spark)
    documents = documents.select("doc_id", "text", held_out.alias("held_out"))
    words, n = word_classes(documents.where(~F.col("held_out")), classed_words, classes)
    near = _nearby(words, n, nearby)
    texts = _classed_texts(documents, words, near)
    table = _transitions(texts.where(~F.col("held_out")), n)
    # The last column is for words never seen.
    shared = spark.sparkContext.broadcast(np.log10(np.column_stack([table, table @ near.unseen])))
    likely_new, train_tokens = near.likely_new, near.n_tokens

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, offsets, of in _class_lists(batch):
                value = shared.value[_histories(np.where(of == n, likely_new, of), offsets, n), of]
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["held_out"], pa.array(np.diff(offsets)), some["n_known"],
                     pa.array(np.full(len(some), train_tokens)), some["base_score"],
                     pa.array(some["score"].to_numpy() + np.add.reduceat(value, offsets[:-1]))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double")


def language_model_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability under a class model of six sevenths of the corpus."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)
