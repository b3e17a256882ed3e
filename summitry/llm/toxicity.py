"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary words.

Both models predict a word letter by letter. Their highest order counts letters within the class alone; below
it they share one backoff model of all labelled words. A rare word thus costs the same under both models unless
its class has seen words built like it, so that new forms of a toxic expression count and rare names don't. A
text's evidence is the difference of its log-likelihoods per word, where words that tell the classes apart only
faintly count as equal; a logistic curve turns the evidence into a score.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.llm.tasks import free_kept, kept, send_package

ORDER = 8
#: What the shared model takes from every count of its own and of a class; counts of a class up to it say nothing.
DISCOUNT = 0.75
CLASS_DISCOUNT = 3
#: Difference of log-likelihoods from which a word counts.
CLEAR = 4.0
LETTERS = 5000
MAX_LABELLED = 4000
KNOWN_WORDS = 500_000
THRESHOLD = 0.7


def letter_runs(word: str) -> list[str]:
    """Each letter of a word, and its end, with up to ``ORDER`` - 1 letters before it."""
    marked = f"\x02{word}\x03"
    return [marked[max(0, i - ORDER + 1): i + 1] for i in range(1, len(marked))]


class ToxicWords(dict):
    """Maps a word to log P(word | toxic) - log P(word | ordinary), or to 0 if that is less than ``CLEAR`` either way.

    Values are worked out when a word is first seen.
    """

    def __init__(self, words: Iterable[tuple[str, int, int]]):
        """``words``: (word, count in ordinary texts, count in toxic texts)."""
        super().__init__()
        words = list(words)
        counts = (Counter(), Counter())
        for word, *seen in words:
            for gram in letter_runs(word):
                for k in (0, 1):
                    if seen[k]:
                        counts[k][gram] += seen[k]
        # Where the discount takes all that a class has seen after some letters, it leaves the next one to the shared
        # model. That holds for most letters by far, so only the others are kept.
        self.counts = tuple({gram: n for gram, n in c.items() if n > CLASS_DISCOUNT} for c in counts)
        self.totals, self.taken = (Counter(), Counter()), (Counter(), Counter())
        for k in (0, 1):
            contexts = {gram[:-1] for gram in self.counts[k]}
            for gram, n in counts[k].items():
                if (context := gram[:-1]) in contexts:
                    self.totals[k][context] += n
                    self.taken[k][context] += min(n, CLASS_DISCOUNT)
        del counts
        self.telling = {*self.totals[0], *self.totals[1]}

        # The shared model is asked after the last letters of those contexts alone.
        asked = {context[i:] for context in self.telling for i in range(1, len(context) + 1)}
        longer: set[str] = set()
        self.before = Counter()
        for word, *_ in words:
            for gram in letter_runs(word):
                for start in range(len(gram) - 2, -1, -1):
                    if gram[start + 1:-1] not in asked:
                        break
                    if gram[start:] not in longer:
                        longer.add(gram[start:])
                        self.before[gram[start + 1:]] += 1
        self.before_total, self.before_kinds = Counter(), Counter()
        for gram, n in self.before.items():
            self.before_total[gram[:-1]] += n
            self.before_kinds[gram[:-1]] += 1
        self.grams: dict[str, float] = {}

    def shared(self, gram: str) -> float:
        """P(last letter | those before it) by the number of different letters that precede the gram."""
        if not gram:
            return 1 / LETTERS
        context = gram[:-1]
        total = self.before_total.get(context, 0)
        if not total:
            return self.shared(gram[1:])
        own = max(self.before.get(gram, 0) - DISCOUNT, 0)
        return (own + DISCOUNT * self.before_kinds[context] * self.shared(gram[1:])) / total

    def ratio(self, gram: str) -> float:
        """log P(last letter | toxic, those before it) - log P(last letter | ordinary, those before it)."""
        context, shared, logs = gram[:-1], self.shared(gram[1:]), []
        for k in (0, 1):
            total = self.totals[k].get(context, 0)
            own = max(self.counts[k].get(gram, 0) - CLASS_DISCOUNT, 0)
            logs.append(math.log((own + self.taken[k][context] * shared) / total if total else shared))
        return logs[1] - logs[0]

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
            self.grams.clear()
        total = 0.0
        for gram in letter_runs(word):
            if gram[:-1] in self.telling:
                if gram not in self.grams:
                    self.grams[gram] = self.ratio(gram)
                total += self.grams[gram]
        total = total if abs(total) >= CLEAR else 0.0
        if len(word) < 100:
            self[word] = total
        return total

    def evidence(self, text: str | None) -> float:
        """Mean difference of the log-likelihoods over the text's words; 0 for a text without words."""
        words = split_words(text)
        return math.fsum(map(self.__getitem__, words)) / len(words) if words else 0.0


_MARKS = str.maketrans(dict.fromkeys(".,;:!?\"'()[]{}*&%$#|<>/\\-_=+~`", " "))


def split_words(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return (text or "").lower().translate(_MARKS).split()


def logistic(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that fit P(toxic) to the evidence, by Newton's method with a slight pull to zero."""
    x = np.stack([evidence, np.ones_like(evidence)], axis=1)
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, x.T @ (p - toxic) + 1e-3 * w), -5, 5)
    return float(w[0]), float(w[1])


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> bytes:
    """Fit the word models and the curve on labelled documents; ``pickle.loads`` makes them usable.

    ``labels`` (doc_id, toxic) must hold training rows only. At most ``max_labelled`` documents of either class
    are used, chosen by a hash of their id, so the result doesn't depend on partitions. Three quarters of them
    train the word models; the others, new to these, fit the curve. Repeated labels count as toxic if any is.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("_order", F.xxhash64("doc_id")))
    chosen = [known.where(F.col("toxic") == k).orderBy("_order", "doc_id").limit(max_labelled) for k in (0, 1)]
    chosen = chosen[0].union(chosen[1]).select("doc_id", "toxic", (F.pmod("_order", F.lit(4)) == 0).alias("fits_curve"))
    # Two classes of max_labelled ids at most: small enough to send to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            whole = []
            for text, toxic, fits in zip(*(batch[k].to_pylist() for k in ("text", "toxic", "fits_curve"))):
                words = Counter(split_words(text))
                if fits:
                    whole.append((toxic, words))
                else:
                    found[toxic].update(words)
            rows = [(-1, toxic, word, n) for toxic in (0, 1) for word, n in found[toxic].items()]
            rows += [(i, toxic, word, n) for i, (toxic, words) in enumerate(whole) for word, n in words.items()]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.int64()))],
                ["text_no", "toxic", "word", "n"])

    counted = (texts.withColumn("toxic", F.col("toxic").cast("int"))
               .mapInArrow(count, "text_no long, toxic int, word string, n long")
               .withColumn("task", F.when(F.col("text_no") >= 0, F.spark_partition_id())))
    counted = counted.groupBy("task", "text_no", "toxic", "word").agg(F.sum("n").alias("n"))
    # The words of a bounded number of documents, so one task learns from them.
    fitted = counted.coalesce(1).mapInArrow(_fit, "model binary").first()
    # Without labelled documents there may be no task at all; then nothing is toxic.
    return fitted.model if fitted else next(_fit(iter(())))["model"][0].as_py()


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, list[int]] = {}
    fitted: dict[tuple, list] = {}
    for batch in batches:
        for task, text_no, toxic, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if task is None:
                words.setdefault(word, [0, 0])[toxic] += n
            else:
                fitted.setdefault((task, text_no, toxic), []).append((word, n))
    model = ToxicWords((w, *n) for w, n in sorted(words.items()))
    texts = sorted(fitted.items())
    evidence = [math.fsum(model[w] * n for w, n in sorted(x)) / sum(n for _, n in x) for _, x in texts]
    slope, offset = logistic(np.array(evidence), np.array([toxic for (_, _, toxic), _ in texts], dtype=float))
    model.clear()
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((model, slope, offset))], pa.binary())], ["model"])


def score_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) to every document; its other columns stay.

    A null or empty text has no evidence and gets the curve's offset alone. Only the text counts. Columns called
    ``score`` or ``predicted`` are replaced.
    """
    send_package(documents.sparkSession)
    model = train(documents, labels, max_labelled)
    key = ("toxicity", hashlib.sha256(model).hexdigest())
    fitted = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text):
        model, slope, offset = kept(key, lambda: pickle.loads(fitted.value))
        return 1 / (1 + np.exp(-np.clip(text.map(model.evidence) * slope + offset, -30, 30)))

    return (documents.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    return score_toxicity(documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
