"""Main text of web pages: a recurrent network reads a page's blocks in both directions and keeps those of the article.

A block's features are the hashed elements around it, with the words of their classes, and its hashed words. The network
is trained on pages composed for that purpose: texts of real pages whose role their elements tell (article, navigation,
footer and so on), set in many layouts, so that it learns the habits of naming and order and not one site's template.
"""

import pickle
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.llm.html_blocks import Block, blocks
from summitry.llm.tasks import send_package

SAMPLE_PAGES = 200
LAYOUTS = 1000
PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 384, 48, 5
INPUTS = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
HIDDEN = 16
ROUNDS = 6
PAGES_AT_ONCE = 256
#: Blocks whose features are in memory at once; a page with more is read alone.
BLOCKS_AT_ONCE = 16_384
_ARTICLE = {"article", "main"}
_AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Characters for private use that begin a composed text.
_KEEP, _DROP = "\ue001", "\ue000"

#: Openings of elements that commonly hold an article, and of those that hold something else, with what they hold.
ARTICLES = ["article", "main", "div class='content'", "div id='content'", "div class='post-content'", "div class='entry-content'",
            "div class='article-body'", "div class='story'", "section class='post'", "div itemprop='articleBody' class='text'",
            "main role='main'", "div class='blog-post'", "td class='content'", "article class='post'", "div id='main'"]
MENUS = ["nav", "div class='menu'", "div id='navigation'", "ul class='nav'", "div class='breadcrumbs'", "header", "div role='navigation'",
         "div class='related'", "div class='share'", "div class='tags'", "nav class='pagination'", "aside", "div class='toolbar'"]
ASIDES = ["header", "div id='header'", "div class='site-header'", "footer", "div id='footer'", "div class='site-footer'", "aside",
          "div class='sidebar'", "div id='sidebar'", "aside class='widget'", "div class='ad'", "div class='ads'", "div class='advert'",
          "div class='advertisement'", "div class='banner'", "div class='sponsored'", "div class='promo'", "div class='cookie-notice'",
          "div class='notice'", "div id='cookie-banner'", "div class='consent'", "div class='popup'", "div role='dialog'", "form",
          "form class='search'", "div class='newsletter'", "div class='subscribe'", "div class='alert'", "div class='copyright'",
          "div role='banner'", "div role='complementary'", "div class='legal'", "div class='author-bio'", "div class='login'"]
COMMENTS = ["section class='comments'", "div id='comments'", "div class='comment-list'", "ol class='commentlist'", "div class='comment'",
            "div id='disqus_thread'", "section id='reader-comments'", "div class='responses'", "div class='replies'", "ul class='comments'"]


def _role(block: Block) -> bool:
    """Whether elements alone put the block into an article."""
    tags = {x[0] for x in block.path}
    return bool(tags & _ARTICLE) and not tags & _AROUND


class Composer:
    """Sets texts of real pages in layouts; every text begins with a mark of whether it belongs to the article."""

    def __init__(self, pages: list[str], seed: int = 11):
        self.random = np.random.default_rng(seed)
        found = [(_role(b), b.text) for page in pages for b in blocks(page)]
        self.long = [t for keep, t in found if keep and t] or ["Text of an article, with some words."]
        self.short = [t for keep, t in found if not keep and t] or ["Home", "Contact"]

    def one(self, of: list[str]) -> str:
        return of[int(self.random.integers(len(of)))]

    def held(self, opening: str, inner: str) -> str:
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def texts(self, mark: str, most: int, short: float) -> str:
        out = []
        for _ in range(int(self.random.integers(1, most + 1))):
            text = (self.one(self.short) if self.random.random() < short else self.one(self.long)).replace("<", " ")
            out.append(self.held(self.one(["p", "p", "p", "p", "div", "li", "h2", "h3", "blockquote", "td", "pre"]), mark + text))
        return "".join(out)

    def phrase(self) -> str:
        """A few words of a long text, as entries of lists and tables have them."""
        words = self.one(self.long).replace("<", " ").split()
        at = int(self.random.integers(0, max(1, len(words) - 3)))
        return " ".join(words[at:at + int(self.random.integers(1, 13))])

    def listed(self, mark: str) -> str:
        """A list, table, figure or listing; some have a class that says nothing about their role."""
        def entries(*tags: str) -> str:
            return "".join(self.held(tag, mark + self.phrase()) for _ in range(int(self.random.integers(2, 9))) for tag in tags)

        names = re.findall("[a-z]{3,}", self.phrase().lower())
        named = f" class='{names[0]}'" if names and self.random.random() < 0.4 else ""
        kind = self.one(["ul", "ul", "ol", "ol", "dl", "table", "figure", "pre"])
        if kind == "table":
            rows = [self.held("tr", entries("th" if i == 0 else "td")) for i in range(int(self.random.integers(2, 6)))]
            return self.held(kind + named, "".join(rows))
        if kind == "figure":
            return self.held(kind + named, "<img src='x'>" + self.held("figcaption", mark + self.phrase()))
        if kind == "pre":
            return self.held(kind + named, self.held("code", mark + self.phrase()))
        return self.held(kind + named, entries("dt", "dd") if kind == "dl" else entries("li"))

    def around(self) -> str:
        kind = self.random.random()
        if kind < 0.3:
            items = "".join(f"<li><a href='#'>{_DROP}{self.one(self.short)[:30].replace('<', ' ')}</a></li>"
                            for _ in range(int(self.random.integers(2, 8))))
            return self.held(self.one(MENUS), self.held("ul", items))
        if kind < 0.5:
            return self.held(self.one(COMMENTS), self.texts(_DROP, 4, 0.1))
        opening = self.one(ASIDES)
        if self.random.random() < 0.5:
            return self.held(opening, _DROP + (self.one(self.short) if self.random.random() < 0.6 else self.one(self.long)).replace("<", " "))
        return self.held(opening, self.texts(_DROP, 3, 0.5) + (self.listed(_DROP) if self.random.random() < 0.3 else ""))

    def page(self) -> str:
        inside = [self.held("h1", _KEEP + self.one(self.long)[:70].replace("<", " "))] * (self.random.random() < 0.8)
        for _ in range(int(self.random.integers(1, 5))):
            inside.append(self.texts(_KEEP, 5, 0.05))
            if self.random.random() < 0.4:
                heading = self.held(self.one(["h2", "h3", "h4"]), _KEEP + self.phrase()) if self.random.random() < 0.5 else ""
                inside.append(heading + self.listed(_KEEP))
            if self.random.random() < 0.25:
                inside.append(self.around())
        article = self.held(self.one(ARTICLES), "".join(inside))
        if self.random.random() < 0.3:
            article = self.held(self.one(["div", "div class='wrapper'", "div id='page'", "section", "main"]), article)
        parts = [self.around() for _ in range(int(self.random.integers(0, 4)))] + [article]
        parts += [self.around() for _ in range(int(self.random.integers(0, 4)))]
        return "<body>" + "".join(parts)


_paths: dict[tuple, np.ndarray] = {}


def _path_features(path: tuple) -> np.ndarray:
    if path not in _paths:
        if len(_paths) > 50_000:
            _paths.clear()
        names = {x[0] for x in path} | {f".{w}" for x in path for w in x[1:]} | {f"last {path[-1][0]}" if path else "none"}
        out = np.zeros(PATH_SIZE, dtype=np.float32)
        out[[zlib.crc32(x.encode()) % PATH_SIZE for x in names]] = 1
        _paths[path] = out
    return _paths[path]


def features(page: list[tuple[Block, str]]) -> np.ndarray:
    """One row for each block and its text."""
    out = np.zeros((len(page), INPUTS), dtype=np.float32)
    for i, (row, (block, text)) in enumerate(zip(out, page)):
        row[:PATH_SIZE] = _path_features(block.path)
        words = text.lower().encode().split()
        hashed = np.bincount([zlib.crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-SHAPE_SIZE] = hashed / max(1, len(words))
        size = max(1, sum(map(len, block.parts)))
        row[-SHAPE_SIZE:] = (np.log1p(len(words)) / 5, block.linked / size, text[-1:] in ".!?", i / len(page), 1)
    return out


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.weights = {}
        for way in "fb":
            self.weights[f"{way}x"] = random.normal(0, 0.08, (INPUTS, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{way}h"] = random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.weights["out"] = random.normal(0, 0.2, (2 * HIDDEN, 1)).astype(np.float32)
        self.weights["skip"] = np.zeros((INPUTS, 1), dtype=np.float32)

    @staticmethod
    def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUTS), dtype=np.float32)
        there = np.zeros(x.shape[:2] + (1,), dtype=np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i], there[:len(page), i] = page, 1
        return x, there

    def _forward(self, x: np.ndarray, there: np.ndarray, learning: bool = True) -> tuple[np.ndarray, dict]:
        """Scores, and what the gradients need of every step if the network is ``learning``."""
        states, memory = [], {}
        for way in "fb":
            steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
            inputs = x @ self.weights[f"{way}x"]
            h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
            out, kept = np.zeros((*x.shape[:2], HIDDEN), dtype=np.float32), {}
            for t in steps:
                z = inputs[t] + h @ self.weights[f"{way}h"]
                gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
                i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
                g = np.tanh(z[:, 3 * HIDDEN:])
                new = f * c + i * g
                squashed = np.tanh(new)
                if learning:
                    kept[t] = (h, c, i, f, o, g, squashed)
                # Beyond a page's last block its state stays as it is.
                h = there[t] * o * squashed + (1 - there[t]) * h
                c = there[t] * new + (1 - there[t]) * c
                out[t] = h
            states.append(out)
            memory[way] = kept
        both = np.concatenate(states, axis=2)
        memory["both"] = both
        return (both @ self.weights["out"] + x @ self.weights["skip"])[:, :, 0], memory

    def __call__(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page belongs to the article. Pages are stacked with others of their length."""
        out: list = [np.zeros(0, dtype=bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # The longest comes first and tells how many fit.
            n = max(1, min(32, BLOCKS_AT_ONCE // len(pages[order[-1]])))
            order, some = order[:-n], order[-n:]
            scores, _ = self._forward(*self._stack([pages[i] for i in some]), learning=False)
            for column, i in enumerate(some):
                out[i] = scores[:len(pages[i]), column] > 0
        return out

    def _gradients(self, x: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        scores, memory = self._forward(x, there)
        error = ((1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels)[:, :, None] * there / there.sum()).astype(np.float32)
        found = {"out": np.einsum("tbh,tbo->ho", memory["both"], error), "skip": np.einsum("tbi,tbo->io", x, error)}
        to_states = error @ self.weights["out"].T
        for k, way in enumerate("fb"):
            steps = range(len(x) - 1, -1, -1) if way == "f" else range(len(x))
            own = to_states[:, :, k * HIDDEN:(k + 1) * HIDDEN]
            dz = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=np.float32)
            dh = dc = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
            back = np.zeros_like(self.weights[f"{way}h"])
            for t in steps:
                h, c, i, f, o, g, squashed = memory[way][t]
                dh = dh + own[t]
                here, past_h, past_c = there[t], (1 - there[t]) * dh, (1 - there[t]) * dc
                dnew = here * (dh * o * (1 - squashed ** 2) + dc)
                dz[t] = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), here * dh * squashed * o * (1 - o),
                                        dnew * i * (1 - g ** 2)], axis=1)
                back += h.T @ dz[t]
                dh, dc = dz[t] @ self.weights[f"{way}h"].T + past_h, dnew * f + past_c
            found[f"{way}h"] = back
            found[f"{way}x"] = np.einsum("tbi,tbz->iz", x, dz, optimize=True)
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = ROUNDS, rate: float = 0.01) -> None:
        """Adam on batches of pages of similar length."""
        random = np.random.default_rng(3)
        order = np.argsort([len(x) for x in pages], kind="stable")
        batches = [order[i:i + 32] for i in range(0, len(order), 32)]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(rounds):
            for at in random.permutation(len(batches)):
                x, there = self._stack([pages[i] for i in batches[at]])
                y = np.zeros(x.shape[:2], dtype=np.float32)
                for column, i in enumerate(batches[at]):
                    y[:len(labels[i]), column] = labels[i]
                step += 1
                for k, g in self._gradients(x, there, y).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    self.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)


    def main_texts(self, pages: Iterator[str | None]) -> Iterator[str]:
        """The main text of each page."""
        waiting, n = [], 0
        for page in pages:
            found = [(b, t) for b in blocks(page) if (t := b.text)]
            if n + len(found) > BLOCKS_AT_ONCE or len(waiting) == PAGES_AT_ONCE:
                yield from self._main_texts(waiting)
                waiting, n = [], 0
            waiting.append(found)
            n += len(found)
        yield from self._main_texts(waiting)

    def _main_texts(self, pages: list[list[tuple[Block, str]]]) -> Iterator[str]:
        for page, keep in zip(pages, self([features(x) for x in pages])):
            yield "\n\n".join(t for (_, t), k in zip(page, keep) if k)


def train(pages: list[str], layouts: int = LAYOUTS) -> BlockLabeller:
    """A labeller that has read ``layouts`` composed pages and the given ones as they are."""
    composer = Composer(pages)
    inputs, labels = [], []
    for page in [composer.page() for _ in range(layouts)]:
        found = [(b, b.text) for b in blocks(page)]
        labels.append(np.array([t.startswith(_KEEP) for _, t in found], dtype=np.float32))
        inputs.append(features([(b, re.sub(f"[{_KEEP}{_DROP}]", "", t)) for b, t in found]))
    for page in pages:
        found = [(b, t) for b in blocks(page) if (t := b.text)]
        if any(_role(b) for b, _ in found):
            inputs.append(features(found))
            labels.append(np.array([_role(b) for b, _ in found], dtype=np.float32))
    labeller = BlockLabeller()
    labeller.fit(inputs, labels)
    return labeller


def extract_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Add ``text`` to pages with a column ``html``; other columns stay.

    Blocks are joined by an empty line, white space inside them is one space each, and character references are decoded.
    A page without an article, or null, has an empty text. The network is trained on ``sample_pages`` pages, chosen by
    hash; all pages are read whole.
    """
    spark = pages.sparkSession
    send_package(spark)
    sample = (pages.where("html is not null").select(F.xxhash64("html").alias("order"), "html")
              .orderBy("order").limit(sample_pages).select("html").coalesce(1))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train([page for batch in batches for page in batch["html"].to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    # The sample is small and bounded, so one task trains on it.
    labeller = spark.sparkContext.broadcast(pickle.loads(sample.mapInArrow(fit, "model binary").first().model))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series(list(labeller.value.main_texts(iter(column))), dtype="object")

    return pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))


def main_text_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
