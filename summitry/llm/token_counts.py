"""Token counts of whole texts for tokenizers that merge letter pairs, without making any token.

Merging starts from a word's single symbols and joins one pair at a time, so a word has as many tokens as symbols less
the merges done. Candidates wait in a heap by rank and place; symbols are a linked list, so a merge takes constant time
and a word of any length takes time in proportion to n log n.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.llm.tasks import kept, send_package

TOKEN_LIMIT = 2048
KNOWN_PIECES = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it is one, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounter(dict):
    """Maps a piece of text between single spaces to its number of tokens, worked out when it is first seen.

    Reads tokenizers whose normalizer composes characters, makes white space equal and lowers letters, whose words are
    matches of a pattern without white space, and whose last symbol of a word is marked.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model, steps = spec["model"], spec["normalizer"]["normalizers"]
        if model["type"] != "BPE" or [x["type"] for x in steps] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("only byte-pair tokenizers that compose, lower and drop white space can be counted")
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(x["content"]) for x in spec["added_tokens"]) or "(?!)")
        self.end = model["end_of_word_suffix"] or ""
        self.symbols = byte_symbols()
        self.ranks = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[left, right] = rank

    def __missing__(self, piece: str) -> int:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        n = len(self.special.findall(piece))
        for part in self.special.split(piece):
            # Letter by letter, as a capital sigma at a word's end has a lower form of its own otherwise.
            text = "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            n += sum(map(self.merged, self.word.findall(text)))
        if len(piece) < 100:
            self[piece] = n
        return n

    def merged(self, word: str) -> int:
        """Symbols of the word less the merges that its pairs allow, lowest rank first, then leftmost."""
        symbols: list[str | None] = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.end
        size = left = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.ranks
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, first, second = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != first or j >= size or symbols[j] != second:
                continue
            symbols[i], symbols[j] = first + second, None
            left -= 1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (pair := (symbols[a], symbols[b])) in ranks:
                    heapq.heappush(heap, (ranks[pair], a, *pair))
        return left

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, text.split(" "))) if text else 0


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` to every document; null and empty texts have 0, and other columns stay.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names. Special tokens written out
    in a text count as one token each; none are added.
    """
    spark = documents.sparkSession
    send_package(spark)
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    key = ("token counts", hashlib.sha256(spec.encode()).hexdigest())
    tokenizer = spark.sparkContext.broadcast(spec)

    @F.pandas_udf("long")
    def count(text: pd.Series) -> pd.Series:
        return text.map(kept(key, lambda: TokenCounter(tokenizer.value)).count)

    return documents.withColumn("n_tokens", count(F.coalesce("text", F.lit(""))))


def token_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes and tokens every document has, and whether it is longer than a context of 2,048 tokens."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
