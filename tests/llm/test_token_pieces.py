"""The cached encoder against the tokenizer itself, on odd texts made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from summitry.llm import token_codec


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        source = f.read()
    draw = random.Random(1)
    parts = [" ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "　", "a", "word", "it's", "'", "é", "漢字",
             "12", "...", "<|endoftext|>", "🙂", "́", "x" * 40, "\x00", "​", "᠎"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.choice([0, 1, 2, 5, 30]))) for _ in range(4000)] + [None, "", " ", "long " * 20_000]
    want = [x.ids for x in Tokenizer.from_str(source).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    monkeypatch.setattr(token_codec, "KNOWN_PIECES", 3000)
    encoder = token_codec.PieceEncoder(source)
    found = []
    for i in range(0, len(texts), 700):
        ids, sizes = encoder(pa.array(texts, pa.string()).slice(i, 700))
        found += np.split(ids, np.cumsum(sizes)[:-1])
    assert [x.tolist() for x in found] == want
