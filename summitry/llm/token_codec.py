"""Token ids of whole documents in compressed files.

Ids get a canonical Huffman code of limited length from their counts in all documents. The files are Parquet tables:

- ``code``: id and length (bits of its code); codes are assigned in the order of (length, id).
- ``blocks``: independent blocks of whole documents in ascending doc_id order. ``doc_ids`` and ``n_tokens`` list a
  block's documents, ``start`` is the number of ids in all documents before it, ``payload`` holds the codes, first bit
  highest, and ``checkpoints`` the bit offset of every ``INTERVAL``-th id, so that reading can start at any of them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summitry.llm.tasks import free_kept, freed_shuffles, kept, send_package
from summitry.session import cut_lineage, new_location

MAX_BITS = 16
INTERVAL = 256
BLOCK_TOKENS = 1 << 16
BLOCKS_AT_ONCE = 32
KNOWN_PIECES = 500_000
TEXTS_AT_ONCE = 2000


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, but a piece that was met before only once.

    Such a tokenizer joins white space at most to the word after it, and ends a word at punctuation. So a text may be cut
    before every run of white space and between a letter and a stop, and equal pieces have equal ids wherever they stand.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.begins_white = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.begins_white[i] = token[0] in _WHITE_LETTERS
        # Special tokens in a text stay in one piece.
        special = "".join(x.content for x in self.tokenizer.get_added_tokens_decoder().values())
        self.is_stop = np.isin(np.arange(256), [ord(x) for x in ".,;:!?)" if x not in special])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, how many each text has); null counts as empty."""
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        starts = _piece_starts(data, ends, self.is_stop)
        cuts = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        own = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        self._learn([x for x in own if x not in self.known])
        piece = np.fromiter(map(self.known.__getitem__, own), dtype=np.int64, count=len(own))[coded.indices.to_numpy()]
        sizes = self.sizes[piece]
        until = np.cumsum(sizes)
        before = np.concatenate([[0], until])
        counts = np.diff(before[np.searchsorted(starts, ends)])
        begins = (np.cumsum(self.sizes) - self.sizes)[piece] - (until - sizes)
        kind = np.int32 if len(self.ids) + before[-1] < 1 << 31 else np.int64
        return self.ids[np.repeat(begins.astype(kind), sizes) + np.arange(before[-1], dtype=kind)], counts

    def _learn(self, pieces: list[bytes]) -> None:
        # Pieces of one space and a word are encoded in one go, as their first tokens alone begin with white space.
        plain, others = [], []
        for piece in pieces:
            (plain if _SPACE_AND_WORD(piece) else others).append(piece)
        found = [np.array(x.ids, dtype=np.uint32) for x in self.tokenizer.encode_batch_fast(
            [b"".join(plain).decode(), *(x.decode() for x in others)], add_special_tokens=False)]
        firsts = np.flatnonzero(self.begins_white[found[0]])
        sizes = [np.diff(np.append(firsts, len(found[0]))), np.array([len(x) for x in found[1:]], dtype=np.int64)]
        self.known.update(zip([*plain, *others], range(len(self.known), len(self.known) + len(pieces))))
        self.sizes = np.concatenate([self.sizes, *sizes])
        self.ids = np.concatenate([self.ids, *found])


_WHITE = bytes([*range(9, 14), 32])
_SPACE_AND_WORD = re.compile(rb"[\t-\r ][^\t-\r ]+").fullmatch
_IS_WHITE = np.isin(np.arange(256), list(_WHITE))
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: How byte-level vocabularies write these bytes.
_WHITE_LETTERS = {chr(256 + x) for x in _WHITE}


def _piece_starts(data: np.ndarray, ends: np.ndarray, is_stop: np.ndarray) -> np.ndarray:
    """Where texts, their runs of white space, and stops after ASCII letters begin.

    White space that follows white space beyond ASCII belongs with it, so it is no place to cut.
    """
    white = _IS_WHITE[data]
    at = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    last, second, third = (data[np.maximum(at - i, 0)].astype(np.int64) for i in (1, 2, 3))
    two, three = second << 8 | last, third << 16 | second << 8 | last
    wide = np.isin(two, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[ends] = cut[at[~wide]] = True
    cut[1:-1] |= is_stop[data[1:]] & _IS_LETTER[data[:-1]]
    return np.flatnonzero(cut[:-1])


#: White space beyond ASCII, as numbers of its UTF-8 bytes.
_WIDE_SPACES = [int.from_bytes(chr(x).encode()) for x in
                (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each symbol in the best prefix code without codes over ``max_bits``; 0 for a count of 0.

    Package-merge (Larmore and Hirschberg, 1990): the cheapest items of every level, of which two make a package on
    the next, say how many levels, and so bits, each symbol takes part in.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    own = counts[used].astype(np.float64)
    levels, items = [], own
    for _ in range(max_bits - 1):
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([own, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(own))
        items = both[order]
    take = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    lengths[used[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(symbols in code order, the first ``width``-bit value of each, ``width`` of the longest code)."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    width = int(lengths.max(initial=1))
    room = np.uint64(1) << (width - lengths[order]).astype(np.uint64)
    return order, np.concatenate([[0], np.cumsum(room)[:-1]]).astype(np.uint64) if len(order) else room, width


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` end to end, and the bit offset of every ``INTERVAL``-th.

    ``codes`` are 64-bit numbers that have each id's code in their highest bits.
    """
    if not len(ids):
        return b"", np.zeros(0, dtype=np.int64)
    ends = np.cumsum(lengths[ids], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    window = codes[ids] >> (starts & 31).astype(np.uint64)
    word = starts >> 5
    # Codes are shorter than 32 bits, so one begins in every word but the last. They don't overlap, so sums set bits.
    firsts = np.concatenate([[0], np.flatnonzero(word[1:] != word[:-1]) + 1])
    words = np.zeros(len(firsts) + 1, dtype=np.uint64)
    words[:-1] = np.add.reduceat(window >> np.uint64(32), firsts)
    words[1:] += np.add.reduceat(window & np.uint64(0xFFFFFFFF), firsts)
    return words.astype(">u4").tobytes()[:int(ends[-1] + 7) // 8], starts[::INTERVAL]


class Decoder:
    """Reads blocks with a table that maps every possible next ``width`` bits to an id and its code's length."""

    def __init__(self, lengths: np.ndarray):
        symbols, _, self.width = canonical_codes(lengths)
        room = 1 << (self.width - lengths[symbols].astype(np.int64))
        # An id and, in the lowest five bits, the length of its code.
        self.table = np.ones(1 << self.width, dtype=np.uint32)
        self.table[:room.sum()] = np.repeat(symbols.astype(np.uint32) << 5 | lengths[symbols], room)

    def __call__(self, payloads: list[bytes], checkpoints: list[np.ndarray], sizes: list[int]) -> np.ndarray:
        """All ids of some blocks; every checkpoint starts a run, and the runs are read side by side."""
        data = np.frombuffer(b"".join(payloads) + bytes(8), dtype=np.uint8).astype(np.uint32)
        ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        begins = np.cumsum([0, *map(len, payloads)])[:-1] * 8
        at = np.concatenate([x + b for x, b in zip(checkpoints, begins)]).astype(np.int64)
        lasts = np.concatenate([np.minimum(INTERVAL, n - np.arange(0, n, INTERVAL)) for n in sizes])
        out = np.empty((INTERVAL, len(at)), dtype=np.uint32)
        most = (len(ahead) - 1) * 8
        for step in range(int(lasts.max(initial=0))):
            np.minimum(at, most, out=at)  # a run shorter than others reads on past its end, to no effect
            value = (ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            found = self.table[value]
            out[step] = found >> 5
            at += found & 31
        return out.T[np.arange(INTERVAL) < lasts[:, None]]


def write_token_blocks(documents: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every document's whole text and write the files below ``path``, which must be new.

    Each document's ids end with ``end_id``. A null text is empty. Documents with the same doc_id follow each other in
    the order of their texts. Other columns are ignored.
    """
    spark = documents.sparkSession
    send_package(spark)
    known = spark.sparkContext.broadcast(tokenizer_json)
    key = ("token ids", hashlib.sha256(tokenizer_json.encode()).hexdigest())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(key, lambda: PieceEncoder(known.value))
        for batch in batches:
            for some in (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, len(batch), TEXTS_AT_ONCE)):
                ids, sizes = encoder(some["text"])
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id)
                # Two bytes an id are enough for most vocabularies.
                ids = ids.astype(np.uint16) if ids.max() < 1 << 16 else ids
                cuts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * ids.itemsize
                packed = pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(sizes + 1), packed.cast(pa.binary())], ["doc_id", "n", "ids"])

    with freed_shuffles(spark):
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
        encoded = cut_lineage(ordered.mapInArrow(encode, "doc_id long, n long, ids binary"))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            free_kept()
            total = np.zeros(1, dtype=np.int64)
            for batch in batches:
                for ids in _unpacked(batch):
                    found = np.bincount(ids, minlength=len(total))
                    found[:len(total)] += total
                    total = found
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

        # One row for each id of the vocabulary, and one for each partition.
        counts = encoded.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
        sizes = dict(encoded.groupBy(F.spark_partition_id().alias("part")).agg(F.sum("n")).toArrow().to_pandas().values.tolist())
    by_id = np.zeros(max(counts["id"].to_pylist(), default=0) + 1, dtype=np.int64)
    by_id[counts["id"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(by_id)
    starts = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))])
    code = spark.sparkContext.broadcast((lengths, starts))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        free_kept()
        lengths, starts = code.value
        symbols, firsts, width = canonical_codes(lengths)
        codes = np.zeros(len(lengths), dtype=np.uint64)
        codes[symbols] = firsts << np.uint64(64 - width)
        part = TaskContext.get().partitionId()
        start = int(starts[part]) if part < len(starts) else 0
        ids, names = [], []

        def block() -> pa.RecordBatch:
            payload, checkpoints = pack(np.concatenate(ids), codes, lengths)
            return pa.RecordBatch.from_pylist(
                [{"start": start, "doc_ids": names, "n_tokens": [len(x) for x in ids], "checkpoints": checkpoints.tolist(),
                  "payload": payload}], _BLOCK)

        for batch in batches:
            for name, one in zip(batch["doc_id"].to_pylist(), _unpacked(batch)):
                ids.append(one)
                names.append(name)
                if sum(map(len, ids)) >= BLOCK_TOKENS:
                    yield block()
                    start += sum(map(len, ids))
                    ids, names = [], []
        if ids:
            yield block()

    (encoded.mapInArrow(to_blocks, "start long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, payload binary")
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))
    used = np.flatnonzero(lengths)
    table = pa.table({"id": pa.array(used, pa.int64()), "length": pa.array(lengths[used], pa.int32())})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/code")


_BLOCK = pa.schema([("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                    ("checkpoints", pa.list_(pa.int64())), ("payload", pa.binary())])


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for n, ids in zip(batch["n"].to_pylist(), batch["ids"].to_pylist()):
        yield np.frombuffer(ids, dtype=np.uint16 if len(ids) == 2 * n else np.uint32)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files; ``ids`` are little-endian 32-bit integers."""
    send_package(spark)
    table = spark.read.parquet(f"{path}/code").toArrow()
    lengths = np.zeros(max(table["id"].to_pylist(), default=0) + 1, dtype=np.uint8)
    lengths[table["id"].to_numpy()] = table["length"].to_numpy()
    code = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        decoder = Decoder(code.value)
        for batch in batches:
            for some in (batch.slice(i, BLOCKS_AT_ONCE) for i in range(0, len(batch), BLOCKS_AT_ONCE)):
                counts = [np.array(x, dtype=np.int64) for x in some["n_tokens"].to_pylist()]
                ids = decoder(some["payload"].to_pylist(), [np.array(x) for x in some["checkpoints"].to_pylist()],
                              [int(x.sum()) for x in counts]).astype("<u4")
                starts = [s + np.cumsum(x) - x for s, x in zip(some["start"].to_pylist(), counts)]
                ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
                yield pa.RecordBatch.from_arrays(
                    [some["doc_ids"].flatten(), pa.array(np.concatenate(starts)), pa.array(np.concatenate(counts)),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def tokens_written(documents: DataFrame, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the documents' ids to a new folder below the shared one, and describe them as read from there.

    ``tokenizer_path`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    spark = documents.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = new_location(spark, "tokens")
    write_token_blocks(documents, tokenizer_json, end_id, path)
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_output_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's ids lie in the written files, how many it has, and their checksum."""
    return tokens_written(spark.read.parquet(f"{sf_dir}/documents.parquet"))
