"""Documents packed into training sequences of a fixed length, with little room left over.

Best fit over a histogram: how many pieces of each length there are is all that the plan
needs, so it is made for millions of pieces at once. From the longest pieces down, each
length fills the open sequences with the least room that holds it, then new ones. The plan
lists, per length, which ranks of pieces go to which run of sequences. Pieces then take
their places by joining on their rank within their length.

The histogram has one entry per length up to the capacity, and the plan depends on it alone.
Ranks are counted in blocks of rows, so a length that most pieces have is spread over many
tasks. Null texts count as empty and have an end mark only. Repeated rows and ids are packed
like any others, an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.tables import stored
from kestrel.llm.words import by_size

#: How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the fast encoder cannot take.
LONG_GAP = re.compile(r"\s{1000}")
#: Ranks are counted in blocks of this many rows, as a power of two.
BLOCK_BITS = 17
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
RUNS = "length bigint, first bigint, pieces bigint, sequence bigint, each bigint, at bigint"


class ByteEncoder:
    """Token ids of a byte-level vocabulary whose ids are in the order of its merges."""

    def __init__(self, vocabulary: str):
        self.exact = Tokenizer.from_str(vocabulary)
        self.exact.encode_special_tokens = True  # their strings in a text are ordinary text
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in json.loads(vocabulary)["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, token)): i
                 for token, i in self.exact.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if LONG_GAP.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> ByteEncoder:
    return ByteEncoder(vocabulary)


def encode_pieces(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 1024,
                  end_id: int = 2) -> DataFrame:
    """doc_id, piece, start, length, ids: the tokens of each document and an end mark, in pieces.

    Only documents over ``capacity`` are cut; their first piece takes what the others leave.
    ``ids`` are little-endian unsigned 32-bit numbers. The vocabulary (1.5 MB) is sent to the
    tasks; by default it is the 50k byte-level one in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for part in by_size(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(encoder.encode(text or ""), np.uint32(end_id)).astype("<u4")
                    first = (len(ids) - 1) % capacity + 1
                    starts = [0, *range(first, len(ids), capacity)]
                    rows += [(doc_id, piece, start, stop - start, ids[start:stop].tobytes())
                             for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, PIECES)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first rank, pieces, first sequence, pieces in each, offset) by best fit.

    A run puts ``each`` pieces of one length into every sequence from the first on.
    """
    runs, sequences = [], 0
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, count)
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]

        def fill(room: int, sequence: int, each: int, count: int) -> None:
            nonlocal rank, left
            if count:
                runs.append((length, rank, each * count, sequence, each, capacity - room))
                rank, left = rank + each * count, left - each * count
                open_runs.setdefault(room - each * length, []).append((sequence, count))

        for room in sorted(room for room in open_runs if room >= length):
            each = room // length
            for sequence, count in open_runs.pop(room):
                full = min(count, left // each)
                some = int(full < count and left > full * each)
                fill(room, sequence, each, full)
                fill(room, sequence + full, left, some)
                if full + some < count:
                    open_runs.setdefault(room, []).append((sequence + full + some, count - full - some))
            if not left:
                break
        each = capacity // length
        full, some = left // each, int(left % each > 0)
        fill(capacity, sequences, each, full)
        fill(capacity, sequences + full, left, some)
        sequences += full + some
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each; lengths are 1 to ``capacity``."""
    names = pieces.columns
    rows = stored(pieces.select(F.struct(*names).alias("own"), "length", F.monotonically_increasing_id().alias("row"))
                  .withColumn("block", F.shiftright("row", BLOCK_BITS)), "pieces")
    blocks = rows.groupBy("length", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-blocks")
    histogram = {r.length: r.n for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = rows.sparkSession.createDataFrame(plan_sequences(histogram, capacity), RUNS)

    inside = Window.partitionBy("length", "block").orderBy("row")
    ranked = (rows.withColumn("nth", F.row_number().over(inside)).join(blocks.drop("n"), ["length", "block"])
              .select("own", "length", (F.col("before") + F.col("nth") - 1).alias("rank")))
    place = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(runs), "length").where((place >= 0) & (place < F.col("pieces")))
            .select("own.*", F.expr("sequence + (rank - first) div each").alias("sequence_id"),
                    (F.col("at") + place % F.col("each") * F.col("length")).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, ids: the tokens of each sequence of ``packed``, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    empty = F.lit(b"")
    return packed.groupBy("sequence_id").agg(F.aggregate(parts, empty, lambda all, x: F.concat(all, x["ids"])).alias("ids"))
