"""Packing against best fit piece by piece, and tokens back from the sequences, on made-up texts."""

import os
import random
from bisect import bisect_left, insort

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import packing


def best_fit(histogram, capacity):
    rooms, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            at = bisect_left(rooms, length)
            sequences += at == len(rooms)
            room = rooms.pop(at) if at < len(rooms) else capacity
            insort(rooms, room - length)
    return sequences


def test_plan_uses_as_many_sequences_as_single_placement():
    rng = random.Random(1)
    for _ in range(100):
        capacity = rng.choice([7, 16, 64, 1024])
        histogram = {rng.randint(1, capacity): rng.randint(1, 60) for _ in range(rng.randint(1, 60))}
        used, ranks = {}, {}
        for length, first, pieces, sequence, each, at in packing.plan_sequences(histogram, capacity):
            ranks.setdefault(length, []).extend(range(first, first + pieces))
            for k in range(pieces):
                used.setdefault(sequence + k // each, []).append((at + k % each * length, length))
        assert {length: sorted(r) for length, r in ranks.items()} == {k: list(range(n)) for k, n in histogram.items()}
        for places in used.values():
            places.sort()
            assert [at for at, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
            assert sum(n for _, n in places) <= capacity
        assert len(used) == best_fit(histogram, capacity)


def test_empty_table_gives_no_pieces(spark):
    empty = spark.createDataFrame([], "doc_id bigint, length bigint")
    assert packing.pack_pieces(empty).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder with tokenizer files")
def test_tokens_come_back_from_the_sequences(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "a", "a", "don't  stop\n\n <|endoftext|> é日本𝒳", " " * 5000, "x" * 3000, "wörd! " * 900]
    texts += [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(40))) for _ in range(60)]
    rows = [(i % 50, text, "note") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, sequence_id string")
    packed = packing.pack_pieces(packing.encode_pieces(frame, capacity=64), 64)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    wanted = [(i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]) for i, text, _ in rows]
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 64 for ids in whole.values())
    pieces = sorted((r.doc_id, r.piece, r.start, whole[r.sequence_id][r.offset: r.offset + r.length].tolist())
                    for r in packed.collect())
    cut = []
    for i, ids in wanted:
        starts = [0, *range((len(ids) - 1) % 64 + 1, len(ids), 64)]
        cut += [(i, k, a, ids[a:b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
    assert pieces == sorted(cut)
