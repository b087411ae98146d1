"""Reproducible sampled segmentations of texts into the pieces of a SentencePiece model.

Training on varied segmentations makes a model robust to spelling. Each text is a lattice
of all ways to write it in pieces. Forward filtering sums the weights of all paths up to
each character; backward sampling then draws one path with its exact probability. Random
numbers come from a hash of the row's key and the place in the text, so a row gets the
same segmentation whatever batch, task or retry it is in.

Pieces never cross from a word into the next space, so each distinct word is filtered
once per batch and sampled for all its places at once. Byte-pair vocabularies hold merge
ranks instead of probabilities; a piece of rank r then has a chance in proportion to
1 / (r + 10), after Zipf. ``sharpness`` above 1 prefers likely paths, 0 makes all paths alike.

Characters outside the vocabulary become their bytes, and so does the mark that stands for
a space, so decoding gives the exact text. Null texts give null; empty ones no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import in_small_batches
from kestrel.llm.words import MULTIPLIER, by_size, mix

SPACE = "▁"
#: Stands for a mark that the text itself holds; no piece has it.
OWN_MARK = 0x110000
ENCODED = "doc_id bigint, pieces array<int>, lossless boolean"
#: Log-weight of a byte against pieces.
BYTE_WEIGHT = -14.0


class PieceLattice:
    """The vocabulary of a model as sorted hashes, and the sampler over it."""

    def __init__(self, model: bytes, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        self.text = [b""] * len(ids)
        self.byte_ids = np.zeros(256, np.int32)
        pieces = []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces.append((piece, i))
                self.text[i] = piece.replace(SPACE, " ").encode()
        scores = np.array([model.get_score(i) for _, i in pieces])
        ranks = scores.max() - scores
        is_rank = np.allclose(ranks, np.round(ranks))
        weights = (-np.log(ranks + 10) - np.log((1 / (ranks + 10)).sum()) if is_rank else scores) * sharpness
        self.longest = max(len(p) for p, _ in pieces)
        self.powers = np.full(self.longest + 1, MULTIPLIER, np.uint64)
        self.powers[0] = 1
        self.powers = np.cumprod(self.powers)
        hashes = np.array([self._hash(p) for p, _ in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for _, i in pieces], np.int32)[order]
        self.weights = weights[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def _hash(self, piece: str) -> int:
        codes = np.array([ord(c) for c in piece], np.uint64)
        return int(mix((mix(codes + np.uint64(1)) * self.powers[: len(codes)][::-1]).sum(keepdims=True))[0])

    def _edges(self, codes: np.ndarray, word_start: np.ndarray) -> tuple[np.ndarray, ...]:
        """(end, length, piece place or -1 for bytes, weight), by end; ends count from 1."""
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        running = np.zeros(len(codes), np.uint64)
        found = []
        place = np.arange(len(codes)) - word_start
        known = np.zeros(len(codes), bool)
        for length in range(1, self.longest + 1):
            # running[i] is the hash of the ``length`` characters that end at i
            running[length - 1:] += values[: len(codes) - length + 1] * self.powers[length - 1]
            inside = np.flatnonzero(place >= length - 1)
            if not len(inside):
                break
            h = mix(running[inside])
            maybe = self.seen[h >> np.uint64(44)]
            inside, h = inside[maybe], h[maybe]
            at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            hit = self.hashes[at] == h
            inside, at = inside[hit], at[hit]
            if length == 1:
                known[inside] = True
            found.append((inside + 1, np.full(len(inside), length), at, self.weights[at]))
        lone = np.flatnonzero(~known)
        found.append((lone + 1, np.ones(len(lone), int), np.full(len(lone), -1), np.full(len(lone), BYTE_WEIGHT)))
        end, length, at, weight = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(end, kind="stable")
        return end[order], length[order], at[order], weight[order]

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[np.ndarray | None]:
        """One sampled sequence of piece ids for each text."""
        joined = "".join(" " + t for t in texts if t)
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).copy()
        sizes = np.array([len(t) + 1 if t else 0 for t in texts])
        if not len(codes):
            return [None if t is None else np.empty(0, np.int32) for t in texts]
        codes[codes == ord(SPACE)] = OWN_MARK
        spaces = codes == ord(" ")
        codes[spaces] = ord(SPACE)
        text_start = np.cumsum(sizes) - sizes
        cut = spaces & ~np.concatenate([[False], spaces[:-1]])
        cut[text_start[sizes > 0]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(codes)))

        # Distinct words, by a hash of their characters
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        spot = np.arange(len(codes)) - np.repeat(starts, lengths)
        word = np.add.reduceat(mix(values + spot.astype(np.uint64) * np.uint64(MULTIPLIER)), starts)
        _, first, which = np.unique(word, return_index=True, return_inverse=True)
        size = lengths[first]
        begin = np.cumsum(size) - size
        own = codes[np.repeat(starts[first] - begin, size) + np.arange(size.sum())]
        end, length, at, weight = self._edges(own, np.repeat(begin, size))
        chance = self._filter(end, length, weight, begin, size)

        # Backward sampling: all words take one step at a time
        node, row = (begin + size)[which], np.arange(len(which))
        text = np.searchsorted(np.cumsum(sizes), starts, "right")
        noise = mix(keys[text] + (starts - text_start[text]).astype(np.uint64) * np.uint64(MULTIPLIER))
        base, steps = begin[which], []
        while len(row):
            noise = mix(noise + np.uint64(MULTIPLIER))
            draw = (noise >> np.uint64(11)).astype(float) / 2**53
            draw += node
            edge = self._low[node]
            later = np.flatnonzero(chance[edge] <= draw)
            while len(later):  # a node has few edges
                edge[later] += 1
                later = later[(chance[edge[later]] <= draw[later]) & (edge[later] < self._high[node[later]])]
            steps.append((row, edge))
            node = node - length[edge]
            more = node > base
            node, row, noise, base = node[more], row[more], noise[more], base[more]
        counts = np.bincount(np.concatenate([r for r, _ in steps]), minlength=len(which))
        stop = np.cumsum(counts)
        path = np.empty(stop[-1], np.int64)
        for k, (r, e) in enumerate(steps):
            path[stop[r] - 1 - k] = e

        piece = at[path]
        out = np.where(piece >= 0, self.ids[piece], 0).astype(np.int32)
        per_text = np.add.reduceat(np.append(counts, 0), np.searchsorted(text, np.arange(len(texts)))) * (sizes > 0)
        as_bytes = np.flatnonzero(piece < 0)
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        if len(as_bytes):
            code = own[end[path[as_bytes]] - 1]
            written = [self.byte_ids[list((SPACE if c == OWN_MARK else chr(c)).encode("utf-8", "replace"))] for c in code]
            extra = np.ones(len(out), int)
            extra[as_bytes] = [len(w) for w in written]
            after = np.cumsum(extra)
            bounds = np.concatenate([[0], after])[bounds]
            out = np.repeat(out, extra)
            out[np.repeat(after[as_bytes] - extra[as_bytes], extra[as_bytes])
                + np.concatenate([np.arange(len(w)) for w in written])] = np.concatenate(written)
        return [None if t is None else out[bounds[i]: bounds[i + 1]] for i, t in enumerate(texts)]

    def _filter(self, end, length, weight, begin, size) -> np.ndarray:
        """node + cumulative chance of each edge among those that end at its node."""
        nodes = int(size.sum()) + 1
        self._low = np.searchsorted(end, np.arange(nodes))
        self._high = np.searchsorted(end, np.arange(nodes), "right") - 1
        total = np.full(nodes, -np.inf)
        order = np.argsort(-size, kind="stable")
        begin, size = begin[order], size[order]
        # Words side by side: a step adds up the paths to the next character of each.
        # Where a word ends, the next begins: its node 0 is the end node of the one before.
        reach = np.empty(len(end))
        longest = int(size[0])
        alive = np.searchsorted(-size, -np.arange(1, longest + 1), "right")
        offset = np.repeat(begin[np.argsort(begin)], size[np.argsort(begin)])
        from_start = end - length == offset[end - 1]
        for step in range(1, longest + 1):
            here = begin[: alive[step - 1]] + step
            low, count = self._low[here], self._high[here] - self._low[here] + 1
            edges = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            value = weight[edges] + np.where(from_start[edges], 0.0, total[end[edges] - length[edges]])
            heads = np.cumsum(count) - count
            most = np.maximum.reduceat(value, heads)
            total[here] = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, count)), heads))
            reach[edges] = value
        share = np.exp(reach - total[end])
        running = np.cumsum(share)
        running -= np.concatenate([[0], running])[self._low[end]]
        chance = end + running
        chance[self._high[1:]] = np.arange(1, nodes) + 1.0  # the last edge takes what rounding leaves
        return chance

    def decode(self, pieces: np.ndarray) -> str:
        """The exact text of a sequence from :meth:`encode`."""
        return b"".join(map(self.text.__getitem__, pieces.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _lattice(model: bytes, sharpness: float) -> PieceLattice:
    return PieceLattice(model, sharpness)


def default_model() -> str:
    """The public 32k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model_file: str | None = None, seed: int = 0,
                     sharpness: float = 1.0) -> DataFrame:
    """doc_id, pieces, lossless for each row of ``documents`` (doc_id, text).

    ``lossless`` says that decoding the pieces gave the text back. The model is read by
    the driver and sent to the tasks (half a megabyte). Equal ids and texts get equal
    pieces; another ``seed`` draws others.
    """
    with open(model_file or default_model(), "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model.value, sharpness)
        for batch in batches:
            for part in by_size(batch, "text"):
                texts = part.column("text").to_pylist()
                keys = part.column("key").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                pieces = lattice.encode(texts, keys)
                exact = [None if p is None else lattice.decode(p) == t for p, t in zip(pieces, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(pieces, pa.list_(pa.int32())), pa.array(exact, pa.bool_())],
                    ["doc_id", "pieces", "lossless"])

    return (in_small_batches(documents).select("doc_id", "text", F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("key"))
            .mapInArrow(encode, ENCODED))


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, text for each row of ``encoded`` (doc_id, pieces)."""
    with open(model_file or default_model(), "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model.value, 1.0)
        for batch in batches:
            texts = [None if p is None else lattice.decode(np.asarray(p, np.int32)) for p in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id bigint, text string")
