"""Benchmark items that stand in training texts.

The items form a small inverted index with BM25 impacts, in blocks of items of similar
length. Every passage of every text is a query, and all items that score at least a share
of what the item itself would score are found by block-max WAND: a block is opened only
where the greatest impacts of the passage's terms in it reach the threshold. That test
runs for all passages of a batch at once. An item is reported when enough of the
word shingles of its question and answer stand in the passage too, and not of one alone.
A large benchmark is searched in parts, which share the word weights of the whole.

Rows: null and empty texts match nothing, items without words are never found, repeated
items are found each, and repeated texts give equal results. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import in_small_batches, stored
from kestrel.llm.words import PUNCTUATION, by_size, shingle_hashes, word_hashes

K1, B = 1.2, 0.75
#: Words of a shingle.
SHINGLE = 5
#: Items of a block, for which each term has one greatest impact.
BLOCK = 8
#: Sums of single-precision bounds may fall short by this much.
ROUNDING = 1e-4
#: Share of an item's words that counts as its answer where no question mark divides it.
ANSWER_SHARE = 0.25
MATCH = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def _shingles(words: np.ndarray) -> tuple[int, np.ndarray]:
    size = max(1, min(SHINGLE, len(words)))
    return size, np.unique(shingle_hashes(words, size))


@dataclass
class ItemCounts:
    """What word weights and passages depend on, counted over all items that have words."""

    items: int
    mean_length: float
    longest: int
    #: Items that hold each term.
    holders: dict[int, int]


@dataclass
class ItemIndex:
    """Postings by term. Impacts are shares of the item's own score, so one threshold fits all."""

    terms: np.ndarray
    greatest: np.ndarray
    pointers: np.ndarray
    places: np.ndarray
    impacts: np.ndarray
    item_ids: list[int]
    parts: list[tuple[tuple[int, np.ndarray], tuple[int, np.ndarray]]]
    longest: int = 1

    @classmethod
    def build(cls, items: list[tuple[int, str]], over_all: ItemCounts) -> ItemIndex:
        hashes, ends = word_hashes(pa.array([text for _, text in items], pa.string()), PUNCTUATION)
        words = np.split(hashes, ends[:-1]) if len(items) else []
        kept = sorted((i for i, w in enumerate(words) if len(w)), key=lambda i: len(words[i]))
        lengths = np.array([len(words[i]) for i in kept])
        counts = [dict(zip(*np.unique(words[i], return_counts=True), strict=True)) for i in kept]
        holders: dict[int, list[int]] = {}
        for at, count in enumerate(counts):
            for term in count:
                holders.setdefault(int(term), []).append(at)
        own, weights = np.zeros(len(kept)), {}
        for term, where in sorted(holders.items()):
            idf = np.log(1 + (over_all.items - over_all.holders[term] + 0.5) / (over_all.holders[term] + 0.5))
            tf = np.array([counts[i][np.uint64(term)] for i in where], float)
            weights[term] = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[where] / over_all.mean_length))
            own[where] += weights[term]
        terms = np.array(sorted(holders), np.uint64)
        blocks = -(-len(kept) // BLOCK)
        lists = [(np.array(holders[t]), weights[t] / own[holders[t]]) for t in terms.tolist()]
        items_of = np.concatenate([x[0] for x in lists]) if lists else np.empty(0, int)
        impacts = np.concatenate([x[1] for x in lists]) if lists else np.empty(0)
        cell = np.repeat(np.arange(len(lists)), [len(x[0]) for x in lists]) * blocks + items_of // BLOCK
        greatest = np.zeros(len(terms) * blocks, np.float32)
        np.maximum.at(greatest, cell, impacts)
        pointers = np.searchsorted(cell, np.arange(len(terms) * blocks + 1)).astype(np.int32)
        parts = []
        for i in kept:
            cut = items[i][1].find("?") + 1
            before = len(word_hashes(pa.array([items[i][1][:cut]]), PUNCTUATION)[0]) if cut else 0
            if not 0 < before < len(words[i]):
                before = max(1, len(words[i]) - max(SHINGLE, int(len(words[i]) * ANSWER_SHARE)))
            parts.append((_shingles(words[i][:before]), _shingles(words[i][before:] if before < len(words[i])
                                                                  else words[i])))
        return cls(terms, greatest.reshape(len(terms), blocks), pointers, items_of % BLOCK, impacts, [items[i][0] for i in kept], parts,
                   over_all.longest)

    def score_block(self, block: int, query: np.ndarray) -> np.ndarray:
        """Scores of the block's items for the terms of one passage."""
        cells = query[self.greatest[query, block] > 0] * self.greatest.shape[1] + block
        begin, length = self.pointers[cells], self.pointers[cells + 1] - self.pointers[cells]
        at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(self.places[at], self.impacts[at], BLOCK)


def match_passages(index: ItemIndex, texts: pa.Array, threshold: float, overlap: float) -> Iterator[tuple]:
    """(row, item, score, question overlap, answer overlap) of each verified match.

    Passages are half-overlapping windows of twice the longest item, so that each
    item-sized stretch of a text lies whole in one.
    """
    words, ends = word_hashes(texts, PUNCTUATION)
    if not len(words) or not len(index.terms):
        return
    step = max(index.longest + SHINGLE, 32)
    place = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[place] == words)
    row = np.searchsorted(ends, known, "right")
    first = np.concatenate([[0], ends[:-1]])
    # A passage is two neighbouring steps of one text, numbered by its first step.
    steps = np.concatenate([[0], np.cumsum((ends - first) // step + 2)])
    passage = steps[row] + (known - first[row]) // step + 1
    keys = np.unique(np.concatenate([passage, passage - 1]) * len(index.terms) + np.tile(place[known], 2))
    passage, term = np.divmod(keys, len(index.terms))
    if not len(passage):
        return
    begins = np.flatnonzero(np.diff(passage, prepend=-2))
    stops = np.append(begins[1:], len(passage))
    bounds = np.add.reduceat(index.greatest[term], begins, axis=0)
    for at, block in np.argwhere(bounds >= threshold - ROUNDING):
        scores = index.score_block(int(block), term[begins[at]: stops[at]])
        hits = np.flatnonzero(scores >= threshold)
        if not len(hits):
            continue
        number = passage[begins[at]]
        i = int(np.searchsorted(steps, number, "right")) - 1
        start = first[i] + max(0, number - steps[i] - 1) * step
        inside = words[start: min(ends[i], first[i] + (number - steps[i] + 1) * step + SHINGLE)]
        for hit in hits:
            item = int(block) * BLOCK + int(hit)
            shares = [float(np.isin(wanted, shingle_hashes(inside, size)).mean()) for size, wanted in index.parts[item]]
            sizes = [len(wanted) for _, wanted in index.parts[item]]
            if np.average(shares, weights=sizes) >= overlap and min(shares) >= overlap / 2:
                yield i, item, float(scores[hit]), *shares


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's number of words, and each of its terms once."""
    for batch in batches:
        part = batch.column("part").to_numpy()
        words, ends = word_hashes(batch.column("text"), PUNCTUATION)
        rows = np.searchsorted(ends, np.arange(len(words)), "right")
        held = pd.DataFrame({"part": part[rows], "row": rows, "term": words.view(np.int64)}).drop_duplicates()
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.nulls(len(part), pa.int64()), pa.array(np.diff(ends, prepend=0), pa.int64())],
            ["part", "term", "length"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(held["part"], pa.int64()), pa.array(held["term"], pa.int64()), pa.nulls(len(held), pa.int64())],
            ["part", "term", "length"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
                       most_item_bytes: int = 1 << 19) -> DataFrame:
    """doc_id, item_id, score, question_overlap, answer_overlap of each item in each document.

    The index goes to every task. Benchmarks over ``most_item_bytes`` of text are split
    into as many indexes as needed, each with its own pass over the documents. Scores do
    not depend on the split.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // most_item_bytes) + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    words = stored(items.select("part", "text").mapInArrow(_item_words, "part bigint, term bigint, length bigint"), "item-words")
    total = words.where("length > 0").agg(F.count("*").alias("items"), F.avg("length").alias("mean"),
                                          F.max("length").alias("longest")).first()
    terms = words.where("term IS NOT NULL").groupBy("term").agg(F.count("*").alias("holders"), F.collect_set("part").alias("parts"))
    terms = stored(terms, "item-terms")
    out = None
    for part in range(passes):
        holders = {r.term % 2**64: r.holders for r in terms.where(F.array_contains("parts", F.lit(part).cast("bigint"))).collect()}
        own = items.where(F.col("part") == part).orderBy("item_id", "text")
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex.build(
            [(r.item_id, r.text) for r in own.collect()],
            ItemCounts(total.items, total.mean or 1.0, total.longest or 1, holders)))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            items = index.value
            for batch in batches:
                for piece in by_size(batch, "text"):
                    ids = piece.column("doc_id").to_pylist()
                    found = [(ids[i], items.item_ids[j], *rest)
                             for i, j, *rest in match_passages(items, piece.column("text"), threshold, overlap)]
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*found), [pa.int64()] * 2 + [pa.float64()] * 3)],
                            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = in_small_batches(documents).select("doc_id", "text").mapInArrow(search, MATCH)
        out = found if out is None else out.unionByName(found)
    return out.groupBy("doc_id", "item_id").agg(
        *(F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")))
