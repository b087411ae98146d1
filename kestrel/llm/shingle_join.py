"""Groups of documents whose sets of word shingles overlap, found exactly.

Two documents link when their Jaccard similarity reaches a percentage. The join has two
steps, neither of which needs all pairs:

1. Routing. Linked sets differ in few shingles. Each set is dealt by shingle hash into more
   parts than that, so linked sets agree on several whole parts. Documents that agree on a
   part go to the same group. The parts with the fewest shingles are left out, as many as
   can be spared, so a common phrase does not bring unrelated documents together.
2. T-occurrence search in each group, over inverted lists of shingles. For a set that needs T
   common shingles, DivideSkip sets the L longest lists aside, merges the short ones, keeps
   documents on T - L of them, and looks only those up in the long lists.

Equal sets are searched once. Groups larger than a block are searched block against block in
separate tasks, small ones together. A task returns a few links that hold its groups
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.tables import discard, in_small_batches, stored
from kestrel.llm.words import PLACES, WHITE_SPACE, by_size, mix, word_hashes

#: Documents of a block, two of which meet in a task, and documents that small groups are put together up to.
BLOCK, BUNDLE = 1024, 256
#: Cost of looking a document up in a list, against merging an entry.
PROBE = 0.05
SETS = "doc_id bigint, text_key bigint, n_shingles bigint, same bigint, signatures array<bigint>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle) of each text's distinct ``size``-word shingles, sorted.

    A text with fewer words has one shingle of all of them, one without words has none.
    """
    words, ends = word_hashes(texts, WHITE_SPACE)
    n = len(words)
    first = np.concatenate([[0], ends[:-1]])
    row = np.repeat(np.arange(len(ends)), ends - first)
    place = np.arange(n) - first[row]
    length = np.minimum(ends - first, size)
    start = np.flatnonzero(place <= (ends - first - length)[row])
    shingle = np.full(len(start), size, np.uint64)
    for i in range(size):
        within = i < length[row[start]]
        shingle += np.where(within, words[np.minimum(start + i, n - 1)] * PLACES[i], np.uint64(0))
    shingle = mix(shingle)
    order = np.lexsort((shingle, row[start]))
    row, shingle = row[start][order], shingle[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (shingle[1:] != shingle[:-1])
    return row[new], shingle[new]


def size_levels(percent: int, largest: int) -> np.ndarray:
    """First size of each level: linked sets are in the same level or in neighbouring ones."""
    levels = [1]
    while levels[-1] <= largest:
        levels.append(levels[-1] * 100 // percent + 1)
    return np.array([*levels, levels[-1] * 100 // percent + 1, 0])


def signatures(row: np.ndarray, shingle: np.ndarray, rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature), such that linked but different sets share one at least."""
    sizes = np.bincount(row, minlength=rows)
    levels = size_levels(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(levels[:-1], sizes, "right") - 1
    out = []
    for level in (own, own - 1):
        # Most shingles in which a set of this level and one of this or the next can differ
        most = (levels[np.maximum(level, 0) + 1] + levels[np.maximum(level, 0) + 2] - 2) * (100 - percent) // (100 + percent)
        most = np.where((level >= 0) & (sizes > 0), most, 0)  # sets that may not differ are equal
        spare = np.where(most > 0, np.maximum(1, most * 3 // 10), 0)
        parts = np.where(most > 0, most + 1 + spare, 0)
        base = np.cumsum(parts) - parts
        use = np.flatnonzero(parts[row] > 0)
        h = mix(shingle[use] + level[row[use]].astype(np.uint64))
        cell = base[row[use]] + ((h >> np.uint64(32)) * parts[row[use]].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(total, cell, h)
        count = np.bincount(cell, minlength=len(total))
        owner = np.repeat(np.arange(rows), parts)
        least = np.zeros(rows, int)  # parts of fewer shingles are spared
        for few in range(8):
            least[np.bincount(owner[count <= few], minlength=rows) <= spare] = few + 1
        kept = np.flatnonzero(count >= least[owner])
        part = (kept - base[owner[kept]]).astype(np.uint64)
        out.append((owner[kept], mix(total[kept] + mix(part * PLACES[1] + level[owner[kept]].astype(np.uint64)))))
    return np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])


class InvertedLists:
    """Which documents hold each shingle, for T-occurrence search."""

    def __init__(self, row: np.ndarray, shingle: np.ndarray, rows: int):
        self.rows = rows
        self.sizes = np.bincount(row, minlength=rows)
        _, token = np.unique(shingle, return_inverse=True)
        self.cells = np.sort(token * rows + row)
        self.starts = np.searchsorted(self.cells, np.arange(int(token.max(initial=-1)) + 2) * rows)
        self.tokens = np.split(token, np.cumsum(self.sizes)[:-1])

    def search(self, query: int, percent: int, after: int) -> np.ndarray:
        """Documents from ``after`` on that link with the document ``query``."""
        tokens = self.tokens[query]
        length = self.starts[tokens + 1] - self.starts[tokens]
        needed = -(-len(tokens) * percent // 100)
        if (length > 1).sum() < needed or not needed:
            return np.empty(0, int)
        order = np.argsort(-length, kind="stable")
        aside = min(needed - 1, int(needed / (PROBE * np.log2(max(length.max(), 2)) + 1)))
        long, short = tokens[order[:aside]], order[aside:]
        begin, length = self.starts[tokens[short]], length[short]
        at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(self.cells[at] % self.rows, minlength=self.rows)
        found = np.flatnonzero(common >= needed - aside)
        found = found[(found >= after) & (found != query)]
        if len(found) and aside:
            probe = (long[:, None] * self.rows + found[None, :]).ravel()
            at = np.minimum(np.searchsorted(self.cells, probe), len(self.cells) - 1)
            common[found] += (self.cells[at] == probe).reshape(aside, -1).sum(0)
        both = common[found]
        return found[100 * both >= percent * (len(tokens) + self.sizes[found] - both)]


def _links(texts: pa.Array, first: np.ndarray, percent: int, size: int) -> Iterator[tuple[int, int]]:
    """Enough links among the texts to connect what all links connect.

    Texts marked in ``first`` are compared with each other and the rest where all are
    marked, and only with the rest otherwise.
    """
    row, shingle = shingle_sets(texts, size)
    lists = InvertedLists(row, shingle, len(texts))
    group = np.arange(len(texts))
    split = 0 if first.all() else int(first.sum())
    for query in np.flatnonzero(first):
        for other in lists.search(query, percent, split or query + 1).tolist():
            if group[query] != group[other]:
                group[group == group[other]] = group[query]
                yield int(query), other


def link_documents(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id for each row of ``documents`` (doc_id, text).

    Words are runs without ASCII white space, A-Z lowered. Null texts and texts without
    words link with nothing. Rows with the same doc_id are separate documents; the
    component id is the smallest doc_id in the group (null if there is none).
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # a set that this task has met needs no second routing: copies merge before the shuffle
        for batch in batches:
            for part in by_size(batch, "text"):
                n = part.num_rows
                row, shingle = shingle_sets(part.column("text"), size)
                sizes, same = np.bincount(row, minlength=n), np.zeros(n, np.uint64)
                np.add.at(same, row, mix(shingle + np.uint64(1)))
                same = mix(same)
                new = np.array([not (s in seen or seen.add(s)) for s in same.tolist()], bool)
                owner, signature = signatures(row[new[row]], shingle[new[row]], n, percent)
                order = np.argsort(owner, kind="stable")
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(sizes.astype(np.int64)),
                     pa.array(same.view(np.int64)),
                     pa.ListArray.from_arrays(offsets, pa.array(signature[order].view(np.int64)))],
                    [x.split()[0] for x in SETS.split(", ")])

    keyed = in_small_batches(documents).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sets = stored(keyed.select("doc_id", "text_key", "text").mapInArrow(describe, SETS), "shingle-sets")

    # One text stands for all documents with the same set
    classes = (sets.where("n_shingles > 0").groupBy("same")
               .agg(F.min("text_key").alias("text_key")))
    signed = sets.select("same", F.explode("signatures").alias("signature"))
    agreed = signed.withColumn("other", F.first("same").over(Window.partitionBy("signature").orderBy("same")))
    groups = connected_components(agreed.where("same != other").select(
        F.col("same").alias("a"), F.col("other").alias("b")), "shingle-groups")
    members = stored(groups.select(F.col("node").alias("same"), F.col("component").alias("group"))
                     .join(classes, "same"), "shingle-members")
    counted = stored(sets.select("doc_id", "n_shingles", "same"), "shingle-counts")
    discard(sets)  # the signatures take most of the room

    # Texts move once, by hash, whatever the number of members.
    # Small groups share a search; larger ones are cut into blocks that meet pairwise
    bundles = members.count() // BUNDLE + 1
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (members.join(blocks, "group")
              .withColumn("bundle", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bundles)))
                          .otherwise(F.col("group")))
              .withColumn("block", F.pmod(F.xxhash64("same"), "blocks")))
    texts = (keyed.join(placed.hint("merge"), "text_key").dropDuplicates(["text_key"])
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select("same", "text", "block", "bundle", (F.col("blocks") > 1).alias("cut"),
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low = key[2]
        rows = rows.sort_values("block", kind="stable")
        found = list(_links(pa.array(rows["text"]), (rows["block"] == low).to_numpy(), percent, size))
        ids = rows["same"].to_numpy()
        a, b = np.array(found, int).reshape(-1, 2).T
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    links = texts.groupBy("bundle", "cut", "low", "high").applyInPandas(search, "a bigint, b bigint")
    linked = connected_components(links, "shingle-links")
    named = counted.join(linked.withColumnRenamed("node", "same"), "same", "left")
    component = F.coalesce("component", "same")
    least = (named.where("n_shingles > 0").groupBy(component.alias("component"))
             .agg(F.min("doc_id").alias("component_id")))
    return (named.withColumn("component", F.when(F.col("n_shingles") > 0, component))
            .join(least, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
