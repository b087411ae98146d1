"""Spellings of a word grouped under the common form that is one letter away.

Words are compared through an index of variable-length grams. The gram at a place starts with
two letters and grows while what it holds so far is common in the vocabulary, so it is the
shortest run that tells words apart. Whether it grows depends on its own letters only. One
edit therefore touches the grams over its place and no others, and two words that are one
edit apart share all the rest. The lists of words under those grams are merged at once: for
each place an edit can have, the untouched grams give one key, and words that share a key are
compared. A key leaves a letter or a few open, so its list is bounded by the alphabet and does
not grow with the vocabulary.

The dictionary of common grams holds only those above a fixed share of all places, which
bounds its size. Null texts have no words, repeated rows count as often as they occur, an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import stored

#: A word is a run of these; only A-Z have a lower case here.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Grams on more than this share of all places are extended by another letter.
COMMON_SHARE = 1 / 512
SHORTEST, LONGEST = 2, 5
START, END = "^", "$"
MULTIPLIER, MODULUS = 0x9E3779B97F4A7C15, 2**61 - 1


def written_words(documents: DataFrame) -> DataFrame:
    """doc_id, word for every word of ``documents`` (doc_id, text), A-Z lowered."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """word, n for each word that is long and frequent enough."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def common_grams(words: DataFrame, share: float = COMMON_SHARE) -> set[str]:
    """Grams of ``words`` on more than ``share`` of all places; at most 1 / share of each length."""
    padded = F.concat(F.lit(START), "word", F.lit(END))
    places = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") + 1),
                                                lambda at: F.substring(padded, at, F.lit(LONGEST - 1)))).alias("run"))
    runs = stored(places.groupBy("run").agg(F.count("*").alias("n")), "letter-runs")
    total = runs.agg(F.sum("n")).first()[0] or 0
    sizes = F.explode(F.expr(f"sequence({SHORTEST}, greatest({SHORTEST}, length(run)))"))
    counts = runs.select("run", "n", sizes.alias("size")).groupBy(F.expr("left(run, size)").alias("gram")).agg(F.sum("n").alias("n"))
    return {r.gram for r in counts.where(F.col("n") > total * share).select("gram").collect()}


def untouched_keys(word: str, common: set[str]) -> set[int]:
    """One key for each letter that can be replaced or deleted, and each gap that can take another.

    A key stands for all grams that an edit there leaves alone. They cover what is left of
    the edit up to the end of the last of them, and all that is right of it.
    """
    text = START + word + END
    size = len(text)
    before, power = [0], [1]
    for letter in text:
        before.append((before[-1] * MULTIPLIER + ord(letter)) % MODULUS)
        power.append(power[-1] * MULTIPLIER % MODULUS)
    covered = [0] * (size + 1)  # up to where grams reach that end by a place
    for at in range(size - 1):
        end = at + SHORTEST
        while end < size and end - at < LONGEST and text[at:end] in common:
            end += 1
        covered[end] = end
    keys, left = set(), 0
    for at in range(1, size):
        left = max(left, covered[at])
        for right in (at, at + 1) if at < size - 1 else (at,):
            rest = (before[size] - before[right] * power[size - right]) % MODULUS
            keys.add((before[left] * MULTIPLIER + rest * 31 + at) % MODULUS)
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """word, n, other, other_n for all words of ``words`` (word, n) that are exactly one edit apart, both ways."""
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(untouched_keys(word, common.value)) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], ["word", "n", "keys"])

    lists = (words.select("word", "n").mapInArrow(index, "word string, n bigint, keys array<bigint>")
             .select(F.explode("keys").alias("key"), F.struct("word", "n").alias("entry"))
             .groupBy("key").agg(F.collect_list("entry").alias("entries")).where(F.size("entries") > 1))
    pairs = (lists.select("entries", F.explode("entries").alias("one"))
             .select("one", F.explode("entries").alias("other")).where("one.word != other.word")
             .groupBy("one", "other").agg(F.count("*").alias("shared")))
    # Bound to the count, the comparison stays behind the grouping and each pair is compared once
    distance = F.when(F.col("shared") > 0, F.levenshtein("one.word", "other.word", 1))
    return pairs.where(distance == 1).select("one.word", "one.n", F.col("other.word").alias("other"),
                                             F.col("other.n").alias("other_n"))


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n for each row of ``words`` (word, n; words are distinct).

    ``form`` is the most frequent word one edit away, where it occurs at least ``ratio`` times
    as often. ``root`` is where following the forms ends; each is so much more frequent than
    the last that there are few steps.
    """
    words = stored(words, "vocabulary")
    best = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = stored(words.join(near, "word", "left").withColumn(
        "best", F.when(F.col("best.other_n") >= ratio * F.col("n"), F.col("best"))).select(
        "word", F.col("best.other").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.col("best.other_n").alias("form_n")), "spellings")

    # Each round doubles the steps behind it
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left"), "spelling-roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            break
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
