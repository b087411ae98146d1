"""Grouped spellings against a comparison of all words, on made-up words."""

import random

from kestrel.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[same + 1:] if len(a) == len(b) else a[same:]) == b[same + 1:]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(5, 11)))
        for _ in range(8):
            counts[word] = rng.choice([5, 6, 30, 160, 900])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ñb", "é"]) + word[at + rng.randrange(2):] or "abc"
    counts |= {"x" * 3000: 50, "x" * 3001: 5}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    frame = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(5)
    got = {r.word: tuple(r)[1:] for r in spellings.group_spellings(frame).collect()}
    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Häuser-hauser HÄUSER", "1 " * 40000 + "lastword", "lastword lastword Lastword LASTWORD"]
    frame = spark.createDataFrame([(1, t, 0) for t in texts], "doc_id bigint, text string, n int")
    words = spellings.vocabulary(spellings.written_words(frame), least_count=1)
    assert {tuple(r) for r in words.collect()} == {("häuser", 1), ("hauser", 1), ("hÄuser", 1), ("lastword", 5)}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert spellings.group_spellings(spellings.vocabulary(spellings.written_words(none))).collect() == []
