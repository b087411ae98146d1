"""Line deduplication against all pairs of lines, on made-up lines with planted edits."""

import random

from kestrel.llm import line_dedup

SCHEMA = "doc_id bigint, text string, n_chars bigint, removed string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line = rng.choice([line[:at] + "é" + line[at:], line[:at] + line[at + 1:], line[:at] + "q" + line[at + 1:]])
    return line


def expected(texts, edits, least, least_exact=5):
    seen, short, out = [], set(), {}
    for i, text in enumerate(texts):
        for at, line in enumerate((text or "").split("\n")):
            line = line.strip(" ")
            if len(line) >= least:
                if any(abs(len(line) - len(o)) <= edits and distance(line, o) <= edits for o in seen):
                    out.setdefault(i, []).append(at)
                seen.append(line)
            elif len(line) >= least_exact:
                if line in short:
                    out.setdefault(i, []).append(at)
                short.add(line)
    return out


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choice("abc déf") for _ in range(rng.randrange(18, 34))).strip() for _ in range(30)]
    texts = [None, "", "short"] + ["\n".join(
        edited(rng, rng.choice(lines), rng.randrange(4)) for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    for edits in (1, 2):
        got = {r.doc_id: r.removed for r in line_dedup.repeated_lines(frame, edits, 18).collect()}
        assert got == expected(texts, edits, 18)


def test_short_copies_and_changed_words_go_by_default(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choice("abcdefgh ij") for _ in range(rng.randrange(40, 90))).strip().ljust(40, "x") for _ in range(40)]
    texts = ["\n".join(lines), "All rights reserved.\n}", "own\nAll rights reserved.\n}", "All rights deserved."]
    texts += [edited(rng, line, n) for line in lines for n in (2, 3, 3, 4, 5)]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.removed for r in line_dedup.repeated_lines(frame).collect()}
    assert got == expected(texts, 3, 40) and got[2] == [1] and 3 not in got and len(got) > 120


def test_documents_lose_their_repeated_lines(spark):
    line = "A line that is long enough to be compared with others."
    texts = [line, f"{line}\nown", line.replace("long", "lang"), None, "", "own"]
    frame = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.text, r.n_chars) for r in line_dedup.deduplicate_lines(frame).collect()}
    assert got == {0: (line, len(line)), 1: ("own", 3), 3: (None, 0), 4: ("", 0), 5: ("own", 3)}
    assert line_dedup.deduplicate_lines(frame).columns == frame.columns
    assert line_dedup.deduplicate_lines(frame.limit(0)).count() == 0


def test_only_lines_that_share_a_segment_are_compared(spark, monkeypatch):
    rng = random.Random(4)
    lines = ["".join(rng.choice("abcdefghijkl mn") for _ in range(90)).strip().ljust(80, "x") for _ in range(200)]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate([*lines, edited(rng, lines[7], 3)])], SCHEMA)
    sizes, stored = {}, line_dedup.stored

    def counted(table, job):
        table = stored(table, job)
        sizes[job] = table.count()
        return table
    monkeypatch.setattr(line_dedup, "stored", counted)
    assert [tuple(r) for r in line_dedup.repeated_lines(frame).select("doc_id", "removed").collect()] == [(200, [0])]
    assert sizes["line-kinds"] == 201 and 2 <= sizes["likely-lines"] < 10
