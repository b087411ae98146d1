"""Lines that repeat an earlier line, exactly or up to a few edits.

Where two lines are within ``edits`` edits of each other, their first halves or their last
halves differ by no more than half of the edits. So each line indexes its start and, read
backwards, its end. Either is cut into even segments, one more than it may have edits, each
of two pieces. The edits leave one segment alone, and also at least one piece of another.
Both stand in the other line, moved by no more than the edits before them. Lines that agree
on such a pair, and hold each letter about as often, are compared by banded edit distance.

Most lines share not even the one segment with another line. It takes fewer keys than the pairs
of parts do, so all lines are first sorted by their segments, and only those that share one go on.

How long a start is depends on the line's length, rounded down to one of a few steps; a line
is looked up under each step that a line up to ``edits`` shorter can have. Start and end keep
``edits`` characters between them, so that no edit counts for both. With one edit in a half,
the parts behind it stand further on in the line that is longer there. That line looks them up,
so of two lines with the same step neither needs to look for parts that stand further ahead.

A line goes when an earlier one (by doc_id, then place) equals it or is within ``edits``
edits of it; the first of its kind stays. Lines under ``least`` characters go only when they
are exact copies, as a few edits make another line of them. Lines under ``least_exact``, such as
closing brackets, belong to the form of their text and stay.

Everything runs as DataFrame expressions. Equal lines are merged before anything is
shuffled by segment, so a popular line costs no more than a rare one. Lines that agree in most
places without being near still meet pair by pair. Null texts have no lines; rows that repeat
id and text get equal results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.key_filter import seen_keys, with_partner
from kestrel.llm.tables import discard, stored

#: Orders lines by document, then by place in it. Documents without an id come last.
PLACE = f"coalesce(doc_id, {2**63 - 1})::decimal(20,0) * 10000000000BD + at"


#: Characters whose numbers in a line are kept beside its keys, modulo 4.
LETTERS = "abcdefghijklmnopqrstuvwxyzé ,."


def _ring(count: str, bits: int) -> str:
    """SQL for a code of ``count`` modulo ``2 * bits``: counts one apart differ in one bit, counts n apart in n at most."""
    return f"(shiftright(shiftleft({2 ** bits - 1}L, int({count} % {2 * bits})), {bits}) & {2 ** bits - 1}L)"


#: A loop over the letters: written out, they make a method that the JVM does not compile.
COUNTS = f"""aggregate(sequence(1, {len(LETTERS)}), shiftleft({_ring('size', 4)}, {2 * len(LETTERS)}), (codes, i) ->
    codes | shiftleft({_ring(f"(size - length(replace(line, substr('{LETTERS}', i, 1), '')))", 2)}, 2 * i - 2))"""


def _may_be_near(a: str, b: str, edits: int) -> str:
    """SQL for whether two ``COUNTS`` allow ``edits``: each changes the length by one and two letters' numbers at most."""
    letters = 2 * len(LETTERS)
    return (f"bit_count(shiftrightunsigned({a} ^ {b}, {letters})) <= {edits} "
            f"AND bit_count(({a} ^ {b}) & {2 ** letters - 1}L) <= {2 * edits}")


def _rounded(size: str) -> str:
    """SQL for a length rounded down to its three leading binary digits."""
    return f"({size} - {size} % shiftleft(1, greatest(0, length(bin({size})) - 3)))"


def _moves(before: int, between: int, edits: int) -> list[tuple[int, int]]:
    """How far the earlier and the later part can have moved in the other line.

    All edits lie in the pieces before and between the parts; without pieces there,
    nothing moves there.
    """
    return [(a, b) for a in range(-edits, edits + 1) for b in range(-edits, edits + 1)
            if abs(a) + abs(b - a) <= edits and (before or a == 0) and (between or b == a)]


def segment_keys(edits: int) -> tuple[list[str], list[str]]:
    """The keys of a line as SQL structs that :func:`key_of` reads.

    First those a line is indexed by, then those it is looked up by, whose parts have moved.
    """
    most = edits // 2
    pairs = [(i, j) for i in range(most + 1) for j in range(2 * most + 2) if j // 2 != i] or [(0, 0)]
    indexed, looked_up = [], []
    for back in ("false", "true"):
        for i, j in pairs:
            gaps = (2 * i, j - 2 * i - 2) if 2 * i < j else (j, 2 * i - j - 1)
            for moves in _moves(*gaps, most):
                of_segment, of_piece = moves if 2 * i < j else moves[::-1]
                key = (f"struct({back} AS back, {i} AS segment, {j} AS piece, "
                       f"{of_segment} AS segment_move, {of_piece} AS piece_move)")
                looked_up.append(key)
                if moves == (0, 0):
                    indexed.append(key)
    return indexed, looked_up


def lone_keys(edits: int) -> list[str]:
    """The keys of a line that hold one segment alone, at every place it can have moved to."""
    most = edits // 2
    return [f"struct({back} AS back, {i} AS segment, 0 AS piece, {move} AS segment_move, 0 AS piece_move)"
            for back in ("false", "true") for i in range(most + 1) for move in range(-most, most + 1) if i or move == 0]


def key_of(edits: int, alone: bool = False) -> str:
    """SQL for the hash of one ``key`` of ``line``, or of ``back`` (the line backwards), taken as ``rounded`` long.

    Its start and its end are ``half`` long. With ``alone`` the piece does not count. Both lines are given as UTF-32, where a part is found without counting characters.
    """
    pieces = 2 * (edits // 2 + 1)
    # Where the length does not divide evenly, the last pieces are longer by one
    start = lambda k: f"(({k}) * (half div {pieces}) + greatest(0, {k} - {pieces} + half % {pieces}))"
    part = lambda at, count, move: (f"substr(IF(key.back, back, line), 4 * int({start(at)} + {move}) + 1, "
                                    f"4 * int({start(f'{at} + {count}')} - {start(at)}))")
    other = part("key.piece", 1, "key.piece_move") if edits > 1 and not alone else "X''"
    return (f"xxhash64(rounded, key.back, key.segment, key.piece, "
            f"{part('2 * key.segment', 2, 'key.segment_move')}, {other})")


def lines(documents: DataFrame, least: int) -> DataFrame:
    """doc_id, text_key, at, line, size, same (a hash of the line) of every line that counts."""
    return (documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .withColumn("line", F.trim("line")).withColumn("size", F.length("line"))
            .where(F.col("size") >= least).withColumn("same", F.xxhash64("line")))


def _in_utf32(kinds: DataFrame, *more: str) -> DataFrame:
    """same, size, own (the size rounded down), the line forwards and backwards, and ``more`` columns."""
    return kinds.withColumn("size", F.length("line")).select(
        "same", "size", F.expr(_rounded("size")).alias("own"), F.encode("line", "UTF-32").alias("line"),
        F.encode(F.reverse("line"), "UTF-32").alias("back"), *more)


def repeated_lines(documents: DataFrame, edits: int = 3, least: int = 40, least_exact: int = 5) -> DataFrame:
    """doc_id, text_key, removed: the places (from 0) of lines to remove, for documents that have any."""
    indexed, looked_up = segment_keys(edits)
    every = lines(documents, min(least, least_exact))
    kinds = stored(every.groupBy("same").agg(F.count("*").alias("n"), F.min(F.expr(PLACE)).alias("place"),
                                             F.max(F.when(F.col("size") >= least, F.col("line"))).alias("line")), "line-kinds")
    half = F.expr(f"greatest(0, rounded - {edits}) div 2")
    entries = lambda lines, keys: lines.withColumn("half", half).withColumn("key", F.explode(F.expr(f"array({', '.join(keys)})")))
    # A line is looked up under each step that a line up to ``edits`` shorter can have
    steps = f"array_distinct(transform(sequence(0, {edits}), less -> {_rounded('greatest(size - less, 0)')}))"
    stepped = lambda lines: lines.withColumn("rounded", F.explode(F.expr(steps)))
    moved = ">" if edits < 4 else "!="  # more than one edit in a half can move its parts both ways

    measured = _in_utf32(kinds.where("line IS NOT NULL"))
    segments = (entries(stepped(measured), lone_keys(edits))
                .where(f"rounded != own OR key.segment_move = 0 OR key.segment_move {moved} 0")
                .select("same", F.expr(key_of(edits, alone=True)).alias("key")))
    holders = Window.partitionBy("key")
    sharing = (segments.withColumn("least", F.min("same").over(holders)).withColumn("most", F.max("same").over(holders))
               .where("least != most").select(F.col("same").alias("key")))
    likely = stored(with_partner(kinds.where("line IS NOT NULL"), seen_keys(sharing), "same")
                    .withColumn("size", F.length("line")).withColumn("counts", F.expr(COUNTS)), "likely-lines")

    compared = _in_utf32(likely, "counts")
    hashed = lambda rows: rows.select("same", "counts", F.expr(key_of(edits)).alias("key"))
    index = hashed(entries(compared.withColumn("rounded", F.col("own")), indexed))
    # A line is not looked up by its own entries: those meet each other in the index
    others = hashed(entries(stepped(compared), looked_up).where(
        f"rounded != own OR key.segment_move {moved} 0 OR key.piece_move {moved} 0"))
    side = lambda rows, name: rows.select("key", F.col("same").alias(name), F.col("counts").alias(f"{name}_counts"))
    met = side(index, "a").join(side(index, "b"), "key").where("a < b").unionByName(
        side(index, "a").join(side(others, "b"), "key").where("a != b"))
    pairs = stored(met.where(_may_be_near("a_counts", "b_counts", edits))
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    named = lambda name: likely.select(F.col("same").alias(name), F.struct("place", "line").alias(f"{name}_line"))
    near = (pairs.join(named("a"), "a").join(named("b"), "b")
            .where(F.levenshtein("a_line.line", "b_line.line", edits) >= 0)
            .select(F.when(F.col("a_line.place") > F.col("b_line.place"), F.col("a")).otherwise(F.col("b")).alias("same"))
            .distinct().withColumn("near", F.lit(True)))
    repeated = stored(kinds.select("same", "n", "place").join(near, "same", "left")
                      .where("n > 1 OR near").select("same", F.col("place").alias("first"), "near"), "line-repeats")
    discard(kinds, likely, pairs)
    return (every.select("doc_id", "text_key", "at", "same", F.expr(PLACE).alias("place"))
            .join(repeated, "same").where("near OR place != first")
            .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("at")).alias("removed")))


def deduplicate_lines(documents: DataFrame, edits: int = 3, least: int = 40, least_exact: int = 5) -> DataFrame:
    """``documents`` without repeated lines; documents that consist of them alone go."""
    removed = repeated_lines(documents, edits, least, least_exact).select(
        F.struct("doc_id", "text_key").alias("own_key"), F.col("removed").alias("own_removed"))
    rows = documents.select(F.struct(*documents.columns).alias("row"),
                            F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("own_key"))
    text = F.when(F.col("own_removed").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(
        F.split("row.text", "\n"), lambda _, i: ~F.array_contains("own_removed", i)), "\n"))
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in documents.columns:
        n_chars = F.when(F.col("own_removed").isNull(), F.col("row.n_chars")).otherwise(F.length("new_text"))
        row = row.withField("n_chars", n_chars.cast("bigint"))
    return (rows.join(removed, "own_key", "left").withColumn("new_text", text)
            .where(F.col("own_removed").isNull() | (F.trim("new_text") != ""))
            .select(row.alias("row")).select("row.*"))
