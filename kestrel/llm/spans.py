"""Positions of regular-expression matches, as SQL expressions.

Spark returns the matched texts but not where they are. ``split`` with the same
pattern gives the texts between the matches, so the running sum of both lengths
is the position (in code points).

The functions take and return SQL text, which builds such nested expressions much
faster than column objects; use the result with ``functions.expr``.
"""

from __future__ import annotations

#: Matches per block of the two-level running sum.
BLOCK = 128

SPAN = "array<struct<start:bigint,end:bigint,kind:string,match:string>>"


def literal(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is evaluated once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _starts(sizes: str) -> str:
    """Exclusive running sum of an array, in blocks so that its cost stays near linear."""
    total = lambda part: f"aggregate({part}, 0L, (a, x) -> a + x)"
    blocks = (f"transform(sequence(0, int((size({sizes}) - 1) div {BLOCK})), "
              f"b -> {total(f'slice({sizes}, b * {BLOCK} + 1, {BLOCK})')})")
    before = let("sums", blocks, f"transform(sums, (_, b) -> {total('slice(sums, 1, b)')})")
    inside = total(f"slice({sizes}, int(i div {BLOCK}) * {BLOCK} + 1, i % {BLOCK})")
    return let("base", before, f"transform({sizes}, (_, i) -> get(base, int(i div {BLOCK})) + {inside})")


def match_spans(text: str, kind: str, pattern: str, keep: str = "true", sign: str = "true") -> str:
    """Leftmost non-overlapping matches as (start, end, kind, match), end exclusive.

    ``keep`` is a condition on ``m``, the matched text; matches it refuses are dropped
    without a retry. ``sign`` is a cheap condition that every text with a match meets.
    Null and empty texts have no matches.
    """
    form = literal(pattern)
    found = let("matches", f"regexp_extract_all({text}, {form}, 0)",
                f"zip_with(slice(split({text}, {form}, -1), 1, size(matches)), matches, "
                "(gap, m) -> struct(length(gap) AS gap, length(m) AS size, m))")
    spans = let("found", found, let(
        "sizes", "transform(found, f -> bigint(f.gap + f.size))", let(
            "starts", _starts("sizes"),
            "transform(found, (f, i) -> named_struct('start', get(starts, i) + f.gap, 'end', "
            f"get(starts, i) + f.gap + f.size, 'kind', {literal(kind)}, 'match', f.m))")))
    if keep != "true":
        spans = f"filter({spans}, s -> {let('m', 's.match', keep)})"
    return f"CASE WHEN {sign} AND {text} RLIKE {form} THEN {spans} ELSE cast(array() AS {SPAN}) END"


def joined(spans: str) -> str:
    """``kind:start:end`` of each span, comma-joined in the array's order."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def ordered(spans: str, kinds: list[str]) -> str:
    """Spans by start, then by the kind's place in ``kinds``, then by end."""
    rank = f"array_position(array({', '.join(map(literal, kinds))}), s.kind)"
    keyed = (f"transform({spans}, s -> named_struct('start', s.start, 'rank', {rank}, 'end', s.end, "
             "'kind', s.kind, 'match', s.match))")
    return (f"transform(array_sort({keyed}), s -> named_struct('start', s.start, 'end', s.end, "
            "'kind', s.kind, 'match', s.match))")
