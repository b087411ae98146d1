"""Secrets in texts, with the weaker parts of a credential linked to each other.

Strong patterns (assignments, access-key ids, long hexadecimal strings) count alone.
An account name, an endpoint or a random-looking string is harmless on its own; it is
reported only when a complementary part stands within the same scope: access
identifier, secret and endpoint each need a part of another role nearby.

Everything runs as DataFrame expressions. Rows: null texts count as empty, repeated
rows are kept and get equal results, other columns of the input are ignored, and
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.spans import SPAN, literal, match_spans, ordered
from kestrel.llm.tables import stored, text_key

BASE_KINDS = ["assign", "access", "hex"]
WEAK_KINDS = ["account", "endpoint", "random"]
KINDS = [*BASE_KINDS, *WEAK_KINDS]
ROLE = {"assign": "secret", "hex": "secret", "random": "secret",
        "access": "identifier", "account": "identifier", "endpoint": "endpoint"}

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]++"""
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)$"""
# Runs are matched whole, so asking for the length at once drops the same matches.
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
ACCOUNT = r"""(?i:\b(?:user(?:name)?|login|account|client_?id))["']? *[:=] *["']?[A-Za-z0-9@._-]{3,}+"""
ENDPOINT = r"(?i:\b(?:https?|wss?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|redis|mongodb))://[A-Za-z0-9._:@-]++(?:/[A-Za-z0-9._/?=&%-]*+)?"
#: What follows the name in an assignment.
VALUE = r"""[:=] *["']?[A-Za-z0-9+/_.=@-]"""
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"


LOOKS_RANDOM = "m RLIKE '[0-9].*[0-9]' AND m RLIKE '[a-z]' AND m RLIKE '[A-Z]'"
LONG_ENOUGH = f"length(regexp_extract(m, {literal(ASSIGNED)}, 1)) >= 6"
HAS_VALUE = f"text RLIKE {literal(VALUE)}"

#: Secrets in ``text`` that count alone, by start and kind.
STRONG = ordered(f"""concat(
    {match_spans("text", "assign", ASSIGN, LONG_ENOUGH, sign=HAS_VALUE)},
    {match_spans("text", "access", ACCESS, sign="contains(text, 'AKIA')")},
    {match_spans("text", "hex", HEX)})""", BASE_KINDS)
#: Parts that count only together with another part.
WEAK = f"""concat(
    {match_spans("text", "account", ACCOUNT, sign=HAS_VALUE)},
    {match_spans("text", "endpoint", ENDPOINT, sign="contains(text, '://')")},
    {match_spans("text", "random", RANDOM, LOOKS_RANDOM)})"""


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """The weak rows of ``parts`` (key, at) that have a part of another role in scope.

    The interval join is a range frame over each text's parts: it meets every part
    once instead of pairing parts with each other. Parts that overlap a strong one
    repeat it and are left out.
    """
    near = Window.partitionBy("key").orderBy("at.start").rangeBetween(-scope, scope)
    before = Window.partitionBy("key").orderBy("at.start", "at.end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("key").orderBy("at.start").rangeBetween(0, scope)
    role = F.create_map(*(F.lit(x) for pair in ROLE.items() for x in pair))[F.col("at.kind")]
    strong = F.col("at.kind").isin(BASE_KINDS)
    return (parts.withColumn("role", role)
            .withColumn("roles", F.collect_set("role").over(near))
            .withColumn("covered_to", F.max(F.when(strong, F.col("at.end"))).over(before))
            .withColumn("next_strong", F.min(F.when(strong, F.col("at.start"))).over(after))
            .where(~strong & (F.size("roles") > 1)
                   & ~F.coalesce(F.col("covered_to") > F.col("at.start"), F.lit(False))
                   & ~F.coalesce(F.col("next_strong") < F.col("at.end"), F.lit(False)))
            .select("key", "at"))


def find_secrets(documents: DataFrame, scope: int = 300) -> DataFrame:
    """doc_id, key, base_spans, spans for each row of ``documents`` (doc_id, text).

    ``spans`` adds weak parts with a complementary part starting within ``scope``
    characters.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scanned = stored(texts.select("doc_id", text_key("text").alias("key"), F.expr(STRONG).alias("base_spans"),
                                  F.expr(WEAK).alias("weak")), "secret-spans")
    parts = (scanned.where(F.size("weak") > 0).dropDuplicates(["key"])
             .select("key", F.explode(F.concat("base_spans", "weak")).alias("at")))
    added = linked_parts(parts, scope).groupBy("key").agg(F.collect_list("at").alias("added"))
    every = f"concat(base_spans, coalesce(added, cast(array() AS {SPAN})))"
    return (scanned.drop("weak").join(added, "key", "left")
            .select("doc_id", "key", "base_spans", F.expr(ordered(every, KINDS)).alias("spans")))
