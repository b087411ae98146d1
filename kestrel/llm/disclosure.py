"""Personal data in texts, and words that would give a person away.

Direct identifiers (e-mail, IP, payment card and phone numbers) are found by
pattern. Words near them can identify the same person after the number itself is
gone. How much a word tells about an identifier is measured over the corpus: the
information (in bits) that seeing the word gives about the identifier, as a share
of the bits needed to single the identifier out. Words above the lower threshold
are replaced by a general label, words above the upper one are removed, wherever they stand.

A word is a run of two or more letters between other characters, so a name counts in any
script that sets words apart.

Everything runs as DataFrame expressions. Rows: null texts count as empty, repeated
rows are kept and get equal results, other columns of the input are ignored, and
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.key_filter import marked, seen_keys, with_partner
from kestrel.llm.spans import SPAN, let, literal, match_spans, ordered
from kestrel.llm.tables import stored, text_key

BASE_KINDS = ["email", "ip", "card", "phone"]
GENERALISE, REMOVE = "term", "term-removed"
KINDS = [*BASE_KINDS, GENERALISE, REMOVE]
LABELS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", GENERALISE: "<TERM>", REMOVE: ""}

# The look-behinds and possessive quantifiers leave the leftmost matches as they
# are, but keep long runs without a match linear.
LOCAL_PART = r"A-Za-z0-9._%+\-"
EMAIL = rf"(?:(?<![{LOCAL_PART}])|\G)[{LOCAL_PART}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

WORD_CHARS = r"\p{L}\p{M}"
MIN_WORD = 2
WORD = rf"[{WORD_CHARS}]{{{MIN_WORD},}}"
NEARBY_WORD = rf"(?<![^\s\"'(])[{WORD_CHARS}]{{{MIN_WORD},}}(?=[.,;:!?)\"']{{0,3}}(?:\s|$))"


DIGITS = "regexp_replace(m, '[^0-9]', '')"
#: The Luhn check: from the right, every second digit doubled and its digits added.
LUHN = """aggregate(transform(filter(split(reverse(digits), ''), c -> c != ''),
    (c, i) -> int(c) * (1 + i % 2) div 10 + int(c) * (1 + i % 2) % 10), 0L, (a, x) -> a + x) % 10 = 0"""
IS_IP = f"m RLIKE '^{IP_PART}([.]{IP_PART}){{3}}$'"
IS_CARD = let("digits", DIGITS, f"CASE WHEN length(digits) BETWEEN 12 AND 19 THEN {LUHN} ELSE false END")
IS_PHONE = f"length({DIGITS}) BETWEEN 9 AND 15"

#: Direct identifiers in ``text``, by start and kind.
IDENTIFIERS = ordered(f"""concat(
    {match_spans("text", "email", EMAIL, sign="contains(text, '@')")},
    {match_spans("text", "ip", IP, IS_IP, sign="text RLIKE '[0-9][.][0-9]'")},
    {match_spans("text", "card", CARD, IS_CARD)},
    {match_spans("text", "phone", PHONE, IS_PHONE, sign="contains(text, '+')")})""", BASE_KINDS)


def _sides(reach: int) -> str:
    """The text on either side of each of ``spans``, up to ``reach`` characters."""
    side = lambda start, length: (f"named_struct('match', s.match, 'start', {start}, "
                                  f"'text', substr(text, int({start}) + 1, int({length})))")
    before = side(f"greatest(s.start - {reach}, 0L)", f"least(s.start, {reach})")
    return f"flatten(transform(spans, s -> array({before}, {side('s.end', reach)})))"


def held_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``texts`` with a row for each different ``word`` of the text that may be among ``words``.

    Other words, which are nearly all, are dropped before anything is shuffled.
    """
    held = F.array_distinct(F.split(F.lower("text"), f"[^{WORD_CHARS}]+"))
    every = texts.withColumn("word", F.explode(held)).drop("text").where(F.length("word") >= MIN_WORD)
    wanted = seen_keys(words.select(F.xxhash64("word").alias("key")))
    return with_partner(every.withColumn("hash", F.xxhash64("word")), wanted, "hash").drop("hash")


def document_frequencies(documents: DataFrame, words: DataFrame) -> DataFrame:
    """word, n_documents: how many distinct texts hold each of ``words``, and perhaps others.

    Words of texts without a copy are counted per task first. Those of copies are told apart by
    the key of their text, so that no text is moved.
    """
    keyed = documents.select(text_key("text").alias("key"), "text")
    copied = keyed.select("key").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    texts = marked(keyed.withColumn("hash", F.col("key.a")), seen_keys(copied.select("key.a").toDF("key")), "hash", "copied")
    held = held_words(texts.select("text", F.when(F.col("copied"), F.col("key")).alias("copy")), words)
    counted = F.when(F.col("copy").isNull(), F.col("n")).otherwise(1)
    return (held.groupBy("word", "copy").agg(F.count("*").alias("n"))
            .groupBy("word").agg(F.sum(counted).alias("n_documents")))


def disclosing_words(nearby: DataFrame, documents: DataFrame, n_documents: int,
                     min_contexts: int, generalise_at: float, remove_at: float) -> DataFrame:
    """key, word, action: words that give an identifier away, for every text that holds them.

    ``nearby`` has a row (key, match, context, word) for each word near an identifier.
    Repeated contexts and texts count once, so copies of a document are no evidence. A word
    seen in fewer than ``min_contexts`` contexts with an identifier counts as if one more text
    held it without the identifier. Words near too many identifiers to disclose one are left
    out before the corpus is counted. The words that remain are stored, so that their real
    size decides how they are joined.
    """
    seen = nearby.select("match", "context", "word").distinct()
    entities = seen.select("match", "context").distinct().groupBy("match").agg(F.count("*").alias("n_match"))
    # Documents that hold the word near any identifier: no more than all that hold it
    near = nearby.select("word", "key").distinct().groupBy("word").agg(F.count("*").alias("n_near"))
    total = F.lit(float(max(n_documents, 2)))
    surprise = -F.log2(F.least(F.col("n_match") / total, F.lit(0.5)))
    unseen = F.when(F.col("n_both") < min_contexts, 1).otherwise(0)
    # A text has two sides around an identifier, so contexts can outnumber the texts
    share = lambda held: F.least(F.col("n_both"), F.col(held)) / (F.col(held) + unseen)
    disclosure = lambda held: (surprise + F.log2(share(held))) / surprise
    pairs = stored(seen.groupBy("match", "word").agg(F.count("*").alias("n_both"))
                   .join(entities, "match").join(near, "word")
                   .where(disclosure("n_near") >= generalise_at), "private-words")
    frequencies = document_frequencies(documents, pairs.select("word").distinct())
    telling = stored(pairs.join(frequencies, "word").withColumn("disclosure", disclosure("n_documents"))
                     .where(F.col("disclosure") >= generalise_at)
                     .groupBy("word").agg(F.max("disclosure").alias("disclosure")), "telling-words")
    held = held_words(documents.select(text_key("text").alias("key"), "text"), telling)
    return held.join(telling, "word").dropDuplicates(["key", "word"]).select(
        "key", "word", F.when(F.col("disclosure") >= remove_at, REMOVE).otherwise(GENERALISE).alias("action"))


def find_private_spans(documents: DataFrame, reach: int = 80, min_contexts: int = 3,
                       generalise_at: float = 0.8, remove_at: float = 0.95) -> DataFrame:
    """doc_id, key, base_spans, spans for each row of ``documents`` (doc_id, text).

    ``base_spans`` are the direct identifiers; ``spans`` adds every occurrence, in any
    text, of words that disclose one. Such words are looked for within ``reach``
    characters of identifiers; those seen in fewer than ``min_contexts`` different
    surroundings with the same identifier are judged by smoothed counts.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scanned = stored(
        texts.select("doc_id", text_key("text").alias("key"), F.expr(let(
            "spans", IDENTIFIERS, f"struct(spans AS base_spans, {_sides(reach)} AS sides)")).alias("found"))
        .select("doc_id", "key", "found.*"), "private-spans")
    nearby = (scanned.where(F.size("sides") > 0).select("key", "sides").dropDuplicates(["key"])
              .select("key", F.explode("sides").alias("side"))
              .select("key", "side.match", F.xxhash64("side.text").alias("context"),
                      F.explode(F.expr(match_spans("side.text", "word", NEARBY_WORD))).alias("at"))
              .select("key", "match", "context", F.lower("at.match").alias("word")))
    telling = disclosing_words(nearby, texts, scanned.select("key").distinct().count(),
                               min_contexts, generalise_at, remove_at)
    wanted = stored(telling, "private-texts")
    # Only texts that hold such a word are searched for its places. These are moved, not the texts
    holding = with_partner(texts.select(text_key("text").alias("key"), "text").withColumn("hash", F.col("key.a")),
                           seen_keys(wanted.select("key.a").toDF("key")), "hash")
    words = (holding.select("key", F.explode(F.expr(match_spans("text", "word", WORD))).alias("at"))
             .select("key", F.lower("at.match").alias("word"), "at.start", "at.end", "at.match"))
    pair = F.xxhash64("key.a", "word")
    places = with_partner(words.withColumn("hash", pair), seen_keys(wanted.select(pair.alias("key"))), "hash")
    added = (places.drop("hash").distinct().join(wanted, ["key", "word"]).groupBy("key")
             .agg(F.collect_list(F.struct("start", "end", F.col("action").alias("kind"), "match")).alias("added")))
    every = f"concat(base_spans, coalesce(added, cast(array() AS {SPAN})))"
    return (scanned.drop("sides").join(added, "key", "left")
            .select("doc_id", "key", "base_spans", F.expr(ordered(every, KINDS)).alias("spans")))


#: ``text`` with each of ``spans`` replaced by its label; overlapping spans are covered once.
SANITISED = f"""aggregate(spans, named_struct('done', '', 'at', 0L),
    (a, s) -> named_struct(
        'done', CASE WHEN s.start >= a.at THEN concat(
            a.done, substr(text, int(a.at) + 1, int(s.start - a.at)),
            map({", ".join(f"{literal(k)}, {literal(v)}" for k, v in LABELS.items())})[s.kind]) ELSE a.done END,
        'at', greatest(a.at, s.end)),
    a -> concat(a.done, substr(text, int(a.at) + 1)))"""


def sanitise(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with identifiers and disclosing words replaced in ``text``."""
    found = spans.where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    row = F.struct(*documents.columns)
    keyed = documents.select(row.alias("row"), "text", text_key("text").alias("key"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.expr(SANITISED))
    return (keyed.join(found, "key", "left")
            .select(F.col("row").withField("text", text).alias("row")).select("row.*"))
