"""Personal data, secrets and licences against plain regular expressions and small cases.

All identifiers, keys and names here are made up for the tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from kestrel.llm import credentials, disclosure, license_rules
from kestrel.llm.spans import joined, match_spans

SCHEMA = "doc_id bigint, text string, key string, spans string"


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "k", "s") for i, t in enumerate(texts)], SCHEMA)


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0


def personal(text):
    """(start, kind order, kind, end) by the patterns as they are defined, without guards."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), i, kind, m.end()) for i, (kind, form, keep) in enumerate(forms)
                  for m in re.finditer(form, text or "") if keep(m[0]))


def secret(text):
    forms = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    return sorted((m.start(), i, kind, m.end()) for i, (kind, form, keep) in enumerate(forms)
                  for m in re.finditer(form, text or "") if keep(m))


def written(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


PERSONAL = [
    None, "", "a", "x" * 50000, "1 " * 30000, "ann@mail.example.com", "é𝒳 ann@b.co+x@y.zz @a.b a@b a@b..c",
    "10.0.0.1 1.2.3.4.5 1.2.3.999 0000010.1.1.001 99999999999999999999.1.1.1 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 1 4111111111111111", "+1 (443) 555-5793 +12 +1((((( ++49 30 1234567-",
    "a.b@c.d e@f.g " * 400, "%%%@-.- 5@5.5 1.1.1.1@2.2.2.2"]
SECRETS = [
    None, "", "password=token=abcdefgh", "token:abc secret: 'abcdef' APIKEY = x API_key=\"a+b/c.d\"",
    "AKIA" + "A" * 15 + " AKIAAKIA" + "B" * 12 + " AKIA" + "C" * 40, "0" * 23 + " " + "f" * 24 + "g" + "a1" * 40,
    "token=token:abcdefgh passwdpassword=123456", "f" * 50000]


@pytest.mark.parametrize("texts, find, brute", [
    (PERSONAL, disclosure.find_private_spans, personal), (SECRETS, credentials.find_secrets, secret)])
def test_base_spans_equal_plain_patterns(spark, texts, find, brute):
    found = find(rows(spark, texts)).select("doc_id", F.expr(joined("base_spans")).alias("x")).collect()
    assert {r.doc_id: r.x for r in found} == {i: written(brute(t)) for i, t in enumerate(texts)}


def test_positions_over_many_blocks(spark):
    text = "ab  c " * 700
    frame = spark.createDataFrame([(text,)], "text string")
    got = frame.select(F.expr(match_spans("text", "w", "[a-z]+")).alias("s")).select(F.expr(joined("s"))).first()[0]
    assert got == ",".join(f"w:{m.start()}:{m.end()}" for m in re.finditer("[a-z]+", text))


@pytest.mark.parametrize("name", ["Quillfeather", "Wu", "Lee", "王小明"])
def test_words_that_disclose_an_identifier(spark, name):
    near = [f"note {w} from {name} ann@mail.example.com about the {w} thing" for w in ("red", "blue", "green", "grey")]
    texts = near + [f"about the weather and the note from {i}" for i in range(60)] + [None]
    documents = rows(spark, texts)
    found = disclosure.find_private_spans(documents)
    added = {r.doc_id: {(s.kind, s.match) for s in r.spans} - {(s.kind, s.match) for s in r.base_spans}
             for r in found.collect()}
    assert all(("term-removed", name) in added[i] for i in range(4))
    assert not any("about" in dict(map(reversed, added[i])) for i in range(4))
    assert not any(added[i] for i in range(4, len(texts)))
    clean = {r.doc_id: r.text for r in disclosure.sanitise(documents, found).collect()}
    assert "<EMAIL>" in clean[0] and name not in clean[0] and "ann@" not in clean[0]
    assert [clean[i] for i in range(4, len(texts))] == texts[4:]


def test_copies_do_not_hide_a_disclosing_word(spark):
    near = [f"note {w} by Quillfeather ann@mail.example.com about the {w} thing" for w in ("red", "blue", "green", "grey")]
    texts = near + near[:1] * 300 + [f"about the weather and the note {i}" for i in range(60)]
    found = disclosure.find_private_spans(rows(spark, texts)).collect()
    assert all("Quillfeather" in {s.match for s in r.spans} for r in found if r.doc_id < 304)


def test_disclosing_words_go_wherever_they_stand(spark):
    texts = ["by Quillfeather ann@mail.example.com" + " and so on" * 30 + " said Quillfeather", "a letter to Quillfeather-Smith"]
    documents = rows(spark, texts + [f"and a letter about the weather said {i}" for i in range(1000)])
    clean = {r.doc_id: r.text for r in disclosure.sanitise(documents, disclosure.find_private_spans(documents)).collect()}
    assert not any("Quillfeather" in text for text in clean.values())
    assert clean[1].startswith("a letter to ") and clean[5] == "and a letter about the weather said 3"


def test_weak_parts_need_a_complement(spark):
    texts = ["user=svc-report then https://db.example.com:5432/x", "user=svc-report alone", "https://example.com alone",
             "user=svc-report" + " pad" * 200 + " https://example.com", "token=abcdefgh at https://api.example.com/v1",
             "user=a_b pass Zz9Zz9Zz9Zz9Zz9Zz9Zz9"]
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in credentials.find_secrets(rows(spark, texts)).collect()}
    assert kinds == {0: ["account", "endpoint"], 1: [], 2: [], 3: [], 4: ["assign", "endpoint"], 5: ["account", "random"]}


def test_licence_sentences_and_rules(spark):
    mit = " ".join(license_rules.SENTENCES[k][0] for k in ("mit-grant", "mit-notice", "as-is"))
    texts = ["intro text.\nreleased under   the MIT license.\nmore", mit, mit.replace(" ", "\n"), None, "", "A license!",
             " ".join(license_rules.SENTENCES[k][0] for k in ("as-is", "mit-grant")),
             "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
             " ".join(license_rules.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))]
    got = {r.doc_id: r.licences for r in license_rules.find_licences(rows(spark, texts)).collect()}
    assert got == {0: ["MIT"], 1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: [],
                   7: ["Apache-2.0", "CC-BY-NC-4.0"], 8: ["BSD-3-Clause"]}


def test_every_licence_sentence_is_found_after_an_open_line(spark):
    known = [(name, form) for name, forms in license_rules.SENTENCES.items() for form in forms]
    texts = [f"a line without a stop\n{form}\nmore" for _, form in known]
    texts += [f"# a line without a stop\n# {form.replace(' ', chr(10) + '# ')}\n# more" for _, form in known]
    texts += [f"not quite {form}" for _, form in known if ":" not in form and ";" not in form]
    got = {r.doc_id: r.sentence_ids for r in license_rules.find_licences(rows(spark, texts)).collect()}
    wanted = [[name] for name, _ in known] * 2
    assert [got[i] for i in range(len(texts))] == wanted + [[]] * (len(texts) - len(wanted))


def test_empty_tables(spark):
    empty = rows(spark, [])
    assert disclosure.find_private_spans(empty).count() == 0
    assert credentials.find_secrets(empty).count() == 0
    assert license_rules.find_licences(empty).count() == 0
