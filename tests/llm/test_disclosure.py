"""Words that give a person away, on texts made up for the test."""

from kestrel.llm import disclosure


def test_only_texts_that_hold_a_telling_word_are_moved(spark, monkeypatch):
    # The person and the address are made up
    named = [f"note {'x' * n} by Quillfeather at quill@example.org today" for n in range(1, 6)]
    others = [f"note {'y' * n} by nobody at all today" for n in range(1, 61)]
    frame = spark.createDataFrame(list(enumerate(named + others)), "doc_id bigint, text string")
    moved, with_partner = [], disclosure.with_partner

    def watched(*args):
        moved.append(with_partner(*args))
        return moved[-1]
    monkeypatch.setattr(disclosure, "with_partner", watched)
    found = {r.doc_id: [s.match for s in r.spans] for r in disclosure.find_private_spans(frame).collect()}
    assert all("Quillfeather" in found[i] for i in range(5)) and not any(found[i] for i in range(5, 65))
    assert [m for m in moved if "text" in m.columns][-1].count() == 5  # those searched for places
    # What is moved are the places of the words alone
    assert "text" not in moved[-1].columns and moved[-1].count() == sum(len(found[i]) - 1 for i in range(5))


def test_copies_of_a_text_count_once(spark):
    texts = ["alpha beta", "alpha beta", "alpha beta", "alpha", "Beta beta gamma", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    words = spark.createDataFrame([("alpha",), ("beta",)], "word string")
    counted = {r.word: r.n_documents for r in disclosure.document_frequencies(frame, words).collect()}
    assert counted["alpha"] == 2 and counted["beta"] == 2
