"""Toxicity by misspelled terms in context. All texts and labels here are made up for the test."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ventaflow.llm import queries, toxic_terms

LEXICON = ["idiot", "idiots", "worthless", "moron"]


def edits(a, b):
    """The Levenshtein distance with swaps of neighbours, row by row."""
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a, 1):
        rows.append([i])
        for j, y in enumerate(b, 1):
            swap = rows[i - 2][j - 2] + 1 if i > 1 and j > 1 and x == b[j - 2] and y == a[i - 2] else 99
            rows[i].append(min(rows[i - 1][j] + 1, rows[i][-1] + 1, rows[i - 1][j - 1] + (x != y), swap))
    return rows[-1][-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abcé", max_size=6), max_size=8), st.lists(st.text("abcéx", max_size=7), max_size=5), st.integers(0, 2))
def test_automaton_finds_the_nearest_term(terms, words, allowed):
    automaton = toxic_terms.TermAutomaton(terms, allowed)
    for word in words:
        want = min(((edits(word, t), t) for t in terms), default=(9, ""))
        assert automaton.nearest(word) == ((want[1], want[0]) if want[0] <= allowed else None)


def test_misspelled_and_quoted_terms():
    lexicon = toxic_terms.Lexicon(dict.fromkeys(LEXICON, 1.0))

    def abuse(text):
        return lexicon.abuse(text)[0]

    assert abuse("you are an idi0t") > 0.9 and abuse("You are a W0RTHLESS m*ron") > 1.8
    assert abuse('"Idiot" is a word that nobody said.') < 0.2 < 0.9 < abuse("What an idiot.")
    assert abuse("the moron") < 1 and abuse("the morning") == 0 == abuse("") == abuse(None)
    assert lexicon.abuse("fine words " * 50_000) == (0.0, 100_000)


def made_up_documents(n):
    draw = random.Random(3)
    words = [f"{a}{b}{c}" for a in ("ta", "ro", "mi") for b in ("len", "sur", "pod") for c in ("a", "is", "ent", "ock")]
    docs = []
    for i in range(n):
        text, toxic = draw.choices(words, k=draw.randrange(8, 60)), i % 5 == 0
        for _ in range(3 * toxic):
            text.insert(draw.randrange(len(text)), draw.choice(LEXICON))
        docs.append((i, " ".join(text), int(toxic)))
    return docs


def test_held_out_accuracy_and_query_columns(spark, scratch_folder):
    docs = made_up_documents(400)
    odd = [(1000, None), (1001, ""), (1002, "an idoit and w0rthless, you moronn"), (None, "idiot"), (7, docs[7][1])]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in [d[:2] for d in docs] + odd], "doc_id long, text string, score string, label string")
    table.repartition(4).write.parquet(f"{scratch_folder}/documents.parquet")
    labels = [(i, toxic) for i, _, toxic in docs] + [(1000, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_folder}/labels.parquet")
    got = queries.document_toxicity(spark, scratch_folder)
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = got.collect()
    assert len(rows) == len(docs) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out is not None for r in rows)
    found = {r.doc_id: r for r in rows}
    held_out = [i for i, *_ in docs if found[i].held_out]
    assert 60 < len(held_out) < 140
    assert all(found[i].predicted == toxic for i, _, toxic in docs)
    assert found[1002].predicted == 1 and found[1000].predicted == found[1001].predicted == 0


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "idiot")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert toxic_terms.train_toxicity(docs, labels) is None
    assert toxic_terms.train_toxicity(docs.limit(0), labels.limit(0)) is None
    assert toxic_terms.score_toxicity(docs, None).first().score == 0
    assert toxic_terms.score_toxicity(docs.where(F.lit(False)), None).count() == 0
