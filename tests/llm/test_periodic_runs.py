import hashlib
import random

from panelscope.llm.periodic_runs import periodic_runs, run_report
from tests.llm.conftest import DOCUMENTS, words_of


def expected_runs(words, least_periods=4, least_words=6):
    """Tries every period at every position."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least_words, least_periods * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_text(rng):
    """Few different words, often with a phrase that repeats up to a point."""
    words = [rng.choice(["la", "LA", "ü", "x.", "la la"][: rng.randint(1, 5)]) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(60), rng.randint(1, 7)
        for i in range(start + period, min(len(words), start + rng.randint(5, 40))):
            words[i] = words[i - period]
    return rng.choice(["", " "]) + rng.choice([" ", "\n", "\t\x0b"]).join(words)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(800)] + [" ".join(["ab", "c"] * 30_000)]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    rows = {r.doc_id: r for r in periodic_runs(df).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = words_of(text)
        runs = expected_runs(words)
        assert ([tuple(r) for r in rows[i].runs], rows[i].collapsed) == (runs, collapsed(words, runs))
    assert [tuple(r) for r in rows[800].runs] == [(0, 60_000, 2)] and rows[800].collapsed == "ab c"


def test_report_names_the_strongest_run(spark):
    text = "a b a b a b a b c c c c c c x d d d d d d"
    row = run_report(spark.createDataFrame([(1, text, None, None, None)], DOCUMENTS)).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 8, 6, 1, 6000)
    assert row.runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n15,6,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c x d").hexdigest()


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    rows = run_report(odd_documents.selectExpr("*", "'x' as runs", "1 as start")).collect()
    assert len(rows) == odd_documents.count()
    empty = hashlib.sha256(b"").hexdigest()
    assert {(r.n_runs, r.start, r.exponent_milli, r.runs_sha256) for r in rows} == {(0, None, None, empty)}
    assert {r.doc_id for r in rows if r.collapsed_sha256 == empty} == {1, 2, 3}
    assert run_report(no_documents).count() == 0
