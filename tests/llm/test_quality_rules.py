from collections import Counter

from panelscope.llm.quality_rules import SYMBOLS, judged_documents
from tests.llm.conftest import DOCUMENTS, words_of

PROSE = "The old mill by the river was sold in spring and nobody knew who had bought it or why they would want "


def expected(text):
    text = text or ""
    words = words_of(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if words_of(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(s) for s in SYMBOLS),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_statistics_match_a_plain_count(spark):
    texts = [
        None,
        "",
        " \n ",
        "a a a a",
        "x y z x y z",
        "#tag $5 & <b> |\n#tag $5 & <b> |\n\n  \n",
        " ".join(f"w{i % 60}" for i in range(100)),
        " ".join(f"w{i}" for i in range(49)),
        " ".join(f"ünï{i}" for i in range(50)),
        "a b " * 5000,
    ]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    rows = {r.doc_id: r for r in judged_documents(df).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == expected(text), text and text[:40]
        assert not (r.base_failed and r.kept)


def test_keeps_prose_and_drops_symbols(spark):
    prose = " ".join(PROSE.split() + [f"{w}{i}" for i, w in enumerate(PROSE.split() * 3)])
    noisy = " ".join(f"{w}***" for w in prose.split())
    df = spark.createDataFrame([(1, prose, "en", "a", 0), (2, noisy, "en", "a", 0)], DOCUMENTS)
    assert {r.doc_id: r.kept for r in judged_documents(df).collect()} == {1: True, 2: False}


def test_odd_and_empty_tables(odd_documents, no_documents):
    assert judged_documents(odd_documents).count() == odd_documents.count()
    assert judged_documents(no_documents).count() == 0


def test_runs_without_python_or_shuffle(odd_documents):
    plan = judged_documents(odd_documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
