import random

from pyspark.sql import functions as F

from panelscope.llm import line_dedup
from panelscope.llm.line_dedup import without_repeated_lines
from tests.llm.conftest import DOCUMENTS, words_of


def tokens_of(line):
    words = words_of(line)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected(texts):
    """Compares each line with every earlier one."""
    earlier, out = [], {}
    for doc_id in sorted(texts):
        kept = []
        for line in texts[doc_id].split("\n"):
            own = tokens_of(line)
            if not words_of(line):
                kept.append(line)
                continue
            if not any(5 * len(own & t) >= 4 * len(own | t) for t in earlier):
                kept.append(line)
            earlier.append(own)
        out[doc_id] = "\n".join(kept)
    return out


def cleaned(spark, texts):
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCUMENTS)
    return {r.doc_id: r.text for r in without_repeated_lines(df).collect()}


def test_equals_brute_force(spark):
    """Made-up lines: copies, variants with changed words, chains of variants."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdef", k=rng.randint(1, 4)))
    pool = [[word() for _ in range(rng.choice([1, 3, 5, 9, 30, 60, 90]))] for _ in range(12)]
    texts = {}
    for i in range(120):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = word()
            if rng.random() < 0.3:
                pool.append(line)
            lines.append(rng.choice(["", "", " "]) + " ".join(line))
            if rng.random() < 0.2:
                lines.append("")
        texts[i] = "\n".join(lines)
    got, want = cleaned(spark, texts), expected(texts)
    assert [i for i in texts if got[i] != want[i]] == []


def test_any_white_space_separates_words(spark):
    line = "one two three four five six seven"
    texts = {1: line, 2: line.replace(" ", "\t"), 3: line.replace(" ", "  \x0b"), 4: f"\r{line}\x0c", 5: line.replace(" ", "\x1c")}
    assert cleaned(spark, texts) == {1: line, 2: "", 3: "", 4: "", 5: texts[5]}


def test_shuffle_files_of_finished_steps_are_released(spark, odd_documents, monkeypatch):
    """After the lines are stored, and between the two comparisons, so that their files never lie on disk together."""
    steps = []
    keep, release = line_dedup.stored, line_dedup.release_shuffles
    monkeypatch.setattr(line_dedup, "stored", lambda df, name: steps.append(name) or keep(df, name))
    monkeypatch.setattr(line_dedup, "release_shuffles", lambda session: steps.append("release") or release(session))
    without_repeated_lines(odd_documents).count()
    assert all(steps[steps.index(name) + 1] == "release" for name in ("distinct-lines", "near-lines"))


def test_lines_with_equal_32_bit_hashes_stay(spark):
    """Made-up words: as lines, both have the same 32-bit token."""
    one, other = "item343051", "item389137"
    token = lambda word: F.hash(F.array(F.xxhash64(F.lit(word))))
    assert spark.range(1).select(token(one) == token(other)).first()[0]
    texts = {1: f"{one}\n{one} was added to the list", 2: f"{other}\n{other} was added to the list"}
    assert cleaned(spark, texts) == texts


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    more = odd_documents.selectExpr("*", "doc_id as gone", "lang as words", "'x' as n_lines")
    rows = without_repeated_lines(more).collect()
    assert len(rows) == odd_documents.count() and all(r.gone == r.doc_id for r in rows)
    assert sorted(r.text for r in rows if r.doc_id == 4) == ["another text with the same id", "one", "one"]
    assert [r.text for r in rows if r.doc_id == 1] == [None]
    assert without_repeated_lines(no_documents).count() == 0


def test_runs_without_python(spark, odd_documents):
    plan = without_repeated_lines(odd_documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
