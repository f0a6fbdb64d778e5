import random
import re

from panelscope.llm.contamination import contaminated_documents
from tests.llm.conftest import DOCUMENTS

ITEMS = "item_id long, text string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    """Tries every window of every item at every position."""
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        for i in range(max(1, len(own) - 9)) if own else ():
            window = own[i : i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in ids if i is not None)


def found(spark, texts, items):
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    rows = contaminated_documents(docs, spark.createDataFrame(items, ITEMS)).collect()
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows}


def test_equals_brute_force(spark):
    """Made-up texts of few different words, so that parts of windows match everywhere."""
    rng = random.Random(11)
    vocabulary = ["a", "B", "Ünd", "ünd", "x1", "7", "ß"]
    passage = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = passage(14)
    items = []
    for i in range(40):
        own = passage(rng.choice([0, 1, 3, 4, 5, 6, 9, 10, 11, 25])) if i % 3 else passage(rng.randint(0, 3)) + shared
        items.append((rng.choice([i, i, 7, None]), rng.choice(["", "."]) + rng.choice([" ", ", ", "\n"]).join(own)))
    texts = [None, "", "...", "B"]
    for _ in range(250):
        own = passage(rng.randint(0, 30))
        if rng.random() < 0.5:
            item = words_of(rng.choice(items)[1])
            low, at = rng.randint(0, len(item)), rng.randint(0, len(own))
            own[at:at] = item[low : low + rng.randint(5, 25)]
        if rng.random() < 0.3:
            own += shared
        texts.append(rng.choice([" ", "--", "\t"]).join(own).title())
    texts += texts[-20:]
    got = found(spark, texts, items)
    assert {i: got[i] for i in got} == {i: expected(t, items) for i, t in enumerate(texts)}


def test_long_items_only(spark):
    """The usual case: no item is shorter than a shingle."""
    item = "one two three four five six seven eight nine ten eleven"
    texts = [item.upper(), item[:-7], item.replace("six", "6"), f"x {item} y {item}", "one two three four five"]
    got = found(spark, texts, [(12, item), (2, "zero " + item), (3, "nothing of this occurs in any of the documents at all here")])
    assert got == {0: (11, 11, ["12", "2"]), 1: (10, 10, ["12", "2"]), 2: (11, 0, []), 3: (24, 22, ["12", "2"]), 4: (5, 0, [])}


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "one"), (1, "one"), (None, "without an ID"), (2, None), (3, "")], ITEMS)
    more = odd_documents.selectExpr("*", "'x' as words", "1 as window", "2 as n_hit")
    rows = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r.item_ids) for r in contaminated_documents(more, items).collect()))
    assert rows == [
        (0, 5, 3, []), (1, 0, 0, []), (2, 0, 0, []), (3, 0, 0, []), (4, 1, 1, ["1"]), (4, 1, 1, ["1"]), (4, 6, 0, []), (5, 7, 0, [])
    ]
    assert contaminated_documents(no_documents, items).count() == 0
    assert contaminated_documents(odd_documents, items.limit(0)).where("n_hit = 0").count() == odd_documents.count()


def test_runs_without_python(spark, odd_documents):
    items = spark.createDataFrame([(1, "one")], ITEMS)
    plan = contaminated_documents(odd_documents, items)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
