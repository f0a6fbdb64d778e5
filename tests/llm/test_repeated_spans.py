import random
from collections import Counter

import pytest

from panelscope.llm.repeated_spans import LENGTH, SLICE_BYTES, without_repeats
from tests.llm.conftest import DOCUMENTS


def expected(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if counts[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, kept


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshré", k=rng.randint(1, 8))) for _ in range(n))


def made_up_texts(seed):
    """Passages of many lengths around the limit, shared, edited and periodic."""
    rng = random.Random(seed)
    passages = [prose(rng, 120)[: rng.choice([150, 198, 199, 200, 201, 215, 260, 420])] for _ in range(6)]
    texts = [None, "", "short", "ab" * 300, "ab" * 100, "x" * 199, "x" * 200, "é" * 400, "same " * 50, "same " * 50]
    for _ in range(60):
        parts = [rng.choice([prose(rng, rng.randint(0, 40)), rng.choice(passages)]) for _ in range(rng.randint(1, 7))]
        texts.append("".join(parts))
    for _ in range(25):  # copies with a few changed characters
        text = list(rng.choice(texts[10:]))
        for _ in range(rng.randint(0, 3)):
            if text:
                text[rng.randrange(len(text))] = rng.choice("#é")
        texts.append("".join(text))
    return texts


@pytest.mark.parametrize("seed, slice_bytes", [(1, SLICE_BYTES), (2, SLICE_BYTES), (3, 150)])
def test_equals_brute_force(spark, seed, slice_bytes):
    texts = made_up_texts(seed)
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df, slice_bytes).collect()}
    wrong = [i for i, want in enumerate(expected(texts)) if got[i] != want]
    assert not wrong


def test_odd_and_empty_tables(odd_documents, no_documents):
    rows = without_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count() and not any(r.n_removed for r in rows)
    assert without_repeats(no_documents).count() == 0
