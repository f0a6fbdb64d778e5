import random

import xxhash

from panelscope.llm.components import smallest_reachable
from panelscope.llm.simhash import close_pairs, fingerprint, near_duplicates, one_per_group
from tests.llm.conftest import DOCUMENTS, words_of


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = words_of(lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, pairs):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint_matches_its_definition():
    rng = random.Random(2)
    texts = [None, "", " \x0b", "One", "Two Words", "ÄB c\x1cd e", "a b c a b c a b c", "x" * 90 + " y z " * 40]
    texts += [" ".join(rng.choices("Ab cd efg hÏ \t".split(), k=rng.randint(1, 60))) for _ in range(50)]
    assert all(fingerprint(t) == plain_fingerprint(t) for t in texts)


def test_close_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    values = {0}
    while len(values) < 400:  # chains of near values, and lonely ones
        base = rng.choice(sorted(values)) if rng.random() < 0.8 else rng.getrandbits(64)
        values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for most in (0, 2, 3):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most}
        assert {tuple(r) for r in close_pairs(df, most).collect()} == want


def test_close_pairs_never_broadcast_the_index(spark, tmp_path):
    spark.range(1000).selectExpr("xxhash64(id) AS fingerprint").write.parquet(str(tmp_path / "fingerprints"))
    stored = spark.read.parquet(str(tmp_path / "fingerprints"))
    plan = close_pairs(stored)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(200, 300)]
    pairs = chain + [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(7, 7)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert got == {n: r for n, r in roots_of(range(301), pairs).items() if n in linked}


def test_groups_of_documents(spark, odd_documents, no_documents):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [(5, base), (3, base.upper()), (9, base + " end"), (8, "something else entirely here"), (7, None), (6, " ")]
    df = spark.createDataFrame([(i, t, None, None, None) for i, t in texts], DOCUMENTS)
    got = {r.doc_id: r.component_id for r in near_duplicates(df).collect()}
    assert {k: got[k] for k in (5, 3, 8, 7, 6)} == {5: 3, 3: 3, 8: 8, 7: 6, 6: 6}
    near = (plain_fingerprint(base) ^ plain_fingerprint(base + " end")).bit_count() <= 2
    assert got[9] == (3 if near else 9)
    assert near_duplicates(odd_documents).count() == odd_documents.count()
    assert near_duplicates(no_documents).count() == 0
    kept = one_per_group(df).collect()
    assert sorted(r.doc_id for r in kept) == ([3, 6, 8] if near else [3, 6, 8, 9])
    # The two rows "one" are equal, and the three texts without a word are one group.
    assert sorted(str(r.doc_id) for r in one_per_group(odd_documents).collect()) == ["1", "4", "4", "5", "None"]
