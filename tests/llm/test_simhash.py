"""Groups of near fingerprints, against a comparison of every pair."""

import random
import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = {i: plain_fingerprint(text) for i, text in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return sorted((i, f"{prints[i]:016x}", group[i]) for i in prints)


def test_every_pair_of_positions_is_left_out_by_some_mask():
    for a in range(64):
        for b in range(64):
            assert any(not mask >> a & 1 and not mask >> b & 1 for mask in simhash.MASKS)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.choice(["alpha", "beta", "Gamma", "dé", "e", "zeta x"]) + str(rng.randrange(99)) for _ in range(900)]
    texts = [None, "", " \t", "one", "ONE", "one two", "one  two\nthree", "one two three", "q" * 3_000_000 + " one two"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=rng.randrange(1, 40))) for _ in range(60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumns({"node": F.lit(1), "id": F.lit("x")})
    want = plain_groups(rows)
    assert len({r[2] for r in want}) < len(want) - 20
    assert sorted(map(tuple, simhash.near_groups(docs).collect())) == want


def test_blocks_give_the_same_fingerprint(monkeypatch):
    text = "one two  three four\tfive six seven eight nine ten"
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 7)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id BIGINT, text STRING"
    assert simhash.near_groups(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "x y z")], schema)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_groups(docs).collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]
