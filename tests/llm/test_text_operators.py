"""Operators on texts against brute-force versions, with odd rows.

All texts, and the credentials among them, are made up for these tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tributary.llm import encoding, fingerprints, line_dedup, mixing, ngram_join, packing, passages, quality, secrets, token_files
from tributary.llm.hashing import shingles, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id BIGINT, text STRING, source STRING, node STRING, region INT, start STRING"


def made_up_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(count)]


def lines(words, width=12):
    return "\n".join(" ".join(words[i : i + width]) for i in range(0, len(words), width))


@pytest.fixture(scope="module")
def texts():
    base = made_up_words(1, 120)
    near, far = base[:], base[:]
    near[60] = "changed"
    for i in range(0, 120, 10):
        far[i] = "other"
    shared = made_up_words(5, 60)
    return {
        1: lines(base), 2: lines(near), 3: lines(far), 4: lines(base), 5: lines(made_up_words(2, 200)),
        6: lines(made_up_words(3, 80) + shared), 7: lines(made_up_words(4, 90)[:30] + shared + made_up_words(6, 40)),
        8: "", 9: None, 10: " \n\t ", 11: "One  two", 12: "one TWO", 13: "x" * 5000, 14: lines(made_up_words(7, 9) * 30),
        15: "é à ü ß " * 40, 16: lines(made_up_words(8, 5000)),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ["a", "b", None][i % 3], "x", i, "y") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, null ids, and nothing else in any column."""
    rows = [(1, "same text here", "a", None, None, None)] * 2 + [(None, None, None, None, None, None)] * 2 + [(None, "alone", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer():
    return encoding.default_tokenizer()


OPERATORS = {
    "pack": lambda d: packing.pack(d, tokenizer(), 1),
    "groups": ngram_join.similar_groups,
    "secrets": secrets.find_secrets,
    "lines": line_dedup.dedupe_lines,
    "quality": quality.apply_rules,
    "fingerprints": fingerprints.fingerprint,
    "passages": passages.repeated_passages,
    "mix": mixing.mix,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_odd_rows(spark, odd, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []
    found = OPERATORS[name](odd).collect()
    assert len(found) == (0 if name == "passages" else 5)


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(docs, texts):
    sets = {i: shingle_set(text) for i, text in texts.items()}
    least = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in texts}
    assert found[2][1] == 1 and found[12][1] == 11


def test_many_near_copies_meet_in_one_region(spark):
    base, rng, rows = made_up_words(9, 150), random.Random(3), []
    for i in range(90):
        words = base[:]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(150)] = f"w{rng.random()}"
        rows.append((i, " ".join(words)))
    sets = [shingle_set(text) for _, text in rows]
    least = list(range(90))
    for _ in range(5):
        for i in range(90):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(least))


def test_statistics_match_a_plain_count(docs, texts):
    found = {row.doc_id: row for row in quality.apply_rules(docs).collect()}
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 1000 else set()
        full = [line for line in text.split("\n") if WORD.search(line)]
        expected = len(words), sum(map(len, words)), len(full) - len(set(full)), len(repeated)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_common_lines_go_and_documents_of_nothing_else_are_rejected(spark):
    notice = "this notice stands below every page of the site and says nothing of interest to anybody at all today"
    rows = [(i, f"{notice}\n{' '.join(made_up_words(i, 60))}", "host") for i in range(1, 30)]
    rows += [(40, f"{notice}\nfew own words", "host"), (41, notice, "other")]
    found = {row.doc_id: row for row in quality.apply_rules(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")).collect()}
    assert all(found[i].kept for i in range(1, 30)) and not found[40].kept
    assert notice in found[1].clean_text and notice not in found[2].clean_text
    assert found[41].clean_text == notice


def test_token_ids_equal_those_of_whole_texts(texts):
    own = encoding.Encoder(tokenizer())
    odd = [text or "" for text in texts.values()] + ["a  b", " a b ", "x\n\ny  z", "it's don't ", "　a b", "a\x1c b", "<|endoftext|> a", "one<|endoftext|>\n two"]
    expected = [np.array(x.ids, "<u4").tobytes() for x in Tokenizer.from_file(tokenizer()).encode_batch(odd, add_special_tokens=False)]
    assert own.encode(odd) == expected
    assert np.frombuffer(own.encode(["<|endoftext|> a"])[0], "<u4").tolist() == [50256, 257]


def test_best_ends_cost_least():
    rng = random.Random(5)
    for _ in range(50):
        ends = sorted(rng.sample(range(1, 30), 8)) + [30]
        longest = max(b - a for a, b in zip([0, *ends], ends, strict=False)) + rng.randint(0, 8)
        penalties = [rng.randint(0, 5) for _ in ends]
        cost = {0: 0}
        for end, penalty in zip(ends, penalties, strict=True):
            cost[end] = min(cost[a] + longest - end + a + penalty for a in cost if end - a <= longest)
        chosen = packing.best_ends(ends, penalties, longest)
        assert chosen[-1] == 30
        assert cost[30] == sum(longest - b + a + penalties[ends.index(b)] for a, b in zip([0, *chosen], chosen, strict=False))


def test_pieces_hold_every_token_once(docs, texts):
    own = encoding.Encoder(tokenizer())
    pieces = packing.pack(docs, tokenizer(), end_id=1, max_tokens=256).collect()
    for i, text in texts.items():
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in mine) == own.encode([text or ""])[0] + b"\1\0\0\0"
        assert [p.start for p in mine] == [sum(q.length for q in mine[:k]) for k in range(len(mine))]
    for sequence in {p.sequence_id for p in pieces}:
        mine = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in mine] == [sum(q.length for q in mine[:k]) for k in range(len(mine))]
        assert sum(p.length for p in mine) <= 256


def test_token_files_round_trip(docs, texts, tmp_path):
    index = token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer(), end_id=2)
    found = {row.doc_id: row for row in token_files.read_checksums(index).collect()}
    own, before = encoding.Encoder(tokenizer()), 0
    for i in sorted(texts):
        ids = own.encode([texts[i] or ""])[0] + b"\2\0\0\0"
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (before, len(ids) // 4, zlib.crc32(ids))
        before += len(ids) // 4
    files = sorted(os.listdir(tmp_path / "ids"))
    ids, mask = token_files.TokenFile(str(tmp_path / "ids" / files[-1])).sequence(0)
    assert len(ids) == len(mask) == token_files.SEQUENCE


@pytest.mark.parametrize("weights", [{"a": 5, "b": 1, None: 2.5, "c": 0.01}, {"a": 0.999, "b": 0.001}, {"a": 0.5} | {f"s{i}": 0.5 / 1200 for i in range(1200)}])
def test_sources_stay_within_a_block_of_their_share(weights):
    total, slots = sum(weights.values()), 5000
    plan = mixing.schedule({name: int(slots * weight / total) + 1 for name, weight in weights.items()}, weights)
    seen = dict.fromkeys(weights, 0)
    for at, (source, block, release, deadline, slot) in enumerate(plan[: slots - 1]):
        assert release <= slot == at < deadline and block == seen[source]
        seen[source] += 1
        if at % 50 == 0 or len(weights) < 5:
            assert all(abs(seen[name] - weight / total * (slot + 1)) < 1 + 1e-9 for name, weight in weights.items())


def test_a_source_that_runs_out_or_weighs_nothing_loses_no_block():
    plan = mixing.schedule({"a": 3, "b": 200, "c": 4}, {"a": 2, "b": 1, "c": 0})
    assert len({slot for *_, slot in plan}) == len({row[:2] for row in plan}) == 207
    assert [row[0] for row in plan[-4:]] == ["c"] * 4


def test_mix_keeps_every_row(docs, texts):
    mixed = mixing.mix(docs, block_documents=2).collect()
    assert sorted(row.doc_id for row in mixed) == sorted(texts)
    assert len({(row.mix_slot, row.mix_place) for row in mixed}) == len(texts)


def test_secrets_of_known_formats_and_random_strings():
    key = "AKIA" + "ABCDEFGH12345678"
    text = f"é password: short1 secret = 'abc' {key} {'0a1b2c3d' * 4} rK8vQ2mZx9LpT4wYb7Nc5Hd1 tion-and-other-long-words-in-a-row"
    found = [(text[a:b], kind) for a, b, kind in secrets.secret_spans(text)]
    assert ("password: short1", "assign") in found and (key, "access") in found and ("0a1b2c3d" * 4, "hex") in found
    assert [kind for _, kind in found].count("entropy") == 1
    assert secrets.secret_spans("") == []


def test_fingerprints_estimate_weighted_similarity(docs, texts):
    a, b = "one two two three four five " * 20, "one two three four six seven " * 20
    prints = fingerprints.sample(pa.array([a, b, a, None, " "]))
    assert (prints[0] == prints[2]).all() and (prints[3] == prints[4]).all()
    assert abs(fingerprints.likeness(prints[0], prints[1]) - 4 / 8) < 0.25
    rows = {row.doc_id: row for row in fingerprints.fingerprint(docs).collect()}
    order = sorted(texts)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + other[:half]).encode()).hexdigest()
    assert rows[1].fingerprint == rows[4].fingerprint


def test_one_of_similar_lines_stays(spark):
    line = "a line of some length that stands in several documents with small edits only"
    rows = [(3, f"{line}\nend"), (1, f"first\n{line}"), (2, f"{line}!\nsomething quite different from the other lines of text"), (4, None)]
    found = {row.doc_id: (row.text, row.n_removed_lines) for row in line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert found == {1: (f"first\n{line}", 0), 2: ("something quite different from the other lines of text", 1), 3: ("end", 1), 4: (None, 0)}


def test_exact_repeats_of_short_lines_go(spark):
    rows = [(1, "Contents\n\nété\n  "), (2, "Contents\n\ncontents\n  \nété"), (3, "Contents")]
    found = {row.doc_id: (row.text, row.n_removed_lines) for row in line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\ncontents\n  ", 2), 3: ("", 1)}


def test_passages_are_found_with_their_places(docs, texts):
    found = {(row.doc_id, row.source_id): row for row in passages.repeated_passages(docs).collect()}
    assert set(found) == {(2, 1), (3, 1), (4, 1), (7, 6)}
    row = found[7, 6]
    assert WORD.findall(texts[7][row.start : row.end]) == WORD.findall(texts[6][row.source_start : row.source_end]) == made_up_words(5, 60)


def shared_words(spark, documents):
    """The places and words of all passages, by document and source, for lists of words."""
    rows = [(i, " ".join(words)) for i, words in documents.items()]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    return sorted((row.doc_id, row.source_id, len(WORD.findall(dict(rows)[row.doc_id][: row.start])), row.words) for row in found)


def test_comparing_few_matches_nearby_first_loses_no_passage(spark, data_dir, monkeypatch):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = sorted(map(tuple, passages.repeated_passages(documents).collect()))
    monkeypatch.setattr(passages, "FEW_MATCHES", 0)
    assert found and found == sorted(map(tuple, passages.repeated_passages(documents).collect()))


def test_passages_with_other_text_between_are_reported_each(spark):
    one, two = made_up_words(20, 60), made_up_words(21, 60)
    documents = {1: one + made_up_words(22, 100) + two, 2: one + made_up_words(23, 100) + two}
    assert shared_words(spark, documents) == [(2, 1, 0, 60), (2, 1, 160, 60)]


def test_a_passage_is_found_whose_parts_stand_in_earlier_documents(spark):
    documents = {}
    for k in range(0, 100, 10):
        passage = made_up_words(30 + k, 60)
        documents |= {k + 1: passage[:30] + made_up_words(31 + k, 50), k + 2: made_up_words(32 + k, 50) + passage[30:]}
        documents |= {k + 3: made_up_words(33 + k, 20) + passage, k + 4: passage + made_up_words(34 + k, 20)}
    assert shared_words(spark, documents) == [(k + 4, k + 3, 0, 60) for k in range(0, 100, 10)]


def test_passages_with_every_tenth_word_changed_are_found(spark):
    documents = {}
    for k in range(0, 100, 2):
        documents[k] = made_up_words(200 + k, 60)
        documents[k + 1] = [f"new{k}x{i}" if i % 10 == 9 else word for i, word in enumerate(documents[k])]
    assert [row[:2] for row in shared_words(spark, documents)] == [(k + 1, k) for k in range(0, 100, 2)]


def test_passages_side_by_side_are_both_reported(spark):
    one, two = made_up_words(40, 80), made_up_words(41, 60)
    # The word before the second passage in the source also ends the first one.
    documents = {1: one + made_up_words(42, 300) + one[-1:] + two, 2: one + two}
    first, second = shared_words(spark, documents)
    assert first[2] == 0 and second[2] == first[3] and first[3] + second[3] == 140


def test_short_texts_are_one_shingle():
    words, rows = word_hashes(pa.array(["A b", "a  B", "", None, "a b c d e f"]))
    found, offsets = shingles(words, rows, 5)
    assert np.diff(offsets).tolist() == [1, 1, 0, 0, 2]
    assert found[0] == found[1]
