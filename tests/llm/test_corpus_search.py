"""Close fingerprints, collocations and ranked search, each against a plain version on small texts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from activity_engine import runtime
from activity_engine.llm import collocations, fingerprints, search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, fingerprint int, id int, rank int, score int, words int"


def docs(spark, texts, langs=("en", "de", None)):
    """Rows whose further columns are named like those that the operators use inside."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], 1, 2, 3, 4, 5) for i, t in enumerate(texts)], SCHEMA)


def made_up_texts(count, vocabulary=40, seed=1):
    """Made-up texts with odd white space, marks, capitals, nulls and repeated rows."""
    chosen = random.Random(seed)
    words = ["The", "é", "ß-x", "a", "b2", *(f"w{i}" for i in range(vocabulary))]
    marks = [" ", " ", " ", "  ", "\t", "\n", ". ", ",", " ! ", "\x0b", "\x1f"]
    texts = ["".join(chosen.choice(words) + chosen.choice(marks) for _ in range(chosen.randrange(60))) for _ in range(count)]
    return [*texts, None, "", " \n", ".", "one", "one two", texts[0], texts[0], "x " * 5000]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("how", [fingerprints.TrieJoin(), fingerprints.TrieJoin(distance=9, step=8, small=8)])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, how):
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", 50)
    texts = made_up_texts(60)
    texts += [t + " end" for t in texts[:20]]
    prints = [plain_fingerprint(t) for t in texts]
    assert [fingerprints.fingerprint((t or "").encode()) for t in texts] == prints
    rows = fingerprints.fingerprint_duplicates(docs(spark, texts), how=how).orderBy("doc_id").collect()
    assert [(r.fingerprint, r.component_id) for r in rows] == [
        (f"{p:016x}", c) for p, c in zip(prints, components(prints, how.distance), strict=True)
    ]


def test_no_documents_have_no_fingerprints(spark):
    assert fingerprints.fingerprint_duplicates(docs(spark, [])).count() == 0


def test_trie_walk_finds_every_close_pair():
    chosen = random.Random(3)
    found = {chosen.getrandbits(64) for _ in range(100)}
    for one in list(found)[:30]:
        found |= {one ^ (1 << chosen.randrange(64)) ^ (1 << chosen.randrange(64)) for _ in range(6)}
    values = np.array(sorted(found), "u8")
    near = {(i, j) for j, b in enumerate(values) for i, a in enumerate(values[:j]) if (int(a) ^ int(b)).bit_count() <= 2}
    assert set(map(tuple, fingerprints.close_pairs(values, values, 0, 0, 2).tolist())) == near
    middle = np.searchsorted(values, np.uint64(1 << 63))
    across = fingerprints.close_pairs(values[:middle], values[middle:], 1, 1, 2)
    assert {(i, j + middle) for i, j in across.tolist()} == {(i, j) for i, j in near if i < middle <= j}


def plain_collocations(rows, least, best):
    """Counts every phrase and follows the definition word by word."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            total[lang or "und"] += len(words)
            counts.update((lang or "und", words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    covered = set()
    for (lang, words), a in frequent.items():
        parts = {words[i : i + k] for k in range(2, len(words)) for i in range(len(words) - k + 1)}
        covered |= {(lang, p) for p in parts if 100 * a >= 80 * frequent[lang, p]}
    found = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:best], 1)
    }


@pytest.mark.parametrize("table_bits", [24, 6])
def test_collocations_equal_a_full_count(spark, table_bits):
    texts = made_up_texts(300, vocabulary=8, seed=2) + [f"Once upon a-time {i} so far so good." for i in range(99)]
    how = collocations.PhraseCounting(least=12, table_bits=table_bits, piece_bytes=2000)
    df = docs(spark, texts).repartition(3)
    got = collocations.collocations(df, best=60, how=how).collect()
    want = plain_collocations([(r.text, r.lang) for r in df.collect()], 12, 60)
    assert {len(p.split(" ")) for _, _, p, *_ in want} == {2, 3, 4}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_counting_phrases_stores_neither_texts_nor_rare_phrases(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "new_work_dir", lambda _, purpose: f"{tmp_path}/{purpose}-{len(list(tmp_path.iterdir()))}")
    chosen = random.Random(4)
    texts = [" ".join(f"made{chosen.randrange(10**6)}" for _ in range(500)) + " up for this test" for _ in range(60)]
    phrases, n = collocations.frequent_phrases(docs(spark, texts, ["en"]))
    assert {(r.phrase, r.times) for r in phrases.collect() if r.words > 2} == {
        ("up for this", 60), ("for this test", 60), ("up for this test", 60)
    }
    assert n.collect() == [("en", 60 * 504)]
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < sum(map(len, texts)) / 10


def test_hashes_are_added_up_in_little_memory():
    hashes = np.random.default_rng(1).integers(0, 1 << 22, 1 << 21).astype("u4")
    held = [hashes[: 1 << 20].copy(), hashes[1 << 20 :].copy()]
    tracemalloc.start()
    found = Counter()
    most = 0
    for distinct, times in collocations.added_up(held):
        found.update({"hashes": len(distinct), "all": int(times.sum())})
        most = max(most, tracemalloc.get_traced_memory()[1])
    tracemalloc.stop()
    assert found == {"hashes": len(np.unique(hashes)), "all": len(hashes)}
    assert most < 2 * hashes.nbytes


def test_phrases_across_looked_up_parts_are_found(monkeypatch):
    how = collocations.PhraseCounting(table_bits=20)
    words, numbers = collocations._words(b"a b c d e " * 40)
    hashes = collocations.word_hashes("en", words)
    table = np.full(1 << (how.table_bits - 6), np.iinfo("u8").max, "u8")
    whole = collocations._marked_places(hashes, numbers, table, how)
    monkeypatch.setattr(collocations, "LOOKED_UP_WORDS", 7)
    parts = collocations._marked_places(hashes, numbers, table, how)
    assert [p.tolist() for p in parts] == [p.tolist() for p in whole] == [list(range(200 - i)) for i in range(4)]


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(docs(spark, [])).count() == 0


def plain_search(texts, queries, best):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {i: Counter(pattern.findall(t.translate(LOWER))) for i, t in enumerate(texts) if t}
    held = {i: c for i, c in held.items() if c}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    found = set()
    for query, text in queries:
        scores = Counter()
        for term in pattern.findall((text or "").translate(LOWER)):
            holding = [i for i, c in held.items() if term in c]
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * len(holding) + 1)))
            for i in holding:
                damping = 25 + 75 * held[i].total() * n_docs // n_terms
                scores[i] += weight * (10**9 * held[i][term] // (1000 * held[i][term] + 8 * damping))
        ranked = sorted((-score, i) for i, score in scores.items() if score)
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(ranked[:best], 1)}
    return found


@pytest.mark.parametrize("how", [search.HybridSearch(), search.HybridSearch(best=3, short=0.2, chunk=4, query_terms=50)])
def test_search_equals_scoring_every_document(spark, how):
    texts = made_up_texts(200, vocabulary=60, seed=4)
    queries = list(enumerate([*made_up_texts(12, vocabulary=70, seed=5)[:14], "w1 w1 w1 W2", "nowhere"]))
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("score", F.lit("x"))
    got = search.search(docs(spark, texts), asked, how=how).collect()
    want = plain_search(texts, queries, how.best)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert search.search(docs(spark, []), asked).count() == search.search(docs(spark, texts), asked.limit(0)).count() == 0
