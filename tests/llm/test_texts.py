"""Tokenizers, shingles, near-duplicates, repeated lines, leaks and toxicity on small texts."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from activity_engine.llm import bpe, decontamination, near_duplicates, repeated_lines, shingles, token_counts, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: odd characters, special strings, white space and long runs.
ODD = [None, "", " ", "a", "it's  12 é😀\n\n x", "<|endoftext|> <|endoftext|>a", "=" * 3000, "ab " * 2000, "a　b\xa0c"]
SCHEMA = "doc_id long, text string, lang string, kind string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)


def words(seed, count):
    return " ".join(f"w{random.Random(f'{seed}-{i}').randrange(10**6)}" for i in range(count))


def test_bpe_equals_the_library_and_decodes(spark):
    library = Tokenizer.from_file(TOKENIZER)
    chosen = random.Random(5)
    texts = ODD + ["".join(chosen.choices(["a", "aa", "the ", "\n", " ", "é", "'s", "1", "=", "x"], k=30)) for _ in range(200)]
    df = docs(spark, texts).withColumn("Token_Ids", F.lit(1))
    rows = bpe.decode(bpe.encode(df, TOKENIZER), TOKENIZER).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "")
    checked = bpe.encode_checked(df.withColumn("Decodes", F.lit(1)), TOKENIZER).orderBy("doc_id").collect()
    assert [(r.token_ids, r.decodes) for r in checked] == [(r.token_ids, True) for r in rows]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    got = [r.n_tokens for r in token_counts.count_tokens(docs(spark, ODD), path).orderBy("doc_id").collect()]
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        assert got == [len(library.encode(t or "", add_special_tokens=False).ids) for t in ODD]
    assert got[:2] == [0, 0]


def test_long_texts_are_cut_without_changing_the_count():
    text = "it's a  test of\n\n cuts " * 400
    count = token_counts.token_counter(TOKENIZER)
    pieces = list(token_counts.pieces(text, 100))
    assert len(pieces) > 10 and "".join(pieces) == text
    assert sum(count(pieces)) == count([text])[0]
    assert list(token_counts.pieces("a" * 500, 100)) == ["a" * 500]


def shingle_set(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("how", [near_duplicates.ChosenPaths(), near_duplicates.ChosenPaths(small=2, medium=4, depth=3)])
def test_near_duplicates_equal_brute_force(spark, how):
    base = words("base", 60).split()
    texts = [None, "", "a b", "A  b", "a b c"]
    for seed in range(40):  # copies with more and more changed words, and strangers
        changed = list(base)
        for k in range(seed // 4):
            changed[(seed * 7 + k * 13) % 60] = f"n{seed}-{k}"
        texts += [" ".join(changed), words(seed, 30)]
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_duplicates.near_duplicates(docs(spark, texts), how=how).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [
        (len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root, strict=True))
    ]
    assert near_duplicates.near_duplicates(docs(spark, []), how=how).count() == 0


def test_long_texts_have_the_same_shingles(monkeypatch):
    texts = pa.array([words("long", 300), None, words("short", 3), words("long", 300) + " end"])
    whole = [s.tolist() for s in shingles.shingle_sets(texts)]
    monkeypatch.setattr(shingles, "BATCH_BYTES", 100)
    assert [s.tolist() for s in shingles.shingle_sets(texts)] == whole
    assert len(whole[0]) == 296 and set(whole[0]) < set(whole[3])


def test_only_later_copies_of_long_runs_are_removed(spark):
    first, second = (f"{words(s, 15).capitalize()}. " for s in "ab")
    own = f"{words('own', 12).capitalize()}. "
    texts = [first + second + own, own + first + second, first + "End.", None, "", first + second + own]
    rows = repeated_lines.remove_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], own, texts[2], None, "", ""]
    assert [r.lines_removed for r in rows] == [0, 2, 0, 0, 0, 3]
    assert repeated_lines.remove_repeated_lines(docs(spark, [])).count() == 0


def test_short_lines_beside_a_long_one_are_removed_with_it(spark):
    shared = "".join(f"{words(s, n).capitalize()}. " for s, n in (("a", 20), ("b", 26), ("c", 20)))
    own, other = (f"{words(s, 12).capitalize()}. " for s in ("own", "other"))
    rows = repeated_lines.remove_repeated_lines(docs(spark, [shared + own, other + shared])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [shared + own, other]


def test_a_sequence_of_its_own_made_of_common_lines_stays(spark):
    a, b, c, x, y, z = (f"{words(s, 10).capitalize()}. " for s in "abcxyz")
    texts = [a + b + x, b + c + y, a + b + c + z]
    rows = repeated_lines.remove_repeated_lines(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts


def test_removed_lines_equal_a_comparison_of_all_runs(spark):
    pick = random.Random(5)
    pool = [f"{words(s, 7 + s)}. " for s in range(8)]
    texts = [pick.choices(pool, k=pick.randrange(2, 9)) for _ in range(40)]
    runs = [
        (doc, at, end)
        for doc, lines in enumerate(texts)
        for at in range(len(lines))
        for end in range(at + 1, len(lines) + 1)
        if len("".join(lines[at:end]).split()) >= repeated_lines.MIN_WORDS
    ]
    seen, removed = set(), set()
    for doc, at, end in runs:  # in the order of documents and places
        if tuple(texts[doc][at:end]) in seen:
            removed |= {(doc, i) for i in range(at, end)}
        seen.add(tuple(texts[doc][at:end]))
    rest = ["".join(t for i, t in enumerate(lines) if (doc, i) not in removed) for doc, lines in enumerate(texts)]
    got = repeated_lines.remove_repeated_lines(docs(spark, ["".join(lines) for lines in texts])).orderBy("doc_id")
    assert [r.text for r in got.collect()] == rest and removed


def test_leaks_are_found_wherever_they_stand(spark):
    items = [words(f"item{i}", 30) for i in range(5)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = items[1].split()
    changed[2] = "other"
    texts = [
        words("x", 50) + " " + items[0].upper() + " " + words("y", 9), " ".join(changed), items[2][:80],
        items[3] + " " + items[4], None, "", "too short",
    ]
    found = decontamination.find_leaks(docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 0, 50), (1, 1, 0), (3, 3, 0), (3, 4, 30)}
    assert decontamination.find_leaks(docs(spark, []), benchmark).count() == 0


def test_every_leak_with_a_changed_word_is_found(spark):
    items = [words(f"item{i}", 39) for i in range(300)]
    changed = [" ".join("other" if k == 19 else w for k, w in enumerate(item.split())) for item in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs(spark, changed), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in found} == {(i, i, 0.75) for i in range(300)}


def test_leaks_equal_a_comparison_of_all_windows(spark):
    pick = random.Random(8)
    items = ["".join(pick.choices("ab", k=pick.randrange(4, 15))) for _ in range(12)]
    texts = ["".join(pick.choices("ab", k=pick.randrange(0, 60))) for _ in range(25)]

    def shingles_of(letters):
        return [letters[i : i + 5] for i in range(len(letters) - 4)]

    expected = {}
    for doc, text in enumerate(texts):
        for number, item in enumerate(items):
            places = {
                max(p - q, 0)
                for other in items if len(other) == len(item)
                for p, s in enumerate(shingles_of(text)) for q, t in enumerate(shingles_of(other)) if s == t
            }
            for begin in places:
                mine, own = Counter(shingles_of(text[begin : begin + len(item)])), Counter(shingles_of(item))
                similarity = (mine & own).total() / (mine | own).total()
                if similarity >= 0.75:
                    best = expected.get((doc, number), (0, 0))
                    expected[doc, number] = max(best, (similarity, -begin))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    repeated = docs(spark, [" ".join(t) for t in texts])
    found = decontamination.find_leaks(repeated.union(repeated), benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.similarity, -r.first_word) for r in found} == expected
    assert len(found) == len(expected) > 10


def test_toxic_terms_are_learned_and_found_misspelled(spark):
    # Made-up insults among made-up words.
    rows = [(i, words(i, 20) + (" you grubnik wretch" if i % 3 == 0 else " dear friend"), int(i % 3 == 0)) for i in range(150)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    assert any(t.startswith("grubnik") for t in model.terms)
    texts = ["such a grubnik wretch", "such a grubnyk wretch", 'he said "grubnik wretch" again', "all is well", None, ""]
    scores = [r.toxicity for r in toxicity.score(docs(spark, texts), model).orderBy("doc_id").collect()]
    assert min(scores[0], scores[1]) > 0.5 > max(scores[2:])
    nothing = toxicity.fit(labelled.drop("toxic"), labelled.select("doc_id", "toxic").where("toxic = 0"))
    assert {r.toxicity for r in toxicity.score(docs(spark, texts), nothing).collect()} == {0.0}


def test_misspelled_first_letters_are_found_in_whole_words():
    # Made-up terms, one a whole word and one a stem.
    matcher = toxicity.TermMatcher(("wretch$", "grubni"))
    assert [matcher[w] for w in ("wretch", "vretch", "xwretch", "retch", "vretsh")] == [1, 2, 2, 2, 0]
    assert [matcher[w] for w in ("grubnik", "grybnik", "krubnik")] == [1, 2, 0]


def test_whole_words_match_within_one_edit():
    pick = random.Random(2)
    terms, tried = (["".join(pick.choices("abc", k=pick.randrange(5, 8))) for _ in range(n)] for n in (6, 600))

    def one_edit(word):
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {a + b[1:] for a, b in cuts} | {a + c + b[n:] for a, b in cuts for c in "abc" for n in (0, 1)}

    near = set().union(*map(one_edit, terms))
    matcher = toxicity.TermMatcher(tuple(f"{t}$" for t in terms))
    assert [matcher[w] for w in tried + terms] == [1 if w in terms else 2 * (w in near) for w in tried + terms]


def test_a_text_with_different_labels_is_toxic(spark):
    # Made-up insults: 200 of them, each in several toxic texts.
    rude = [f"{chr(97 + i // 26)}{chr(97 + i % 26)}zzu" for i in range(200)]
    rows = [(i, " ".join(rude[i % 10 :: 10]) + f" {i}", 1) for i in range(200)]
    rows += [(1000 + i, words(i, 10), 0) for i in range(200)] + [(2000 + i, text, 0) for i, text, _ in rows[:200]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))
    assert all(any(f"{word}$".startswith(t) for t in model.terms) for word in rude)


def test_stages_drop_single_rows_whatever_their_ids(spark, tmp_path):
    a, b, item = words("a", 60), words("b", 60), words("item", 30)
    rows = spark.createDataFrame([(1, a), (1, a), (None, a), (1, b), (None, item), (2, item + " end")], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, rows.where(~F.col("text").startswith(item)), "")
    assert sorted(r.text for r in kept.collect()) == sorted([a, b])
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.without_benchmark_leaks(spark, rows, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([a, a, a, b])
