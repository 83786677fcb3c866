"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from readmitkit.llm import (
    bpe,
    decontamination,
    language,
    language_model,
    passages,
    personal_data,
    quality,
    simhash,
    token_counts,
)

VOWELS = ["the", "of", "and", "to", "in", "river", "stone", "cloud", "paper", "engine", "winter", "garden"]


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOWELS) + rng.choice(["", "", str(rng.randint(0, 40))]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = made_up(99, 60)
    rows = [None, "", " \n\t ", "word", "Two words", "é漢 \u0085 'll  x", "a a a a a a a a a " * 12, "x" * 3000,
            made_up(1, 120), made_up(1, 120), made_up(2, 90) + "\n" + shared, shared + " " + made_up(3, 40),
            made_up(4, 3000), "line one here\nline one here\n\nother|line", "<|endoftext|> end"]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns whose names operators use themselves.
    rows = [(i, text, i, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, row string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return (text or "").encode().split()


def test_token_counts_and_prefixes(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    got = by_id(token_counts.token_counts(docs, path))
    for i, text in enumerate(texts):
        assert (got[i]["n_bytes"], got[i]["n_tokens"]) == (len((text or "").encode()), count(text or ""))
    counter = token_counts.prefix_counter(path)
    for text in ("they're we'll  'x\n\n y <|endoftext|> z", "é漢😀 ab", texts[8][:150]):
        assert counter.prefixes(text) == [count(text[:n]) for n in range(len(text) + 1)]
    counts = token_counts.prefix_counts(F.col("text"), path)
    row = docs.where("doc_id = 8").select(counts.alias("c")).select(
        token_counts.tokens_after_truncation(F.col("c"), 50).alias("cut"),
        token_counts.characters_within_budget(F.col("c"), 20).alias("fit")).first()
    assert row["cut"] == count(texts[8][:50])
    assert count(texts[8][:row["fit"]]) <= 20 < min(count(texts[8][:n]) for n in range(row["fit"] + 1, 300))


def test_byte_bpe_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path),
                                special_tokens={})
    got = by_id(docs.select("doc_id", bpe.encoded(F.col("text"), path).alias("ids")))
    digests = by_id(bpe.round_trip_digests(docs, path))
    for i, text in enumerate(texts):
        assert list(got[i]["ids"]) == library.encode_ordinary(text or "")
        assert digests[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    base = made_up(7, 400).split()
    rows = [None, "", "one two"] + [made_up(s, 200) for s in range(20)]
    for _ in range(30):
        copy = base[:]
        copy[rng.randrange(400)] = "changed"
        rows.append(" ".join(copy))
    rows += rows[-3:]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(simhash.near_duplicate_groups(docs))
    prints = []
    for text in rows:
        w = words((text or "").lower())
        runs = [w[i:i + 3] for i in range(len(w) - 2)] or ([w] if w else [])
        hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    group[i] = min(group[i], group[j])
    assert [got[i]["fingerprint"] for i in range(len(rows))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(rows))] == group
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_copy_stays_whatever_the_ids(spark):
    one, two, three, four = (made_up(s, 200) for s in (31, 32, 33, 34))
    rows = [(1, one), (1, one), (None, two), (None, two), (5, two), (7, three), (6, three), (7, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == sorted([(1, one), (5, two), (6, three), (7, four)])


def test_repeated_passages(docs, texts):
    seen = collections.Counter(tuple(w[i:i + 35]) for w in map(words, texts) for i in range(len(w) - 34))
    got = by_id(passages.without_repeated_passages(docs))
    for i, text in enumerate(texts):
        w = words(text)
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone)), i
        assert got[i]["kept_text"].encode() == kept
    assert passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_quality_counts(spark, docs, texts):
    labels = spark.createDataFrame([(8, 1), (9, 1), (12, 1), (6, 0), (13, 0), (None, 1), (4, None)],
                                   "doc_id long, quality int")
    got = by_id(quality.judged_documents(docs, quality.learn_quality(docs, labels)))
    for i, text in enumerate(texts):
        w, text = words(text), text or ""
        runs = collections.Counter(tuple(w[j:j + 3]) for j in range(len(w) - 2))
        again = {k for j in range(len(w) - 2) if runs[tuple(w[j:j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        want = (len(w), sum(len(x.decode()) for x in w), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(again))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(w) < 50 or 100 * len(again) > 50 * len(w))
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_quality_rejects_held_out_junk(spark):
    junk = " ".join(f"{w}&&&" for w in made_up(0, 60).split())
    rows = [(i, made_up(i, 80) if i % 2 else " ".join(random.Random(i).sample(junk.split(), 55)), i % 2)
            for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(table.select("doc_id", "text"), table.where("doc_id < 60").select("doc_id", "quality"))
    got = by_id(quality.judged_documents(table.where("doc_id >= 60"), model))
    assert all(r["score"] >= model.threshold if i % 2 else r["score"] < model.threshold for i, r in got.items())


def test_languages_on_held_out_rows(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "123 --", "en"), (-3, "", None)],
                                "doc_id long, text string, lang string")
    rows = docs.select("doc_id", "text", "lang").unionByName(odd)
    got = language.identify_languages(rows).join(rows, "doc_id")
    right = got.where("held_out and doc_id >= 0").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    assert {(r["lang_pred"], r["score"]) for r in got.where("doc_id < 0").collect()} == {("und", 0.0)}


def test_languages_are_learned_from_every_labelled_row(spark):
    # Each made-up text has a letter of its own.
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("lang"),
                                    F.decode(F.unhex(F.hex(F.col("id") + 0x4E00)), "UTF-16BE").alias("text"))
    profiles = language.learn_profiles(rows.select(F.col("doc_id").alias("id"), "text", "lang"), size=100_000)
    assert {0x4E00 + i for i in range(3000)} <= set(profiles.grams.tolist())


def test_language_model_counts_and_gain(spark, docs, texts):
    got = by_id(language_model.score_documents(docs))
    tokens = [[*words((text or "").encode().lower().decode()), None] for text in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = collections.Counter(t for i, x in enumerate(tokens) if not held[i] for t in x)
    total, norm = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    for i, x in enumerate(tokens):
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(x), sum(counts[t] > 0 for t in x))
        assert got[i]["train_tokens"] == total and got[i]["held_out"] == held[i]
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(counts[t] + 1) - norm for t in x))
        assert got[i]["score"] < 0
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_language_model_keeps_rare_pairs_of_a_large_corpus(spark):
    # Over 2**19 tokens, where a pair that occurs once is less than 2**-18 of all.
    rng = random.Random(11)
    rows = [" ".join(f"w{rng.randrange(3000)}" for _ in range(6000)) for _ in range(110)]
    learned = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 != 2]
    held = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 == 2]
    once = "harbour lantern velvet copper thistle"
    odd = [(learned[0], once), (held[0], once), (held[1], " ".join(reversed(once.split())))]
    docs = spark.createDataFrame([*enumerate(rows), *odd], "doc_id long, text string").repartition(4)
    got = by_id(language_model.score_documents(docs))
    assert got[held[0]]["train_tokens"] > 1 << 19
    assert got[held[0]]["base_score"] == pytest.approx(got[held[1]]["base_score"])
    assert got[held[0]]["score"] > got[held[1]]["score"] + 4


def test_new_texts_are_scored_from_kept_filters(spark, docs, tmp_path):
    first = by_id(language_model.score_documents(docs, str(tmp_path / "model")))
    again = by_id(language_model.score_new_documents(docs.select("doc_id", "text"), str(tmp_path / "model")))
    assert again.keys() == first.keys()
    for i, row in again.items():
        assert row["n_tokens"] == first[i]["n_tokens"] and row["n_known"] >= first[i]["n_known"]
        assert row["score"] == pytest.approx(first[i]["score"])
    unseen = spark.createDataFrame([(1, "qqq zzz"), (2, None)], "doc_id long, text string")
    got = by_id(language_model.score_new_documents(unseen, str(tmp_path / "model")))
    assert got[1]["n_tokens"] == 3 and got[1]["score"] < got[2]["score"] < 0
    assert language_model.score_new_documents(unseen.limit(0), str(tmp_path / "model")).count() == 0


def test_blocks_ask_only_shards_that_hold_their_words(spark):
    rows = spark.createDataFrame([(1, False, b"a b"), (2, False, b"b c")], "doc_id long, held_out boolean, text binary")
    shards = language_model.Shards(1 << 16, np.array([], dtype=np.uint64))
    asked = (rows.coalesce(1).mapInArrow(language_model._stored_blocks, language_model._STORED)
             .mapInArrow(language_model._questions(shards), f"{language_model._STORED}, e binary"))
    assert asked.count() == 4  # a, b, c and the end token


def test_personal_data_and_discovery(spark):
    # All addresses and numbers are made up.
    rows = [None, "", "no data", "mail a.b@c.de.fg_x@y.zz now", "ip 1.2.3.4 and 1.2.3.400 1.2.3",
            "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "é +1 (212) 555-0100 call", "1" * 5000]
    rows += [f"please reach desk +1 (212) 555-01{i:02d} soon" for i in range(20)]
    rows += ["please reach desk 555-0199 soon", "room 555-0199x"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(personal_data.personal_data(docs))
    assert got[3]["spans"] == "email:5:16,email:16:23"
    assert got[4]["spans"] == "ip:3:10"
    assert got[5]["spans"] == "card:5:24"
    assert got[6]["spans"] == "phone:2:19" and got[7]["spans"] == "" and got[0]["spans"] == ""
    assert got[28]["spans"] == "phone:18:26" and got[28]["n_phone"] == 0  # found by its context alone
    masked = by_id(personal_data.redact(docs))
    assert masked[5]["text"] == "card [card], not 4111 1111 1111 1112"
    assert masked[28]["text"] == "please reach desk [phone] soon" and masked[0]["text"] is None


def test_discovered_identifiers_lead_to_new_contexts(spark):
    # All numbers are made up.  No phone number of known form stands behind "dial extension".
    rows = [f"please reach desk +1 (212) 555-{i:04d} soon" for i in range(200)]
    rows += [f"please {words} 77-{i:04d} soon" for i in range(20) for words in ("reach desk", "dial extension")]
    rows += ["please dial extension 77-0900 soon", "please dial extension 77-0901 soon", "take the bus 77-0902 soon"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = by_id(personal_data.personal_data(docs))
    assert [got[i]["spans"] for i in range(240, 243)] == ["phone:22:29", "phone:22:29", ""]


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "bcdfghklmnprstvz" for b in ("ando", "erim", "olu", "ista", "ek", "una")]
    items = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(15, 60))) for _ in range(40)]
    rows, want = [None, "", "a b"], {(2, 99)}
    for item, text in enumerate(items):
        for edits in range(3):
            w = text.split()
            for _ in range(edits):
                k = rng.randrange(len(w))
                w[k:k + 1] = rng.choice([[], ["new"], [w[k], "more"]])
            around = [" ".join(rng.choice(vocabulary) for _ in range(50)) for _ in range(2)]
            want.add((len(rows), item))
            rows.append(f"{around[0]} {' '.join(w).upper()}. {around[1]}")
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "a b")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert not got - want
    assert len(got) >= 0.95 * len(want)


@pytest.mark.parametrize("size", [7, 15, 31, 60, 100, 200, 300])
def test_benchmark_recall_with_all_allowed_edits(size):
    rng = random.Random(size)
    vocabulary = [f"{a}{b}" for a in "bcdfghklmnprstvz" for b in ("ando", "erim", "olu", "ista", "ek", "una")]
    items = [rng.choices(vocabulary, k=size) for _ in range(100)]
    index = decontamination.BenchmarkIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    texts = []
    for item in items:
        w = item[:]
        for k in sorted(rng.sample(range(size), int(0.15 * size)), reverse=True):
            w[k:k + 1] = rng.choice([[], ["new"], [w[k], "more"]])
        texts.append(" ".join(rng.choices(vocabulary, k=40) + w + rng.choices(vocabulary, k=40)).encode())
    got = {(text, item): edits for text, item, edits, _ in index.matches(texts)}
    assert all(text == item and edits <= 0.15 * size for (text, item), edits in got.items())
    assert len(got) >= 0.95 * len(items)


def test_short_benchmark_items_are_matched_exactly():
    index = decontamination.BenchmarkIndex([(1, "Paris"), (2, "the red  fox!"), (3, "red fox the"), (4, " . "), (5, None)])
    texts = [b"see the red fox in paris, Paris", b"the red", b"fox", b"", b"red fox", b"the"]
    got = {(text, index.ids[item], edits, place) for text, item, edits, place in index.matches(texts)}
    assert got == {(0, 1, 0, 5), (0, 2, 0, 1)}


def test_benchmark_index_grows_with_its_items():
    def held(words):
        index = decontamination.BenchmarkIndex([(0, made_up(1, words))])
        return sum(x.nbytes for x in vars(index).values() if hasattr(x, "nbytes"))

    assert held(6000) - held(60) < 500 * 6000


def test_piece_caches_are_bounded_and_end_with_the_task(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_BYTES", 100_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with bpe.task_cache(bpe.codec(path)) as model:
        for block in range(20):
            for _ in model.encode_all([" ".join(f"w{block}x{i}" for i in range(300))]):
                pass
            assert len(model.cache.pieces) + len(model.cache.words) < 3000
        assert model.cache.pieces
    assert not model.cache.pieces and not model.cache.words


def test_benchmark_passages_with_missing_words_at_the_end_of_a_text():
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "bcdfghklmnprstvz" for b in ("ando", "erim", "olu", "ista", "ek", "una")]
    items = [[rng.choice(vocabulary) for _ in range(rng.randint(7, 60))] for _ in range(200)]
    index = decontamination.BenchmarkIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    for before in (0, 50):
        texts = []
        for item in items:
            w = item[:]
            for _ in range(rng.randint(1, min(2, int(0.15 * len(w))))):
                del w[rng.randrange(len(w))]
            texts.append(" ".join([rng.choice(vocabulary) for _ in range(before)] + w).encode())
        got = {(text, item) for text, item, _, _ in index.matches(texts)}
        assert all(text == item for text, item in got)
        assert len(got) >= 0.95 * len(items)
