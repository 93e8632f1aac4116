"""Corpus operators against brute force, the tokenizers library and held-out labels, on small rows made up for the tests."""

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.llm import bpe, decontaminate, licenses, neardup, pseudonyms, quality, sharding, topk, toxicity, urls, words


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiorstnlm", k=rng.randrange(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300).split()
    near = base[:100] + ["changed"] + base[101:]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, prose(2, 300)), (5, None), (6, ""), (7, "one"), (8, " ".join(base[:150]) + " " + prose(3, 150))]
    rows += [(9, prose(4, 40_000)), (9, prose(4, 40_000)), (10, "")]
    return spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, id string, shard long")


def empty(spark, like):
    return spark.createDataFrame([], like.schema)


def test_word_hashes_follow_words():
    hashes, offsets = words.word_hashes(pa.array(["Ab c", None, "", "ab-é c", "\x00"]))
    assert offsets.tolist() == [0, 2, 2, 2, 5, 5]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3


def test_shards_are_exact_and_gapless(spark, docs):
    rows = sharding.shuffle_into_shards(docs, 4, bin_rows=2).collect()
    shards = [sorted(r.slot for r in rows if r.shard == k) for k in range(4)]
    assert sorted(map(len, shards)) == [2, 3, 3, 3] and all(s == list(range(len(s))) for s in shards)
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert sharding.shuffle_into_shards(empty(spark, docs), 4).count() == 0


def test_communication_matrix_has_given_sums_and_spread():
    matrix = sharding.communication_matrix([5, 0, 7], [4, 4, 4], 1)
    assert matrix.sum(0).tolist() == [4, 4, 4] and matrix.sum(1).tolist() == [5, 0, 7]
    rng = np.random.default_rng(1)
    drawn = [sharding.hypergeometric(rng, 10**10, 3 * 10**10, 1000) for _ in range(2000)]
    assert abs(np.mean(drawn) - 250) < 2 and abs(np.var(drawn) - 187.5) < 25


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = {k: rng.integers(-5, 5, 3).tolist() for k in range(60)} | {60: [1, 1], 61: None, 62: [2, 2]}
    found = topk.exact_top_k(spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 7, query_rows=2, row_rows=9).collect()
    expected = set()
    for q in (0, 20, 40, 60):
        scores = sorted((-int(np.dot(v, rows[q])), k) for k, v in rows.items() if v and k != q and len(v) == len(rows[q]))
        expected |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(scores[:7])}
    assert {tuple(r) for r in found} == expected
    odd = spark.createDataFrame([([0.5, float("nan")],), ([None, 1.0],), ([-0.01, 1.0],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(topk.quantize(F.col("v"), 64)).collect()] == [None, None, [-1, 64], None]


def test_licenses(spark):
    rows = [(1, "cc by nc CC-BY-NC"), (2, "x under the MIT license"), (3, None), (4, "by nc cc"), (5, "This work is now licensed under the GNU General Public License, version 3."), (2, "x under the MIT license")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 0, 3, "cc-by-nc")
    assert (found[2].n_base, found[2].first_word, found[2].base_labels) == (1, 1, "mit")
    assert (found[3].n_words, found[3].labels, found[3].first_word, found[4].n_base) == (0, "", None, 0)
    assert (found[5].base_labels, found[5].labels) == ("", "gpl-3")


def test_near_duplicates(spark, docs):
    classes = neardup.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in classes} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 6}
    assert len(classes) == docs.count()
    kept = neardup.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9] and kept.columns == docs.columns
    assert neardup.near_duplicate_classes(empty(spark, docs)).count() == 0


def test_copies_that_are_only_like_their_original_share_its_class(spark):
    base, rng = prose(11, 300).split(), random.Random(12)
    rows = [(100, " ".join(base))]
    for k in [*range(100), *range(101, 201)]:
        copy = list(base)
        for at in rng.sample(range(5, 295, 10), 5):
            copy[at] = f"edit{k}"
        rows.append((k, " ".join(copy)))
    classes = neardup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(classes) == 201 and {r.class_id for r in classes} == {0}


def test_near_duplicates_of_all_pairs(spark):
    """Groups of edited copies, some around an original and some in a chain, and texts that share a long passage only."""
    rng, rows, passage = random.Random(21), [], prose(22, 80).split()

    def edited(text, edits):
        text = list(text)
        for at in rng.sample(range(len(text)), edits):
            text[at] = f"edit{rng.randrange(10**9)}"
        return text

    for group in range(60):
        text = prose(100 + group, 150).split()
        for k in range(rng.choice([2, 3, 5, 20])):
            rows.append(edited(text, 1) if group % 2 else (text := edited(text, 1)))
    rows += [passage + prose(1000 + k, 70).split() for k in range(300)]
    rng.shuffle(rows)
    shingles = [{tuple(r[k : k + 5]) for k in range(len(r) - 4)} for r in rows]
    pairs = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2) if len(shingles[a] & shingles[b]) >= 0.85 * len(shingles[a] | shingles[b])]
    classes = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], "doc_id long, text string")).collect()}
    assert len(pairs) > 300 and sum(classes[a] == classes[b] for a, b in pairs) >= 0.97 * len(pairs)
    assert all(len(shingles[a] & shingles[c]) > 0 for a, c in classes.items()) and sum(a == c for a, c in classes.items()) >= 300


def test_similar_texts_far_from_the_centre_of_their_bucket_share_a_class(spark):
    """Chains of edited copies: only texts that follow each other are alike, and each such pair is a link."""
    rng, rows = random.Random(31), []
    for group in range(40):
        text = prose(3000 + group, 200).split()
        for k in range(15):
            at = rng.sample(range(5, 195, 10), 3)
            text = [f"edit{group}x{k}x{i}" if i in at else word for i, word in enumerate(text)]
            rows.append((len(rows), " ".join(text)))
    classes = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(classes[k] != classes[k + 1] for k in range(len(rows) - 1) if k % 15 < 14) <= 1


@pytest.mark.parametrize("block", [2000, 40])
def test_no_link_is_lost_in_buckets_of_many_texts(spark, monkeypatch, block):
    """Pairs of copies that are alike, all edited from one text to which, as to each other, they have less likeness."""
    monkeypatch.setattr(neardup, "BLOCK", block)
    rng, base, rows = random.Random(41), prose(42, 300).split(), []
    for pair in range(400):
        at = rng.sample(range(5, 295, 10), 11)
        text = [f"edit{pair}x{i}" if i in at[:7] else word for i, word in enumerate(base)]
        rows += [" ".join(text), " ".join(f"copy{pair}x{i}" if i in at[7:] else word for i, word in enumerate(text))]
    classes = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert [k for k in range(0, 800, 2) if classes[k] != classes[k + 1]] == [] and len(set(classes.values())) > 300


def test_samples_agree_as_often_as_weighted_jaccard():
    rng = np.random.default_rng(3)
    shingles = rng.integers(0, 1 << 54, 300, np.uint64)
    samples = neardup.ConsistentSamples(2000, 1)
    left, right = np.where(np.arange(300) < 200, 1.0, 1e-9), np.where(np.arange(300) >= 50, 1.0, 1e-9)
    a, b = (np.concatenate(list(samples.of(shingles[w > 0.5], w[w > 0.5], np.array([0])))) for w in (left, right))
    assert abs(np.mean(a == b) - 0.5) < 0.05


def test_urls(spark):
    rows = ["http://WWW.Example.com/en/x?y", None, "a.com/x", "http://x.com?/", "http://xexample.com/en/", "http://a.example.com/en/"]
    rules = {"com/": True, "example.com/en/": False, "www.example.com/en/": True}
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id int, url string"), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == [("www.example.com/en/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/", "allow"), ("example.com/en/", "block")]


def test_long_hosts_and_rules_that_share_a_digest(spark, monkeypatch, tmp_path):
    host = "a." * 20_000 + "example.com"
    found = urls.judge_urls(spark.createDataFrame([(1, f"http://{host}/en/"), (2, "http://com/en/")], "page_id int, url string"), {"example.com/en/": False, "com/": True}).orderBy("page_id").collect()
    assert [(len(r.host), r.rule) for r in found] == [(len(host), "example.com/en/"), (3, "com/")]
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda text: 7)
    (tmp_path / "rules").write_bytes(urls.pack_rules({"a/": True, "b/": False}))
    assert urls.DigestArray(str(tmp_path / "rules")).find(["b/", "c/", "a/"]) == ["b/-", None, "a/+"]


def test_quality_by_words_alone(spark):
    """Good and bad texts made up here have the same form and differ in their words."""
    good, bad = prose(31, 300).split(), prose(32, 300).split()
    rows = [(k, " ".join(random.Random(k).choices(good if k % 2 else bad, k=30)), k % 2) for k in range(600)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(rows.select("doc_id", "text"), rows.where("doc_id < 400").select("doc_id", "quality"))
    found = quality.score_quality(rows.where("doc_id >= 400"), model).join(rows, "doc_id")
    assert found.where("(score >= 0.5) = (quality = 1)").count() >= 190


def labelled(spark):
    """Insults and junk here are made up for the test."""
    rows = []
    for k in range(600):
        toxic, good = k % 5 == 0, k % 3 > 0
        text = prose(k, 60) + (" you idiot, that is pathetic" if toxic else "")
        rows.append((k, text if good else text.upper().replace(" ", "!! "), int(toxic), int(good)))
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return rows.select("doc_id", "text"), rows.select("doc_id", "toxic", "quality")


def test_classifiers_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    train, rest = labels.where("doc_id < 400"), docs.where("doc_id >= 400").join(labels.withColumnRenamed("toxic", "truth"), "doc_id")
    chain = toxicity.train_chain(docs, train)
    found = toxicity.score_toxicity(rest, chain).join(labels.withColumnRenamed("toxic", "truth"), "doc_id")
    assert found.where("toxic = (truth = 1)").count() >= 0.98 * found.count() == 196
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert toxicity.without_toxic(odd, chain).count() == 2
    model = quality.train_quality(docs, train)
    found = quality.score_quality(rest, model).join(labels, "doc_id")
    assert found.where("(score >= 0.5) = (quality = 1)").count() >= 196
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())


def test_benchmark_items_inside_long_documents(spark):
    items = [(k, prose(1000 + k, n)) for k, n in enumerate([20, 40, 90, 20])] + [(4, None), (5, "")]
    long = prose(5, 5000)
    rows = [(1, f"{long} {items[0][1]} {long}"), (2, items[2][1].upper()), (3, long), (4, None), (5, " ".join(items[1][1].split()[:15]) + " " + long), (1, f"{long} {items[0][1]} {long}")]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 2)} and len(found) == 2


def test_short_benchmark_items_are_found_in_long_texts(spark):
    items = [(k, prose(1000 + k, 5 + k % 4)) for k in range(80)]
    rows = [(k, f"{prose(2000 + k, 150 + k)} {text} {prose(3000 + k, 200)}") for k, text in items]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(k, k, 1.0) for k in range(80)]


def test_bpe_equals_library_and_decodes(spark):
    content = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    library = Tokenizer.from_str(content)
    rng = random.Random(4)
    pool = [*"abcdeABCDE019 .,!'\n\x1c\x85", "'ll", "<|endoftext|>", "é", "É", "é", "Σ", "İ", "한국", "💡", "aaaa"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(40))) for _ in range(300)] + ["", None, "a" * 300, prose(6, 20_000)]
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id int, text string, ids int")
    for row in bpe.decode(bpe.encode(rows, content), content).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.text == library.decode(ids, skip_special_tokens=False)


def test_pseudonyms_keep_format_and_links(spark):
    """All personal data here is made up for the test."""
    text = "card 4111 1111 1111 1111, 4111111111111111 not 4111111111111112; +1 (626) 555-5759 or 626-555-5759 on 1999-02-28, not 2000-02-31; 10.0.0.1. 300.1.1.1 a.b3@x.example password=b7db7aa4a5f"
    rows = [(1, text), (2, "again 4111111111111111"), (3, None), (4, ""), (5, "no data 12"), (6, "x" * 300_000)]
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id int, text string"), "key", count_column="n").collect()}
    new = found[1].text
    card = found[2].text.split()[1]
    assert found[1].n == 8 and card in new and card != "4111111111111111" and len(card) == 16
    assert " ".join(card[k : k + 4] for k in range(0, 16, 4)) in new
    assert all(x in new for x in ("4111111111111112", "2000-02-31", "300.1.1.1", "@x.example")) and not any(x in new for x in ("626", "1999-02-28", "10.0.0.1.", "a.b3@", "b7db7aa4a5f"))
    assert [found[k].text for k in (3, 4, 5, 6)] == [None, "", "no data 12", "x" * 300_000] and found[3].n == 0


def test_pseudonyms_of_very_long_values(spark):
    """The mail address and the secrets are made up for the test."""
    labels, secret = ".a" * 20_000, "Ab3_" * 75_000
    rows = [(1, f"write to x@b{labels} now"), (2, f"token={secret} end"), (3, f"password: {secret}"), (4, "x@" + "a." * 20_000)]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect()}
    assert found[1].endswith(f"@b{labels} now") and not found[1].startswith("write to x@")
    assert len(found[2]) == len(rows[1][1]) and found[2].endswith(" end") and sum(a == b for a, b in zip(found[2], rows[1][1])) < 0.3 * len(secret)
    assert found[2][6:16] != found[2][10:20] and len(found[3]) == len(rows[2][1])


def test_permutation_covers_every_date(spark):
    left, right = pseudonyms.DAY_FACTORS
    moved = spark.range(left * right).select(pseudonyms.permute(F.col("id"), F.lit(left), F.lit(right), "key", F.lit("date")).alias("x"))
    assert moved.agg(F.countDistinct("x"), F.min("x"), F.max("x")).first()[:] == (left * right, 0, left * right - 1)


def test_pipeline_stages_keep_columns(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").cache()
    for _, stage in itertools.islice(corpus_pipeline.STAGES, 4):
        docs = stage(spark, docs, f"{data_root}/sf0.001").cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 150 < docs.count() <= 200
