"""Text operators on small, odd tables: exact round trips, brute force and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import fingerprints, mixing, quality, secrets
from skyledger.llm.language_model import PULL, score_texts
from skyledger.llm.packing import pack_documents
from skyledger.llm.pages import LEAST_PAGES, Page, extract_text
from skyledger.llm.sharding import balanced_shards
from skyledger.llm.vantage import VantageTree, nearest

SCHEMA = "doc_id long, text string, source string, shard int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    words = [f"word{i}" for i in range(60)]
    texts = [None, "", " \n", "One two", "é ü ñ 漢字", "x " * 9000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.choice([5, 80, 700]))) for _ in range(40)]
    texts += [texts[-1]] * 8
    return [(i, t, rng.choice(["a", "b", None]), None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_round_trip(docs, rows, none):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sorted(pack_documents(docs, file).collect(), key=lambda r: (r["doc_id"], r["start"]))
    tokenizer = Tokenizer.from_file(file)
    for doc_id, text, *_ in rows:
        ids = [x for p in pieces if p["doc_id"] == doc_id for x in p["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert sum(n < 4096 for n in ends.values()) <= 1 and max(ends.values()) == 4096
    assert pack_documents(none, file).count() == 0


def test_mix_meets_targets_and_repeats_evenly(docs, none):
    mixed, sources = mixing.mix_sources(docs.where("text is null or length(text) < 10000"))
    got = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies"))).collect()
    for source, taken in got:
        assert taken == pytest.approx(sources[source][1], rel=0.1)
    assert mixed.agg(F.max("copies")).first()[0] <= mixing.MOST_REPEATS
    assert mixing.mix_sources(none)[0].count() == 0


def test_flow_uses_the_overlap_where_it_is_needed():
    patterns = {"a": (["a"], 100), "ab": (["a", "b"], 100)}
    assert mixing.route(patterns, {"a": 100, "b": 100}) == {"a": 100, "ab": 100}
    assert mixing.route(patterns, {"a": 0, "b": 250}) == {"a": 0, "ab": 250}


def test_quality_on_held_out_documents(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).join(labels, "doc_id").where(quality.held_out())
    right = scored.select(F.avg(((F.col("score") >= quality.ACCEPT) == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.95


def test_common_words_are_the_most_frequent_with_ties_in_word_order(spark, none):
    words = {"the": 9, "sea": 8, "bay": 7, "cod": 4, "ark": 4, "elm": 2, "ash": 1, "yew": 1, "of": 20}
    docs = spark.createDataFrame([(i, " ".join([w] * n)) for i, (w, n) in enumerate(words.items())] + [(99, None)], "doc_id long, text string")
    best = ["the", "sea", "bay", "ark", "cod", "elm", "ash", "yew"]
    for n in (1, 3, 4, 7, 20):
        assert {r["word"] for r in secrets.common_words(docs, n).collect()} == set(best[:n])
    assert secrets.common_words(none).count() == 0


def test_secrets_are_found_in_place_and_masked(spark, none):
    # Made-up credentials and look-alikes for this test.
    key, password = "AKIA" + "Q7" * 8, "4000dade4a62e3c1d6"
    texts = [f"é use {key} now", f"password={password} and 4963594216513977", "order 4963594216513977", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.scan_secrets(docs)
    assert {(r["doc_id"], texts[r["doc_id"]][r["start"] :][: r["length"]]) for r in found.collect()} == {(0, key), (1, password)}
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, found).collect()}
    assert masked == {0: "é use [secret] now", 1: "password=[secret] and 4963594216513977", 2: texts[2], 3: None, 4: ""}
    assert secrets.scan_secrets(none).count() == 0


def test_fingerprints_estimate_containment_and_merge(spark):
    words = [f"u{i}" for i in range(6000)]
    a, b = " ".join(words[:5000]), " ".join(words[4000:4600])
    one = spark.createDataFrame([(a, b, " ".join(words[4996:]), " ".join(words))], "a string, b string, c string, all string")
    f = {c: fingerprints.fingerprint(F.col(c)) for c in one.columns}
    row = one.select(
        fingerprints.containment(f["b"], f["a"]), fingerprints.likeness(f["a"], f["a"]), f["all"], fingerprints.merge(f["a"], f["c"])
    ).first()
    assert row[0] == 1.0 and row[1] == 1.0 and row[2] == row[3]


def test_next_document_wraps_round(docs, rows, none):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(rows) and got[0]["n_chars"] == 0
    assert got[len(rows) - 1]["near_next"] == 1.0
    assert fingerprints.compare_with_edits(none).count() == 0


def test_exact_search_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 8))
    found = VantageTree(points).search(points[:50], 5)
    truth = np.argsort(((points[:50, None] - points) ** 2).sum(axis=2), axis=1)[:, :5]
    assert (np.sort(found) == np.sort(truth)).all()
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [3.0, 1.0])]
    got = nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 3)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 6, 3.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]


def test_shards_are_even_and_keep_groups(spark):
    rows = [(i, f"g{i // 5}" if i < 100 else None) for i in range(1003)] + [(2000 + i, "large") for i in range(300)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, link string"), 8).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == 1303 and max(sizes.values()) - min(sizes.values()) <= 1
    for s in sizes:
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sizes[s]))
    assert all(len({r["shard"] for r in got if r["link"] == f"g{g}"}) == 1 for g in range(20))


def test_word_pair_scores_match_plain_counts(docs, rows, none):
    held = {i for i, *_ in rows if i % 5 == 1}
    got = score_texts(docs.withColumn("held_out", F.col("doc_id") % 5 == 1)).collect()
    words = {i: [*(t or "").lower().split(), "</s>"] for i, t, *_ in rows}
    single = Counter(w for i, x in words.items() if i not in held for w in x)
    pairs = Counter(p for i, x in words.items() if i not in held for p in zip(["<s>", *x], x))
    total, known = sum(single.values()), len(single)
    before = single | Counter({"<s>": len(rows) - len(held)})
    for r in got:
        score = 0.0
        for v, w in zip(["<s>", *words[r["doc_id"]]], words[r["doc_id"]]):
            alone = (single[w] + 0.5) / (total + 0.5 * (known + 1))
            score += math.log10((pairs[v, w] + PULL * alone) / (before[v] + PULL))
        assert r["score"] == pytest.approx(score) and r["train_tokens"] == total
    assert len(got) == len(rows) and score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


def test_site_templates_go_and_articles_stay(spark):
    same = "<div>Welcome to our site</div>"
    pages = [(i, "http://a.example/x", f"{same}<p>Page {i} &amp; <b>bo</b>ld", "x") for i in range(LEAST_PAGES)]
    pages += [(100, "http://b.example/", f"<article>{same}</article>", "x"), (101, None, None, "x"), (102, "bad url", "", "x")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, host string")).collect()}
    assert got == {**{i: f"Page {i} & bold" for i in range(LEAST_PAGES)}, 100: "Welcome to our site", 101: "", 102: ""}
    assert Page("<p>a<script>'</p>'</script> b<p class='ad-slot'>buy<p>c").text() == "a b c"


def test_site_templates_go_beside_an_article_in_main(spark):
    notice = "<div class='x1'>Read this first</div>"
    html = "<main>{}<p>Lead {}</p><article><p>Same quote</p><p>Body {}</p><article>Part</article></article></main>"
    pages = [(i, "http://a.example/", html.format(notice, i, i)) for i in range(LEAST_PAGES)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Lead {i} Same quote Body {i} Part" for i in range(LEAST_PAGES)}


def test_article_in_a_form_or_named_wrapper_stays():
    inner = "<nav>Home</nav><div>Side</div><article>Long main text<div class='share'>Like</div></article><div class='comments'><article>A reply much longer than the text</article></div>"
    for wrapper in ("form", "div class='menu-open'", "div class='widget-area'"):
        assert Page(f"<body><{wrapper}>{inner}</{wrapper.split()[0]}></body>").text() == "Long main text"
        assert Page(f"<main>Lead<{wrapper}>{inner}</{wrapper.split()[0]}></main>").text() == "Lead Long main text"
    assert Page("<form><main>Lead<div class='widget-area'>Side<article>Long text</article></div></main></form>").text() == "Lead Long text"
    assert Page("<article class='post comments-open'>Text</article>").text() == "Text"
    assert Page("<p>A post without an article<div class='comments'><article>Reply</article></div>").text() == "A post without an article"
    assert Page("<article>Text</article><form><article>Preview of it</article></form>").text() == "Text"


@pytest.mark.parametrize("most_sent", [1_000_000, 0])
def test_templates_need_different_texts_and_no_share_of_the_site(spark, monkeypatch, most_sent):
    monkeypatch.setattr("skyledger.llm.pages.BROADCAST_HASHES", most_sent)
    copies = [(i, f"http://a.example/{i}", "<p>One text</p><p>in copies</p>") for i in range(2 * LEAST_PAGES)]
    large = [(100 + i, "http://b.example/", f"<p>Page {i}</p>" + "<p>Section notice</p>" * (i < LEAST_PAGES)) for i in range(400)]
    other = [(1000, "http://c.example/", "<p>Section notice</p>")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(copies + large + other, "page_id long, url string, html string")).collect()}
    assert got == {**{r[0]: "One text in copies" for r in copies}, **{100 + i: f"Page {i}" for i in range(400)}, 1000: "Section notice"}


def test_copies_do_not_crowd_rare_keys_out_of_the_secret_scan(spark, monkeypatch):
    # Made-up credentials and order numbers for this test.
    monkeypatch.setattr(secrets, "TRAINING_FINDINGS", 20)
    key = "AKIA" + "Q7" * 8
    texts = [f"order {4963594216513977 + i}" for i in range(60)] + ["password=4000dade4a62e3c1d6 again"] * 300 + [f"use {key} now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in secrets.scan_secrets(docs).collect()}
    assert set(found) == set(range(60, 361)) and found[360] == 1.0
    rows = secrets.with_features(secrets.candidates(docs), secrets.common_words(docs)).withColumn("label", secrets.settled_label())
    sample = secrets.training_sample(rows).collect()
    assert Counter(r["label"] for r in sample) == {0.0: 20, 1.0: 2}
    assert {r["label"]: r["weight"] for r in sample} == {0.0: 3.0, 1.0: 1.0}


def test_secrets_in_addresses_and_of_letters_alone(spark):
    # Made-up credentials and look-alikes for this test.
    letters, issued = "kJhGfdSaQwErTyuIoPlM", "AKIA" + "QZ" * 8
    texts = [
        "see postgres://user:s3cretpw@host/db now",
        "at https://bob:hunter@a.example/x",
        f"use {letters} now",
        f"use {issued} now",
        "call getElementByName or windowEventListener",
        "see http://a.example:8080/x?to=me@b.example",
    ] + [f"order {4963594216513977 + i} of setCustomerAddress{'abcdefgh'[i % 8]}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.scan_secrets(docs)
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, found).collect()}
    assert masked == dict(enumerate(texts)) | {
        0: "see postgres://[secret]@host/db now",
        1: "at https://[secret]@a.example/x",
        2: "use [secret] now",
        3: "use [secret] now",
    }
