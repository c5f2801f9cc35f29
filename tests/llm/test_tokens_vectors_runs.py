"""Token counts, whitening and periodic runs against the tokenizer, plain numpy and brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.periodic import collapse_runs, describe_runs
from skyledger.llm.token_counts import count_tokens, run_count_tokens
from skyledger.llm.whitening import fit_whitening, refine_eigenvectors, run_whiten_embeddings, usable, whiten

SCHEMA = "doc_id long, text string, n_tokens string, runs string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "mine", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_tokenizers(spark, tokenizer):
    rng = random.Random(4)
    letters = [*map(chr, range(1, 0x250)), *" 　​漢字🙂𝄞́  \n\n\t''"]
    texts = [None, "", " ", "a" * 30_000, "it's 12<|endoftext|>\n <|endoftext|>", "same", "same", "long text,\n" * 250_000]
    texts += ["".join(rng.choices(letters if i % 2 else "ab es'1 \n", k=rng.randrange(30))) for i in range(600)]
    got = {r["doc_id"]: r for r in count_tokens(documents(spark, texts), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i]["n_tokens"] == len(tokenizer.encode(text or "", add_special_tokens=False).ids), repr(text)[:50]
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_documents_over_the_limit(spark, tokenizer, tmp_path):
    documents(spark, ["a b " * 512, "a b " * 512 + "c", None]).write.parquet(f"{tmp_path}/documents.parquet")
    got = run_count_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    sizes = [len(tokenizer.encode(t).ids) for t in ("a b " * 512, "a b " * 512 + "c", "")]
    assert [(r["n_tokens"], r["over_limit"]) for r in got] == [(n, n > 1024) for n in sizes]


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 30), np.repeat([3.0, 2.0, 0.0], 10), np.exp(-np.arange(30.0)), np.full(30, 5.0),
    np.concatenate([[7, 7 * (1 - 1e-12), 7 * (1 - 1e-9)], np.linspace(1, 2, 27)]),
])
def test_eigenvectors_are_exact_to_double_precision(values):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(30, 30)))[0]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, x = refine_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * 9
    assert np.abs(a @ x - x * found).max() < 1e-14 * 9 and np.abs(x.T @ x - np.eye(30)).max() < 1e-14


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")


def test_whitened_vectors_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5]
    rows = [(i, [float(c) for c in v], "mine") for i, v in enumerate(x)]
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows += [(500 + i, v, None) for i, v in enumerate(odd)] + [(i, rows[0][1], None) for i in range(600, 900)]
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = run_whiten_embeddings(spark, str(tmp_path)).collect()

    data = np.floor(x.astype(np.float32).astype(float) * 256)
    centred = data - data.mean(axis=0)
    values, q = np.linalg.eigh(centred.T @ centred / 300)
    expected = centred @ q[:, :-5:-1] / np.sqrt(values[:-5:-1])
    whitened = {(r["vec_id"], r["component"]): r["whitened"] for r in got}
    assert len(got) == len(whitened) == 600 * 4
    for c in range(4):
        mine = np.array([whitened[i, c + 1] for i in range(300)])
        assert min(np.abs(mine - expected[:, c]).max(), np.abs(mine + expected[:, c]).max()) < 1e-10
        assert {whitened[i, c + 1] for i in range(600, 900)} == {whitened[0, c + 1]}
    sums = data.sum(axis=0)
    assert {r["n"] for r in got} == {300} and max(r["identity_error"] for r in got) < 1e-10
    for r in got:
        v = data[r["vec_id"] if r["vec_id"] < 300 else 0]
        assert r["deviation"] == sum((300 * int(a) - int(b)) ** 2 for a, b in zip(v, sums))
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12


def test_whitening_without_variance_or_rows(spark, tmp_path):
    same = usable(vectors(spark, [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (None, [1.0, 2.0], None)]))
    assert [r["whitened"] for r in whiten(same, fit_whitening(same)).collect()] == [[None, None]] * 3
    line = usable(vectors(spark, [(1, [1.0, 1.0], None), (2, [3.0, 3.0], None)]))
    assert {tuple(None if c is None else round(abs(c), 9) for c in r["whitened"]) for r in whiten(line, fit_whitening(line)).collect()} == {(1.0, None)}
    vectors(spark, [(1, None, None)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert run_whiten_embeddings(spark, str(tmp_path)).isEmpty()


def brute_runs(words):
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            primitive = all(any(words[x] != words[x + r] for x in range(i, i + length - r)) for r in range(1, q))
            if j > i and length >= max(6, 4 * q) and primitive:
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a a a a a", "a a a a a a", "A a A a A a A a", "é " * 6, "x x " * 7]
    for _ in range(800):
        text = "".join(
            (rng.choice("abBé") + rng.choice([" ", "  ", "\n", "\t\r"])) * rng.choice([1, 1, 7])
            if rng.random() < 0.3 else "".join(rng.choice("abcé") + " " for _ in range(rng.randrange(1, 6))) * rng.randrange(1, 9)
            for _ in range(rng.randrange(5))
        )
        texts.append(text[: rng.randrange(len(text) + 1)])
    got = {r["doc_id"]: r for r in collapse_runs(documents(spark, texts).repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs, text
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_long_texts_and_the_longest_run(spark):
    long = " ".join(map(str, range(300_000))) + " again and" * 100_000
    texts = [long, "a " * 6 + "b " + "c " * 6, "a b", None]
    got = {r["doc_id"]: r for r in describe_runs(documents(spark, texts)).collect()}
    assert [got[0][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [1, 300_000, 200_000, 2, 100_000_000]
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 6, 1, 6000]
    assert [got[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    assert got[3]["runs_sha256"] == got[3]["collapsed_sha256"] == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
    assert collapse_runs(documents(spark, texts).limit(0)).isEmpty() and describe_runs(documents(spark, [])).isEmpty()
