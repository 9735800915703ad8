"""Searches and the filter audit against brute force; all rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from actseq.llm import balltrees, filteraudit, lexical, queries
from actseq.session import new_run_folder

DOCUMENTS = "doc_id long, text string, lang string, score long, term long, mask int"


def _texts(seed: int, rows: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 4))) for _ in range(60)]
    common = [w for i, w in enumerate(words) for _ in range(60 // (i + 1))]
    made = [" ".join(rng.choices(common, k=rng.choice([0, 3, 30, 120, 400]))) for _ in range(rows)]
    made[5] = made[6] = made[7].upper() + " A$ B" if made[7] else "A$ B"
    return [*made, None, "", "...", made[3], made[3], "x\x00y\x1cz \x85 q", "WORD " * 3000]


@pytest.mark.parametrize(("shard", "block"), [(1 << 19, 1 << 16), (1500, 60)])
def test_largest_products_equal_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(balltrees, "SHARD", shard)
    monkeypatch.setattr(balltrees, "BLOCK", block)
    monkeypatch.setattr(balltrees, "LEAF", 8)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) + 9 * (i % 3)]) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 700)]  # many equal vectors
    rows += [(700, [0.0] * 6), (710, [1.0, 2.0]), (711, [3.0, -1.0]), (None, rows[1][1]), rows[10]]
    odd = [(720, None), (730, [1.0, None]), (740, [float("nan")] * 6), (750, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows + odd], "vec_id long, embedding array<double>, query int, shard int")
    found = balltrees.largest_products(table, F.col("vec_id") % 10 == 0, k=4)
    want = []
    for vec_id, vector in rows:
        if vec_id is not None and vec_id % 10 == 0:
            scores = [(-float(np.dot(vector, v)), i is None, i or 0, i) for i, v in rows if i != vec_id and len(v) == len(vector)]
            want += [(vec_id, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:4], 1)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert balltrees.largest_products(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert balltrees.largest_products(table, F.lit(False)).count() == 0


def test_a_tree_leaves_out_distant_balls():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(500, 8)) * 0.01 + 10 * i for i in range(8)])
    order, centres, radii = balltrees.grow(vectors)
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            read.extend([at] * isinstance(at, slice))
            return super().__getitem__(at)

    tree = vectors[order].view(Watched), centres, radii
    found = balltrees.search(tree, np.arange(len(order)), vectors[-1:], np.array([-1]), np.array([-np.inf]), 3)
    assert sorted(order[found[1]]) == sorted(np.argsort(-(vectors @ vectors[-1]))[:3])
    assert 0 < len(read) <= 10 and len(centres) == 127


def _ranked(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})

    def terms(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    held = [(doc, Counter(terms(text))) for doc, text in documents]
    total, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            size, score = 75 + 25 * counts.total() * total // length, 0
            for term in terms(text):
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for _, c in held) + 1)))
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * size))
            scores += [(-score, doc is None, doc or 0, doc)] if score else []
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize(("segment", "postings", "block"), [(2_000_000, 128, 256), (3000, 4, 3)])
def test_best_documents_equal_brute_force(spark, monkeypatch, segment, postings, block):
    for name, value in {"SEGMENT": segment, "POSTINGS": postings, "BLOCK": block}.items():
        monkeypatch.setattr(lexical, name, value)
    texts = _texts(3, 300)
    documents = [*enumerate(texts), (None, texts[8]), (None, "only here"), (4, texts[4])]
    items = [(i, t) for i, t in enumerate(_texts(3, 12)) if i != 9] + [(None, "only here"), (1, None), (2, "nowhere-found")]
    docs = spark.createDataFrame([(*d, "x", 1, 1, 1) for d in documents], DOCUMENTS)
    asked = spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, query long")
    index = lexical.build_index(docs)
    found = sorted(map(tuple, lexical.best_documents(index, asked, k=5).collect()), key=repr)
    assert found == _ranked(documents, items, 5)
    assert lexical.best_documents(index, asked.limit(0)).count() == 0
    assert lexical.best_documents(lexical.build_index(docs.limit(0)), asked).count() == 0


def test_blocks_that_cannot_matter_stay_packed(spark, monkeypatch):
    texts = ["rare " * 9 + "common"] * 20 + [f"common filler{i} " + "pad " * 30 for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    row = lexical.build_index(docs).toArrow().combine_chunks().to_batches()[0]
    segment, read = lexical.Segment(row, len(texts), row.column("all_terms")[0].as_py()), []
    postings = segment.postings
    monkeypatch.setattr(segment, "postings", lambda blocks: read.extend(blocks) or postings(blocks))
    [(_, asked)] = lexical.terms_of(pa.array(["rare common"]))
    order = np.argsort(asked)
    found, _ = segment.best(asked[order], np.array([5000, 10])[order], 20)
    assert found.tolist() == list(range(20))
    common = np.searchsorted(segment.terms, asked[1])
    assert len(read) <= 3 < np.diff(segment.arrays["lists"])[common]


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**55 + 3])
    data, starts = lexical.packed(values)
    assert lexical.unpacked(data).tolist() == values.tolist() and starts.tolist() == [0, 1, 2, 3, 5, 7, 10, 15]
    assert lexical.unpacked(lexical.packed(values[:0])[0]).tolist() == []


def _interactions(documents: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    first: dict[str, int] = {}
    for doc, text, _ in documents:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    parts = defaultdict(list)
    for doc, text, lang in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc is not None and first[text] < doc,
        }
        parts[lang or ""].append(({f for f, failed in fails.items() if failed}, *labels.get(doc, (0, 0))))
    found = []
    for part, rows in parts.items():
        steps, removals = [], Counter()
        for order in itertools.permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = set(order[: step - 1])
                removed = [r for r in rows if name in r[0] and not r[0] & before]
                redundant = sum(name in r[0] and bool(r[0] & before) for r in rows)
                kept = sum(not r[0] & {*before, name} for r in rows)
                removals[name] += len(removed)
                counts = kept, len(removed), redundant, sum(r[0] == {name} for r in rows)
                steps.append((name, (part, "".join(order), step, *counts, sum(r[1] for r in removed), sum(r[2] for r in removed))))
        found += [(*row, removals[name]) for name, row in steps]
    return sorted(found)


@pytest.mark.parametrize("most", [1 << 29, 64])
def test_filter_interactions_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(filteraudit, "MOST", most)  # 64 counters make nearly every text look repeated
    monkeypatch.setattr(filteraudit, "SLICE", 256)
    documents = [(i, t, ["xx", "yy", None][i % 3]) for i, t in enumerate(_texts(5, 80))]
    documents += [documents[20], (None, documents[8][1], "xx"), (None, None, None), (500, documents[20][1], "")]
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, 90, 2)}
    root = new_run_folder(spark, "test-audit")
    docs = spark.createDataFrame([(*d, 1, 1, 1) for d in documents], DOCUMENTS)
    docs.write.parquet(f"{root}/documents.parquet")
    rows = [(i, q, int(t)) for i, (q, t) in labels.items()] + [(0, 0, 1), (1000, 1, 1), (None, 1, 1)]
    labelled = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    labelled.write.parquet(f"{root}/labels.parquet")
    found = queries.corpus_filter_interactions(spark, root).collect()
    assert sorted(map(tuple, found)) == _interactions(documents, labels)
    assert filteraudit.filter_interactions(docs.limit(0), {"A": F.lit(True)}, "E", labelled).count() == 0


def test_only_possible_repeats_are_shuffled(spark):
    texts = [f"text {i}" for i in range(3000)] + ["again"] * 50
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    suspects = [r.text for r in docs.where(filteraudit.perhaps_repeated(docs, F.col("text"))).collect()]
    assert suspects.count("again") == 50 and len(suspects) < 300
