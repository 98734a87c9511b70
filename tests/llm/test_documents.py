"""Text operators against plain versions of themselves, on small rows that include odd ones."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.llm import licenses, packing, prefix_tree, repeated_passages, similar_documents, toxicity
from creditflow.llm.fm_index import WordIndex
from creditflow.llm.sentence_pieces import decode_documents, encode_documents
from creditflow.llm.token_store import read_token_store, write_token_store
from creditflow.llm.scratch import scratch_path

SCHEMA = "doc_id long, text string, n_words int, component_id string, score double"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near and exact copies, shared passages, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    passage, texts = [word() for _ in range(70)], []
    for i in range(60):
        own = [word() for _ in range(rng.randint(1, 300))]
        at = rng.randint(0, len(own))
        texts.append(" ".join(own[:at] + (passage if i % 3 == 0 else []) + own[at:]))
    for i in range(40):
        copy = rng.choice(texts[:20]).split()
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append("  ".join(copy))
    texts += [None, "", " \n\t", "one", "ONE", "a b c d", "a b c d e", "a " * 300, "é„ü“ 梦\x0b梦  x", "<|endoftext|> </s>", "a  <|endoftext|>  b,<|endoftext|>c"]
    texts += [texts[0], texts[0], "long " + " ".join(word() for _ in range(30_000))]
    return [(3 * i - 7, t, 1, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def split(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_similar_documents_equal_all_pairs(docs, rows):
    lower = bytes(range(256)).lower()
    sets = {}
    for doc, text, *_ in rows:
        w = split(text)
        w = [x.translate(lower) for x in w]
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b], group[group[a]])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents.similar_documents(docs).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}
    assert len(set(group.values())) < len(group) - 20


def test_prefix_tree_finds_all_similar_sets():
    rng = np.random.default_rng(0)
    for _ in range(40):
        base = rng.integers(0, 60, 30)
        sets = [np.unique(np.concatenate([base[rng.random(30) < 0.8], rng.integers(0, 60, 3)])).astype(np.uint64) for _ in range(15)]
        tree = prefix_tree.PrefixTree(70)
        for i, s in enumerate(sets):
            near = {j for j in range(i) if 100 * len(np.intersect1d(s, sets[j])) >= 70 * len(np.union1d(s, sets[j]))}
            assert set(tree.similar(s, lambda _: False)) == near
            tree.add(s, i)


@pytest.mark.parametrize("stretches", [1500, 2])
def test_repeated_passages_equal_a_dictionary_of_windows(docs, rows, monkeypatch, stretches):
    monkeypatch.setattr(repeated_passages, "SHARD_STRETCHES", stretches)
    texts, first = {r[0]: split(r[1]) for r in rows}, {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - 49):
            first.setdefault(tuple(texts[doc][i : i + 50]), doc)
    expected = {}
    for doc, w in texts.items():
        removed = set()
        for i in range(len(w) - 49):
            if first[tuple(w[i : i + 50])] < doc:
                removed |= set(range(i, i + 50))
        expected[doc] = (len(w), len(removed), b" ".join(x for i, x in enumerate(w) if i not in removed).decode())
    got = repeated_passages.remove_repeated_passages(docs, carry=True).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == expected
    assert all(r["document"]["component_id"] == "x" for r in got) and sum(e[1] > 0 for e in expected.values()) > 20


def test_word_index_finds_windows_of_earlier_documents():
    rng = np.random.default_rng(1)
    for _ in range(150):
        width, kinds = int(rng.integers(1, 6)), int(rng.integers(1, 5))
        texts = [rng.integers(0, kinds, rng.integers(width, 18)).tolist() for _ in range(rng.integers(1, 12))]
        owners, first = rng.integers(0, 8, len(texts)), {}
        for t, o in zip(texts, owners):
            for i in range(len(t) - width + 1):
                first[tuple(t[i : i + width])] = min(first.get(tuple(t[i : i + width]), 99), o)
        index = WordIndex(np.array(sum(texts, [])), np.cumsum([0] + [len(t) for t in texts]), owners)
        expected = {
            (n, i) for n, t in enumerate(texts) for i in range(len(t) - width + 1) if first[tuple(t[i : i + width])] < owners[n]
        }
        assert set(zip(*(x.tolist() for x in index.repeated(width)))) == expected


def encoded(name, rows, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer(name))
    return {r[0]: np.array(t.encode(r[1] or "", add_special_tokens=False).ids + [end], "<u4") for r in rows}


def test_packing_holds_every_token_once_in_few_sequences(docs, rows):
    ids = encoded("byte_bpe_50k.json", rows, 0)
    pieces = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=128).toPandas()
    for doc, own in pieces.groupby("doc_id"):
        own = own.sort_values("piece")
        assert b"".join(own.token_ids) == ids[doc].tobytes() and list(own.start) == list(own.length.cumsum() - own.length)
        assert (own.length[1:] == 128).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 128
    assert pieces.doc_id.nunique() == len(rows)
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 128) + 3


def test_best_fit_on_counts_equals_best_fit_piece_by_piece():
    rng = random.Random(0)
    for _ in range(150):
        capacity = rng.choice([5, 16, 100])
        lengths = {n: rng.randint(1, 30) for n in rng.sample(range(1, capacity + 1), rng.randint(1, 5))}
        rooms = []
        for n in sorted(lengths, reverse=True):
            for _ in range(lengths[n]):
                fits = [i for i, r in enumerate(rooms) if r >= n]
                if fits:
                    rooms[min(fits, key=lambda i: rooms[i])] -= n
                else:
                    rooms.append(capacity - n)
        runs = packing.best_fit_decreasing(lengths, capacity)
        assert max(first + count for _, _, count, first, _ in runs) == len(rooms)
        assert collections.Counter({n: sum(r[2] for r in runs if r[0] == n) for n in lengths}) == lengths


def test_token_store_by_scan_and_by_key(spark, docs, rows):
    path, ids = scratch_path(spark, "store"), encoded("word_bpe_49k.json", rows, 2)
    again = docs.unionByName(docs.where("doc_id = 2")).unionByName(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    write_token_store(again, path, tokenizer("word_bpe_49k.json"), end_id=2, shard_ids=2000)
    start, got = 0, sorted(read_token_store(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None] + sorted([*ids, 2])
    for r in got:
        own = ids[2 if r["doc_id"] is None else r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["token_ids"]) == (start, len(own), own.tobytes())
        start += len(own)
    found = read_token_store(spark, path, keys=[2, 5, 6, 10**12]).collect()
    assert sorted((r["doc_id"], zlib.crc32(r["token_ids"])) for r in found) == sorted((k, zlib.crc32(ids[k].tobytes())) for k in (2, 2, 5))


def test_sentence_pieces_equal_the_library_and_come_back(docs, rows):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    done = decode_documents(encode_documents(docs, tokenizer("piece_bpe_32k.model")), tokenizer("piece_bpe_32k.model"))
    for r in done.collect():
        text = next(t for d, t, *_ in rows if d == r["doc_id"]) or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == model.encode(text) and r["text"] == text


def test_toxicity_finds_insults_on_held_out_texts(spark):
    # Made-up texts; "zork" words stand for insults.
    rng = random.Random(5)
    plain = [f"w{i}" for i in range(400)]
    def text(toxic):
        w = rng.choices(plain, k=rng.randint(20, 80))
        for _ in range(3 if toxic else 0):
            w.insert(rng.randrange(len(w)), "Zork" + rng.choice(["a", "en", "ish"]))
        return " ".join(w)
    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    labels = docs.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 400"))
    got = toxicity.score_toxicity(docs.unionByName(spark.createDataFrame([(-1, None, None), (-2, "", None)], docs.schema)), model)
    got = {r["doc_id"]: r for r in got.collect()}
    assert all((got[i]["score"] >= 0.5) == toxic for i, _, toxic in rows if i >= 400)
    assert got[-1]["score"] == got[-2]["score"] < 0.5
    span = got[400]["toxic_spans"][0]
    assert rows[400][1][span["start"] : span["start"] + span["length"]].lower().startswith("zork")


def test_licences_match_in_other_spelling(spark):
    mit = next(t for n, t in licenses.KNOWN_LICENSES if n == "MIT")
    texts = ["Copyright (c) 2020 Jane\n\n" + mit.upper().replace(",", " ;"), mit + " more", None, "", "Copyright 2020 A",
             "intro\nReleased under the MIT Licence!\nLicensed under CC BY 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["license"], r["notices"]) for r in licenses.document_licenses(docs, licenses.known_license_digests(spark)).collect()}
    assert got == {0: ("MIT", []), 1: (None, []), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, ["CC-BY-4.0", "MIT"])}


def test_a_licence_under_a_name_without_a_year_is_found(spark):
    mit = next(t for n, t in licenses.KNOWN_LICENSES if n == "MIT")
    heads = ["Copyright Jane Doe", "copyright: The Example Authors", "Copyright holders"]
    docs = spark.createDataFrame([(i, f"{head}\n{mit}") for i, head in enumerate(heads)], "doc_id long, text string")
    found = licenses.document_licenses(docs, licenses.known_license_digests(spark)).collect()
    assert {r["doc_id"]: r["license"] for r in found} == {0: "MIT", 1: "MIT", 2: None}


def test_whole_texts_of_long_licences_are_found(spark):
    whole = dict(licenses.whole_licenses())
    wanted = {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Unlicense"}
    assert wanted <= whole.keys()
    texts = [(name, "\n".join(line.strip() for line in text.upper().splitlines())) for name, text in whole.items()]
    texts += [
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Jane\nAll rights reserved.\n\n" + whole["BSD-3-Clause"]),
        ("GPL-3.0", whole["GPL-3.0"].split("How to Apply These Terms")[0]),
        (None, whole["Apache-2.0"] + "and more"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = licenses.document_licenses(docs, licenses.known_license_digests(spark)).collect()
    assert {r["doc_id"]: r["license"] for r in found} == {i: name for i, (name, _) in enumerate(texts)}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = scratch_path(spark, "store")
    write_token_store(none, path, tokenizer("word_bpe_49k.json"), end_id=2)
    for result in (
        similar_documents.similar_documents(none),
        repeated_passages.remove_repeated_passages(none),
        packing.pack_documents(none, tokenizer("byte_bpe_50k.json")),
        read_token_store(spark, path),
        encode_documents(none, tokenizer("piece_bpe_32k.model")),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))),
        licenses.document_licenses(none, licenses.known_license_digests(spark)),
    ):
        assert result.collect() == []
