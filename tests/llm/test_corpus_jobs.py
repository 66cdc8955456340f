"""Corpus operators on small built tables with null, empty, long, equal and repeated rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vigil.llm import components, decontaminate, exact_dedup, licenses, packing, records, simhash, toxicity, urls
from vigil.llm.tokens import tokenizer_spec

FIELDS = "doc_id long, text string, recipe string, row string"  # names that operators also use themselves
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "té", "ru") for b in ("na", "po", "si", "va", "zé", "X")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [sentence(rng, rng.randrange(1, 60)) for _ in range(60)]
    texts += [texts[3]] * 5 + [None, "", " \n\t", "a  b\n\nc", " ".join(sentence(rng, 40) for _ in range(300))] * 2
    out = [(i, text, "r", "x") for i, text in enumerate(texts)]
    return out + [(None, "no id", "r", None), (None, None, None, None), out[0], out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], FIELDS)


def test_exact_duplicates(docs, rows, none):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    got = exact_dedup.duplicate_groups(docs).collect()
    expected = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, max(known, default=None), len(ids), digest) for i in ids]
    assert sorted([tuple(r)[:3] + (r["text_sha256"],) for r in got], key=str) == sorted(expected, key=str)
    assert sum(r["kept"] for r in got) == len(groups)
    kept = exact_dedup.drop_duplicate_texts(docs)
    assert kept.columns == docs.columns and {(r["text"] or "") for r in kept.collect()} == set(groups)
    assert exact_dedup.duplicate_groups(none).count() == exact_dedup.drop_duplicate_texts(none).count() == 0


def test_chunks_join_up_to_the_text(docs):
    for row in docs.select("text", exact_dedup.chunks(docs["text"]).alias("c")).collect():
        assert "".join(row["c"]) == (row["text"] or "")


def test_near_duplicates_equal_all_pairs(docs, rows, none):
    prints = [simhash.fingerprint(text, 4) for _, text, *_ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 12:
                root[max(find(i), find(j))] = min(find(i), find(j))
    least = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    got = simhash.near_duplicates(docs, 4, 12).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((r[0], least.get(find(i))) for i, r in enumerate(rows)), key=str)
    assert simhash.drop_near_duplicates(none, 4, 4).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_record_files_round_trip(spark, docs, rows, none, tmp_path):
    folder, name = str(tmp_path / "records"), "word_bpe_49k.json"
    manifest = records.write_records(docs, folder, tokenizer_spec(None, name), 1)
    got = sorted(records.read_records(manifest, folder).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in got]
    assert ids == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    expected = sorted((str(i), zlib.crc32(plain_ids(name, text).tobytes())) for i, text, *_ in rows)
    assert sorted((str(r["doc_id"]), r["ids_crc32"]) for r in got) == expected
    start = 0
    for row in got:
        assert row["start"] == start
        start += row["n_tokens"]
    part = got[-1]["part"]
    assert records.read_at(folder, part, sum(r["part"] == part for r in got) - 1)[0] == got[-1]["doc_id"]
    path = tmp_path / "records" / f"part-{part:06d}.records"
    path.write_bytes(path.read_bytes()[:-1] + b"?")  # damaged on purpose for this test
    with pytest.raises(Exception, match="data of a record"):
        records.read_records(manifest, folder).collect()
    empty = records.write_records(none, str(tmp_path / "none"), tokenizer_spec(None, name), 1)
    assert records.read_records(empty, str(tmp_path / "none")).count() == 0


def test_packing_holds_every_token_once(docs, rows, none):
    name = "byte_bpe_50k.json"
    got = packing.pack(docs, tokenizer_spec(None, name), 256).collect()
    sequences, texts = {}, {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        if r["doc_id"] not in (None, 0):  # ids that repeat
            texts.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0
    for doc_id, text, *_ in rows:
        if doc_id:
            assert b"".join(ids for _, ids in sorted(texts[doc_id])) == plain_ids(name, text).tobytes()
    assert sum(r["length"] for r in got) == sum(len(plain_ids(name, text)) for _, text, *_ in rows)
    assert packing.pack(none, tokenizer_spec(None, name)).count() == 0


def test_toxicity_on_held_out_texts(spark, none):
    rng = random.Random(2)
    made = []
    for i in range(1200):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(5, 60))]
        if toxic := i % 8 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumblefool", "grumblefools", "nitwit!"])  # made up
        made.append((i, " ".join(words), int(toxic)))
    texts = spark.createDataFrame([(i, t) for i, t, _ in made] + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x if i % 3 else None) for i, _, x in made], "doc_id long, toxic int")
    model = toxicity.train(texts, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(texts, model).collect()}
    assert len(scores) == 1202 and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i], x) for i, _, x in made if i % 3 == 0]
    assert sum((s >= 0.3) == bool(x) for s, x in unseen) >= 0.98 * len(unseen)
    kept = toxicity.drop_toxic(texts, model, 0.3)
    assert kept.columns == texts.columns and kept.filter("doc_id IS NULL OR doc_id = 5000").count() == 2
    nothing = toxicity.train(none, labels.limit(0))
    assert toxicity.score(texts, nothing).filter("score > 0").count() == 0


def test_benchmark_leaks_and_paraphrases(spark, none):
    rng = random.Random(4)
    vocabulary = [f"{rng.choice(WORDS)}{rng.choice(WORDS)}{i}" for i in range(3000)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, f"{text(20)}. {text(8)}.") for i in range(20)] + [(90, None), (91, ""), (92, "two words")]
    made = [[i, text(rng.randrange(50, 400))] for i in range(200)]
    for i in range(20):
        words = items[i][1].split()
        if i % 2:
            words[4], words[11] = "other", "words"  # a paraphrase made up for this test
        made[i * 3][1] = f"{text(37)} {' '.join(words)} {text(50)}"
    table = spark.createDataFrame([tuple(x) for x in made] + [(None, None), (999, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(table, benchmark).collect()}
    assert found == {(i * 3, i) for i in range(20)}
    clean = decontaminate.drop_contaminated(table, benchmark)
    assert clean.count() == 202 - 20 and clean.columns == table.columns
    assert decontaminate.leaks(none, benchmark).count() == decontaminate.leaks(table, benchmark.limit(0)).count() == 0


def test_licenses(spark, none):
    texts = [(1, "Words.\nReleased under the MIT License\nmore words. Licensed under CC BY-NC 4.0."), (2, None), (2, ""),
             (3, "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted "
                 "provided that the following conditions are met:\n# Redistributions of source code must retain the above "
                 "copyright notice, this list of conditions and the following disclaimer.")]
    got = [(r["doc_id"], r["licenses"], r["sentences"]) for r in licenses.find_licenses(
        spark.createDataFrame(texts, "doc_id long, text string")).collect()]
    assert got == [(1, ["MIT", "CC-BY-NC-4.0"], ["MitNamed", "CcByNc"]), (2, [], []), (2, [], []),
                   (3, [], ["BsdGrant", "BsdSource"])]
    assert licenses.find_licenses(none).count() == 0


def test_urls(spark):
    cases = {None: (None, "allow"), "no scheme.com/": (None, "allow"), "http://A.COM": (None, "allow"),
             "http://A.COM/": ("com/", "allow"), "http://x.example.com/en/1?q=/": ("example.com/en/", "block"),
             "http://b.www.example.com/en/": ("www.example.com/en/", "allow"), "ftp://a.net/es/#x": ("net/es/", "block"),
             "http://notexample.com/en/": ("com/", "allow"), "http://net.org/es/": (None, "allow")}
    table = spark.createDataFrame([(i, url) for i, url in enumerate([*cases, *cases])], "rule int, url string")
    rules = spark.createDataFrame(urls.RULES, urls.RULE_FIELDS)
    got = urls.judge(table, rules).select("row.url", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(u, *v) for u, v in cases.items()] * 2, key=str)
    assert urls.judge(table, rules.limit(0)).filter("verdict = 'allow'").count() == len(cases) * 2
