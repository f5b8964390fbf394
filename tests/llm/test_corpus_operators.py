"""Corpus operators against brute force on small made-up rows.

The texts, among them the insults, are invented for these tests. ``ODD`` holds a null, empty and
blank texts, a long one, and a repeated row; tables also carry columns named like the results."""

import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from tarmac.llm import (decontamination, encoding, licences, near_duplicates, quality, repeated_lines, rules,
                        token_files, toxicity, web_archive)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, kept string, n_lines string"


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ta", "ri", "no", "sel", "mu"]) for _ in range(r.randint(1, 4))) for _ in range(n))


SHARED = "This long line stands in many of the invented documents."
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, prose(3, 30_000)), (904, prose(4)), (904, prose(4))]
TEXTS = [(i, prose(i // 2) + (f" change{i}" if i % 4 == 1 else "") + ("\n  " + SHARED.upper() if i % 3 == 0 else ""))
         for i in range(40)] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sets(size):
    found = {}
    for i, t in TEXTS:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        found[i] = {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    return found


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, empty, size, percent):
    shingles = sets(size)
    group = {i: i for i in shingles}
    for _ in shingles:
        for a in shingles:
            for b in shingles:
                shared = len(shingles[a] & shingles[b])
                if shared and 100 * shared >= percent * len(shingles[a] | shingles[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert len(got) == len(TEXTS)
    assert all((r.component_id, r.n_shingles) == (group[r.doc_id], len(shingles[r.doc_id])) for r in got)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.near_duplicate_groups(empty).collect() == []


def test_a_chain_stays_whole_when_another_group_becomes_the_largest():
    chain = [[1], [1, 2], [3, 4], [3], [2, 4]]
    offsets = np.cumsum([0] + [len(s) for s in chain])
    assert near_duplicates.linked_sets(np.array(sum(chain, []), np.uint64), offsets, 30).tolist() == [0] * 5


def test_chains_in_any_order_stay_whole():
    for seed in range(50):
        order = np.random.default_rng(seed).permutation(40)
        sets = np.concatenate([np.arange(k, k + 10) for k in order]).astype(np.uint64)
        assert not near_duplicates.linked_sets(sets, np.arange(0, 401, 10), 80).any()


def test_blocks_of_a_large_cluster_lose_no_link(spark, monkeypatch):
    rows = [(i, prose(1, 200) + " " + prose(100 + i, i // 4)) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicates.near_duplicate_groups(df, 3, 85).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    assert {tuple(r) for r in near_duplicates.near_duplicate_groups(df, 3, 85).collect()} == whole


def test_repeated_lines(docs, empty):
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    holders = {}
    for i, t in TEXTS:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(i)
    stays = lambda i, line: len(holders.get(key(line), ())) < 5 or max(holders[key(line)]) == i
    want = sorted((i, "\n".join(x for x in (t or "").split("\n") if stays(i, x)), (t or "").count("\n") + 1) for i, t in TEXTS)
    got = repeated_lines.without_repeated_lines(docs)
    assert sorted((r.doc_id, r.text, r.n_lines) for r in got.collect()) == want
    assert got.agg(F.sum("n_dropped")).first()[0] == 13
    assert repeated_lines.without_repeated_lines(empty).collect() == []


def test_columns_of_any_name_pass_through_line_removal(spark):
    rows = [(i, SHARED + f"\nown {i}", "a", "b", "c", "d") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _id string, keep string, id string, row string")
    got = repeated_lines.without_repeated_lines(df)
    assert got.columns == [*df.columns, "n_lines", "n_dropped"]
    assert sorted(tuple(r)[:6] for r in got.collect()) == [(i, f"own {i}", "a", "b", "c", "d") for i in range(4)] + [rows[4]]


def test_rules_policies_and_ablations(spark, empty):
    texts = [None, "", "a b", "x # | y " * 20, "one two three four five six one two three four five 7 8 9 10", "é " * 30 + "\n\n"]
    ledger = rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).persist()
    for r in ledger.collect():
        words = WORD.findall(texts[r.doc_id] or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert {r.doc_id for r in ledger.where(rules.passes("base")).collect()} == set()
    effects = {r.rule: (r.failed, r.failed_alone) for r in rules.ablations(ledger, "base").collect()}
    assert effects == {"few_words": (3, 3), "repeated_passages": (3, 3)}
    assert rules.rule_ledger(empty).collect() == []


def test_encoding_with_merges_across_white_space():
    vocab = {c: i for i, c in enumerate(["a", "b", " ", "\n", "a ", " b", "a b", "a ba ", "bb"])}
    bpe = models.BPE(vocab, [("a", " "), (" ", "b"), ("a ", "b"), ("a b", "a "), ("b", "b")])
    r = random.Random(2)
    texts = ["".join(r.choices("ab \n", [4, 4, 4, lines], k=r.randint(0, 6_000))) for lines in (0, 0.02, 1) for _ in range(8)]
    for splitter in (None, pre_tokenizers.Split("\n", "isolated")):
        tokenizer = Tokenizer(bpe)
        if splitter:
            tokenizer.pre_tokenizer = splitter
        ids, rows = encoding.ChunkEncoder(tokenizer.to_str())(pa.array(texts + texts[::-1]))
        expected = [tokenizer.encode(t).ids for t in texts + texts[::-1]]
        assert [ids[a:b].tolist() for a, b in zip(rows, rows[1:])] == expected


def test_passages_shared_by_documents_are_encoded_once():
    encoder = encoding.ChunkEncoder(encoding.tokenizer_file("word_bpe_49k.json"))
    passage = prose(8, 8_000)
    encoder(pa.array(["One beginning. " + passage]))
    before = len(encoder.keys)
    encoder(pa.array(["Another, longer beginning! " + passage + " And an end."]))
    assert before > 50 and len(encoder.keys) - before <= 4


def test_encoding_is_that_of_the_library(docs, empty):
    extra = ["A" * 5000 + "ab1!" * 900, "it's  'tis\r\n\n x.", "<|endoftext|> a, b", "　 　z", "don't'" * 400]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = encoding.tokenizer_file(name)
        tokenizer = Tokenizer.from_str(definition)
        df = docs.unionByName(docs.sparkSession.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)],
                                                                "doc_id long, text string"), allowMissingColumns=True)
        texts = dict(TEXTS) | {1000 + i: t for i, t in enumerate(extra)}
        for r in encoding.encode_documents(df, definition).collect():
            ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
            assert (r.ids, r.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))
    assert encoding.encode_documents(empty, definition).collect() == []


@pytest.mark.parametrize("rows_per_file", [0, 2])
def test_token_files_read_back(spark, docs, empty, tmp_path, rows_per_file):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", rows_per_file)
    definition = encoding.tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, definition, f"{tmp_path}/t")
    tokenizer, start = Tokenizer.from_str(definition), 0
    for r, (i, t) in zip(token_files.token_index(spark, f"{tmp_path}/t").orderBy("start").collect(), sorted(TEXTS, key=lambda d: d[0])):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, definition, f"{tmp_path}/e")
    assert token_files.token_index(spark, f"{tmp_path}/e").collect() == []
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_part_files_are_in_numeric_order(spark):
    names = spark.createDataFrame([("part-100000-x.orc",), ("part-99999-x.orc",), ("part-00007-x.orc",)], "name string")
    assert [r.name[5:11] for r in names.orderBy(token_files.file_number("name")).collect()] == ["00007-", "99999-", "100000"]


def test_archives_store_equal_pages_once(spark, tmp_path):
    pages = [(3, "u", "<p>é</p>\r\n\r\nWARC/1.1"), (1, None, "<p>é</p>\r\n\r\nWARC/1.1"), (2, "v\nw", None), (5, "x", "last")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archives(df, f"{tmp_path}/w", min_revisit_bytes=1)
    records = web_archive.read_archives(spark, f"{tmp_path}/w")
    got = {r.record_id: (r.record_type, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode()) for r in records.collect()}
    assert got == {"<urn:page:1>": ("response", 21, pages[0][2]), "<urn:page:3>": ("revisit", 21, None),
                   "<urn:page:2>": ("response", 0, ""),
                   "<urn:page:5>": ("response", 4, "last")}
    revisits = records.where("record_type = 'revisit'")
    assert [r.refers_to for r in revisits.collect()] == ["<urn:page:1>"]
    web_archive.write_archives(df.limit(0), f"{tmp_path}/none")
    assert web_archive.read_archives(spark, f"{tmp_path}/none").collect() == []


def test_benchmark_passages_are_found(spark, docs, empty):
    items = spark.createDataFrame([(1, prose(70, 40)), (2, prose(71, 25)), (3, None), (4, "too short")], "item_id long, text string")
    changed = prose(70, 40).split()
    changed[1] = "other"
    rows = [(1, prose(80) + " " + prose(70, 40).upper() + ", " + prose(81)), (2, " ".join(changed)), (3, prose(82)),
            (4, " ".join(prose(71, 25).split()[:12])), (5, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(df, items).collect()}
    assert set(got) == {(1, 1), (2, 1)} and got[1, 1] == 1.0 and 0.8 <= got[2, 1] < 1
    assert decontamination.benchmark_matches(docs, items).collect() == []
    assert decontamination.benchmark_matches(empty, items).collect() == []
    assert decontamination.benchmark_matches(df, items.limit(0)).collect() == []


def test_documents_shorter_than_a_benchmark_item_are_compared(spark):
    words = prose(70, 34).split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    df = spark.createDataFrame([(n, " ".join(words[:n])) for n in (20, 27, 28, 33, 34)], "doc_id long, text string")
    got = {r.doc_id: (r.similarity, r.n_shingles) for r in decontamination.benchmark_matches(df, items).collect()}
    assert got == {n: (pytest.approx((n - 4) / 30), n - 4) for n in (28, 33, 34)}


def test_licence_texts_in_other_spellings(spark, empty):
    mit = next(t for name, t in licences.KNOWN_LICENCES if name == "MIT" and len(t) > 500)
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + mit.replace(". ", ".\n").lower()), (2, "prose\nReleased under the MIT Licence!\nmore"),
            (3, "Released under the MIT License, or not."), (4, None), (5, "")]
    got = licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(1, "MIT"), (2, "MIT")}
    assert {r.part for r in got if r.doc_id == 1} >= {"document"} and licences.licence_scan(empty).collect() == []


def test_padded_notices_are_found_by_a_hash_join(spark):
    notice = "Released under the MIT License."
    df = spark.createDataFrame([(1, notice + " " * 90_000), (2, "\n" * 90_000 + notice), (3, notice + " or not" * 20_000)], "doc_id long, text string")
    found = licences.licence_scan(df)
    assert {(r.doc_id, r.licence) for r in found.collect()} == {(1, "MIT"), (2, "MIT")}
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_wrapped_licences_are_found_inside_files(spark):
    mit, isc = (next(t for name, t in licences.KNOWN_LICENCES if name == n and len(t) > 500) for n in ("MIT", "ISC"))
    mit = "\n\n".join(textwrap.fill(t, 78) for t in re.split(r"(?<=conditions:) |(?<=Software\.) (?=THE)", mit))
    isc = textwrap.fill(isc, 75).replace("above\ncopyright", "above copyright").replace("above copyright", "above\ncopyright")
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Someone\n\n" + mit), (2, "ISC License\n\nCopyright 2020 Someone\n\n" + isc),
            (3, "/*\n" + re.sub("(?m)^", " * ", mit) + "\n */\nint main() {}"), (4, mit + " Or not."), (5, mit[:-200])]
    got = licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).where("part = 'lines'").collect()
    assert {(r.doc_id, r.licence, r.position) for r in got} == {(1, "MIT", 4), (2, "ISC", 4), (3, "MIT", 1)}


def test_common_licences_are_known(spark):
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    texts = {name: max((t for n, t in licences.KNOWN_LICENCES if n == name), key=len, default="") for name in names}
    rows = [(i, "Title\n\n" + re.sub("(?m)^ +", "", texts[name]) + "\nmore") for i, name in enumerate(names)]
    got = licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).where("part = 'lines'").collect()
    assert {(r.doc_id, r.licence) for r in got} >= set(enumerate(names))


def test_toxicity_is_learnt_from_examples_and_unlabelled_text(spark, empty):
    rows = [(i, prose(i, 40) + (" you blorgface" if i % 5 == 0 else "")) for i in range(400)]
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, text string, toxic string, found string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(df.where("doc_id < 200"), labels)
    got = toxicity.toxicity_scores(df, model).where("doc_id >= 200").collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in got) >= 190
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len({r.score for r in toxicity.toxicity_scores(odd, model).collect()}) == 1
    assert toxicity.toxicity_scores(empty, model).collect() == []
    assert toxicity.fit(df, labels.limit(0))["bias"] == -np.inf


def test_quality_model_rejects_unlikely_text(spark, empty):
    rows = [(i, prose(i), "en") for i in range(300)] + [(i, "@@ ZZ## " * 20, None) for i in range(300, 310)] + [(400, None, "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.quality_verdicts(df, labels).where("kept").collect()}
    assert len(kept & set(range(300))) >= 290 and not kept & set(range(300, 401))
    assert quality.quality_verdicts(empty, labels).collect() == []
    assert quality.quality_verdicts(df, labels.limit(0)).where("kept").count() == 310


def test_a_rare_language_has_its_own_limit(spark):
    rows = [(i, prose(i), "en") for i in range(300)] + [(i, "@@ ZZ## " * 20, "rare") for i in (300, 301)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(301)], "doc_id long, quality int")
    kept = quality.quality_verdicts(df, labels).where("kept and lang = 'rare'").collect()
    assert {r.doc_id for r in kept} == {300, 301}


def test_stages_return_the_columns_of_documents(spark, tmp_path):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in TEXTS]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(5))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, df, str(tmp_path)).columns == df.columns, name
    left = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left and 10 not in left and 900 not in left
