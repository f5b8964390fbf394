import os
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.text import tokens
from tarmac.operators import sketches, words
from tarmac.plans import text

LINES = ["map Map map, note", "", "  open\tpage  quit map", "zebra 42 Quit", "map Map map, note", "no no no no"]
EXPECTED = [("42", 1), ("Map", 2), ("Quit", 1), ("map", 3), ("map,", 2), ("no", 2), ("note", 2),
            ("no no", 1), ("open", 1), ("page", 1), ("quit", 1), ("zebra", 1)]


def _lines(spark, lines=LINES):
    rows = [(i, f"f{i % 2}.txt", "a" if i % 3 else None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, source string, line string")


def test_word_count_exact_tokens(spark):
    counts = words.count_words(words.tokenize(_lines(spark)))
    assert sorted(tuple(r) for r in counts.collect()) == sorted(EXPECTED)


def test_filtered_counts_and_buckets(spark):
    kept = words.count_words(words.keep_initials(words.tokenize(_lines(spark))))
    got = {r.word for r in kept.collect()}
    assert got == {w for w, _ in EXPECTED} - {"42", "zebra"}
    sizes = Counter(r.bucket for r in words.with_bucket(kept).collect())
    assert [sizes[b] for b in range(5)] == [3, 3, 1, 1, 2]


def test_per_line_tallies_merge_to_totals(spark):
    lines = _lines(spark)
    per_line = words.count_words(words.tokenize(lines, keep=["line_id"]), by=["line_id"])
    last = {r.word: r["count"] for r in per_line.where("line_id = 5").collect()}
    assert last == {"no": 2, "no no": 1}
    merged = words.merge_counts(per_line)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(EXPECTED)


SEPARATORS = " \t\n\r\f"
alphabet = st.sampled_from(list(SEPARATORS) + ["a", "B", " ", "​", "é", ",", "😀", "\u000b", "ﬁ"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=alphabet, max_size=30), min_size=1, max_size=8))
def test_tokens_match_separator_runs(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.t for r in df.select(tokens("line").alias("t")).collect()]
    assert got == [re.findall(r"[^ \t\n\r\f]+", x) for x in lines]


def _write_corpus(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "one.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines[:3]) + "\n")
    with open(os.path.join(folder, "two.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines[3:]) + "\n")


def test_word_count_files_writes_sorted_and_refuses_existing(spark, scratch):
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write_corpus(folder, LINES)
    result = text.word_count_files(spark, folder, out)
    assert sorted(tuple(r) for r in result.collect()) == sorted(EXPECTED)
    written = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), "rb") as f:
                written += f.read().decode("utf-8").splitlines()
    keys = [w.split("\t")[0].encode("utf-8") for w in written]
    assert keys == sorted(keys) and len(keys) == len(EXPECTED)
    with pytest.raises(Exception):
        text.word_count_files(spark, folder, out)


def test_line_listing_keeps_repeats_in_byte_order(spark, scratch):
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write_corpus(folder, LINES)
    listing = text.line_listing_files(spark, folder, out)
    assert sorted(r.line for r in listing.collect()) == sorted(LINES)
    written = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), "rb") as f:
                written += f.read().split(b"\n")[:-1]
    assert all(w.endswith(b"\t1") for w in written)
    assert [w[:-2] for w in written] == sorted(x.encode("utf-8") for x in LINES)


def test_bucketed_job_writes_one_sorted_file_per_bucket(spark, small, scratch):
    out = os.path.join(scratch, "job")
    result = text.bucketed_word_count(spark, small, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("bucket="))
    assert folders == sorted(f"bucket={b}" for b in {r.bucket for r in result.collect()})
    for d in folders:
        parts = [p for p in os.listdir(os.path.join(out, d)) if p.startswith("part-")]
        assert len(parts) == 1
        keys = [x.split(b"\t")[0] for x in open(os.path.join(out, d, parts[0]), "rb").read().splitlines()]
        assert keys and keys == sorted(keys)


def test_frequent_items_bounds(spark):
    # Made-up token stream: a few heavy words and a long tail, spread over partitions.
    items = (["hot"] * 3000 + ["warm"] * 60 + ["mild"] * 12 + [f"w{i}" for i in range(20000)]
             + ["w1"] * 5)
    df = spark.createDataFrame([(x,) for x in items], "word string").repartition(7)
    total, exact = len(items), Counter(items)
    got = {r.word: r.est_count for r in sketches.frequent_items(df, "word", 0.001, 0.0005).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - 0.0005 * total <= est <= exact[w] + 0.0005 * total


def test_approx_distinct_words_within_bound(spark, small):
    row = text.approx_distinct_words(spark, small).first()
    exact = text.corpus_token_stats(spark, small).first()
    assert row.tokens == exact.tokens
    assert abs(row.distinct_estimate - exact.distinct_words) <= 0.03 * exact.distinct_words


def test_top_words_order(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("C", 3), ("z", 9), ("y", 1)], "word string, count long")
    got = [tuple(r) for r in words.top_words(counts, 3).collect()]
    assert got == [(1, "z", 9), (2, "C", 3), (3, "a", 3)]


def test_corpus_stats_on_empty_input(spark):
    lines = _lines(spark, ["", "   ", "\t"])
    tokless = lines.where(F.size(tokens("line")) == 0).count()
    assert tokless == 3


def test_frequent_words_on_corpus_against_exact_counts(spark, small):
    exact = {r.word: r["count"] for r in words.count_words(words.tokenize(text.tables.text_lines(spark, small))).collect()}
    total = sum(exact.values())
    got = {r.word: r.est_count for r in text.approx_frequent_words(spark, small).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * total


def test_merge_word_tallies_folds_batches(spark, scratch):
    from tarmac.sources.versioned import VersionedTable
    lines = _lines(spark)
    old, new = lines.where("line_id < 3"), lines.where("line_id >= 3")
    totals = os.path.join(scratch, "totals")
    VersionedTable(spark, totals).write(words.count_words(words.tokenize(old)))
    before = sorted(tuple(r) for r in VersionedTable(spark, totals).read().collect())
    unchanged = text.merge_word_tallies(spark, totals, lines.where("line_id < 0"))
    assert sorted(tuple(r) for r in unchanged.collect()) == before
    merged = text.merge_word_tallies(spark, totals, new)
    assert sorted(tuple(r) for r in merged.collect()) == sorted(EXPECTED)
    assert VersionedTable(spark, totals).versions() == [0, 1, 2]


def test_tokenize_lines_law(spark, small):
    toks = text.tokenize_lines(spark, small)
    joined = toks.groupBy("line_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "word"))), lambda s: s["word"]),
                     " ").alias("joined"))
    lines = text.tables.text_lines(spark, small).select(
        "line_id", F.trim(F.regexp_replace("line", r"[ \t\n\r\f]+", " ")).alias("norm"))
    lines = lines.select("line_id", F.regexp_replace("norm", r"^ +| +$", "").alias("norm")).where(F.col("norm") != "")
    mismatched = lines.join(joined, "line_id", "full_outer").where(~F.col("norm").eqNullSafe(F.col("joined")))
    assert mismatched.count() == 0


def test_word_count_plans_stay_in_the_jvm(spark, small):
    for job in [text.filtered_word_count, text.word_count_per_file, text.duplicate_line_counts, text.top_words]:
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "partial_count" in plan or "partial_sum" in plan
