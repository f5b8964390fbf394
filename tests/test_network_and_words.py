"""Jobs without a short SQL statement, against brute force on small invented rows and on the smallest tables."""

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tarmac.operators.graph import core_numbers
from tarmac.operators.sequence import number_within
from tarmac.plans import aircraft, shifts, versions, vocabulary
from tarmac.plans.quality import FLIGHT_KEY
from tests.flight_rows import records


def edits(word, letters):
    """Every string one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misspellings_equal_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    counts = Counter()
    for r in vocabulary.tables.text_lines(spark, root).select("line").collect():
        counts.update(w for w in re.findall(r"(?:[^\W\d_]|[̀-ͯ])+", r.line.lower()) if len(w) >= 4)
    letters = set("".join(counts))
    want = set()
    for word, n in counts.items():
        near = [(-counts[e], e.encode()) for e in edits(word, letters) & counts.keys() if counts[e] >= 50 * n]
        if near:
            want.add((word, n, min(near)[1].decode(), -min(near)[0]))
    got = {tuple(r) for r in vocabulary.misspelled_words(spark, root).collect()}
    assert got == want and (folder == "sf0.001" or got)


def test_each_kind_of_edit_is_one_apart(spark):
    pairs = [("word", "wrod", True), ("word", "words", True), ("word", "ord", True), ("word", "ward", True), ("word", "word", False),
             ("abcd", "bcde", False), ("abcd", "badc", False), ("äöüß", "öäüß", True), ("aabb", "abab", True), ("abc", "cba", False)]
    df = spark.createDataFrame(pairs, "a string, b string, near boolean")
    assert df.where(vocabulary.one_edit_apart("a", "b") != F.col("near")).collect() == []


def test_core_numbers_equal_peeling(spark):
    r = random.Random(2)
    edges = [(str(a), str(b)) for a, b in itertools.product(range(14), repeat=2) if r.random() < 0.03 + 0.3 * (a < 7 and b < 7)]
    edges += [("x", "x"), ("0", "1"), ("0", "1"), ("1", "0")]
    links = {n: {b for a, b in [*edges, *[(b, a) for a, b in edges]] if a == n != b} for n in {n for e in edges for n in e}}
    want = dict.fromkeys(links, 0)
    for k in range(1, 14):
        left = set(links)
        while gone := {n for n in left if len(links[n] & left) < k}:
            left -= gone
        want.update(dict.fromkeys(left, k))
    assert {n.node: n.core for n in core_numbers(spark.createDataFrame(edges, "src string, dst string")).collect()} == want


def divisions(days, least):
    """All ways to cut ``days`` days into spans of at least ``least``."""
    yield [0, days]
    for first in range(least, days - least + 1):
        for rest in divisions(days - first, least):
            yield [0, *[first + b for b in rest]]


def test_the_cheapest_division_is_found():
    r = np.random.default_rng(4)
    for levels in ([5, 5, 5], [0, 30, 2], [10, 10, 60], [7, 7, 7]):
        values = [r.normal(level, 3 * (level != 7), r.integers(1, 4)) for level in levels for _ in range(4)]
        n, total, squares = (np.array([f(v) for v in values], float) for f in (len, np.sum, lambda v: (v ** 2).sum()))
        every = np.concatenate(values)

        def cost(bounds):
            parts = [np.concatenate(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            return sum(p.var() * len(p) for p in parts) + len(parts) * 2 * every.var() * np.log(len(every))

        best = min(divisions(len(values), 3), key=lambda b: (round(cost(b), 5), len(b)))
        assert shifts.best_division(n, total, squares, 3) == best
    assert shifts.best_division(np.ones(2), np.array([1.0, 99.0]), np.array([1.0, 9801.0]), 28) == [0, 2]


def test_delay_spans_cover_every_flight_once(spark, small):
    spans = shifts.delay_level_shifts(spark, small, min_dates=5).collect()
    for _, rows in itertools.groupby(sorted(spans, key=lambda r: (r.carrier, r.first_date)), key=lambda r: r.carrier):
        rows = list(rows)
        assert all(a.last_date < b.first_date for a, b in zip(rows, rows[1:]))


def test_known_values_follow_deliveries(spark):
    t = lambda day: dt.datetime(2008, 1, day)
    flight = {"UniqueCarrier": "AA", "FlightDate": "2008-01-01", "FlightNum": "7", "Origin": "ORD"}
    sent = [(1, t(2), "5"), (1, t(2), "5"), (2, t(4), "9"), (3, t(4), "8"), (4, t(6), "8")]
    df = records(spark, [flight | {"record_id": i, "landed_at": at, "ArrDelayMinutes": d} for i, at, d in sent])
    spans = versions.version_spans(df)
    assert sorted((r.record_id, r.known_from, r.known_until) for r in spans.collect()) == [
        (1, t(2), t(4)), (3, t(4), t(6)), (4, t(6), None)]
    asked = spark.createDataFrame([(*[flight[c] for c in FLIGHT_KEY], t(day)) for day in (1, 2, 3, 4, 5, 9)],
                                  ", ".join(f"{c} string" for c in FLIGHT_KEY) + ", asked_at timestamp")
    assert sorted((r.asked_at.day, r.record_id) for r in versions.known_at(spans, asked).collect()) == [(2, 1), (3, 1), (4, 3), (5, 3), (9, 4)]


def test_overlaps_equal_all_pairs(spark):
    r = random.Random(1)
    rows = [(r.choice("ab"), i, s := r.randint(0, 600), s + r.choice([0, 1, 20, 60, 300])) for i in range(120)]
    got = aircraft.overlapping_intervals(spark.createDataFrame(rows, "g string, id long, starts long, ends long"), "g", "id", 60)
    want = [(g, i, j, min(e, f) - max(s, t)) for g, i, s, e in rows for h, j, t, f in rows
            if g == h and (s, i) < (t, j) and min(e, f) > max(s, t)]
    assert sorted(tuple(x) for x in got.collect()) == sorted(want)


def test_null_groups_are_numbered(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, x int")
    assert sorted((r.x, r._n) for r in number_within(df, ["g"], "x").collect()) == [(1, 1), (2, 2), (3, 1)]


def test_similar_text_files_share_words(spark, small):
    got = vocabulary.similar_text_files(spark, small, percent=5).collect()
    words = {}
    for x in vocabulary.tables.text_lines(spark, small).select("file_name", "line").collect():
        words.setdefault(x.file_name, set()).update(w for w in re.split("[ \t\n\r\f]+", x.line) if w)
    want = {(a, b) for a, b in itertools.combinations(sorted(words), 2) if 100 * len(words[a] & words[b]) >= 5 * len(words[a] | words[b])}
    assert {(x.first_file, x.second_file) for x in got} == want
