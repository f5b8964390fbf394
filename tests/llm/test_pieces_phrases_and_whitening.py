"""SentencePiece encoding, phrase mining and whitening against brute force on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tarmac.llm import phrases, piece_encoding, whitening

MODEL = "piece_bpe_32k.model"
ODD_TEXTS = [None, "", " ", "  ", "a", " a  b ", "x\ty\n\nz  ", "▁a ▁▁b▁", "don't — “stop” 123 " * 300, "é　ü 漢字 🙂\x00 end",
             "w" * 40_000, " " * 70, "<s> </s> <0x0A> <unk>", "\r\n tail "]


def rows_of(spark, texts, lang="en"):
    rows = [(i, t, lang, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string, n string").repartition(3)


@pytest.mark.parametrize("separable", [True, False])
def test_pieces_are_those_of_the_library(separable):
    model = piece_encoding.piece_model(MODEL)
    library = SentencePieceProcessor(model_proto=model)
    encoder = piece_encoding.PieceEncoder(model)
    assert encoder.separable
    encoder.separable = separable
    ids, rows = encoder([t or "" for t in ODD_TEXTS])
    assert [ids[a:b].tolist() for a, b in zip(rows, rows[1:])] == [library.encode(t or "") for t in ODD_TEXTS]


def test_pieces_of_every_row_decode_to_its_text(spark):
    model = piece_encoding.piece_model(MODEL)
    library = SentencePieceProcessor(model_proto=model)
    texts = ODD_TEXTS + ODD_TEXTS[4:8]
    for r in piece_encoding.encode_pieces(rows_of(spark, texts), model).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
    assert piece_encoding.encode_pieces(rows_of(spark, []), model).collect() == []


def test_a_task_that_forgets_marked_words_gives_the_same_ids(monkeypatch):
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 3)
    encoder = piece_encoding.PieceEncoder(piece_encoding.piece_model(MODEL))
    texts = ["one two three four five", "two six", "one six "]
    expected = [encoder.model.encode(t) for t in texts]
    assert [encoder([t])[0].tolist() for t in texts] == expected


def mined(texts, least):
    """Brute force of ``phrases.collocations`` for ``lang, text`` rows."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in texts:
        for part in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", part)
            words[lang or "und"] += len(w)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    found = set()
    for lang, all_counts in counts.items():
        f = {p: n for p, n in all_counts.items() if n >= least}
        inside = {p[i:j] for p in f for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p[i:j]] == f[p]}
        ranked = []
        for p in f.keys() - inside:
            cuts = [(1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            if cuts:
                score, k = min(cuts)
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked))}
    return found


@pytest.mark.parametrize("bits", [27, 7])
def test_phrases_equal_brute_force_also_with_a_full_filter(spark, bits):
    r = random.Random(5)
    texts = [(r.choice(["en", "fr", None]), " ".join(r.choice(["A", "b", "c\t", "dé.", "Set phrase of five words", "e\n"])
                                                     for _ in range(r.randint(0, 80)))) for _ in range(60)]
    texts += [("en", None), ("en", ""), (None, " ,. \n"), ("fr", "b " * 5000), *texts[:5]]
    df = spark.createDataFrame([(lang, t, 1) for lang, t in texts], "lang string, text string, rank int").repartition(4)
    assert {tuple(row) for row in phrases.collocations(df, least=6, filter_bits=bits).collect()} == mined(texts, 6)
    best = phrases.collocations(df, least=6, most=2).collect()
    assert all(row.rank <= 2 for row in best) and len(best) == 6
    assert phrases.collocations(df.limit(0)).collect() == []


def test_whitening_is_exact_and_leaves_the_identity(spark):
    r = np.random.default_rng(3)
    good = [(i, v.tolist(), "x") for i, v in enumerate(r.normal(size=(300, 6)) @ r.normal(size=(6, 6)))]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"),
           (904, [1.0, 2.0], "x"), (905, [], "x")]
    good += [good[0], (910, [1e5, 0.0, 0.0, 0.0, 0.0, -1e5], "x")]
    schema = "vec_id long, embedding array<double>, n string"
    got = whitening.whiten(spark.createDataFrame(good + odd, schema).repartition(3), components=4).collect()
    x = np.floor(64 * np.array([v for _, v, _ in good])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    exact = Counter((i, int(d)) for (i, _, _), d in zip(good, ((n * x - sums) ** 2).sum(axis=1)))
    assert Counter((row.vec_id, row.deviation) for row in got) == exact
    white = np.array([row.whitened for row in got])
    assert white.shape == (n, 4) and np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-6
    assert got[0].identity_error < 1e-6 and got[0].n == n
    values = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert got[0].explained == pytest.approx(values[:4] / values.sum())


def test_whitening_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).collect() == []
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(row.deviation, row.whitened) for row in same] == [(0, []), (0, [])]
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], schema)).collect()
    assert sorted(round(row.whitened[0], 9) for row in line) == [-1, 1] and len(line[0].whitened) == 1
    huge = whitening.whiten(spark.createDataFrame([(1, [3e30, 2.0]), (2, [-3e30, 4.0])], schema)).collect()
    assert [row.deviation for row in huge] == [None, None]
