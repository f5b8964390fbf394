"""The word model against a direct one, and what it makes of words in a senseless order. All texts are made up."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tarmac import session
from tarmac.llm import quality, spelling, word_model

SCHEMA = "doc_id long, text string, lang string"


def chain(seed, n=80):
    """Words that each have three possible followers."""
    r, at, found = random.Random(seed), seed % 50, []
    for _ in range(n):
        found.append(f"w{at}x")
        at = (at * 7 + r.choice([1, 5, 11])) % 50
    return " ".join(found)


def shuffled(seed):
    found = chain(seed).split()
    random.Random(seed).shuffle(found)
    return " ".join(found)


def spell(word, letters):
    classes = [18] * 3 + list(spelling.BYTE_CLASSES[list(word.encode())]) + [18]
    return sum(float(letters[np.dot(classes[i - 3:i + 1], [64 ** 3, 64 ** 2, 64, 1])]) for i in range(3, len(classes)))


def around(text):
    found = ["\0", *(text or "").split()]
    return list(zip(found, found[1:] + found[:1]))


def left(counts):
    off = spelling.discounts(Counter(counts.values()))
    return {k: n - off[min(n, 3) - 1] for k, n in counts.items()}


def direct_model(texts, letters):
    """Probability of a word after another one, worked out pair by pair."""
    pairs = Counter(p for t in texts for p in around(t))
    total, contexts = Counter(), Counter(w for _, w in pairs)
    for (v, _), n in pairs.items():
        total[v] += n
    rest = {p: x for p, x in left(pairs).items() if pairs[p] >= word_model.SEEN}
    weight = {v: 1 - sum(x for p, x in rest.items() if p[0] == v) / n for v, n in total.items()}
    single = left(contexts)
    unseen = 1 - sum(single.values()) / len(pairs)

    def chance(v, w):
        lower = single.get(w, 0) / len(pairs) + unseen * math.exp(spell(w, letters))
        return rest.get((v, w), 0) / total.get(v, 1) + weight.get(v, 1) * lower

    return chance


def test_perplexity_equals_a_direct_model(spark, monkeypatch):
    monkeypatch.setattr(word_model, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(word_model, "SHARD_ENTRIES", 20)
    known = [chain(i) for i in range(30)] + [None, "", "once only", "\u00fcber w1x"]
    asked = known[:10] + [shuffled(3), "new words \u00e9t\u00e9", "w1x", "w1x", chain(9, 20_000), " \n", None, "\0 w2x"]
    model = word_model.fit(spark.createDataFrame([(t,) for t in known], "text string"))
    chance = direct_model(known, model.letters.log_table())
    rows = [(None if i == 3 else i, t, "en") for i, t in enumerate(asked)]
    found = word_model.perplexities(spark.createDataFrame(rows, SCHEMA).repartition(3), model).collect()
    assert len(found) == len(rows)
    found = {r.doc_id: r.perplexity for r in found}
    for i, text, _ in rows:
        pairs = around(text)
        if len(pairs) == 1:
            assert found[i] is None
        else:
            size = sum(len(w.encode()) + 1 for _, w in pairs)
            assert found[i] == pytest.approx(math.exp(-sum(math.log(chance(*p)) for p in pairs) / size), rel=1e-4)


def test_packed_numbers_come_back_and_take_less_room():
    rng = np.random.default_rng(5)
    for values in (np.sort(rng.integers(0, 1 << 62, 5_000).astype(np.uint64)), np.repeat(np.arange(300, dtype=np.uint16), 20),
                   np.array([7, 1, 4_000_000_000], np.uint32), np.zeros(0, np.uint64)):
        data = word_model.packed(values)
        assert np.array_equal(word_model.unpacked(data, values.dtype.type), values)
        assert len(data) < 0.9 * values.nbytes or len(values) < 10


def test_scoring_leaves_no_tables_of_the_training(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    rows = [(i, chain(i), "en") for i in range(40)]
    labels = spark.createDataFrame([(i, 1) for i in range(30)], "doc_id long, quality int")
    assert quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA), labels).count() == 40
    left = {p.name.split("-")[0]: sorted(str(f) for f in p.rglob("*")) for p in (tmp_path / session.SCRATCH_SUBDIR).iterdir()}
    assert "perplexities" in left
    assert {k: v for k, v in left.items() if k in ("training", "pairs", "words", "gains")} == {}


def test_probabilities_of_spellings_sum_to_one(spark):
    model = spelling.fit(spark.createDataFrame([(chain(i),) for i in range(20)], "text string"))
    assert np.allclose(np.exp(model.log_table()).reshape(-1, spelling.CLASSES).sum(axis=1), 1, atol=1e-3)


def test_words_in_a_senseless_order_are_rejected(spark):
    rows = [(i, chain(i), "en") for i in range(400)] + [(i, shuffled(i), "en") for i in range(400, 500)]
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA), labels).where("kept").collect()}
    assert len(kept & set(range(400))) >= 385 and len(kept & set(range(400, 500))) <= 5


def test_the_spelling_table_is_built_without_copies_of_it():
    rng = np.random.default_rng(3)
    sizes = [spelling.CLASSES ** k for k in range(spelling.ORDER + 1)]
    runs, contexts = ([rng.integers(0, n, 50) for n in ns] for ns in (sizes[1:], sizes[:-1]))
    model = spelling.Model(runs, [np.full(50, 0.5, np.float32)] * 4, contexts, [np.full(50, 0.25, np.float32)] * 4)
    tracemalloc.start()
    table = model.log_table()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(table) == sizes[-1] and most < 1.2 * table.nbytes
