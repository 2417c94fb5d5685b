"""Counts and perplexities against plain versions, on texts made up for the test."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import text_quality

SPACE = r"\x20\x09-\x0D"


def plain_counts(text):
    words, seen, again = re.findall(f"[^{SPACE}]+", text or ""), set(), 0
    for line in (text or "").split("\n"):
        if re.search(f"[^{SPACE}]", line):
            again += line in seen
            seen.add(line)
    runs = list(zip(words, words[1:], words[2:]))
    uses = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if uses[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def made_up_texts(count, seed=4):
    r = np.random.default_rng(seed)
    words = ["".join(r.choice(list("aeioklmnrst"), r.integers(2, 7))) for _ in range(300)]
    weights = 1 / np.arange(2, 302)
    return [" ".join(r.choice(words, r.integers(60, 120), p=weights / weights.sum())) for _ in range(count)]


@pytest.mark.parametrize("frequent", [1 << 20, 1, 50])
def test_perplexities_equal_plain_ones(spark, monkeypatch, frequent):
    monkeypatch.setattr(text_quality, "FREQUENT_PAIRS", frequent)  # the rest is looked up in ranges
    monkeypatch.setattr(text_quality, "RANGE_BYTES", 9000)
    texts = made_up_texts(90)
    rows = [(i, t, "xy"[i % 2]) for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    pairs = text_quality._word_pairs(pa.RecordBatch.from_pylist([dict(zip(("doc_id", "text", "lang"), row)) for row in rows]))
    uses, halves = defaultdict(Counter), [Counter(), Counter()]
    for word, follower, doc, n in zip(*map(np.ndarray.tolist, text_quality._slots(pairs.keys)), pairs.docs.tolist(), pairs.uses.tolist()):
        uses[doc][int(pairs.halves[doc]), (word, follower)] += n
        halves[pairs.halves[doc]][word, follower] += n
    kinds = Counter(n for counts in halves for n in counts.values())
    share = kinds[1] / (kinds[1] + 2 * kinds[2])
    less = [0, *(min(max(k - (k + 1) * share * kinds[k + 1] / kinds[k], 0.1), k) for k in (1, 2, 3))]

    def surprise(half, pair):
        counts = halves[1 - half]
        after = [n for (word, _), n in counts.items() if word == pair[0]]
        unseen = (sum(follower == pair[1] for _, follower in counts) + 1) / (len(counts) + (1 << text_quality.SLOT_BITS))
        count = counts[pair]
        seen = max(count - less[min(count, 3)], 0) / sum(after) if after else 0
        return -math.log(seen + unseen * (sum(less[min(n, 3)] for n in after) / sum(after) if after else 1))

    got = {r.doc_id: r.log_perplexity for r in text_quality.judge_quality(docs).collect()}
    assert got[0] != got[1] and len(got) == 91
    for doc, counts in list(uses.items())[:12]:
        assert got[doc] == pytest.approx(sum(n * surprise(*key) for key, n in counts.items()) / sum(counts.values()), abs=1e-3)


def test_random_letters_are_rejected_and_prose_stays(spark):
    r = np.random.default_rng(8)
    junk = [" ".join("".join(r.choice(list("bcdfghjqxz"), 6)) for _ in range(80)) for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*made_up_texts(200), *junk])], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in text_quality.judge_quality(docs).where(F.col("kept")).collect()}
    assert len(kept & set(range(200))) >= 196 and not kept & set(range(200, 212))
