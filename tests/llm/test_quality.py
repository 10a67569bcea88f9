import re

import numpy as np
from pyspark.sql import functions as F

from melodex.llm import quality_model, quality_rules


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_against_plain_python(documents, texts):
    short = {i for i, t in enumerate(texts) if len(t or "") < 9000}
    extra = ["same line\nother\nsame line\n\n \n \nsame line ", "a b c a b c a", "\n\n"]
    found = {r.doc_id: r for r in quality_rules.judge(documents).collect()}
    for i in short:
        assert tuple(found[i][m] for m in quality_rules.MEASURES) == by_hand(texts[i]), texts[i]
    import samples

    table = samples.table(documents.sparkSession, extra)
    for r in quality_rules.judge(table).collect():
        assert tuple(r[m] for m in quality_rules.MEASURES) == by_hand(extra[r.doc_id])


def test_hosts_share_their_verdict(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "too short"
    hosts = {"bad": [bad] * 30 + [good], "good": [good] * 30 + [bad], "small": [bad, good], None: [good, bad]}
    data = [(i, t, h) for i, (h, t) in enumerate((h, t) for h, ts in hosts.items() for t in ts)]
    documents = spark.createDataFrame(data, "doc_id long, text string, source string")
    found = quality_rules.judge(documents).join(documents, "doc_id")
    kept = {r.source: r.kept for r in found.groupBy("source").agg(F.count_if("kept").alias("kept")).collect()}
    assert kept == {"bad": 0, "good": 30, "small": 1, None: 1}
    rates = {r.source: r.failure_rate for r in found.select("source", "failure_rate").distinct().collect()}
    assert rates["good"] < rates["small"] < rates["bad"] and rates[None] is None


def test_small_hosts_that_differ_by_chance_get_the_common_rate(spark):
    random = np.random.default_rng(4)
    hosts = [(2, int(k)) for k in random.binomial(2, 0.1, 5000)] + [(3000, 300)]
    frame = spark.createDataFrame(hosts, "host_documents long, host_failures long")
    mean, strength = quality_rules.fit_prior(frame)
    assert abs(mean - 0.1) < 0.01 and strength > 30
    assert (1 + mean * strength) / (2 + strength) < 0.14


def test_prior_of_hosts_that_do_differ(spark):
    random = np.random.default_rng(5)
    rates = random.beta(2, 8, 4000)
    sizes = random.integers(1, 40, 4000)
    hosts = [(int(n), int(random.binomial(n, r))) for n, r in zip(sizes, rates)]
    mean, strength = quality_rules.fit_prior(spark.createDataFrame(hosts, "host_documents long, host_failures long"))
    assert abs(mean - 0.2) < 0.015 and 7 < strength < 14


def test_a_host_far_worse_than_the_others_goes(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "too short"
    data = [(f"host {h}", bad if i % 20 == 0 else good) for h in range(10) for i in range(40)]
    data += [("worse", bad if i % 5 < 2 else good) for i in range(60)]
    found = quality_rules.judge(spark.createDataFrame(data, "source string, text string").selectExpr("1 AS doc_id", "*"))
    assert found.where("kept").count() == 380


def test_odd_rows(odd, empty):
    assert quality_rules.judge(odd).count() == 5
    assert quality_rules.judge(empty).count() == 0


def test_pair_terms_equal_the_sum_over_pairs():
    random = np.random.default_rng(1)
    x, v = random.normal(size=(3, 6)), random.normal(size=(6, 2))
    machine = quality_model.FactorisationMachine(np.ones(6), 0.5, random.normal(size=6), v)
    pairs = [sum(r[i] * r[j] * v[i] @ v[j] for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(machine.logits(x), 0.5 + x @ machine.linear + pairs)


def test_learned_scores_on_held_out_documents(spark, rng):
    import samples

    texts, labels = [], []
    for i in range(600):
        good = rng.random() < 0.7
        text = samples.prose(rng, rng.randint(5, 200))
        if not good:
            text = " ".join(w + rng.choice(["###", "&&&", "!!"]) for w in text.split(" "))
        texts.append(text)
        labels.append((i, int(good)))
    documents = samples.table(spark, [*texts, None, ""], **samples.CLASHING)
    known = spark.createDataFrame([*labels, (3, None), (None, 1)], "doc_id long, quality int")
    machine = quality_model.fit(documents, known)
    scored = quality_model.score(documents, machine).withColumn("held_out", quality_model.held_out())
    rows = {r.doc_id: r for r in scored.collect()}
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows.values())
    tested = [(rows[i].score, label) for i, label in labels if rows[i].held_out]
    right = [a > b for a, x in tested for b, y in tested if x > y]
    assert len(tested) > 60 and sum(right) / len(right) > 0.97
    again = quality_model.score(documents, quality_model.fit(documents, known))
    assert {r.doc_id: r.score for r in again.collect()} == {i: r.score for i, r in rows.items()}


def test_model_without_labels(spark, documents, empty, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    machine = quality_model.fit(documents, labels)
    assert {r.score for r in quality_model.score(documents, machine).collect()} == {0.5}
    assert quality_model.score(empty, machine).count() == 0
    assert quality_model.score(odd, machine).count() == 5
