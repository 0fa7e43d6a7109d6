import random

import numpy as np

from tickwise.llm.quality import co_trained, document_quality, good_documents, spread_over_languages, with_scores

# Made-up words: the insults mark toxic documents.
PLAIN, INSULTS = [f"word{i}" for i in range(200)], ["blorg", "snarf", "grumf"]


def table(rng, n):
    rows = []
    for i in range(n):
        words, kind = rng.choices(PLAIN, k=rng.randint(20, 200)), rng.random()
        if kind < 0.15:
            words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", ",", "."])
        text = " ".join(w.upper() + "!!" for w in words) if 0.15 <= kind < 0.3 else " ".join(words)
        rows.append((i, text, f"s{i % 5}", "en", int(not 0.15 <= kind < 0.3), int(kind < 0.15)))
    return rows


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rows = table(random.Random(1), 1600)
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], *r[4:]) for r in rows if r[0] < 800], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    held_out = [(r, got[r[0]].keep) for r in rows if r[0] >= 800]
    clean = [keep for r, keep in held_out if r[4] and not r[5]]
    bad = [keep for r, keep in held_out if not r[4] or r[5]]
    assert np.mean(clean) > 0.97 and np.mean(bad) < 0.05
    assert sorted(map(str, document_quality(spark, str(tmp_path)).collect())) == sorted(map(str, got.values()))


def test_inflected_insults_of_a_small_language(spark):
    """Its few labelled toxic documents share no form of the insult, only how it begins."""
    rng = random.Random(4)
    rows = [(*r[:3], "en", *r[4:]) for r in table(rng, 1200)]
    for i in range(1200, 1500):
        # Made-up words again; every insult has an ending of its own.
        words, toxic = rng.choices([f"{a}{b}ek" for a in "bdfgklmnp" for b in "aeiou"], k=80), i % 8 == 0
        for at in rng.sample(range(80), 3 * toxic):
            words[at] = f"zmurk{rng.choice('aeiou')}{rng.randrange(10**6)}"
        rows.append((i, " ".join(words), f"s{rng.randrange(5)}", "xx", 1, int(toxic)))
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], *r[4:]) for r in rows if r[0] < 1350], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in good_documents(docs, labels).collect()}
    held_out = [(r[5], r[0] in kept) for r in rows if r[0] >= 1350]
    assert np.mean([keep for toxic, keep in held_out if toxic]) < 0.1
    assert np.mean([keep for toxic, keep in held_out if not toxic]) > 0.95


def test_small_languages_stay_whole_in_samples(spark):
    ids = spark.range(10_000).selectExpr("id as doc_id", "case when id < 50 then 'xx' when id < 4000 then 'de' else 'en' end as lang")
    got = {r.lang: r["count"] for r in spread_over_languages(ids, 1050).groupBy("lang").count().collect()}
    assert got["xx"] == 50 and all(400 < got[lang] < 600 for lang in ("de", "en"))
    assert spread_over_languages(ids, 10_000).count() == 10_000


def test_views_teach_each_other():
    """Only the first view is of use with few labels; the second learns from what it is told."""
    rng = np.random.default_rng(2)
    truth = rng.integers(0, 2, 3000).astype(float)
    first = truth[:, None] + rng.normal(0, 0.15, (3000, 1))
    second = np.sign(truth[:, None] - 0.5) * 0.4 + rng.normal(0, 1, (3000, 30))
    label = np.where(np.arange(3000) < 40, truth, np.nan)
    apart = np.arange(3000) % 4 == 0
    right = lambda models: np.mean((np.c_[second, np.ones(3000)] @ models[1] > 0)[40:] == truth[40:])
    assert right(co_trained([first, second], label, apart)) > right(co_trained([first, second], label, apart, rounds=0)) + 0.02


def test_odd_rows(spark):
    # Made-up rows: missing texts, sources and ids, repeated rows, labels that contradict each other.
    rows = [*((r[0], r[1], r[2], r[3], "x") for r in table(random.Random(3), 300)), (None, None, None, None, None), (900, "", None, "en", "y"),
            (900, "", None, "en", "y"), (901, "word1 " * 50_000, "s1", None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, scores string")
    labels = [(r[0], *r[4:]) for r in table(random.Random(3), 300)] + [(900, 1, 0), (900, 0, 0), (None, 1, 0), (901, None, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    assert with_scores(docs.drop("scores"), labels).count() == len(rows)
    assert good_documents(docs, labels.where("quality = 1 and toxic = 0")).count() == len(rows)
    assert good_documents(docs, labels.limit(0)).count() == len(rows)
    assert good_documents(docs.limit(0), labels).count() == 0


def test_good_documents_of_a_source_without_labels_are_kept(spark):
    rows = table(random.Random(6), 3000)
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], *r[4:]) for r in rows if r[2] != "s4" and r[0] < 1500], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in good_documents(docs, labels).collect()}
    unlabelled = [r for r in rows if r[2] == "s4"]
    assert np.mean([r[0] in kept for r in unlabelled if r[4] and not r[5]]) > 0.95
    assert np.mean([r[0] in kept for r in unlabelled if not r[4] or r[5]]) < 0.05
