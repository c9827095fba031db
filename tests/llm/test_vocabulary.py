"""Quality rules, spelling variants and phrases against plain statements of their results. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest
from xxhash import xxh64_intdigest as hash_of

from candela.llm import phrases, rules, spelling

SCHEMA = "doc_id long, text string, lang string, stratum string, n long, word string"


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def table(spark, texts, langs=("en", None, "fr")):
    """Texts in documents that also have columns named like the operators' own."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) for j in range(8) if windows[tuple(words[i:i + 8])] > 1}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)),
            len(repeated))


def test_statistics_of_texts():
    rng = random.Random(1)
    texts = ["", " \n\t", "é a b", "a\nb\na \na", "x " * 40, "#|é <a>\x0b\x0c*", *(" ".join(rng.choices("ab", k=n)) for n in range(5, 60, 3))]
    assert [rules.measure(t) for t in texts] == [plain_statistics(t) for t in texts]


def test_exact_binomial_bound():
    for k, n, p in ((0, 100, 0.05), (3, 400, 0.02), (5, 50, 0.1), (1, 1, 0.5)):
        want = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)) if k < n * p else 1
        assert rules.at_most(k, n, p) == pytest.approx(want)
    assert rules.at_most(10**6, 10**9, 0.0011) < 1e-9


def test_cutoffs_spare_good_texts(spark):
    """English has enough labels to reject texts full of symbols; its good texts repeat lines, so that rule stays mild."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]

    def clean():
        return " ".join(rng.choices(words, k=30))

    good = [clean() for _ in range(600)] + ["\n".join(["a b c", "d e f", clean(), "a b c", "d e f"]) for _ in range(60)]
    bad = ["# ".join(rng.choices(words, k=30)) for _ in range(50)]
    texts = [*good, *bad, None, "", "too short", "again and " * 30]
    docs = spark.createDataFrame([(i, t, "en", "x", 1, "x") for i, t in enumerate(texts)]
                                 + [(9000 + i, t, lang, "x", 1, "x") for i, t in enumerate(bad) for lang in ("fr", None)], SCHEMA)
    labels = spark.createDataFrame([(i, True) for i in range(len(good))] + [(660, False), (None, True), (0, None), (9001, True)],
                                   "doc_id long, good boolean")
    got = defaultdict(list)
    for r in rules.apply_rules(docs, labels, max_rejected=0.08).collect():
        got[r.doc_id].append(r)
        assert (r.n_words < 20 or r.n_repeat_words > 0.3 * r.n_words) == r.base_failed
    assert all(got[i][0].kept for i in range(len(good)))
    assert not any(got[len(good) + i][0].kept for i in range(len(bad) + 4))
    assert all(r.kept for i in range(50) for r in got[9000 + i]) and len(got[9000]) == 2
    assert rules.apply_rules(docs.where("false"), labels).count() == 0
    assert rules.apply_rules(docs, labels.where("false")).where("kept").count() == len(good) + len(bad) * 3


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == (a if len(a) < len(b) else a[:i] + a[i + 1:]) for i in range(len(b)))


def plain_variants(texts, min_count=5):
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 6)
    n = {w: c for w, c in n.items() if c >= min_count}
    out, form = {}, {}
    for w in n:
        near = sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v))
        if near and n[near[0]] >= 5 * n[w]:
            form[w] = near[0]
        out[w] = len(near)
    result = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        result.add((w, form.get(w), root, n[w], out[w], n.get(form.get(w))))
    return result


def test_spelling_variants(spark):
    rng = random.Random(3)
    words = Counter({"remember": 700, "remembr": 130, "rememb": 20, "emembr": 6, "aaaaaa": 30, "aaaaaaa": 5, "x" * 300: 40,
                     "x" * 150 + "y" + "x" * 149: 6, "x" * 299: 7, "élèves": 50, "élèvés": 9, "ÉLÈVES": 8})
    for _ in range(300):
        words["".join(rng.choices("abc", k=rng.randint(5, 8)))] += rng.choice((4, 5, 6, 40))
    pool = list(words.elements())
    rng.shuffle(pool)
    texts = [rng.choice((" ", ", ", "\n", "1", "日")).join(pool[i:i + 90]) for i in range(0, len(pool), 90)] + [None, "", " "]
    assert set(rows_of(spelling.spelling_variants(table(spark, texts)))) == plain_variants(texts)
    assert spelling.spelling_variants(table(spark, texts[:2]).where("false")).count() == 0


def test_collocations(spark):
    rng = random.Random(4)
    words = ["New", "york", "city", "of", "the", "a", "b", "É", "é"]
    texts = [rng.choice((" ", "  ", " \t")).join(w + rng.choice(("", "", "", "", ".", "!", "\n", "\r")) for w in rng.choices(words, k=rng.randint(1, 60)))
             for _ in range(150)] + ["new york city " * 40, None, "", " . ", "the\x0bthe"]
    docs = table(spark, texts, ("en", None, "fr", "en"))
    with duckdb.connect() as con:
        documents = docs.select("doc_id", "text", "lang").toPandas()
        con.register("documents", documents)
        want = con.execute(phrases.COLLOCATIONS_SQL).fetchall()
    got = rows_of(phrases.collocations(docs))
    assert len(want) > 50 and sorted(got) == sorted(want)
    assert phrases.collocations(docs.where("false")).count() == 0
    assert phrases.collocations(docs, min_count=1).count() > len(got)


def test_phrases_are_counted_in_small_batches(spark, tmp_path, monkeypatch):
    """Python gets long texts a few megabytes at a time, and the session keeps its own setting."""
    seen, cut = str(tmp_path / "sizes"), phrases.slices

    def noted(batches):
        for batch in batches:
            with open(seen, "a") as file:
                file.write(f"{batch.nbytes}\n")
            yield from cut([batch])

    monkeypatch.setattr(phrases, "slices", noted)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 400, 1, 1).selectExpr("id as doc_id", "repeat('made up words ', 3000) as text", "'en' as lang")
    assert phrases.collocations(docs).count() > 0
    with open(seen) as file:
        assert max(map(int, file)) < 5 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_phrases_are_counted_in_many_groups(spark, monkeypatch):
    """Counts of a phrase meet in one group, also where words share a first hash."""
    monkeypatch.setattr(phrases, "GROUP_BYTES", 500)
    monkeypatch.setattr(phrases, "xxh64_intdigest", lambda word, seed: len(word) if seed == 0 else hash_of(word, seed))
    rng = random.Random(5)
    docs = table(spark, [" ".join(rng.choices(["made", "up", "text", "word.", "ein", "Ein"], k=40)) for _ in range(300)])
    with duckdb.connect() as con:
        documents = docs.select("doc_id", "text", "lang").toPandas()
        con.register("documents", documents)
        want = con.execute(phrases.COLLOCATIONS_SQL).fetchall()
    assert len(want) > 20 and sorted(rows_of(phrases.collocations(docs))) == sorted(want)


def shuffled(plan):
    """Bytes that the exchanges of an executed plan wrote."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
        return shuffled(plan.executedPlan() if name == "AdaptiveSparkPlanExec" else plan.plan())
    written = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled(children.apply(i)) for i in range(children.size()))


def test_phrases_take_little_disk(spark, monkeypatch):
    """Many phrases that occur a few times each are shuffled in less space than their texts take."""
    monkeypatch.setattr(phrases, "TASK_BYTES", 1 << 20)
    rng = random.Random(6)
    words = [f"{rng.choice(('made', 'up'))}{i}" for i in range(3000)]
    texts = [text for _ in range(4) for text in [" ".join(rng.choices(words, k=1000)) for _ in range(50)] * 3]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([("en", text) for text in texts], 4), "lang string, text string")
    counts = phrases.phrase_counts(docs, 3, 10)
    counts.collect()
    assert 0 < shuffled(counts._jdf.queryExecution().executedPlan()) < sum(map(len, texts))
