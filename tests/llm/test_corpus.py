"""Every corpus operator against a plain statement of its result, on small tables with odd rows.

All texts are made up for the tests.
"""

import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from candela.llm import edits, exact, golay, languages, lines, mixing, neighbours, packing, passages, simhash, token_files
from candela.llm.components import connected_components
from candela.llm.suffixes import Buffer, sort_suffixes
from candela.llm.tokenizing import UNSAFE, Encoder, tokenizer_file

BPE = "byte_bpe_50k.json"
LONG = " ".join(f"word{i * i % 997}" for i in range(6000))
ODD_TEXTS = [None, "", " ", "\n\n", "Same line\nalpha", "same LINE \nbeta", "Same line\nalpha", LONG, LONG + " end", "a" * 900,
             "ab" * 150, "é" * 300, "x  y \n z\t\t", "mail me at made.up@example.com, or a-b@c.example today", "日本 語。\nあ", "12 34",
             "ask made.up@example.com <|endoftext|> then<|endoftext|>the next"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under ascending ids, with columns named like the operators' own."""
    rows = [(i, text, ("en", "fr", None)[i % 3], ("web", None, "a", "b")[i % 4], 1, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int, hash string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select("doc_id", *columns).collect()}


def texts():
    return {i: text or "" for i, text in enumerate(ODD_TEXTS)}


def test_exact_duplicates(docs, empty):
    for hash_of in (exact.content_hash, F.length):  # lengths collide, so only the comparison of texts keeps them apart
        got = by_id(exact.exact_duplicates(docs, "largest", hash_of), "keep_id", "group_size", "kept", "text_sha256")
        groups = defaultdict(list)
        for i, text in texts().items():
            groups[text].append(i)
        assert got == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), sha256(t.encode()).hexdigest())
                       for i, t in texts().items()}
    assert exact.exact_duplicates(empty).count() == 0


def test_golay_keys_meet():
    """Fingerprints up to four bits apart always share a key."""
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    (keys_a, of_a), (keys_b, of_b) = golay.keys(a), golay.keys(b)
    shared = set(zip(keys_a.tolist(), of_a.tolist(), strict=True)) & set(zip(keys_b.tolist(), of_b.tolist(), strict=True))
    assert {i for _, i in shared} == set(range(len(a)))


def brute_simhash(text, n=4):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [10_000, 1])
def test_near_duplicates(spark, docs, empty, block):
    base = [f"term{i}" for i in range(300)]
    more = spark.createDataFrame([(100 + k, " ".join([*base[:k], "changed", *base[k + 1:]])) for k in range(30)],
                                 "doc_id long, text string")
    got = by_id(simhash.near_duplicates(docs.select("doc_id", "text").union(more), block=block), "fingerprint", "component_id")
    prints = {i: brute_simhash(t) for i, t in [*texts().items(), *((r.doc_id, r.text) for r in more.collect())]}
    group = {i: i for i in prints}
    changed = True
    while changed:
        least = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        changed, group = least != group, least
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100)}


def test_shared_lines(docs, empty):
    keys = {i: [line.strip(" \t\n\v\f\r").lower() for line in t.split("\n")] for i, t in texts().items()}
    seen = Counter(k for own in keys.values() for k in set(own) if k)
    want = {i: (len(own), sum(seen[k] > 1 for k in own),
                "\n".join(x for x, k in zip(texts()[i].split("\n"), own, strict=True) if seen[k] < 2)) for i, own in keys.items()}
    assert by_id(lines.drop_shared_lines(docs), "n_lines", "n_dropped", "text") == want
    assert by_id(lines.drop_shared_lines(docs, max_bits=1 << 13), "n_lines", "n_dropped", "text") == want
    assert by_id(lines.drop_shared_lines(docs, sent_bytes=0), "n_lines", "n_dropped", "text") == want
    for sent in (0, 1 << 20):
        first = by_id(lines.drop_shared_lines(docs, keep_first=True, sent_bytes=sent), "text")
        assert first[4] == ("Same line\nalpha",) and first[5] == ("beta",) and first[6] == ("",)
    unnamed = docs.where("doc_id in (4, 5, 6)").withColumn("doc_id", F.when(F.col("doc_id") > 4, F.col("doc_id")))
    assert by_id(lines.drop_shared_lines(unnamed), "text") == {None: ("Same line\nalpha",), 5: ("beta",), 6: ("alpha",)}
    assert lines.drop_shared_lines(empty).count() == 0


def brute_passages(length):
    raw = {i: t.encode() for i, t in texts().items()}
    seen = Counter(b[i:i + length] for b in raw.values() for i in range(len(b) - length + 1))
    out = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for at in range(len(b) - length + 1):
            if seen[b[at:at + length]] > 1:
                gone[at:at + length] = True
        out[i] = (len(b), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum()),
                  bytes(x for x, g in zip(b, gone, strict=False) if not g))
    return out


@pytest.mark.parametrize("block", [5000, 0])
def test_repeated_passages(docs, empty, block):
    got = passages.drop_repeated_passages(docs, length=200, block=block)
    assert {i: (*v[:3], bytes(v[3])) for i, v in by_id(got, "n_bytes", "n_removed", "n_spans", "kept").items()} == brute_passages(200)
    assert passages.drop_repeated_passages(empty).count() == 0


def test_suffix_order():
    raw = b"banana bandana ananas banana"
    starts = np.arange(len(raw) - 6)
    order = sort_suffixes(Buffer(raw), starts, starts % 2, 6)
    assert [(i % 2, raw[i:i + 6]) for i in order] == sorted((i % 2, raw[i:i + 6]) for i in starts)


@cache
def library():
    return Tokenizer.from_str(tokenizer_file(BPE))


def ids_of(text, end):
    return np.array([*library().encode(text, add_special_tokens=False).ids, end], "<u4")


def test_encoder_equals_whole_encoding():
    encode = Encoder(tokenizer_file(BPE), limit=50)
    for text in [*texts().values(), " a", "a  b", "a \n b", "it's  'll we'll", "naïve² _x_ 5x", "a\n'b' c", "x\r\n y\ty", "<|endoftext|> a"]:
        assert encode.encode(text) == encode.whole(text) == ids_of(text, 0)[:-1].tobytes(), text
    assert encode.encode("a   b") == encode.whole("a   b") and UNSAFE.search("a   b")


def test_texts_encoded_together():
    more = ["don't. we've", "a.b,c-d_e\nf\n\ng", "end\n", "b\n c", " ***a", "é–é “q” Ω ж× я.", "a\u00a0b\tc", "a  b ", "a   b", "\nx", "q\x00r 7up"]
    given = pa.array([text or "" for text in ODD_TEXTS] + more)
    encode = Encoder(tokenizer_file(BPE), limit=50)
    for some in (given, given[3:9], given[:1], given[:0]):
        assert encode.encode_all(some).to_pylist() == [encode.whole(text) for text in some.to_pylist()]
    assert len(encode.runs) + len(encode.runs.older) <= 50 and not encode.later and not encode.first


def test_equal_words_are_encoded_once():
    encode, asked = Encoder(tokenizer_file(BPE)), []
    make = encode.runs.make
    encode.runs.make = lambda run: asked.append(run) or make(run)
    encode.encode_all(pa.array(["so it is, so", "it is so.\nso"]))
    assert sorted(asked) == sorted(["so", " it", " is", ",", " so", "it", ".", "\n"])


def test_token_files(docs, empty, spark, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_file(BPE), end_id=0)
    rows = token_files.read_token_files(spark, str(tmp_path / "t"))
    start, want = 0, {}
    for i, text in texts().items():
        ids = ids_of(text, 0)
        want[i] = (start, len(ids), ids.tolist())
        start += len(ids)
    assert by_id(rows, "start", "n_tokens", "ids") == want
    sums = by_id(token_files.with_checksums(rows), "ids_crc32")
    assert sums == {i: (zlib.crc32(np.array(v[2], "<u4").tobytes()),) for i, v in want.items()}
    token_files.write_token_files(empty, str(tmp_path / "e"), tokenizer_file(BPE))
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_packing(docs, empty):
    rows = packing.pack(docs, tokenizer_file(BPE), end_id=1, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in pieces.items()} == {i: ids_of(t, 1).tolist() for i, t in texts().items()}
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(empty, tokenizer_file(BPE), end_id=1).count() == 0


def cleaned(text):
    """A text with its addresses and numbers masked and doubled words written once, and the number of changes."""
    pattern = r"\b(?:([A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|(\d+(?:[.,]\d+)*)|(\w+)\b(?: \3\b)+)"
    return re.subn(pattern, lambda m: "<email>" if m[1] else "<number>" if m[2] else m[3], text)


def test_edited_counts(docs, empty, spark):
    content = tokenizer_file(BPE)
    got = by_id(edits.edited_counts(edits.token_trees(docs, content), edits.cleaning_edits, content), "n_tokens", "n_edits", "n_tokens_edited")
    assert got == {i: (len(ids_of(t, 0)) - 1, cleaned(t)[1], len(ids_of(cleaned(t)[0], 0)) - 1) for i, t in texts().items()}
    assert cleaned("a-b@c.example and and and And 12 12,5 x1 x1") == ("<email> and And <number> <number> x1", 5)
    encode, rng = Encoder(content), np.random.default_rng(2)
    text = LONG[:5000] + " a  b \n c " + LONG[5000:6000]
    for _ in range(60):
        cuts = sorted(rng.choice(len(text), 8, replace=False).tolist())
        changes = [(a, b, str(rng.choice(["", " ", "new words here", "x", "\n", "<|endoftext|>"]))) for a, b in zip(cuts[::2], cuts[1::2], strict=True)]
        after = text
        for a, b, new in reversed(changes):
            after = after[:a] + new + after[b:]
        total, _ = edits.recount(text, *edits.leaves(text, encode, 4), changes, encode)
        assert total == len(ids_of(after, 0)) - 1
    assert edits.edited_counts(edits.token_trees(empty, content), edits.cleaning_edits, content).count() == 0


def test_mix(docs, empty, sf_small, spark):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.taken <= 3 * r.size for r in rows)
    for df, view in ((docs, docs.toPandas()), (spark.read.parquet(f"{sf_small}/documents.parquet"), f"'{sf_small}/documents.parquet'")):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM {view}") if isinstance(view, str) else con.register("documents", view)
        want = {r[0]: r[1:] for r in con.execute(mixing.MIX_TARGETS_SQL).fetchall()}
        for blocks in (10, 100_000):
            mixed = mixing.mix(df, block_docs=blocks)
            got = mixed.groupBy("source").agg(F.first("source_size"), F.first("target"), F.sum("taken")).collect()
            assert {r[0] for r in got} == set(want)
            for source, size, target, taken in got:
                assert size == want[source][0] and target == pytest.approx(want[source][1]) and abs(taken - target) <= 1
    assert mixing.mix(empty).count() == 0


def test_languages(spark, sf_small, docs, empty):
    table = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = languages.train(table.where(~languages.held_out()))
    asked = languages.identify(table, model).join(table.select("doc_id", "lang"), "doc_id").where("lang is not null")
    right = asked.where(languages.held_out()).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = by_id(languages.identify(docs, model), "lang_pred", "score")
    assert all(odd[i] == ("und", 0.0) for i in (0, 1, 2, 3, 15)) and all(0 <= s <= 1 for _, s in odd.values())
    assert languages.train(empty) is None and languages.identify(docs, None).count() == len(ODD_TEXTS)


def test_texts_in_no_learned_language_go(spark, sf_small):
    """Made-up sentences in languages that no document is labelled with; held-out documents stay."""
    import corpus_pipeline
    table = spark.read.parquet(f"{sf_small}/documents.parquet").where("text rlike '[a-z]{3}'")
    other = ["Tämä on suomenkielinen lause jota kukaan ei ole opettanut. " * 8, "Ez egy magyar mondat, amelyet senki sem tanított meg",
             "Это предложение на русском языке", "日本語の文章です"]
    asked = table.withColumn("lang", F.when(~languages.held_out(), F.col("lang")))
    more = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(other)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, asked.unionByName(more, allowMissingColumns=True), sf_small)
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == table.count()


def test_grams_stay_within_their_text():
    alone, _ = languages.gram_codes(pa.array(["ab"]))
    both, starts = languages.gram_codes(pa.array(["ab", "", None, "12    34", "ab"]))
    assert both.tolist() == [*alone, *alone] and len(alone) == 2 and starts.tolist() == [0, 2, 2, 2, 2]


def test_bloom_filter_names_languages():
    """Every learned n-gram is found in its languages, few others are."""
    rng = np.random.default_rng(4)
    grams = {f"l{i:02}": rng.integers(0, 2**32, 500, dtype=np.uint32) for i in range(70)}
    model = languages.LanguageFilter.build(grams, 14)
    hits = model.hits(grams["l69"], np.array([0]))[0]
    assert hits[69] == pytest.approx(500, rel=0.01) and np.delete(hits, 69).max() < 25


def test_nearest(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, rows[0][1]), (5001, None), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None, 1.0]), (5005, [1.0, 2.0]), (5100, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block in (20_000, 50):
        got = defaultdict(list)
        for r in neighbours.nearest(df, F.col("vec_id") % 100 == 0, block=block).orderBy("query_id", "rank").collect():
            got[r.query_id].append((r.score, r.vec_id))
        hits = 0
        for q in range(0, 3000, 100):
            distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
            best = sorted((d, i) for i, d in [*enumerate(distance), (5000, distance[0])] if i != q)[:10]
            hits += len({i for _, i in best} & {i for _, i in got[q]})
            assert got[q] == sorted(got[q]) and len(got[q]) == 10
        assert set(got) == {*range(0, 3000, 100), 5000} and hits >= 0.9 * 300
    few = neighbours.nearest(df.where("vec_id < 5"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3, 4]


def exact_nearest(x, q, k=10):
    distance = ((x - x[q]) ** 2).sum(axis=1)
    distance[q] = np.inf
    return set(np.argsort(distance)[:k].tolist())


def test_nearest_of_outlying_queries(spark):
    """Most vectors point one way; a query that points elsewhere still gets its ten nearest."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 16)) * 0.01 + np.eye(16)[0]
    x[::1000] = -np.eye(16)[3:9] * 5
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in neighbours.nearest(df, F.col("vec_id") % 1000 == 0).collect():
        got[r.query_id].add(r.vec_id)
    assert got == {q: exact_nearest(x, q) for q in range(0, 6000, 1000)}


def test_nearest_of_vectors_of_different_length(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(10_000, 64)) * np.exp(0.5 * rng.normal(size=(10_000, 1)))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in neighbours.nearest(df, F.col("vec_id") % 100 == 0).collect():
        got[r.query_id].add(r.vec_id)
    assert sum(len(got[q] & exact_nearest(x, q)) for q in range(0, 10_000, 100)) >= 0.93 * 1000


def test_pipeline(spark, docs, tmp_path):
    import corpus_pipeline
    folder = str(tmp_path)
    docs.union(docs.where("doc_id = 7")).write.parquet(os.path.join(folder, "documents.parquet"))
    table, sizes = spark.read.parquet(os.path.join(folder, "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, folder)
        assert table.columns == docs.columns
        sizes.append(table.count())
    assert sizes[0] < len(ODD_TEXTS) and sizes[1] == sizes[0] - 2
    assert corpus_pipeline.run(spark, folder).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0


def test_stages_keep_rows_that_share_or_lack_an_id(spark, tmp_path):
    """A repeated id may stand for different texts, of which only one is a copy; made-up rows."""
    import corpus_pipeline
    words = [" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "green", "blue", "grey")]
    rows = [(1, words[0]), (7, words[1]), (7, words[2]), (9, words[1]), (None, words[3]), (7, words[2])]
    table = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    left = [(1, words[0]), (7, words[2]), (9, words[1]), (None, words[3])]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        if stage is not corpus_pipeline.known_language:
            assert sorted(map(str, table.select("doc_id", "text").collect())) == sorted(
                str(r) for r in spark.createDataFrame(left, "doc_id long, text string").collect())


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    """Two texts that share an id, one of them unique; copies without an id; one row twice."""
    unique, copied = "".join(f"{i} " for i in range(300)), "".join(f"{i * i} " for i in range(200))
    rows = [(1, unique), (1, copied), (2, copied), (None, copied), (None, "short"), (3, "x" * 10 + unique[::-1]), (3, "x" * 10 + unique[::-1])]
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.n_bytes, r.n_removed) for r in got.collect()) == Counter(
        (i, len(t), 0 if t in (unique, "short") else len(t)) for i, t in rows)


def test_masked_counts_keep_rows_with_shared_and_missing_ids(spark):
    texts = ["ask made.up@example.com now", "write to a-b@c.example or made.up@example.com", "no address"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[0]), (None, texts[0]), (None, texts[2]), (2, texts[1]), (3, None)]
    content = tokenizer_file(BPE)
    got = edits.new_edited_counts(spark.createDataFrame(rows, "doc_id long, text string"), edits.cleaning_edits, content)
    assert Counter((r.doc_id, r.n_tokens, r.n_tokens_edited) for r in got.collect()) == Counter(
        (i, *(len(ids_of(t, 0)) - 1 for t in (text or "", cleaned(text or "")[0]))) for i, text in rows)


def test_documents_come_as_often_as_the_mix_takes_them(spark, docs):
    for weights in ((1, 2, 3), (5, 1, 1)):
        want = {(r.doc_id): round(r.taken / r.size) if r.size else 0 for r in mixing.mix(docs, weights).collect()}
        got = Counter(r.doc_id for r in mixing.repeated_documents(docs, weights).collect())
        assert {i: got[i] for i in want} == want
    assert mixing.repeated_documents(docs).columns == docs.columns
    assert mixing.repeated_documents(docs.where("false")).count() == 0
