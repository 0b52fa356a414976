"""Each operator against a brute-force version or a known answer, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewise.llm import byte_model, exact_dedup, mixing, near_dedup, packing, quality, queries, repeats, textbytes, toxicity, url_trust, vector_graph, word_rates
from pricewise.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, row string, size int"
VOCABULARY = "byte_bpe_50k.json"


def _text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(("ba", "ko", "ri", "é", "Tu")) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, null and empty texts, a long text, and columns named like inner ones."""
    rng = random.Random(3)
    base = [_text(rng, n) for n in (3, 40, 90, 300, 6000)]
    texts = [None, "", " \n", *base, base[2], base[2], base[3] + " end", base[3].replace("ba", "bu", 3), "x " + base[2] + " y", base[1] * 3]
    texts += [_text(rng, 60) for _ in range(20)]
    return [(i * 3 % 101, t, ("en", "de", None)[i % 3], f"s{i % 4}", "r", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_follow_the_word_split(rows):
    import pyarrow as pa

    texts = [r[1] for r in rows]
    hashes, first = textbytes.words(pa.array(texts))
    split = [(t or "").encode().lower().split() for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in split]
    assert len(set(hashes.tolist())) == len({w for ws in split for w in ws})


def test_exact_copies(docs, rows, nothing):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    got = exact_dedup.mark_copies(docs)
    assert got.columns == [*docs.columns, "keep_id", "group_size", "kept"]
    for r in got.collect():
        same = groups[r["text"] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
    assert exact_dedup.mark_copies(docs.union(docs)).where("kept").count() == len(groups)
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_near_copies(spark, docs, rows, nothing):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    rng = random.Random(5)
    base = _text(rng, 150).split()
    group = []
    for i in range(120):  # one group of near copies with few and with many changes
        words = list(base)
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = _text(rng, 1) + str(rng.randrange(99))
        if i % 4 == 0:  # smaller sets, which lie within others
            words = words[rng.randint(0, 15) : len(words) - rng.randint(0, 15)]
        group.append((1000 + i, " ".join(words), "en", "s", "r", 0))
    everything = rows + group
    sets = {r[0]: shingles(r[1]) for r in everything}
    low = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[a]]
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    got = near_dedup.near_copies(docs.union(spark.createDataFrame(group, SCHEMA)), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(sets[i]), low[i], low[i] == i) for i in sets}
    assert near_dedup.near_copies(nothing).count() == 0


def test_stages_pass_on_columns_named_like_their_own(spark, docs, rows):
    import corpus_pipeline

    named = docs.withColumns({name: F.lit(7) for name in ("kept", "keep_id", "group_size", "copies", "document", "tokens")})
    unique = corpus_pipeline.drop_exact_copies(spark, named, "")
    assert unique.columns == named.columns and unique.where("kept = 7 and copies = 7 and document = 7").count() == len({r[1] or "" for r in rows})
    mixed = corpus_pipeline.mix_sources(spark, named, "")
    assert mixed.columns == named.columns and mixed.where("copies = 7 and tokens = 7").count() == mixed.count() > 0
    assert exact_dedup.mark_copies(named).where("kept").count() == len({r[1] or "" for r in rows})


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of vocabulary files")
def test_packing_holds_every_token_once(docs, rows, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = Tokenizer.from_file(file)
    end = "<|endoftext|>"
    odd = [f"a  {end} b", f"{end}{end}  c", f"two  {end}", f"no end <|endof text|> {end}"]
    odd = [(1000 + i, text, "en", "s", "r", 0) for i, text in enumerate(odd)]
    docs = docs.union(docs.sparkSession.createDataFrame(odd, SCHEMA))
    expected = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in [*rows, *odd]}
    pieces = packing.pack(docs, file, 128).orderBy("sequence_id", "offset").collect()
    assert [p["sequence_id"] * 128 + p["offset"] for p in pieces] == np.cumsum([0, *(p["size"] for p in pieces)])[:-1].tolist()
    got = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["offset"] + p["size"] <= 128 and p["start"] == len(got[p["doc_id"]])
        got[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert got == expected
    assert packing.pack(nothing, file).count() == 0


@pytest.mark.parametrize("largest", [2_000, 1])  # 1: every anchor counts as too much for one task
def test_repeated_passages(docs, rows, nothing, monkeypatch, largest):
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choice(b"ab\xff") for _ in range(rng.randint(0, 20)))
        assert repeats.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])
    seen, expected = set(), {}
    for doc_id, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        gone = bytearray(len(text))
        for start in range(len(text) - 99):
            if text[start : start + 100] in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(text[start : start + 100])
        expected[doc_id] = (sum(gone), len(gone.replace(b"\0", b" ").split()), hashlib.sha256(bytes(c for c, g in zip(text, gone) if not g)).hexdigest())
    monkeypatch.setattr(repeats, "LARGEST", largest)
    got = repeats.remove_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], hashlib.sha256(r["kept_text"]).hexdigest()) for r in got} == expected
    assert sum(n for n, _, _ in expected.values()) > 0
    assert repeats.remove_repeats(nothing).count() == 0


def test_only_segments_alike_around_their_anchor_are_ordered(monkeypatch):
    rng, ordered, order = np.random.default_rng(5), [], repeats.suffix_order
    monkeypatch.setattr(repeats, "suffix_order", lambda text: ordered.append(text) or order(text))
    anchor = rng.bytes(repeats.ANCHOR)
    code = int(textbytes.span_hashes(textbytes.prefix_sums(np.frombuffer(anchor, np.uint8)), np.array([0]), np.array([len(anchor)])).view(np.int64)[0])

    def runs(segments):
        found = repeats.repeated_runs(pd.DataFrame({"doc_id": range(len(segments)), "start": 7, "windows": [len(x) - 99 for x in segments], "anchor": code, "segment": segments}), 100)
        return found[["doc_id", "start", "windows"]].to_numpy().tolist()

    apart = [rng.bytes(50) + anchor + rng.bytes(50) for _ in range(5)]
    assert runs(apart) == [] and ordered == []
    for ahead in range(77):  # one window in common, with its anchor at every place
        left, right = rng.bytes(ahead), rng.bytes(76 - ahead)
        pair = [left + anchor + right + b"x", b"yz" + left + anchor + right]
        assert runs([*apart, *pair]) == [[6, 9, 1]]
        assert ordered.pop() == b"".join(x + b"\0" for x in pair)


def test_text_scores(docs, rows, nothing):
    trained = byte_model.grams(docs)
    every = trained.select(F.explode(F.expr("transform(sequence(0, 255), b -> shiftleft(shiftright(gram, 8), 8) + b)")).alias("gram")).distinct()
    sums = byte_model.gram_logs(trained, every, Scratch(docs.sparkSession)).groupBy(F.shiftright("gram", 8)).agg(F.sum(F.pow(F.lit(10.0), "log10")).alias("p")).toPandas()
    assert len(sums) > 256 and np.allclose(sums.p, 1, atol=1e-3)  # a distribution in every context
    scores = {r["doc_id"]: r["score"] for r in byte_model.text_scores(docs, docs, Scratch(docs.sparkSession)).collect()}
    assert len(scores) == len(rows) and all(s < 0 for s in scores.values())
    counts = Counter(w for r in rows for w in [*(r[1] or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in word_rates.base_scores(docs, docs, Scratch(docs.sparkSession)).collect():
        words = [*next(x[1] or "" for x in rows if x[0] == r["doc_id"]).encode().lower().split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), len(words), total)
        assert abs(r["base_score"] - sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)) < 1e-6
    empty = byte_model.gram_logs(byte_model.grams(nothing), docs.sparkSession.sql("select 65L as gram"), Scratch(docs.sparkSession))
    assert abs(empty.first()["log10"] + np.log10(256)) < 1e-4
    assert word_rates.base_scores(nothing, nothing, Scratch(docs.sparkSession)).count() == 0


def test_a_context_is_kept_however_large_the_corpus(spark):
    common = spark.createDataFrame([(0, 600_000)], "gram long, n long").union(spark.sql("select id * 7919 + 1099511627776 as gram, 1000L as n from range(1000)"))
    rare = int.from_bytes(b"quick!", "big")
    trained = common.union(spark.createDataFrame([(rare, 10)], "gram long, n long"))
    assert byte_model.gram_logs(trained, trained, Scratch(spark)).where(F.col("gram") == rare).first()["log10"] > -0.5


def test_likelihood_of_rows_with_null_and_repeated_ids(spark, tmp_path):
    ids = [None, None, 1, 1, 1, 2]
    spark.createDataFrame([(i, "some text") for i in ids], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.text_likelihood(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(ids) and all(r["score"] < 0 for r in got)


def _labelled(spark, bad):
    """600 made-up texts; every fifth holds what ``bad`` makes of one of its words."""
    rng = random.Random(11)
    texts = [_text(rng, rng.randint(5, 120)).split() for _ in range(600)]
    for i in range(0, 600, 5):
        texts[i] = bad(texts[i])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    return docs, spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).cast("int").alias("label"))


def test_toxic_passages_are_found_on_held_out_texts(spark, nothing):
    docs, labels = _labelled(spark, lambda words: [*words[:3], "vilest", "words", *words[3:]])
    model = toxicity.learn(docs, labels.where("doc_id < 400"), "label")
    rows = toxicity.toxic_passages(docs, model).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0 and r["doc_id"] < 600) for r in rows) and len(rows) == 602
    assert all(r["passages"][0]["first_word"] == 3 for r in rows if r["score"] >= 0.5)
    assert toxicity.toxic_passages(nothing, toxicity.learn(nothing, labels, "label")).count() == 0


def test_toxic_terms_are_found_in_texts_without_spaces(spark):
    rng = random.Random(11)
    plain, toxic = [chr(0x4E00 + i) for i in range(60)], ["\u6bd2\u8a00", "\u6076\u8bed", "\u8fb1\u9a82"]  # made up for the test
    texts = []
    for i in range(400):
        parts = [rng.choice(plain) for _ in range(rng.randint(40, 80))]
        if i % 2:
            for _ in range(6):
                parts.insert(20 + rng.randrange(6), rng.choice(toxic))
        texts.append((i, "".join(parts), i % 2))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, docs.where("doc_id < 300").select("doc_id", "toxic"))
    scores = toxicity.toxic_passages(docs.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scores)
    assert all(p["first_word"] == 0 and p["words"] == 1 for r in scores for p in r["passages"])


def test_maximal_segments():
    segments = toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))
    assert segments == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_quality_on_held_out_texts(spark, nothing):
    docs, labels = _labelled(spark, lambda words: [w.upper() + "!!" for w in words])
    model = quality.learn(docs, labels.where("doc_id < 400"), "label")
    rows = [r for r in quality.quality_scores(docs, model).collect() if 400 <= r["doc_id"] < 600]
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in rows]) > 0.97
    wide = docs.withColumn("score", F.lit(1))
    assert quality.keep_good(wide, model, 0.0).columns == wide.columns and quality.keep_good(wide, model, 0.0).count() == 602
    assert quality.quality_scores(nothing, quality.learn(nothing, labels, "label")).count() == 0


def test_mixture_meets_its_weights(spark, nothing):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('a ', 9) as text", "case when id % 4 = 0 then 'x' when id % 4 = 1 then null else 'y' end as lang", "id as copies_made")
    weights = {"lang": {"x": 2.0, "y": 1.0}}
    mixed = mixing.mix(docs, {"lang": F.col("lang")}, weights).groupBy("lang").agg(F.sum("copies").alias("n")).collect()
    assert {r["lang"]: r["n"] for r in mixed} == {"x": 2000, "y": 1000, None: 1000}
    short = mixing.mix(docs, {"lang": F.col("lang")}, {"lang": {"x": 98.0, "y": 1.0}}, max_epochs=2).groupBy("lang").agg(F.sum("copies").alias("n")).collect()
    assert {r["lang"]: r["n"] for r in short} == {"x": 2000, "y": 1000, None: 1000}  # what x can't use goes to its siblings
    assert mixing.repeated(mixing.mix(docs, {"lang": F.col("lang")}, weights)).count() == 4000
    assert mixing.mix(nothing, {"lang": F.col("lang")}, weights).count() == 0


def test_likelihood_saves_the_texts_once(spark, tmp_path, monkeypatch):
    spark.range(9).selectExpr("id as doc_id", "concat('text ', id) as text").write.parquet(f"{tmp_path}/documents.parquet")
    saved, save = [], Scratch.save
    monkeypatch.setattr(Scratch, "save", lambda self, name, rows: saved.extend(c for c in rows.columns if c == "text") or save(self, name, rows))
    assert queries.text_likelihood(spark, str(tmp_path)).count() == 9 and saved == ["text"]


def test_mixture_counts_words_once(spark, capsys):
    docs = spark.range(40).selectExpr("id as doc_id", "'a b' as text", "'x' as lang")
    mixing.mix(docs.repartition(2), {"lang": F.col("lang")}, {}).select("doc_id", "copies").explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1  # only for the documents at which a budget ends


def test_vocabulary_is_built_once_in_a_process():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        text = f.read()
    assert packing._vocabulary(text) is packing._vocabulary(text[:9] + text[9:])


def test_a_large_source_gets_no_more_than_others(spark):
    rows = [(i, "word " * 9, "en" if i % 2 else "es", "large" if i % 10 < 6 else f"s{i % 10}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(docs, queries.mix_levels(), queries.MIX_WEIGHTS).groupBy("lang", "source").agg(F.sum("copies").alias("n")).collect()
    got = {(r["lang"], r["source"]): r["n"] for r in mixed}
    want = {("en", "large"): 4000 * 2 / 3 / 3, ("es", "large"): 4000 / 3 / 3}
    assert all(abs(got[leaf] - n) <= 2 for leaf, n in want.items()) and sum(got.values()) == pytest.approx(4000, abs=6)


def test_url_rules_and_spread_distrust(spark):
    pages = [
        (1, "http://Good.com/a?x", '<a href="https://Friend.org/">'), (2, "https://bad.net/en/1", None), (3, "http://friend.org/x#y", ""),
        (4, "http://farm.org/", '<a href="//bad.net/en/2">'), (5, None, "x"), (6, "no url", None), (7, "http://sub.good.com", None),
    ]
    rules = [url_trust.Rule("allow", "com/"), url_trust.Rule("block", "bad.net/en/"), url_trust.Rule("block", "net/")]
    got = {r["page_id"]: tuple(r)[1:5] for r in url_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("bad.net", "/en/1", "bad.net/en/", "block"), 3: ("friend.org", "/x", None, "allow"),
        4: ("farm.org", "/", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("sub.good.com", "", None, "allow"),
    }


def test_distrust_reaches_hosts_of_one_domain(spark):
    urls = ["http://a.farm.net/es/1", "http://a.farm.net/en/1", "http://a.farm.net/en/2", "http://x.b.farm.net/", "http://c.other.net/", "http://10.0.0.1/es/", "http://11.0.0.1/"]
    pages = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_trust.judge(pages, [url_trust.Rule("block", "farm.net/es/"), url_trust.Rule("block", "10.0.0.1/")]).collect()}
    assert got == {0: "block", 1: "block", 2: "block", 3: "block", 4: "allow", 5: "block", 6: "allow"}


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 16))
    x[100:160] = x[7] + 0.05 * rng.normal(size=(60, 16))
    x[200:220] = x[9]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    vectors = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in vector_graph.near_vectors(vectors).collect()}
    u = vector_graph.unit(x.astype(np.float32))
    near = u @ u.T >= 0.95
    links = near.sum(1) - 1
    assert sum(got[i]["n_links"] for i in range(400)) >= 0.99 * links.sum() > 0
    assert all(got[i]["n_links"] <= links[i] for i in range(400)) and {got[i]["component_id"] for i in range(200, 220)} == {9}
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(900, 905))
    assert vector_graph.near_vectors(vectors.limit(0)).count() == 0
