"""The corpus operators that work document by document, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import zlib
from math import exp, factorial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpus_pipeline import free_of_benchmarks, one_of_each
from tests.llm.rows import documents, invented_texts
from tillwise.llm import tables, vector_search
from tillwise.llm.chat_format import conversation_digests, escape, format_conversations, parse_turns, unescape
from tillwise.llm.decontamination import align, find_benchmark_items
from tillwise.llm.hashing import byte_hash
from tillwise.llm.quality_classifier import document_quality, fit, score_quality
from tillwise.llm.source_mixing import mix_sources, poisson_table
from tillwise.llm.token_files import WordwiseEncoder, pack, read_token_files, token_digests, unpack, write_token_files
from tillwise.llm.url_filter import SITE_RULES, host_reputation, judge_urls
from tillwise.llm.vector_search import scaled_integers, top_k

#: Made up for the tests: texts that look like the marks of chat templates.
MARKS = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|turn|>", "<\\\\|", "<<SYS>>", "[\\INST]", "<s><s>", "<", "", "a\nb"]


def test_conversations_read_back_as_they_were(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(MARKS)]
    turns += [(2, 0, "user", "no answer"), (3, 0, "assistant", None), (3, None, None, "first"), (4, 5, "<|text|>", "x"), (4, 5, "assistant", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = format_conversations(table).collect()
    trained = [(e.conv_id, e.text[e.loss_start:e.loss_end]) for e in sorted(examples, key=lambda e: (e.conv_id, e.example))]
    plain = spark.createDataFrame(trained, "conv_id long, text string").select("conv_id", unescape(F.col("text"))).collect()
    assert [t for c, t in plain if c == 1] == MARKS[1::2]
    whole = {e.conv_id: e.text for e in examples if e.complete}
    read = spark.createDataFrame(list(whole.items()), "conv_id long, text string").select("conv_id", parse_turns(F.col("text"))).collect()
    read = {c: [(t.role, t.text) for t in turns] for c, turns in read}
    assert read[1] == [(role, text) for _, _, role, text in turns[:len(MARKS)]]
    assert read[3] == [("", "first"), ("assistant", "")] and read[4] == [("<|text|>", "x"), ("assistant", "y")]
    digests = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}
    assert digests[1].loss_chars == sum(map(len, MARKS[1::2])) and digests[2].loss_chars == 0 and digests[2].n_turns == 1


def test_escaping_is_reversible(spark):
    texts = ["".join(x) for x in zip(MARKS * 3, sorted(MARKS * 3))]
    table = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("safe"))
    for text, safe, back in table.select("text", "safe", unescape(F.col("safe"))).collect():
        assert back == text and "<|" not in safe and "[INST]" not in safe and "</s>" not in safe


def test_benchmark_items_are_found_when_edited(spark):
    words = [f"wort{i}" for i in range(40)]
    item = " ".join(words)
    edited = " ".join("anders" if i % 7 == 3 else w for i, w in enumerate(words))
    texts = [None, "", item, "vorher " + edited.upper() + " nachher", " ".join(words[:12]), " ".join(reversed(words)), "x, ".join(words)]
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, item), (3, "too short")], "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(2, 1), (3, 1)]
    assert find_benchmark_items(documents(spark, texts), benchmark.limit(0)).collect() == []
    assert find_benchmark_items(documents(spark, []), benchmark).collect() == []


def test_edited_items_are_found_without_an_exact_copy(spark):
    words = [f"wort{i}" for i in range(40)]
    # Made up: an item's passage with six words changed, in a share of all documents that common language has too.
    edited = " ".join("anders" if i % 7 == 3 else w for i, w in enumerate(words))
    texts = [f"{i} {edited} {i}" if i % 3 == 0 else f"etwas anderes {i}" for i in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in found.collect()) == list(range(0, 30, 3))


def test_items_of_one_or_two_words_are_found_exactly(spark):
    benchmark = spark.createDataFrame([(1, "Xyzzy!"), (2, "plugh plover"), (3, "?"), (4, "a b c")], "item_id long, text string")
    found = find_benchmark_items(documents(spark, ["say xyzzy, plugh", "plugh; PLOVER", "plugh x plover", "?", None, "a b c xyzzy"]), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 2), (5, 1), (5, 4)]


def test_items_found_equal_aligning_each_with_every_document(spark):
    # Made-up items, and documents that hold them with words changed, added, left out or moved.
    pick = random.Random(12)
    vocabulary = [f"wort{i}" for i in range(300)]
    items = [pick.choices(vocabulary, k=pick.choice([2, 5, 12, 30])) for _ in range(12)]
    texts = []
    for _ in range(150):
        words = list(pick.choice(items))
        for _ in range(pick.randint(0, len(words) // 4)):
            at = pick.randrange(len(words))
            words[at:at + pick.randint(0, 1)] = pick.choices(vocabulary, k=pick.randint(0, 1))
        texts.append(pick.choices(vocabulary, k=pick.randint(0, 40)) + words + pick.choices(vocabulary, k=5))
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_benchmark_items(documents(spark, [" ".join(t) for t in texts]), table).collect()}
    number = {w: i for i, w in enumerate(vocabulary)}
    numbered = [[np.array([number[w] for w in words]) for words in group] for group in (items, texts)]
    scores = {(d, i): align(item, text) for i, item in enumerate(numbered[0]) for d, text in enumerate(numbered[1])}
    assert all(scores[pair] == pytest.approx(score) for pair, score in found.items())
    # Edits of at most one word in five leave a score of 0.8 or more where words only changed.
    missed = {pair for pair, score in scores.items() if score >= 0.8 and pair not in found and len(items[pair[1]]) > 2}
    assert not missed and len(found) > 100


def test_contaminated_documents_go_with_or_without_id(spark, tmp_path):
    item = " ".join(f"wort{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = documents(spark, [item, "a " + item, "clean", "clean too", None], [None, 1, None, 3, None])
    table = table.withColumn("text_hash", F.lit("own"))
    kept = free_of_benchmarks(spark, table, str(tmp_path))
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "clean", "clean too"] and kept.columns == table.columns
    assert {r.text_hash for r in kept.collect()} == {"own"}


def test_one_of_each_keeps_one_row_of_repeated_ones(spark):
    long = " ".join(f"wort{i}" for i in range(40))
    table = documents(spark, [long, long, long, "b", "b", "c", "b", None, None], [1, 1, 2, None, None, 3, 4, None, None])
    kept = one_of_each(spark, table, "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, long), (3, "c"), (4, "b"), (None, "b"), (None, None)], key=str)
    assert kept.columns == table.columns


def test_alignment_scores_like_the_full_table():
    draw = np.random.default_rng(0)
    for _ in range(100):
        a, b = draw.integers(0, 4, draw.integers(1, 12)), draw.integers(0, 4, draw.integers(0, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert align(a, b) == table.max() / len(a)


def test_poisson_tables_and_expected_mix(spark):
    rates = spark.createDataFrame([(0.1,), (1.0,), (7.5,), (900.0,)], "rate double")
    for rate, low, table in rates.select("rate", *poisson_table(F.col("rate"))).collect():
        assert low == max(0, int(rate - 10 * rate**0.5 - 20)) and table[-1] == pytest.approx(1) and table == sorted(table)
        if rate < 10:
            assert table[3] == pytest.approx(sum(exp(-rate) * rate**k / factorial(k) for k in range(4)))
    table = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                     F.when(F.col("id") % 6 > 0, "big").when(F.col("id") % 12 > 0, "small").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 0.0)], "source string, weight double")
    mixed = mix_sources(table, weights)
    counts = dict(mixed.groupBy("source").count().collect())
    assert counts["big"] == pytest.approx(1500, rel=0.1) and counts["small"] == pytest.approx(1500, rel=0.1) and counts[None] == pytest.approx(3000, rel=0.1)
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(table.repartition(7), weights).collect(), key=str)
    assert mix_sources(documents(spark, [])).collect() == []
    assert mix_sources(documents(spark, ["a", None], [None, None])).columns == documents(spark, []).columns


def test_quality_on_held_out_labels(spark, sf001):
    labels = tables.read(spark, sf001, "labels")
    rows = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(p == q for p, q in rows) / len(rows) > 0.95


def test_every_text_gets_a_score(spark):
    network = fit([b"good text " * 9, b"@@@ ### " * 9], [1, 0], steps=30)
    texts = [None, "", "x", "long " * 60_000]
    rows = score_quality(documents(spark, texts), network).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert rows[3].score == pytest.approx(network.scores([texts[3].encode()])[0])
    assert 0 <= fit([], []).scores([b"anything"])[0] <= 1


@pytest.mark.parametrize("block_bytes", [vector_search.BLOCK_BYTES, 10 * 8 * 8])
def test_top_k_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(vector_search, "BLOCK_BYTES", block_bytes)
    random = np.random.default_rng(3)
    vectors = {i: random.integers(-3, 4, 8).tolist() for i in range(300)}
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, [x / 64 + 1 / 999 for x in v]) for i, v in vectors.items()] + odd, "vec_id long, v array<double>")
    table = table.select("vec_id", scaled_integers(F.col("v")).alias("terms"))
    got = {}
    for r in sorted(top_k(table.where("vec_id % 20 = 0"), table, 20).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 20):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:20]]
    assert set(got) == set(range(0, 300, 20))
    assert len(top_k(table.where("vec_id = 0"), table.where("vec_id < 4")).collect()) == 3


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700))
def test_packed_ids_come_back(ids):
    ids = np.array(ids, dtype=np.uint32)
    assert (unpack(pack(ids), len(ids)) == ids).all()


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_encode_like_whole_texts(tokenizer_json):
    import pyarrow as pa
    from tokenizers import Tokenizer

    whole, encoder = Tokenizer.from_str(tokenizer_json), WordwiseEncoder(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(st.sampled_from(" \n\t\x1d\x85\xa0\u2003\u3000aZ.,'s!é àÅ1|<>字"), max_size=14), min_size=1, max_size=5))
    def check(texts):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [whole.encode(t, add_special_tokens=False).ids for t in texts]

    check()


def test_long_regular_words_keep_their_own_ids(tokenizer_json):
    import pyarrow as pa
    from tokenizers import Tokenizer

    # Made up: in these two words a and b change places so regularly that sums of their letters' hashes are equal.
    parity = [i.bit_count() % 2 for i in range(2048)]
    words = ["".join("ab"[p] for p in parity), "".join("ba"[p] for p in parity)]
    sums = byte_hash(np.frombuffer("".join(words).encode(), dtype=np.uint8)).stretches(np.array([0, 2048]), np.array([2048, 4096]))
    assert sums[0] == sums[1]
    ids, lengths = WordwiseEncoder(tokenizer_json).encode(pa.array(words))
    whole = Tokenizer.from_str(tokenizer_json)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [whole.encode(w, add_special_tokens=False).ids for w in words]


def test_token_files_hold_every_document(spark, tokenizer_json, tmp_path):
    from tokenizers import Tokenizer

    texts = invented_texts(8, 40)
    write_token_files(documents(spark, texts).repartition(5), str(tmp_path / "files"), tokenizer_json)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_digests(read_token_files(spark, str(tmp_path / "files"))).collect()}
    whole, start = Tokenizer.from_str(tokenizer_json), 0
    for doc_id, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_urls_are_judged_by_the_longest_rule(spark):
    cases = {
        "http://A.Example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/fr/1": ("b.net", "/fr/1", "net/fr/", "block"), "http://b.net?a=/fr/": ("b.net", "", None, "allow"),
        "b.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, 1) for i in range(8)] + [(99, 0), (3, None)], "page_id long, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, SITE_RULES).dropDuplicates(["page_id"]).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_urls(pages.limit(0), outcomes.limit(0)).collect() == []


def test_small_hosts_are_judged_with_their_domain(spark):
    rows = [("a.bad.org", 0)] * 60 + [("b.bad.org", 0)] * 50 + [("c.bad.org", 1)] + [("a.good.org", 1)] * 80 + [("b.good.org", 0)]
    known = {(r.level, r.name): r for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert known["host", "c.bad.org"]["mean"] < 0.6 < known["domain", "good.org"]["mean"]
    assert known["host", "a.bad.org"]["mean"] < known["host", "b.good.org"]["mean"]
    assert all(r["bound"] < r["mean"] for r in known.values())


def test_domains_under_long_suffixes_are_their_own(spark):
    rows = [("www.bad.co.uk", 0)] * 60 + [("www.good.co.uk", 1)] * 60 + [("www.fine.org", 1)]
    known = {(r.level, r.name): r["mean"] for r in host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert known["domain", "bad.co.uk"] < 0.2 and known["domain", "good.co.uk"] > 0.8
    assert ("suffix", "co.uk") in known and ("suffix", "org") in known and ("domain", "co.uk") not in known
