import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationmaster.llm import (
    budget_mix, chunk_reuse, compression_quality, hash_tree, neighbour_graph, ngram_ratio,
    prefix_tree_join, repeated_lines, repeated_passages, token_store,
)
from tests.llm.corpus import BLANKS, TO_LOWER, WORD, groups, odd_texts, prose

SCHEMA = "doc_id long, text string, size int, part string, id int"  # the last three clash with working names


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i % 3, None, 7) for i, t in odd_texts().items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_new_shard_only_takes_rows(spark, nothing):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    tree = hash_tree.layout(12)
    got = hash_tree.place(rows.withColumn("later", hash_tree.shard_of(F.col("doc_id"), hash_tree.grown(tree))), tree).collect()
    assert all(r.later in (r.shard, 12) for r in got) and 150 < sum(r.later == 12 for r in got) < 480
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n)) and 230 < n < 440
    assert hash_tree.place(nothing, tree).count() == 0


def test_weight_change_moves_rows_only_into_its_path(spark):
    tree = hash_tree.layout(8, regions=2, racks=2)
    heavier = [hash_tree.Shard(s.region, s.rack, s.number, 3.0 if s.number == 0 else 1.0) for s in tree]
    rows = spark.range(3000).select(hash_tree.shard_of(F.col("id"), tree).alias("a"), hash_tree.shard_of(F.col("id"), heavier).alias("b")).collect()
    region = {s.number: s.region for s in tree}
    assert all(region[r.b] == region[0] for r in rows if r.a != r.b)


def test_chunks_encode_and_decode_like_the_tokenizer(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for r in chunk_reuse.encode_documents(docs, path).collect():
        ids = whole.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == whole.decode(ids, skip_special_tokens=False)
    assert chunk_reuse.encode_documents(nothing, path).count() == 0


def test_budget_flows_to_siblings_first(spark, nothing):
    rows = [(i, "a" if i < 40 else "b", "x" if i % 40 < 4 else "y", 10) for i in range(80)]
    table = spark.createDataFrame([*rows, (80, None, None, None)], "doc_id long, lang string, source string, n long")
    taken = budget_mix.mix(table, ["lang", "source"], F.col("n"), {("a", "x"): 9.0}, budget=400, max_epochs=2.0).collect()
    used = Counter()
    for r in taken:
        used[r.lang, r.source] += r.epochs * r.n_tokens
    # Of 200 for `a`, x may give 80 at most; the rest comes from its sibling y, not from b.
    assert used["a", "x"] == 80 and abs(used["a", "y"] - 120) <= 10 and abs(used["b", "x"] + used["b", "y"] - 200) <= 20
    assert len(taken) == 81
    assert budget_mix.mix(nothing.withColumn("lang", F.lit("a")), ["lang"], F.lit(1)).count() == 0


def test_word_rules(docs, nothing):
    for r in ngram_ratio.word_rules(docs).collect():
        w = WORD.findall(r.text or "")
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    assert ngram_ratio.judge(nothing, nothing).count() == 0


def test_trusted_documents_are_found_where_they_lie(spark):
    docs = spark.range(0, 60_000, 1, 6).select(F.when(F.col("id") % 1000 != 7, F.col("id") * 7919).alias("doc_id"), F.spark_partition_id().cast("string").alias("text"))
    trusted = spark.range(20_000).select((F.col("id") * 3 * 7919).alias("doc_id"))
    trusted = trusted.union(trusted.limit(50)).union(spark.sql("select cast(null as bigint)"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables of any size
    try:
        got = ngram_ratio.mark_trusted(docs, trusted).withColumn("now", F.spark_partition_id().cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(got) == 60_000 and all(r.now == r.text for r in got)
    assert all(r.trusted == (r.id is not None and r.id % (3 * 7919) == 0) for r in got)


def test_ngram_ratio_and_compression_tell_good_from_bad(spark):
    good, junk = [prose(i, 80) for i in range(60)], [prose(i, 80).replace(" ", "*** ") for i in range(100, 160)]
    table = spark.createDataFrame([(i, t, int(i < 60)) for i, t in enumerate(good + junk)], "doc_id long, text string, quality int")
    judged = ngram_ratio.judge(table, table.where("quality = 1 and doc_id < 30")).collect()
    assert all(r.kept == bool(r.quality) for r in judged)
    model = compression_quality.fit_from_tables(table.drop("quality"), table.drop("text"), allowed=F.col("doc_id") % 3 != 0)
    held = compression_quality.score(table.where("doc_id % 3 = 0"), model).collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in held) >= 0.95 * len(held)
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    a, b = compression_quality.score(blank, model).collect()
    assert 0 <= a.score == b.score <= 1


def test_similar_texts(docs, nothing):
    sets = {}
    for i, t in odd_texts().items():
        w = WORD.findall((t or "").translate(TO_LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    expected = groups(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    for slice_grams in (200_000, 100):
        got = prefix_tree_join.similar_texts(docs, slice_grams=slice_grams).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert prefix_tree_join.similar_texts(nothing).count() == 0


def test_small_sets_that_must_link_do(spark):
    # Made-up pairs with just enough n-grams in common, and pairs with one too few, for all sizes up to 30.
    rows, expected = [], {}
    for a in range(1, 31):
        for b in range(-(-80 * a // 100), a + 1):
            least = -(-80 * (a + b) // 180)
            for shared in {least, least - 1} - {0}:
                if shared <= b:
                    i = len(rows)
                    both = [f"w{i}x{k}" for k in range(shared + 4)]
                    rows += [(i + s, " ".join(both + [f"t{i + s}x{k}" for k in range(n - shared)])) for s, n in ((0, a), (1, b))]
                    expected |= {i: i, i + 1: i if shared == least else i + 1}
    got = prefix_tree_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(rows) > 300 and {r.doc_id: r.component_id for r in got} == expected


def test_a_common_quotation_brings_no_texts_together(spark):
    rows = [(text, 5, gram) for text in range(40) for gram in (1, *range(100 + text // 2 * 10, 108 + text // 2 * 10))]
    grams = spark.createDataFrame(rows, "id long, need int, gram long").withColumn("parts", F.lit(1))
    found = prefix_tree_join.blocks_of(grams).collect()
    assert {r["node"]: r["component"] for r in found} == {i: i - i % 2 for i in range(40)}


def test_hashes_met_twice_are_found_from_few_bytes(spark):
    rng = np.random.default_rng(4)
    own = [rng.integers(0, 1 << 64, 300_000, dtype=np.uint64) for _ in range(2)]
    both = rng.integers(0, 1 << 64, 500, dtype=np.uint64)
    packed = pd.concat([prefix_tree_join._packed(np.concatenate([x, both])) for x in own])
    assert sum(len(zlib.compress(x, 1)) for x in packed["steps"]) < 4 * 600_000
    rows = spark.createDataFrame(packed, "group int, steps binary")
    found = {r["h"] for r in prefix_tree_join.met_twice(rows).collect()}
    assert set(prefix_tree_join._cut_off(both).view(np.int64).tolist()) <= found and len(found) < 510


def test_texts_without_shared_ngrams_send_no_rows(spark, monkeypatch):
    # Made-up texts that have nothing in common, and one pair that differs in its last word.
    texts = [prose(i, 80) for i in range(300)] + [prose(0, 80) + " more"]
    sent, real = [], prefix_tree_join.blocks_of
    monkeypatch.setattr(prefix_tree_join, "blocks_of", lambda grams: sent.append({r["id"] for r in grams.select("id").distinct().collect()}) or real(grams))
    got = prefix_tree_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 300 for i in range(301)}
    assert {0, 300} <= sent[0] and len(sent[0]) < 10


def test_shared_lines(docs, nothing):
    key = lambda line: line.strip(BLANKS).translate(TO_LOWER)
    texts, holders = odd_texts(), {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    assert gone
    for r in repeated_lines.drop_shared_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        left = [x for x in lines if gone.get(key(x), r.doc_id) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))
    assert repeated_lines.drop_shared_lines(nothing).count() == 0


def test_token_files(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(docs, str(tmp_path / "tokens"), path, end_id=2, parts=4)
    rows = token_store.read_tokens(spark, str(tmp_path / "tokens")).withColumn("crc", token_store.ids_crc32("tokens"))
    whole, start = Tokenizer.from_file(path), 0
    for r in sorted(rows.collect(), key=lambda r: r.doc_id):
        ids = [*whole.encode(odd_texts()[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.tokens, r.start, r.n_tokens, r.crc) == (ids, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_a_common_word_is_merged_once(monkeypatch):
    monkeypatch.setattr(token_store, "WORDS_KEPT", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, whole, merged = token_store.ByteEncoder(path), Tokenizer.from_file(path), Counter()
    encoder.encode(pa.array(["x"]), 2)
    merge = encoder._merge
    encoder._merge = lambda letters: merged.update([letters]) or merge(letters)
    rare = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(1000, 1400)]
    for i in range(0, 400, 20):
        texts = [f"A {' '.join(rare[i : i + 20])} common, common", "\tb  common \n common c ", "", "a <|endoftext|> b"]
        got = encoder.encode(pa.array(texts), 2).to_pylist()
        assert got == [[*whole.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert merged["Ġcommon"] == 1 and max(merged.values()) == 1


def test_repeated_passages(docs, nothing):
    data = {i: (t or "").encode() for i, t in odd_texts().items()}
    seen = Counter(hashlib.md5(d[s : s + 400]).digest() for d in data.values() for s in range(len(d) - 399))
    for r in repeated_passages.drop_repeated_passages(docs).collect():
        d, gone = data[r.doc_id], set()
        for s in range(len(d) - 399):
            if seen[hashlib.md5(d[s : s + 400]).digest()] > 1:
                gone.update(range(s, s + 400))
        spans = sum(i - 1 not in gone for i in gone)
        assert (bytes(r.kept), r.n_removed, r.n_spans) == (bytes(b for i, b in enumerate(d) if i not in gone), len(gone), spans)
    assert repeated_passages.drop_repeated_passages(nothing).count() == 0


def test_near_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 16))
    rows = [base[i % 30] * (1 + i % 4) + rng.standard_normal(16) * 0.2 * (i % 5) for i in range(150)]
    # A made-up crowd of near copies and exact ones, larger than a block, and vectors that link with nothing.
    rows += [base[0] + rng.standard_normal(16) * 0.05 for _ in range(60)] + [base[1]] * 5
    vectors = [[float(np.float32(x)) for x in r] for r in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    expected = groups(list(range(len(x))), lambda a, b: near[a, b])
    monkeypatch.setattr(neighbour_graph, "BLOCK", 8)
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbour_graph.near_vectors(table, recall=1.0).collect()}
    n = len(x)
    assert all(got[i] == (int(near[i].sum()) - 1, expected[i]) for i in range(n))
    assert [got[n + i] for i in range(8)] == [(0, n + i) for i in range(6)] + [(1, n + 6), (1, n + 6)]
    assert neighbour_graph.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_link_groups_with_full_lists(spark):
    # Two made-up clusters, each larger than a list of neighbours: 0.99 and more inside, about 0.96 across.
    rng = np.random.default_rng(3)
    centres = np.zeros((2, 32))
    centres[:, 0], centres[1, 1] = 1, 0.29
    x = np.repeat(centres, 20, axis=0) + rng.standard_normal((40, 32)) * 0.005
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbour_graph.near_vectors(table).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(39, 0)}


def test_near_vectors_missed_pairs_are_no_result(spark, monkeypatch):
    # A made-up crowd of near copies, found at once, and pairs that one round of tiny blocks must miss.
    rng = np.random.default_rng(9)
    crowd = 1 + rng.standard_normal((300, 24)) * 0.02
    pairs = np.repeat(rng.standard_normal((60, 24)), 2, axis=0) + rng.standard_normal((120, 24)) * 0.05
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*crowd, *pairs])], "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbour_graph, "BLOCK", 2)
    with pytest.raises(RuntimeError, match="links found after 1 rounds"):
        neighbour_graph.near_vectors(table, neighbours=1, tables=1, max_rounds=1)


def test_ngram_ratio_reads_whole_words_and_their_order(spark):
    # Made-up junk with the word endings of good texts: other beginnings, and good words in reverse order.
    good = [f"{a}{b}ing" for a in "bdfgk" for b in "aeiou"]
    junk = [f"zz{w}" for w in good]
    turned = lambda w, i: " ".join((w[i % 25 :] + w[: i % 25]) * 3)
    texts = [turned(good, i) for i in range(60)] + [turned(junk, i) for i in range(60)] + [turned(good[::-1], i) for i in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = ngram_ratio.judge(table, table.where("doc_id < 30")).collect()
    assert all((r.llr >= -0.5) == (r.doc_id < 60) for r in judged)
