"""Web archives, conversation tries and whitening, on small tables made up for the tests."""

import gzip
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationmaster.llm import warc, whitening
from stationmaster.llm.conversation_trie import prefix_trie
from tests.llm.corpus import WORD, prose

PAGES = "page_id long, url string, html string, _key int, file string"  # the last two clash with working names


def _pages() -> list[tuple]:
    big, small = "<p>" + prose(1, 300) + "</p>", "<p>small</p>"
    texts = [big, small, None, "", small, big + "x", big, "é\r\n\r\nWARC/1.1\r\n" * 90, big, prose(5, 40_000)]
    urls = ["http://a.example/é?x=1", None, "", "http://b.example/a b\r\nX: y"]
    rows = [(i * 7 - 14, urls[i % 4], t, 1, "f") for i, t in enumerate(texts * 3)]
    return [*rows, rows[0], (None, "http://c.example/", big, None, None)]


def test_archives_give_back_every_page(spark, tmp_path):
    rows = _pages()
    largest = {}
    for key, _, html, *_ in rows:
        if key is not None:
            largest[html or ""] = max(key, largest.get(html or "", key))
    expected = Counter()
    for key, _, html, *_ in rows:
        data, last = (html or "").encode(), largest[html or ""]
        again = len(data) >= 1000 and key != last
        text = lambda k: None if k is None else str(k)
        expected[text(key), len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", text(last) if again else None, None if again else html or ""] += 1
    files = []
    for parts in (1, 7):
        path = str(tmp_path / f"archive{parts}")
        warc.write_warc(spark.createDataFrame(rows, PAGES).repartition(parts), path, file_mb=0.001)
        got = warc.read_warc(spark, path).select("key", "payload_bytes", "payload_digest", "record_type", "refers_to", "html").collect()
        assert Counter(map(tuple, got)) == expected
        files.append({p.name: p.read_bytes() for p in (tmp_path / f"archive{parts}").glob("*.warc.gz")})
    assert files[0] == files[1] and len(files[0]) > 3
    listed = {r.file: r.records for r in spark.read.parquet(f"{path}/{warc.MANIFEST}").collect()}
    assert {name: gzip.decompress(data).count(b"\r\nWARC-Payload-Digest: ") for name, data in files[0].items()} == listed


def test_archives_of_no_pages_and_of_damaged_files(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0
    path = tmp_path / "one"
    warc.write_warc(spark.createDataFrame([(1, "http://a.example/", "whole", 1, "f")], PAGES), str(path))
    file = next(path.glob("*.warc.gz"))
    file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"\r\n\r\nwhole", b"\r\n\r\nwhale")))
    with pytest.raises(Exception, match="doesn't match its digests"):
        warc.read_warc(spark, str(path)).collect()


def _trie(convs: dict[int, list[tuple]]) -> dict:
    """(smallest member, depth) of each node with its parent's smallest member, sums and ends."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    parents = {p[:-1] for p in members if p}
    out = {}
    for path, m in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p)
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(p not in parents for p in below)
        ends = [c for c in sorted(m) if len(convs[c]) == len(path)]
        out[min(m), len(path)] = (min(members[path[:-1]]) if path else None, len(m), children, leaves, saved, ends)
    return out


def test_prefix_trie(spark):
    # Made-up chats: many equal ones, shared openings, one far longer than a matrix, its beginning, and odd values.
    turn = lambda k: ("user" if k % 2 else "assistant", f"turn {k} of it")
    convs = {i: [turn(1), turn(2)] for i in range(0, 200, 2)}
    convs |= {i: [turn(1), turn(i % 5), turn(i % 7)][: i % 4] for i in range(1, 120, 2)}
    convs |= {500: [turn(k % 9) for k in range(150)], 501: [turn(k % 9) for k in range(130)] + [turn(1)], -3: [turn(k % 9) for k in range(64)]}
    convs |= {600: [("", ""), ("", "a  b")], 601: [("", ""), ("user", "")]}
    rows = [(c, k, r or None, t or None, 1, 2) for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", 1, 2))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int, path int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    for shard_turns in (500_000, 40):
        nodes, ends = prefix_trie(table, also=ids, shard_turns=shard_turns)
        last = defaultdict(list)
        for r in sorted(ends.collect(), key=lambda r: r.part):
            last[r.node] += r.conv_ids
        got = nodes.collect()
        found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, last[r.node]) for r in got}
        assert found == _trie(convs) and len(found) == len(got) == len({r.node for r in got})
    nodes, ends = prefix_trie(table.limit(0))
    assert nodes.count() == ends.count() == 0
    nodes, _ = prefix_trie(table.limit(0), also=ids)
    assert [(r.depth, r.n_convs, r.n_leaves) for r in nodes.collect()] == [(0, len(convs), 1)]


def test_whitening(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 6)) @ np.diag([5, 3, 3, 3, 1, 0]) + 1e5  # equal variances, and none in the last
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("-inf")] * 6]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "mean int, embedding array<double>").repartition(4)
    good = table.where(whitening.complete("embedding"))
    fitted = whitening.fit(good, components=8)
    z = np.array([r.z for r in good.select(fitted.of("embedding").alias("z")).collect()])
    assert z.shape == (400, 5) and fitted.n == 400
    assert np.abs(z.T @ z / 400 - np.eye(5)).max() < 1e-9 and np.abs(z.mean(axis=0)).max() < 1e-9
    assert whitening.identity_error(good.select(fitted.of("embedding")), 5) < 1e-9
    expected = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:5]
    assert np.allclose(fitted.explained, expected / expected.sum(), rtol=1e-9)
    for flat in (good.limit(0), good.limit(1)):
        assert whitening.fit(flat).explained == []
    assert [r.z for r in good.limit(1).select(whitening.fit(good.limit(1)).of("embedding").alias("z")).collect()] == [[]]


def test_eigenvectors_of_close_eigenvalues():
    rng = np.random.default_rng(8)
    for gaps in (0, 1e-12, 1e-9, 1e-6, 1e-3):
        values = np.sort(np.concatenate([rng.random(20), 0.5 + gaps * np.arange(6)]))[::-1] * 1e6
        turned = np.linalg.qr(rng.standard_normal((26, 26)))[0]
        a = (turned * values) @ turned.T
        a = (a + a.T) / 2
        found, axes = whitening.eigen(a)
        assert np.abs(found - values).max() < 1e-7 and np.abs(a @ axes - axes * found).max() < 1e-7
        assert np.abs(axes.T @ axes - np.eye(26)).max() < 1e-13
