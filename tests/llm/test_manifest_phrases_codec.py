"""The manifest, the phrases and the word-table encoder against plain computations."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import collocations, merkle, queries, word_table

DOCS = "doc_id long, text string, lang string, source string, n_chars int, block int, size int"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    words = ["alpha", "Beta", "gamma", "délta", "of", "the", "don't", "日本", "x"]
    texts = ["".join(w + str(draw.choice([" ", " ", " ", "  ", ", ", ".\n", "\t"])) for w in draw.choice(words, draw.integers(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "a  <|endoftext|> b", "<|endoftext|>", "   x \n\n  y ", "of the " * 3000, "z" * 5000, "\x1c \x0b.\r\n", texts[0], texts[0]]
    langs = ["en", "en", "en", "de", None, "und"]
    return [(i if i != 3 else -5, t, langs[i % 6] if i != 7 else "only", "s" if i % 5 else None, len(t) if t is not None and i % 4 else None, 1, 1)
            for i, t in enumerate(texts)]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def _sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes):
    """The root, and each leaf's witness: at each height the hashes before and after its own."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for j in range(i, min(i + 2, len(nodes))):
                for leaf in spans[j]:
                    paths[leaf].append((nodes[i:j], nodes[j + 1:i + 2]))
        spans = [sum(spans[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [_sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("bits", [12, 2])
def test_manifest_and_tamper_checks(spark, rows, tmp_path, monkeypatch, bits):
    monkeypatch.setattr(merkle, "BLOCK_BITS", bits)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: _sha(*map(field, (r[0], r[3], r[2], None if r[4] is None else r[4] + more, r[1])))
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        trees[r[2]].append(r)
    langs = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: _tree([leaf(r) for r in trees[g]]) for g in langs}
    root, tops = _tree([own[g][0] for g in langs])
    expected = set()
    for g, top in zip(langs, tops, strict=True):
        for r, path in zip(trees[g], own[g][1], strict=True):
            node = leaf(r, int(zlib.crc32(str(r[0]).encode()) % 7 == 0))
            for before, after in path + top:
                node = _sha(*before, node, *after)
            proof = _sha(*[h for before, after in path + top for h in before + after])
            expected.add((r[0], leaf(r), own[g][0], root, proof, node, node == root))
    got = queries.tamper_checks(spark, _write(spark, rows, tmp_path)).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == expected
    assert {r["verified"] for r in got} == {True, False}


def test_open_subtrees_grow_a_leaf_at_a_time():
    nodes = [_sha(str(i)) for i in range(11)]
    for n in range(1, 12):
        tree = merkle.OpenSubtrees(n, (n - 1).bit_length())
        for node in nodes[:n]:
            tree.append(node)
        root, paths = _tree(nodes[:n])
        assert tree.close() == root
        assert [["".join(b + a) for b, a in path] for path in paths] == tree.siblings.tolist()


def _phrases(rows, most, least, k):
    counts, total = defaultdict(Counter), Counter()
    for r in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[r[2] or "und"] += len(words)
            for n in range(1, most + 1):
                counts[r[2] or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found, kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in found.items():
            inside = lambda q, p=p: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if not any(100 * b >= 50 * a for q, b in found.items() if inside(q)):
                score, cut = min((10**6 * a * a // (f[p[:c]] * f[p[c:]]), c) for c in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:k], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize(("most", "memory"), [(3, 300_000), (2, 50), (4, 50)])
def test_phrases(spark, rows, monkeypatch, most, memory):
    monkeypatch.setattr(collocations, "KNOWN_RUNS", memory)
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = collocations.phrases(docs, most_words=most, min_count=5, k=40).collect()
    assert len(got) > 40 and sorted(map(tuple, got)) == sorted(_phrases(rows, most, 5, 40))


def test_rare_runs_are_not_stored(spark, monkeypatch):
    """A made-up text of 40 words in random order: nearly every run of three words occurs once."""
    stored, store = [], collocations.staged
    monkeypatch.setattr(collocations, "staged", lambda df, label: stored.append(store(df, label)) or stored[-1])
    words = [f"w{i}" for i in np.random.default_rng(2).integers(0, 40, 6000)]
    assert len(set(zip(words, words[1:], words[2:], strict=False))) > 5000
    collocations.phrases(spark.createDataFrame([(1, " ".join(words), "en")], "doc_id long, text string, lang string"))
    assert stored and max(table.count() for table in stored) < 2000  # 1600 pairs of words


@pytest.mark.parametrize("block", [16 << 20, 2000])
def test_word_table_encodes_and_decodes_as_the_tokenizer(spark, rows, tmp_path, monkeypatch, block):
    monkeypatch.setattr(word_table, "BLOCK_BYTES", block)
    plain = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    expected = set()
    for r in rows:
        ids = plain.encode(r[1] or "", add_special_tokens=False).ids
        expected.add((r[0], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), _sha(plain.decode(ids, skip_special_tokens=False))))
    got = queries.encoding_round_trip(spark, _write(spark, rows, tmp_path)).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == expected


def test_decoding_of_broken_characters(spark):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    ids = [[i, j] for i, j in np.random.default_rng(1).integers(0, 50257, (300, 2)).tolist()] + [plain.encode("日").ids[:1]]
    rows = [(n, np.array(x, "<u4").tobytes()) for n, x in enumerate(ids)]
    got = word_table.decode(spark.createDataFrame(rows, "doc_id long, ids binary"), path).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [plain.decode(x, skip_special_tokens=False) for x in ids]


def test_empty_tables_and_null_ids(spark):
    path, docs = queries.tokenizer_file("byte_bpe_50k.json"), spark.createDataFrame([(None, "a b", None, None, None, 1, 1)] * 2, DOCS)
    records = docs.withColumn("leaf", merkle.record_hash(F.col("text")))
    for table, n in ((docs, 2), (docs.limit(0), 0)):
        assert [r["text"] for r in word_table.decode(word_table.encode(table, path), path).collect()] == ["a b"] * n
    assert merkle.manifest(records, "lang", "doc_id", "leaf").count() == 2
    assert merkle.manifest(records.limit(0), "lang", "doc_id", "leaf").count() == 0
    assert collocations.phrases(docs.limit(0)).count() == 0
