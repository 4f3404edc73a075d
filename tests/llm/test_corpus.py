"""Each operation against a plain computation on small made-up rows."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import encoding, lattice, line_index, mixing, packing, quality, routing, simhash, surrogates, token_files
from marquee.llm.queries import tokenizer_file
from marquee.workspace import new_run_dir

DOCS = "doc_id long, text string, source string, turn int, _id string"


def _docs(spark, texts, sources=None):
    """Rows with columns whose names the operations use themselves."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, s, 1, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS)


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(1)
    words = ["alpha", "beta", "Gamma", "délta", "epsilon", "zeta", "eta,", "don't", "12", "日本"]
    made = [" ".join(draw.choice(words, draw.integers(1, 90))) for _ in range(60)]
    return [*made, made[0], made[1] + " more", made[2].upper(), None, "", "  \n two  spaces\t x \x1c y", "<|endoftext|> ok", "long " * 5000]


def _groups(n, links):
    group = list(range(n))
    for a, b in sorted(links) * n:
        low = min(group[a], group[b])
        if group[a] == group[b] == low:
            continue
        group = [low if g in (group[a], group[b]) else g for g in group]
    return group


def test_fingerprints_and_their_groups(spark, texts):
    prints = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    links = {(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3}
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i]["component_id"] for i in range(len(texts))] == _groups(len(texts), links)


@pytest.mark.parametrize("block", [4096, 5])
def test_all_close_fingerprints_link(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    draw = np.random.default_rng(2)
    base = draw.integers(0, 1 << 63, 12).tolist()
    prints = sorted({b ^ sum(1 << int(k) for k in draw.choice(63, draw.integers(0, 6), replace=False)) for b in base for _ in range(12)})
    links = {(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3}
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    at = {p: i for i, p in enumerate(prints)}
    assert _groups(len(prints), {(at[r["a"]], at[r["b"]]) for r in found}) == _groups(len(prints), links)


def test_frequent_lines_and_taking_documents_out_again(spark):
    line = "This line is long enough to be dropped, it is."
    texts = [f"{line}\nown {i}" for i in range(4)] + [f"  {line.upper()}\t\n{line}", "short\n", None, ""]
    index = line_index.LineIndex(new_run_dir(spark, "lines"), min_docs=5)
    docs = _docs(spark, texts)
    index.insert(docs.where("doc_id < 4"))
    clean = lambda: {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in index.clean(docs).collect()}
    assert clean()[0] == (texts[0], 2, 0)
    index.insert(docs.where("doc_id >= 4"))
    assert clean() == {**{i: (f"own {i}", 2, 1) for i in range(4)}, 4: (texts[4], 2, 0), 5: ("short\n", 2, 0), 6: ("", 1, 0), 7: ("", 1, 0)}
    index.delete(docs.where("doc_id = 2"))
    assert clean()[0] == (texts[0], 2, 0)


def test_lines_of_repeated_rows_count_once_a_document(spark):
    line = "This line is long enough to be dropped, it is."
    docs = _docs(spark, [f"{line}\nown {i}" for i in range(5)])
    index = line_index.LineIndex(new_run_dir(spark, "lines"), min_docs=5)
    dropped = lambda: {(r["doc_id"], r["n_dropped"]) for r in index.clean(docs).collect()}
    few = docs.where("doc_id < 2")
    index.insert(few.union(few).union(few))
    assert dropped() == {(i, 0) for i in range(5)}
    index.insert(docs.where("doc_id >= 2"))
    assert dropped() == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 0)}
    index.delete(docs.where("doc_id = 0"))
    assert dropped() == {(i, 0) for i in range(5)}


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(3).integers(-(1 << 63), 1 << 63 - 1, 3000)
    table = line_index.CuckooFilter.of(keys)
    assert table.contains(keys).all()
    assert table.contains(keys + 12345).mean() < 0.01
    for key in keys[:1500].tolist():
        table.delete(key)
    assert table.contains(keys[1500:]).all() and table.contains(keys[:1500]).mean() < 0.01


def _encoded(name, texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizers(texts, name):
    path = tokenizer_file(name)
    plain, own = Tokenizer.from_file(path), encoding.WordEncoder(path)
    every = ["".join(chr(c) + x for c in range(a, a + 256)) for a in range(0, 0x3000, 256) for x in ("", " ", "a")]
    for text in [*texts, *every, "I'LL don't  go\n\n 12 345 \t", "ΟΔΟΣ İstanbul e\u0301 ﬁ", "“Так”, × ÷ 2…", None, "a <|endoftext|> b", "日本<|endoftext|>"]:
        assert own.encode(text) == np.array(plain.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_places_every_piece_once(spark, texts):
    rows = packing.pack(_docs(spark, texts), tokenizer_file("byte_bpe_50k.json"), capacity=64).collect()
    ids, sequences, pieces = _encoded("byte_bpe_50k.json", texts, 0), defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes())
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, own in pieces.items():
        own.sort()
        assert [p for p, _, _ in own] == list(range(len(own))) and all(n == 64 for _, _, n in own[1:])
        assert [s for _, s, _ in own] == [0, *np.cumsum([n for _, _, n in own])[:-1]] and sum(n for *_, n in own) == len(ids[doc_id])
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 64
    assert len(pieces) == len(texts) and len(sequences) <= 1.03 * sum(map(len, ids)) / 64 + 2


@pytest.mark.parametrize("pieces", [1, 40, 5000])
def test_packing_plan_comes_close_to_the_fewest_sequences(pieces):
    draw = np.random.default_rng(pieces)
    counts = Counter(np.minimum(draw.lognormal(5.5, 1.2, pieces).astype(int) + 1, 2048).tolist())
    plan, used, placed = packing.plan(counts, 2048), Counter(), Counter()
    ends = [*plan["first"][1:], 0]
    for row, end in zip(plan.itertuples(), ends, strict=True):
        for n in range((end or counts[row.length]) - row.first):
            used[row.sequence + n // row.each] += row.length
            placed[row.length] += 1
    assert placed == counts and max(used.values()) <= 2048
    assert len(used) <= -(-sum(k * n for k, n in counts.items()) // 2048) * 1.002 + 1


def test_token_files_round_trip(spark, texts):
    folder = new_run_dir(spark, "tokens")
    token_files.write_tokens(_docs(spark, texts), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    ids = _encoded("word_bpe_49k.json", texts, 2)
    starts = np.cumsum([0, *map(len, ids)])
    assert sorted(map(tuple, token_files.read_tokens(spark, folder).collect())) == [
        (i, int(starts[i]), len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)
    ]


def test_mixing_meets_its_limits(spark):
    sources = ["big"] * 3000 + ["small"] * 300 + [None] * 30
    docs = _docs(spark, [f"text {i} of some words" for i in range(len(sources))], sources)
    reads = Counter((r["source"], r["doc_id"]) for r in mixing.mix(docs, max_repeats=3.0).collect())
    assert len(reads) == len(sources)
    passes = {s: sum(n for (of, _), n in reads.items() if of == s) / sources.count(s) for s in set(sources)}
    assert passes["big"] == 1 and passes[None] == pytest.approx(3, abs=0.1) and 1 < passes["small"] < 3
    goal = 0.9
    totals = Counter(r["source"] for r in mixing.mix(docs, entropy=goal).collect())
    shares = [n / sum(totals.values()) for n in totals.values()]
    assert -sum(p * math.log(p) for p in shares) == pytest.approx(goal, abs=0.02)


def test_quality_is_learnt_and_never_from_held_out_labels(spark):
    draw = np.random.default_rng(5)
    good = lambda: " ".join(draw.choice(["river", "stone", "light", "walks", "under"], 30)) + "."
    bad = lambda: "!!! ".join(draw.choice(["river", "stone", "light"], 30))
    labels = [int(draw.random() < 0.6) for _ in range(400)]
    docs = _docs(spark, [good() if y else bad() for y in labels])
    table = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    flipped = table.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    scores = [[r["quality_score"] for r in quality.score(docs, quality.train(docs, t)).orderBy("doc_id").collect()] for t in (table, flipped)]
    assert scores[0] == scores[1]
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(scores[0][i] >= 0.7) == labels[i] for i in held]) > 0.97


def _vectors(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(1500, 32))
    x[700:900] = x[:200] + draw.normal(size=(200, 32)) * draw.uniform(0.05, 0.5, (200, 1))
    x[900:1000] = x[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(1500, None, 0), (1501, [0.0] * 32, 0), (1502, [None, *[1.0] * 31], 0), (1503, [float("nan")] * 32, 0)]
    return x, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, copies int")


def test_vector_groups(spark):
    x, vectors = _vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    rows = {r["vec_id"]: r for r in lattice.vector_groups(vectors).collect()}
    found = np.array([rows[i]["n_links"] for i in range(len(x))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.98 * near.sum()
    assert all(rows[i]["component_id"] == 0 for i in range(900, 1000))
    assert all((rows[i]["n_links"], rows[i]["component_id"], rows[i]["kept"]) == (0, i, True) for i in range(1500, 1504))


def test_nearest_vectors_recall_and_order(spark):
    x, vectors = _vectors(spark)
    rows = defaultdict(list)
    for r in routing.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        rows[r["query_id"]].append((r["score"], r["vec_id"]))
    hits = 0
    for q, found in rows.items():
        away = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = sorted((a, i) for i, a in enumerate(away.tolist()) if i != q)[:10]
        hits += len({i for _, i in found} & {i for _, i in best})
        assert found == sorted(found) and all(a == pytest.approx(away[i]) for a, i in found)
    assert len(rows) == 75 and hits >= 0.9 * 750


@pytest.mark.parametrize("rows", [8, 157, 231])
def test_queries_in_small_clusters_find_all_they_can(spark, rows):
    draw = np.random.default_rng(rows)
    x = draw.normal(size=(12, 16))[np.minimum(draw.geometric(0.3, rows), 12) - 1] * 20 + draw.normal(size=(rows, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = Counter(r["query_id"] for r in routing.nearest_vectors(vectors, F.lit(True)).collect())
    assert found == dict.fromkeys(range(rows), min(10, rows - 1))


def test_surrogates_are_consistent_and_distinct(spark):
    # Names, numbers and addresses are made up for this test.
    texts = ["Write to jo.doe@mail.example.com or JO.DOE@MAIL.EXAMPLE.COM, 10.20.30.40.", "Card 4111 1111 1111 1111 = 4111111111111111",
             "Mr John Smith saw Mary Smith, +1 (212) 555-0100", None, "", "nothing 12 here"] + [f"user{i}@x.example.com" for i in range(300)]
    rows = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(_docs(spark, texts), "key").collect()}
    lower, upper = re.findall(r"\S+@[\w.]+\w", rows[0])
    assert lower.upper() == upper and "doe" not in lower
    spaced, plain = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}) = (\d{16})", rows[1]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, plain))) % 10 == 0
    man, a, woman, b = re.fullmatch(r"Mr (\w+) (\w+) saw (\w+) (\w+), \+1 \(\d{3}\) \d{3}-\d{4}", rows[2]).groups()
    assert a == b != "Smith" and man in surrogates.GIVEN_NAMES["latin male"] and woman in surrogates.GIVEN_NAMES["latin female"]
    assert [rows[i] for i in (3, 4, 5)] == texts[3:6]
    assert len({rows[i] for i in range(6, 306)}) == 300


def test_personal_data_in_many_forms(spark):
    # Numbers, keys and names are made up for this test.
    phones = ["+49 30 1234567", "+33 1 23 45 67 89", "612 345 678", "2125550100", "0049 171 2345678", "01 23 45 67 89", "(030) 1234567"]
    keys = ["AKIA" + "QWERTYUIOPASDFGH", "ghp_" + "aB3dE" * 8, "sk_live_" + "a1B2c3D4" * 3, "xoxb-" + "1234567890-abcdef", "Zx9" * 12]
    names = ["Alice Johnson", "Dr Alice Johnson", "Frau Dr. Xenia van der Molen-Kraus", "Mr J. O'Brien", "Carlos García López"]
    plain = ["On 01.02.2024 10:30", "pi 3.0123456789", "id 1700000000", "Mr The", "a 12 345 b", "The Berlin Wall"]
    told = "Mr John Smith came. Smith left, John's hat stayed; Smithson and smith did not."
    found = [*phones, *keys, *names]
    rows = [r["text"] for r in surrogates.replace_personal_data(_docs(spark, [*found, *plain, told]), "key").orderBy("doc_id").collect()]
    for old, new in zip(phones, rows, strict=False):
        assert old != new and re.sub(r"\d", "0", old) == re.sub(r"\d", "0", new)
    assert rows[0].startswith("+49 ") and rows[1].startswith("+33 ")
    for old, new in zip(keys, rows[len(phones):], strict=False):
        assert old != new and len(old) == len(new) and old[-6:] != new[-6:]
    for old, new in zip(names, rows[len(phones) + len(keys):], strict=False):
        assert not set(re.findall(r"[\w'-]{4,}", old)) - {"Frau"} & set(re.findall(r"[\w'-]{4,}", new)), new
    assert rows[len(found):-1] == plain
    given, surname, again, short = re.fullmatch(r"Mr (\w+) (\w+) came. (\w+) left, (\w+)'s hat stayed; Smithson and smith did not.", rows[-1]).groups()
    assert surname == again != "Smith" and given == short != "John"


def test_empty_tables(spark):
    docs, vectors = _docs(spark, ["x"]).limit(0), _vectors(spark)[1].limit(0)
    index = line_index.LineIndex(new_run_dir(spark, "lines"))
    index.insert(docs)
    folder = new_run_dir(spark, "tokens")
    token_files.write_tokens(docs, folder, tokenizer_file("word_bpe_49k.json"), 2)
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for result in (
        surrogates.replace_personal_data(docs, "k"), routing.nearest_vectors(vectors, F.lit(True)), index.clean(docs), lattice.vector_groups(vectors),
        packing.pack(docs, tokenizer_file("byte_bpe_50k.json")), simhash.near_duplicates(docs), token_files.read_tokens(spark, folder),
        mixing.mix(docs, max_repeats=2.0), quality.score(docs, model),
    ):
        assert result.count() == 0
