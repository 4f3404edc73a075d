import random
from collections import Counter

import pytest

from marquee.llm import passages


def _expected(texts, width, keep_first):
    """Every string of every text, in order of document and place."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    seen, out = set(), []
    for d in data:
        removed = [False] * len(d)
        for i in range(len(d) - width + 1):
            string = d[i:i + width]
            if string in seen if keep_first else count[string] > 1:
                removed[i:i + width] = [True] * width
            seen.add(string)
        runs = sum(r and not p for r, p in zip(removed, [False, *removed], strict=False))
        out.append((len(d), runs, bytes(b for b, r in zip(d, removed, strict=True) if not r)))
    return out


def _texts():
    draw = random.Random(4)
    words = lambda n: " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(n))
    shared = [words(30) for _ in range(4)]
    texts = [words(draw.randint(0, 60)) + draw.choice([*shared, "", ""])[draw.randint(0, 20):] + words(draw.randint(0, 40)) for _ in range(120)]
    long = words(300)
    return [*texts, texts[0], None, "", "x", "a" * 700, "ab " * 150, long, long[:900] + "X" + long[900:], long[100:] + "a" * 65, *[shared[0]] * 3]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("many", [4096, 3])
def test_removes_the_bytes_that_brute_force_removes(spark, monkeypatch, keep_first, many):
    monkeypatch.setattr(passages, "_MANY", many)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, gram string")
    rows = {r["doc_id"]: r for r in passages.without_repeats(docs, 64, keep_first).collect()}
    expected = _expected(texts, 64, keep_first)
    assert len(rows) == len(texts)
    for i, (size, runs, kept) in enumerate(expected):
        assert (rows[i]["n_bytes"], len(rows[i]["spans"]), bytes(rows[i]["kept"])) == (size, runs, kept), i


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "y" * 10 + "a b c d e f " * 9)] * 2 + [(3, None)], "doc_id long, text string")
    rows = passages.without_repeats(docs, 64, keep_first=False).collect()
    assert [len(r["kept"]) for r in rows] == [0, 0, 0]
    assert passages.without_repeats(docs.limit(0), 64).count() == 0
