"""Ranked text search, vector search and token alignment against plain brute-force versions.

All texts and vectors are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedwatch.llm import lexical_search, token_alignment, vector_search

DOCS = "doc_id long, text string, score string, length long"


def _texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeé", k=3)) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    return words, [*texts, texts[0], texts[0].upper(), None, "", " ", "?!", "a  b\n\n c ", "  x", "tab\tand nbsp ", "<|endoftext|> </s> <s>", "日本語 ½ ﬁ 🙂", "word " * 5000, "é" * 3000]


def best_by_brute_force(docs, items, k):
    find = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counts = [(d, Counter(find(t))) for d, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(find(text))
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) for terms in wanted.values() for w in terms}
    out = []
    for item, terms in wanted.items():
        scores = []
        for d, c in counts:
            m = 100 - 50 + (50 * c.total() * n) // max(1, total)
            scores.append((-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in terms), d))
        scores = sorted((s for s in scores if s[0] < 0), key=lambda s: (s[0], math.inf if s[1] is None else s[1]))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(scores[:k])]
    return Counter(out)


@pytest.mark.parametrize("block", [1 << 21, 100])
def test_ranked_documents_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    monkeypatch.setattr(lexical_search, "PART", 64)
    words, texts = _texts()
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[5])]
    shared = " ".join(words[:12])
    items = [(1, shared), (2, f"{shared} {words[20]}"), (3, f"{words[30]} {shared.upper()}"), (4, None), (5, "none-of these"), (1, words[40]), (2, f"{shared} {words[20]}"), (None, words[7])]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(5)
    found = lexical_search.best_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert Counter(map(tuple, found.collect())) == best_by_brute_force(docs, items, 10)


def test_searches_without_documents_or_queries_are_empty(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 1)], DOCS), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
    vectors = vector_search.whole_numbers(spark.createDataFrame([(1, [0.5])], "vec_id long, embedding array<float>"))
    assert vector_search.nearest(vectors.limit(0), vectors).count() == vector_search.nearest(vectors, vectors.limit(0)).count() == 0
    assert vector_search.nearest(vectors, vectors).count() == 0


def test_shared_sums_keep_every_query_whole():
    rng = random.Random(2)
    queries = [rng.sample(range(30), rng.randint(0, 15)) for _ in range(50)]
    sums, short = lexical_search.shared_sums(queries, 30)
    terms = lambda node: [node] if node < 30 else terms(sums[node - 30][0]) + terms(sums[node - 30][1])
    assert [sorted(t for node in q for t in terms(node)) for q in short] == [sorted(q) for q in queries]
    assert sum(map(len, short)) + len(sums) < sum(map(len, queries))


@pytest.mark.parametrize("scale", [1, 300, 2e5])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    monkeypatch.setattr(vector_search, "TILE", 50)
    monkeypatch.setattr(vector_search, "GROUP", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5))
    rows = [(i, (scale * (centres[i % 6] + 0.05 * rng.normal(size=5))).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 600)]  # a third of all rows are one vector
    odd = [(700, None), (701, [1.0, None]), (702, [float("nan"), 1.0]), (703, [1.0, float("inf")]), (None, [1.0] * 5), (710, []), (720, [1.0, 2.0])]
    frame = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>").repartition(4)
    vectors = vector_search.whole_numbers(frame)
    found = vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=10)

    usable = [*rows, (710, [0] * 5), (720, [1, 2, 0, 0, 0]), rows[3]]
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in usable]
    want = []
    for q, asked in {i: v for i, v in whole if i % 20 == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in whole if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert Counter(map(tuple, found.collect())) == Counter(want)


def aligned_by_brute_force(texts, folder):
    """Rows as ``with_agreement`` gives them, from the tokenizers' output for whole texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    assert isinstance(first.decoder, decoders.ByteLevel)
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printed)}

    def spans(tokens):
        end, out = 0, []
        for i, data in tokens:
            end += len(data)
            out.append((i, end))
        return out, b"".join(d for _, d in tokens)

    rows = []
    for text in texts:
        own = f" {text or ''}"
        a, joined_a = spans([(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(own, add_special_tokens=False).ids])
        piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        b, joined_b = spans([(i, piece(i)) for i in second.encode(text or "")])
        if not text or joined_a != own.encode() or joined_b != own.encode():
            a = b = []
        groups, links, begin = [], [], 0
        for end in sorted({e for _, e in a} & {e for _, e in b}):
            parts = [[i for i, e in side if begin < e <= end] for side in (a, b)]
            groups.append("|".join(",".join(map(str, p)) for p in parts))
            links.append((parts[0][-1], parts[1][-1]))
            begin = end
        rows.append((len(a), len(b), groups, links))
    times = Counter(link for *_, links in rows for link in links)
    most = {b: max(n for (_, y), n in times.items() if y == b) for _, b in times}
    return [(a, b, len(g), ";".join(g), len(ls), sum(times[x] == most[x[1]] for x in ls), sum(times[x] for x in ls)) for a, b, g, ls in rows]


def test_aligned_tokens_equal_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = _texts()[1]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    tokenizers = token_alignment.Tokenizers.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    found = token_alignment.with_agreement(token_alignment.aligned(frame, tokenizers)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == aligned_by_brute_force(texts, folder)
    assert token_alignment.with_agreement(token_alignment.aligned(frame.limit(0), tokenizers)).count() == 0


def test_pointers_end_at_the_last_token_of_a_group():
    last = token_alignment.last_tokens(np.array([2, 3, 5, 9]), np.array([1, 4, 5, 7, 8, 9]))
    assert last.tolist() == [6, 6, 6, 9, 6, 6, 6, 9, 9, 9]
