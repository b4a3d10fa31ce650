"""Corpus operators on small rows, against brute force, round trips and known answers.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwatch.llm import block_dedup, chat_format, class_lm, decontaminate, jaccard_join, language_id, mixing, quality, sharding, url_reputation

DOCS = "doc_id long, text string, source string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def _edited(words: list[str], at: int) -> str:
    return " ".join([*words[:at], "changed", *words[at + 1 :]])


def _documents():
    base = _words(1, 60)
    texts = [" ".join(base), " ".join(base).upper(), *(_edited(base, k) for k in (5, 30, 55)), " ".join(_words(2, 60)), "one two", "One  two", "", None, "\t \n"]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, texts[0], None), (50, "word " * 30_000, None)]


def _components(rows, percent=75):
    def shingles(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, label = [shingles(t) for _, t, _ in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if x == y and r[0] is not None), default=None) for x in label}
    return Counter((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label))


def test_only_sets_that_may_link_leave_the_sketches():
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (40, 300, 500, 3000)]
    near = [np.unique(np.concatenate([s[len(s) // 10 :], s[:3] + np.uint64(1)])) for s in base]
    for a, b in zip(base, near):
        alone = [np.unique(rng.integers(0, 2**64, len(a), dtype=np.uint64)) for _ in range(4)]
        sets = [a, *alone[:2], b, *alone[2:]]
        sizes, sketches = np.array([len(s) for s in sets]), [jaccard_join._sketch(s) for s in sets]
        kept = jaccard_join.may_link(sketches, sizes, np.arange(3), np.arange(3, 6), 75)
        assert kept.tolist() == [True, False, False, True, False, False]
        within = jaccard_join.may_link(sketches, sizes, np.arange(6), np.arange(6), 75)
        assert within.tolist() == kept.tolist()


@pytest.mark.parametrize("rows", [_documents(), []])
def test_similar_documents_equal_brute_force(spark, rows):
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, DOCS))
    assert Counter(map(tuple, found.collect())) == _components(rows)


@pytest.mark.parametrize("size", [8192, 7])
def test_exact_duplicates_equal_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(block_dedup, "BLOCK_BYTES", size)
    rows = [r if len(r[1] or "") < 1000 else (r[0], r[1][:900], r[2]) for r in _documents()]
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(plain(text), []).append(doc_id)
    found = block_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    want = Counter((d, min(x for x in g if x is not None), len(g)) for g in groups.values() for d in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    assert block_dedup.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_chats_of_all_layouts_read_back_exactly(spark):
    odd = "a\\n<|im_end|>\n<|im_start|>assistant\n\\|<"
    records = [
        (1, '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}'),
        (2, '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}], "extra": 1}'),
        (3, '{"instruction": "hi", "input": "", "output": "yo"}'),
        (4, "not json"),
        (5, None),
    ]
    turns = chat_format.canonical_turns_of_json(spark.createDataFrame(records, "conv_id long, record string"))
    rows = spark.createDataFrame([(6, 0, "us\ner", odd), (6, 1, "assistant", odd), (7, 0, None, None)], "conv_id long, turn long, role string, text string")
    chats = chat_format.formatted(turns.filter("turn is not null").unionByName(chat_format.canonical_turns(rows)))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in chat_format.read_back(chats).collect()}
    same = ([("user", "hi"), ("assistant", "yo")], "yo")
    assert found == {1: same, 2: same, 3: same, 6: ([("us\ner", odd), ("assistant", odd)], odd), 7: ([("", "")], "")}
    extra = chat_format.canonical_turns(spark.createDataFrame([(8, "hi", "yo", "x")], "conv_id long, prompt string, response string, input string"))
    assert [tuple(r) for r in extra.orderBy("turn").collect()] == [(8, 0, "user", "hi"), (8, 1, "assistant", "yo")]
    assert chat_format.format_digests(chat_format.formatted(rows.limit(0))).count() == 0
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, other string"))


def test_leaks_with_edits_are_found(spark):
    item = " ".join(_words(3, 30))
    near = item[:40] + "X" + item[41:90] + item[92:]
    filler = " ".join(_words(4, 50))
    docs = [(1, f"{filler} {item.upper()} {filler}"), (2, f"{filler}\n{near}"), (3, filler), (4, None), (5, item[: len(item) // 2])]
    found = decontaminate.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None), (7, "short")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 9, 0), (2, 9, 3)]


def test_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    items = [(i, " ".join(_words(100 + i, rng.choice((1, 3, 7, 20))))) for i in range(30)] + [(30, ""), (31, None), (32, "B")]

    def changed(text, edits):
        for _ in range(edits):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(("", "x", "xy")) + text[at + 1 :]
        return text

    docs = [(i, " ".join([*_words(i, 20), changed(items[i % 30][1], rng.randint(0, 4)), *_words(i + 500, 9)])) for i in range(150)]
    docs += [(150, None), (151, ""), (152, items[0][1]), (153, f"a{items[0][1]}b"), (154, "a, B."), (154, "a, B."), (155, "word " * 20_000 + items[5][1])]

    def distance(item, text):
        """Fewest edits to some part of the text, row by row."""
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            before, row = row, [i]
            for j, d in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (c != d)))
        return min(row)

    plain = lambda t: " ".join((t or "").lower().split())
    want = set()
    for d, text in docs:
        for i, item in ((i, plain(t)) for i, t in items):
            whole = re.search(rf"(?<![^\W_]){re.escape(item)}(?![^\W_])", plain(text)) if item else None
            if len(item) < decontaminate.LEAST_CHARS:
                want |= {(d, i, 0)} if whole else set()
            elif (n := 0 if whole else distance(item, plain(text)[-3000:])) <= len(item) // decontaminate.CHARS_PER_EDIT:
                want.add((d, i, n))
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.leaks(*frames).collect()
    assert len(found) == len(want) > 100 and set(map(tuple, found)) == want
    assert decontaminate.leaks(frames[0], frames[1].limit(0)).count() == decontaminate.leaks(frames[0].limit(0), frames[1]).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    assert mixing.source_targets({"a": 100, "b": 100, None: 1000}, (5, 2, 1), 1.5, 2.0) == {"a": 200, "b": 200, None: 1400}
    rows = [(i, "w " * (1 + i % 9), ("a", "b", None)[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    first, again = (mixing.mixed(d).toPandas() for d in (docs, docs.repartition(7)))
    assert first.groupby("doc_id").copies.sum().equals(again.groupby("doc_id").copies.sum())
    taken = (first["size"] * first.copies).groupby(first.source.fillna("-")).sum()
    assert (taken - first.groupby(first.source.fillna("-")).target.first()).abs().max() <= 9
    assert first.copies.max() <= 2 and mixing.mixed(docs.limit(0)).count() == 0


def test_mix_equals_brute_force(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.choice((0, 1, 5, 40, 300)), rng.choice(("a", "b", "b", None))) for i in range(900)] + [(901, None, "c"), (902, "w", "a b")]
    docs = spark.createDataFrame([*rows, *rows[:3]], DOCS)
    drawn = {(r.doc_id, r.text): r.u for r in docs.select("doc_id", "text", mixing._uniform(F.lit(0), "doc_id", F.xxhash64("text")).alias("u")).collect()}
    found = mixing.mixed(docs).collect()
    sizes = Counter()
    for _, text, source in [*rows, *rows[:3]]:
        sizes[source] += len((text or "").split())
    targets, want = mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0), Counter()
    for source, target in targets.items():
        certain = int(target / sizes[source]) if sizes[source] else 0
        own = [(d, len((t or "").split()), drawn[d, t]) for d, t, s in [*rows, *rows[:3]] if s == source]
        left, spent = target - certain * sizes[source], 0
        want.update(d for d, *_ in own for _ in range(certain))
        for d, n, u in sorted((r for r in own if r[1]), key=lambda r: r[2] / (1 - r[2]) / math.log1p(r[1])):
            if spent + (n / 2 if spent < left < spent + n else n) <= left:
                want[d] += 1
            spent += n
    assert len(found) == len(rows) + 3
    taken = Counter()
    for r in found:
        taken[r.doc_id] += r.copies
    assert +taken == +want
    of = lambda n: [r.copies for r in found if r.size == n and r.source == "b"]
    assert sum(of(300)) / len(of(300)) > sum(of(1)) / len(of(1))


def test_shards_are_even_with_a_hot_group_and_clashing_names(spark):
    rows = [(i, "same text" if i % 3 == 0 else " ".join(_words(i, 1 + i % 20)), i, "x") for i in range(3000)] + [(None, None, 0, "y")]
    placed = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string, key long, bundle string"), 8).toPandas()
    assert list(placed.columns) == ["doc_id", "text", "key", "bundle", "size", "shard", "slot"] and len(placed) == len(rows)
    by = placed.groupby("shard")
    assert by["size"].sum().max() < 1.05 * by["size"].sum().mean() and by.size().max() < 1.1 * by.size().mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in by.slot)


def test_groups_that_fit_a_shard_stay_whole(spark):
    rows = [(i, f"group {i % 9}" if i < 900 else " ".join(_words(i, 9))) for i in range(4000)]
    placed = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert placed.groupby("text").shard.nunique().max() == 1
    assert placed.groupby("shard")["size"].sum().max() < 1.05 * placed.groupby("shard")["size"].sum().mean()
    assert sharding.sharded(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0


def test_bundles_do_not_grow_with_the_texts(spark, monkeypatch):
    packed, pack = [], sharding.pack
    monkeypatch.setattr(sharding, "BUNDLES", 4)
    monkeypatch.setattr(sharding, "pack", lambda items, shards: packed.append(len(items)) or pack(items, shards))
    rows = [(i, f"text {i}") for i in range(1000)]
    assert sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), 2).count() == 1000
    assert packed == [8]


def test_rules_and_reputation_of_hosts(spark):
    rules = [url_reputation.Rule("block", "net/"), url_reputation.Rule("allow", "example.net/en/")]
    pages = [(f"http://bad.test/{i}", True) for i in range(40)] + [(f"http://good.test/{i}", False) for i in range(40)]
    pages += [("x://A.Example.net/en/1?q", None), ("x://example.net/fr", None), ("http://bad.test", None), ("http://new.test/", True), (None, None), ("no url", None)]
    found = url_reputation.judged(spark.createDataFrame(pages, "url string, bad boolean"), rules).collect()
    verdict = {r.url: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert verdict["x://A.Example.net/en/1?q"] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert verdict["x://example.net/fr"] == ("example.net", "/fr", "net/", "block")
    assert verdict["http://bad.test"] == ("bad.test", "", None, "block") and verdict["http://good.test/1"][3] == "allow"
    assert verdict["http://new.test/"][3] == "allow" and verdict[None] == ("", "", None, "allow") and len(found) == len(pages)


def test_sites_of_spam_are_blocked_among_pages_that_are_often_odd(spark):
    text = lambda odd: "<p>" + ("12 34 56 78 " if odd else "") + "some plain words of a page</p>"
    hosts = ["www.lucky-casino.test", *(f"site{k}.test" for k in range(20))]
    pages = [(f"http://{host}/{i}", text(i % 6 == 0)) for host in hosts for i in range(30)]
    pages += [(f"http://texts.test/{i}", "<p>best viagra pills and more</p>") for i in range(30)] + [("http://alphabets.test/", text(False)), (None, None)]
    found = url_reputation.judged(url_reputation.page_outcomes(spark.createDataFrame(pages, "url string, html string")), []).collect()
    assert {r.host for r in found if r.verdict == "block"} == {"www.lucky-casino.test", "texts.test"}
    assert {r.bad for r in found if r.host in ("alphabets.test", "")} == {False, None} and len(found) == len(pages)


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(5)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))
    parts = {"aa": ["lo", "mi", "na", "ru"], "bb": ["sch", "ein", "keit", "ung"]}
    rows = [(text(p), lang) for lang, p in parts.items() for _ in range(40)]
    filters = language_id.learn(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    tried = [(text(p), lang) for lang, p in parts.items() for _ in range(10)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    found = language_id.with_language(spark.createDataFrame(tried, "text string, has_letter string"), filters)
    assert all(r.lang_pred == r.has_letter and 0 <= r.score <= 1 for r in found.collect())


def test_more_languages_than_a_word_has_bits(spark):
    letters = lambda k: "".join(_words(k, 40))
    rows = [(letters(k) * 3, f"l{k:03}") for k in range(150)]
    frame = spark.createDataFrame(rows, "text string, lang string")
    found = language_id.with_language(frame, language_id.learn(frame))
    assert found.filter("lang <> lang_pred").count() == 0
    none = language_id.learn(frame.limit(0))
    assert {r.lang_pred for r in language_id.with_language(frame, none).collect()} == {language_id.UNKNOWN}
    assert language_id.with_language(frame.limit(0), none).count() == 0


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:] = pairs[4:, :4] = 10
    own = class_lm.exchange_clusters(pairs, 2)
    assert len(set(own[:4])) == len(set(own[4:])) == 1 and own[0] != own[4]


@pytest.mark.parametrize("size", [1, 2, 3, 5000])
def test_frequent_words_are_found_by_hash(size):
    words = np.unique(np.random.default_rng(3).integers(0, 2**64, size, dtype=np.uint64))
    known = class_lm.Vocabulary(words, np.arange(size) + 1, np.arange(size), -1)
    asked = np.concatenate((words, words + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)))
    times, own = known.find(asked)
    place = {w: i for i, w in enumerate(words.tolist())}
    assert own.tolist() == [place.get(w, -1) for w in asked.tolist()]
    assert times.tolist() == [place.get(w, -1) + 1 for w in asked.tolist()]


def test_class_model_sums_to_a_probability_and_beats_word_counts(spark):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choice(("red", "blue")) + " " + rng.choice(("cat", "dog")) for _ in range(30))) for i in range(60)] + [(100, None), (101, "unseen red")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model, counts = class_lm.learn(frame.filter("doc_id < 100"))
    found = {r.doc_id: r for r in class_lm.scored(frame, model, counts).collect()}
    assert found[0].n_tokens == found[0].n_known == 61 and found[0].score > found[0].base_score
    assert (found[100].n_tokens, found[101].n_known) == (1, 2) and found[101].score < 0


@pytest.mark.parametrize("frequent", [1 << 18, 64])
def test_words_beyond_the_core_have_classes_and_scores_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(class_lm, "COUNTED", 3 if frequent == 64 else 256)
    monkeypatch.setattr(class_lm, "FREQUENT", frequent)
    rng = random.Random(7)
    common, tail = ([[f"{side}{kind}{k}" for k in range(n)] for side in "ab"] for kind, n in (("c", 20), ("t", 1500)))
    text = lambda: " ".join(rng.choice((common, tail)[rng.random() < 0.5][k % 2]) for k in range(100))
    frame = spark.createDataFrame([(i, text()) for i in range(600)] + [(600, "new new at1 bt1 newer"), (601, None)], "doc_id long, text string")
    model, words = class_lm.learn(frame.filter("doc_id < 500"))
    found = class_lm.scored(frame, model, words).toPandas().set_index("doc_id").sort_index()
    held_out = found.loc[500:599]
    assert (held_out.score - held_out.base_score).sum() > 0.2 * held_out.n_tokens.sum()  # at most log10(2) can be gained by knowing the side

    known, rest = model.vocabulary, model.vocabulary.aside - 1
    about = {int(w): (int(t), int(c)) for w, t, c in zip(known.words.view(np.int64), known.times, known.own)}
    about |= {r.word: (r.times, r.own) for r in words.collect()}
    assert len(about) == model.distinct and sum(c < rest for _, c in about.values()) > 2900
    for row in frame.filter("doc_id >= 595").collect():
        tokens = class_lm._tokens(pa.array([row.text], "string"))[0].view(np.int64).tolist()
        seen = [about.get(w, (0, rest)) for w in tokens]
        steps = [model.log_transition[a, b] + np.log10(t + (b == rest)) - model.log_size[b] for (_, a), (t, b) in zip([seen[-1], *seen], seen)]
        assert np.isclose(found.score[row.doc_id], sum(steps)) and found.n_known[row.doc_id] == sum(t > 0 for t, _ in seen)
    sizes = 10**model.log_size[: rest + 1]
    mass = np.bincount([c for _, c in about.values()], [t + (c == rest) for t, c in about.values()], rest + 1)
    mass[rest] += 1  # an unseen word
    assert np.allclose(sizes, np.maximum(mass, 1)) and np.allclose((10**model.log_transition[:-1, :-1]).sum(1), 1)
    assert np.isclose(sum(found.n_tokens[:500]), model.tokens)


def test_pairs_of_features_are_summed_in_linear_time():
    rng = np.random.default_rng(0)
    model = quality.Machine(0.1, rng.normal(size=9), rng.normal(size=(9, quality.FACTORS)))
    number, value = np.array([1, 4, 7, 2]), rng.normal(size=4)
    pairs = sum(model.vectors[number[i]] @ model.vectors[number[j]] * value[i] * value[j] for i in range(4) for j in range(i))
    found = model.margin(number, value, np.array([0, 4]))[0][0]
    assert np.isclose(found, 0.1 + model.weights[number] @ value + pairs)


def test_quality_of_held_out_and_empty_texts(spark):
    good = lambda i: " ".join(_words(i, 40))
    junk = lambda i: " | ".join(w + "$$$" for w in _words(i, 40))
    rows = [(i, junk(i) if i % 4 == 0 else good(i)) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(5, None)], "doc_id long, quality int")
    found = {r.doc_id: r.quality_score for r in quality.with_quality(docs, quality.learn(docs, labels)).collect()}
    assert all((found[i] > 0.5) == (i % 4 != 0) for i in range(300, 400)) and 0 <= found[900] == found[901] <= 1
    unlabelled = quality.with_quality(docs, quality.learn(docs, labels.limit(0)))
    assert {r.quality_score for r in unlabelled.collect()} == {0.5} and quality.with_quality(docs.limit(0), quality.learn(docs, labels)).count() == 0
