"""Corpus operators against plain re-computations on small made-up tables with
nulls, empty and very long texts, repeated rows, ties and clashing column names."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cafebooks.llm import (decontaminate, exact_dedup, html_wrappers, line_dedup, mixing, near_dedup, ngram_lm, quality,
                           repeats, sharding)
from cafebooks.llm.common import connected_components

SCHEMA = "doc_id bigint, text string, source string, score string, shard string, size string"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "THE", "the"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(40)]
    shared = " ".join(draw.choices(vocabulary, k=30))
    texts += [texts[0], texts[0].replace(" ", "\t\n"), texts[1] + " " + shared, shared + " x " + shared, "y " + shared]
    return texts + [None, "", " \n", "one", "one", " ", " ".join(draw.choices(vocabulary, k=60_000))]


@pytest.fixture(scope="module")
def rows():
    rows = [(i, t, ["a", "b", None][i % 3], "x", "y", "z") for i, t in enumerate(_texts())]
    return rows + [rows[3], (None, "no id at all", "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(docs, empty, rows):
    got = near_dedup.fingerprint_groups(docs).collect()
    assert len(got) == len(rows)

    def expected(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(i, expected(t)) for i, t, *_ in rows}
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in got} == prints
    group = {p: p for _, p in prints}
    for _ in group:  # spread the smallest print over every link until nothing can change
        group = {p: min(group[q] for q in group if (p ^ q).bit_count() <= 4) for p in group}
    first = {}
    for i, p in prints:
        first[group[p]] = min(first.get(group[p], math.inf), math.inf if i is None else i)
    assert all((math.inf if r.component_id is None else r.component_id) == first[group[int(r.fingerprint, 16)]] for r in got)
    kept = near_dedup.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({r.component_id for r in got})
    assert near_dedup.fingerprint_groups(empty).count() == near_dedup.keep_one_each(empty).count() == 0


def test_links_inside_large_groups():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 3).astype(np.uint64)
    prints = np.unique(np.concatenate([c ^ np.uint64(1) << draw.integers(0, 63, 90).astype(np.uint64) for c in centres]))
    links = [(a, b) for x, y in near_dedup._links(np.zeros(len(prints), int), prints, 4) for a, b in zip(x, y)]
    assert len(links) == len(prints) - 3 and all((int(a) ^ int(b)).bit_count() <= 4 for a, b in links)


def test_crowded_groups_are_searched_with_longer_keys(spark):
    draw = np.random.default_rng(2)
    flips = np.uint64(1) << draw.integers(0, 63, (400, 3)).astype(np.uint64)
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ draw.choice([5, (1 << 40) - 1], 400).astype(np.uint64))
    table = spark.createDataFrame([(int(p),) for p in prints], "print bigint")

    def groups(crowded):
        found = connected_components(near_dedup.linked(table, 4, crowded=crowded)).collect()
        members = {}
        for r in found:
            members.setdefault(r.root, set()).add(r.node)
        return sorted(map(sorted, members.values()))

    whole, batch_rows = groups(1 << 15), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "16")  # groups go on over several batches
    try:
        assert groups(20) == whole and len(whole) > 1
    finally:
        spark.conf.set(batch_rows, before)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (5, 5)], "a bigint, b bigint")
    got = connected_components(edges).groupBy("root").count().collect()
    assert sorted(r["count"] for r in got) == [2, 201]


def test_exact_duplicates(docs, empty, rows):
    got = exact_dedup.exact_duplicates(docs).collect()
    sha = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t, *_ in rows}
    size = Counter(sha[i] for i, *_ in rows)
    assert len(got) == len(rows)
    for r in got:
        keep = min((i for i in sha if sha[i] == sha[r.doc_id] and i is not None), default=None)
        assert (r.text_sha256, r.keep_id, r.group_size) == (sha[r.doc_id], keep, size[r.text_sha256])
    assert Counter((r.doc_id, r.text_sha256) for r in got if r.kept) == Counter({(r.keep_id, r.text_sha256) for r in got})
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_shards(docs, empty, rows):
    got = sharding.into_shards(docs).collect()
    assert len(got) == len(rows)
    shards, by_text = {}, {}
    for r in got:
        shards.setdefault(r.shard, []).append(r.slot)
        by_text.setdefault(r.text or "", set()).add(r.shard)
        assert r["size"] == len((r.text or "").encode()) + 1 and r.text_crc32 == zlib.crc32((r.text or "").encode())
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert all(len(s) == 1 for s in by_text.values()) and set(shards) <= set(range(8))
    assert sharding.into_shards(empty).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_cut_points_are_minimax(seed):
    draw = random.Random(seed)
    sizes, shards = [draw.choice([0, 1, 5, 40]) for _ in range(9)] + [1], draw.randint(1, 4)
    best = {0: 0}
    for _ in range(shards):  # smallest largest part for each prefix
        best = {j: min(max(best[i], sum(sizes[i:j])) for i in best if i <= j) for j in range(len(sizes) + 1)}
    cuts = [0, *sharding.cut_points(np.array(sizes), shards), len(sizes)]
    assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best[len(sizes)]


@pytest.mark.parametrize("length", [1, 7, 20, 45])
def test_repeated_passages(docs, empty, rows, length):
    got = {(r.doc_id, r.n_words, r.n_removed, r.text) for r in repeats.without_repeats(docs, length).collect()}
    seen, expected = set(), set()
    for i, t, *_ in sorted({r[:2] for r in rows}, key=lambda r: (r[0] is None, r[0])):
        words = _words(t)
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            window = tuple(words[k:k + length])
            if window in seen:
                gone[k:k + length] = [True] * length
            seen.add(window)
        expected.add((i, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    assert got == expected and any(n for _, _, n, _ in got)
    listed = repeats.repeat_listing(docs).collect()
    assert len(listed) == len(rows) and (length != 20 or {(r.doc_id, r.n_removed, r.kept_sha256) for r in listed} == {
        (i, n, hashlib.sha256(t.encode()).hexdigest()) for i, _, n, t in expected})
    assert repeats.without_repeats(empty, length).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_scores(docs, empty, rows, order):
    def ending(words, at, n):
        return tuple(words[at - n + 1:at + 1])

    texts = [(i, _words(t)) for i, t, *_ in rows]
    counts = Counter(ending(words, at, n) for _, words in texts for at in range(len(words))
                     for n in range(1, min(order, at + 1) + 1))
    total = sum(len(words) for _, words in texts)

    def score(words, at, n):
        gram = ending(words, at, n)
        if n == 1:
            return (counts[gram] if counts[gram] > 1 else 1) / total
        return counts[gram] / counts[gram[:-1]] if counts[gram] > 1 else 0.4 * score(words, at, n - 1)

    expected = [(i, len(words), sum(math.log(score(words, at, min(order, at + 1))) for at in range(len(words))))
                for i, words in texts]
    got = ngram_lm.corpus_scores(docs, order).collect()
    assert len(got) == len(rows)
    for r, (i, n, log_score) in zip(sorted(got, key=lambda r: str(r.doc_id)), sorted(expected, key=lambda e: str(e[0]))):
        assert (r.doc_id, r.n_words) == (i, n) and math.isclose(r.log_score, log_score, rel_tol=1e-9)
        assert r.mean_log_score is None if n == 0 else math.isclose(r.mean_log_score, log_score / n, rel_tol=1e-9)
    assert ngram_lm.corpus_scores(empty, order).count() == 0


def test_edit_matching(spark, docs, empty):
    item = "What is the capital of the largest country in the world by its area in square kilometres today?"
    texts = [item, "x " + item.upper().replace(" ", "\n ") + " y", item.replace("capital", "capitol"), item[:60], None, ""]
    some = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, "x"), (9, "")], "item_id bigint, text string")
    found = {r.doc_id: r.item_ids for r in decontaminate.contamination(some, benchmark).collect()}
    assert found == {0: [7], 1: [7], 2: [7], 3: [], 4: [], 5: []}
    assert {r.doc_id for r in decontaminate.clean_documents(some, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.clean_documents(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.contamination(empty, benchmark).count() == 0


def test_myers_distance_equals_dynamic_programming():
    draw = random.Random(2)
    for _ in range(500):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(2))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            before, row = row, [0]
            for i, d in enumerate(item):
                row.append(min(before[i + 1] + 1, row[i] + 1, before[i] + (c != d)))
            best = min(best, row[-1])
        masks = {c: sum(1 << i for i, d in enumerate(item) if c == d) for c in item}
        for budget in range(len(item)):
            assert decontaminate.within(item, masks, text, budget) == (best <= budget)


def test_mix_keeps_every_document(docs, empty, rows):
    drawn = mixing.draws(docs, most_passes=3).collect()
    times = Counter(r.doc_id for r in drawn)
    assert set(times) == {r[0] for r in rows} and max(times.values()) <= 4 * 2  # a repeated row is drawn with its copy
    assert mixing.mixed(docs).columns == docs.columns and mixing.mixed(empty).count() == 0
    totals = {"a": 800, "b": 150, "c": 50}
    exponent = mixing.fit_exponent(totals, most_passes=2)
    assert abs(max(mixing.repetitions(totals, mixing.tempered(totals, exponent)).values()) - 2) < 1e-6
    weights = mixing.tempered(totals, mixing.fit_exponent(totals, entropy=1.0)).values()
    assert abs(-sum(w * math.log(w) for w in weights) - 1.0) < 1e-6


def test_boilerplate_lines(spark, empty):
    pages = [(i, f"menu\nline {i}\n menu \n\nlast", "s") for i in range(9)] + [(9, "menu\nfree", "t"), (10, None, "s"), (11, "", None)]
    docs = spark.createDataFrame(pages, "doc_id bigint, text string, source string")
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_boilerplate(docs, max_ratio=0.5).collect()}
    assert got == {**{i: (f"line {i}\n", 3) for i in range(9)}, 9: ("menu\nfree", 0), 10: (None, 0), 11: ("", 0)}
    assert line_dedup.drop_boilerplate(empty).count() == 0


def test_page_texts(spark):
    page = """<html><head><title>T</title></head><body class="no-sidebar"><header><h1>Site</h1></header>
    <div class="cookie-notice">We use cookies</div><div class="sidebar"><ul><li>x</li></ul></div><div class="content">
    <h2>Title &amp; more</h2><p>One two<br>three <b>f</b>our &lt;x&gt;. %s<ul><li>a<li>b</ul><form>name <input></form>
    <p>The last paragraph is a long one.</p><section id="comments"><p>First!</p></section></div><footer>c</footer>"""
    article = "<nav>menu</nav><article><p><b>Bold\n words<br><p>Next</article><footer>foot</footer>"
    rows = [(i, f"https://a.example/{i}", page % f"Number {i}") for i in range(3)]
    rows += [(3, "https://b.example/", article), (4, None, None), (5, "not a url", "plain  text"), (6, "https://c.example/", "")]
    got = {r.page_id: r for r in html_wrappers.page_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(3):
        assert got[i].text == f"Title & more\nOne two three four <x>. Number {i}\na\nb\nThe last paragraph is a long one."
    assert [got[i].text for i in (3, 4, 5, 6)] == ["Bold words\nNext", "", "plain text", ""]
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_page_texts_of_a_host_with_long_pages(spark):
    # Made-up pages: most are short, the text is in a long one of many different elements.
    draw = random.Random(5)
    blocks = [(draw.choice(["p", "h2", "h3", "h4", "div", "pre"]), f"Sentence number {i} of the story.") for i in range(900)]
    page = '<body><div class="intro"><p>A few words about this site</p></div><div class="story">%s</div></body>'
    rows = [(i, "https://a.example/", page % "<p>Soon</p>") for i in range(30)]
    rows.append((30, "https://a.example/", page % "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)))
    got = {r.page_id: r.text for r in html_wrappers.page_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: "Soon" for i in range(30)} | {30: "\n".join(text for _, text in blocks)}


def test_page_texts_without_template_blocks(spark):
    # Made-up pages with a block that is the same on all of them, under a name that says nothing.
    page = '<body><%s class="x1"><div class="x2"><ul><li>Home<li>Shop</ul>Call us today</div><h2>News</h2><p>%s</p></%s></body>'
    story = "Story number %d is long enough to be most of the text on its page, whatever else there is. " * 3
    rows = [(i, "https://a.example/", page % ("div", story.replace("%d", str(i)), "div")) for i in range(12)]
    rows += [(12 + i, "https://b.example/", page % ("article", story.replace("%d", str(i)), "article")) for i in range(12)]
    rows += [(24 + i, "https://c.example/", page % ("div", story.replace("%d", "1"), "div")) for i in range(12)]
    got = {r.page_id: r.text for r in html_wrappers.page_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(36):
        text = story.replace("%d", str(i % 12 if i < 24 else 1)).strip()
        assert got[i] == ("News\n" if i < 12 else "Home\nShop\nCall us today\nNews\n") + text


def test_quality_on_held_out_documents(spark, small_dir, docs, empty):
    table, labels = (spark.read.parquet(f"{small_dir}/../sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.quality_listing(table, labels).join(labels, "doc_id").where("held_out")
    right, n = scored.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right / n > 0.95
    model = quality.fit(table, labels)
    assert all(0 <= r.score <= 1 for r in quality.score(docs.select("text"), model).collect())
    assert quality.good_documents(docs, labels).columns == docs.columns
    assert quality.good_documents(empty, labels).count() == 0
    assert quality.score(docs, quality.fit(docs, labels.limit(0))).where("score < 1").count() == 0


def test_quality_is_learned_from_whole_documents(spark, monkeypatch):
    # Made-up texts of 40 passages; in good ones, a single passage is in capitals.
    def text(i):
        passages = [" ".join(f"w{(i * 7 + p * 3 + k) % 50}" for k in range(quality.PASSAGE_WORDS)) for p in range(40)]
        passages[5] = passages[5].upper() if i % 2 else passages[5]
        return " ".join(passages)

    docs = spark.createDataFrame([(i, text(i)) for i in range(80)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality.score(docs, quality.fit(docs, labels)).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scored)
    monkeypatch.setattr(quality, "AttentionModel", lambda features, bounds, labels: np.diff(bounds).tolist())
    monkeypatch.setattr(quality, "MOST_PASSAGES", 430)
    assert quality.fit(docs, labels) == [40] * 10


def test_quality_tells_fluent_from_scrambled_texts(spark):
    # Made-up sentences. Scrambled ones have other letters in place of each, so that word
    # lengths, repetition and kinds of characters stay.
    nouns = "teacher river garden letter window summer doctor village engine market".split()
    verbs = "opened followed carried watched painted repaired visited described".split()
    scrambled = str.maketrans("abcdefghijklmnopqrstuvwxyz", "qzjxkvbpygwfmucdhlnotrseai")

    def text(i):
        draw = random.Random(i)
        sentences = [f"the {draw.choice(nouns)} {draw.choice(verbs)} a {draw.choice(nouns)} near the {draw.choice(nouns)}."
                     for _ in range(draw.randint(5, 40))]
        return " ".join(sentences) if i % 2 else " ".join(sentences).translate(scrambled)

    docs = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scored = quality.quality_listing(docs, labels).where("held_out").collect()
    assert len(scored) > 30 and all(r.predicted == r.doc_id % 2 for r in scored)


def test_pipeline_on_odd_rows(spark, docs, empty, small_dir):
    import corpus_pipeline
    for table in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, small_dir)
            assert table.columns == docs.columns
        corpus_pipeline.STAGES[-1][1](spark, table, small_dir).collect()


def test_short_items_are_found_as_whole_words(spark):
    # Made-up texts and items, some of one word.
    texts = ["nothing at all here", "say no.", "No", "know", "a no-go", "x = 42;", "x = 421", None, "", "no " * 50_000, "say no."]
    items = [(1, "no"), (2, "42"), (3, "= 4"), (4, ";"), (5, None), (6, " ")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(2, "No", "x")], "doc_id long, text string, item_ids string")
    got = [(r.doc_id, r.item_ids) for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()]
    plain = [[i for i, item in items if item and item.strip() and re.search(
        r"(?<![a-z0-9])%s(?![a-z0-9])" % re.escape(item) if item[0].isalnum() else r"%s(?![a-z0-9])" % re.escape(item)
        if item[-1].isalnum() else re.escape(item), (t or "").lower())] for t in texts]
    assert sorted(got) == sorted([*enumerate(plain), (2, [1])]) and plain[0] == [] and plain[1] == [1]


def test_decontamination_matches_plain_search(spark):
    # Made-up items and passages with up to two edits.
    draw = random.Random(8)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu") for b in ("ra", "sen", "do", "")]
    items = [" ".join(draw.choices(words, k=9))[:44].strip() for _ in range(12)]

    def edited(text: str, edits: int) -> str:
        for _ in range(edits):
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice(["", "z", text[at] + "z"]) + text[at + 1:]
        return text

    texts = [" ".join(draw.choices(words, k=8)) + " " + edited(draw.choice(items), draw.randint(0, 5)) + " end" for _ in range(60)]

    def distance(item: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            last, row[0] = row[0], i
            for j, d in enumerate(text, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
        return min(row)

    expected = {i: [n for n, item in enumerate(items) if distance(item, t) <= int(0.05 * len(item))] for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontaminate.contamination(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.doc_id: r.item_ids for r in got.collect()} == expected
    assert 10 < sum(map(bool, expected.values())) < 50


def test_shards_keep_repeats_apart_and_shuffle_no_text(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * 20, "s") for i in range(300)] * 2, SCHEMA.split(", score")[0])
    rows = sharding.into_shards(docs, shards=3, scattered=True).orderBy("shard", "slot").collect()
    assert Counter(r.doc_id for r in rows) == Counter({i: 2 for i in range(300)})
    assert [r.slot for r in rows] == [s for n in sorted(Counter(r.shard for r in rows).items()) for s in range(n[1])]
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 15  # by id it would be 300
    plan = sharding.shard_listing(docs)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Window")]
    assert "text#" not in above


def test_blocks_of_a_mix_follow_the_size_of_a_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BLOCKS", 2)
    monkeypatch.setattr(mixing, "_BLOCK_ROWS", 10)
    docs = spark.createDataFrame([(i, f"text {i}", "large" if i < 400 else "small") for i in range(415)],
                                 "doc_id long, text string, source string")
    drawn = mixing.draws(docs).collect()
    blocks = {s: len({r.block for r in drawn if r.source == s and r.epoch == 0}) for s in ("large", "small")}
    assert blocks == {"large": 40, "small": 2} and {r.doc_id for r in drawn} == set(range(415))
