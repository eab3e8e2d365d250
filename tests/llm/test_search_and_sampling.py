"""Ranked search, target-like sampling and token counts against plain re-computations.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from cafebooks.llm.lexical_search import best_documents
from cafebooks.llm.resample import resample
from cafebooks.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, item_id long, score double, rank string, n long"


def table(spark, rows):
    """(id, text) rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, 7, 0.5, "x", 1) for i, t in rows], SCHEMA)


def in_order(rows) -> list[tuple]:
    """Rows by id, null ids last."""
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, *r[1:]))


def odd_texts(n: int = 400) -> list[tuple]:
    pick = random.Random(5)
    words = ["Água", "pão", "CAFÉ", "leite", "x1", "x-2", "the", "of", "it's", " ", "日本", "a", *(f"w{i}" for i in range(60))]
    texts = [" ".join(pick.choices(words, weights=[8] * 12 + [1] * 60, k=pick.choice([0, 1, 5, 20, 60]))) for _ in range(n)]
    rows = list(enumerate(texts, 1))
    return rows + [(1, texts[0]), (5, texts[4]), (5, "another text under a used id"), (None, "café of w1 w2"), (None, None),
                   (900, None), (901, ""), (902, " \n\t "), (903, "w3 " * 40_000), (904, "...w5"), (905, texts[9])]


def plain_terms(text) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, items, most):
    uses = [Counter(plain_terms(t)) for _, t in docs]
    n, total = sum(1 for u in uses if u), sum(sum(u.values()) for u in uses)
    holding = Counter(t for u in uses for t in u)
    for item_id, text in items:
        scores = []
        for (doc_id, _), own in zip(docs, uses):
            m = 10 + 90 * sum(own.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in set(plain_terms(text)) if own[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        yield from ((item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:most], 1))


@pytest.mark.parametrize("block_terms", [1 << 15, 3])
def test_search_finds_the_best_documents_of_all(spark, monkeypatch, block_terms):
    monkeypatch.setattr("cafebooks.llm.lexical_search.BLOCK_TERMS", block_terms)
    docs = odd_texts()
    items = [(1, "Pão e café, w7 w8"), (2, "the the OF"), (3, None), (4, "..."), (5, "unheard-of"), (6, "x1 w3 W59 日本"), (None, "leite")]
    asked = spark.createDataFrame([(*i, 3) for i in [*items, items[0]]], "item_id long, text string, doc_id int")
    found = best_documents(table(spark, docs), asked)
    assert in_order(found.collect()) == in_order(plain_search(docs, items, 10))


def test_search_of_empty_tables(spark):
    nothing, item = table(spark, []), table(spark, [(1, "café")])
    assert best_documents(nothing, item).count() == best_documents(item, nothing).count() == 0
    assert best_documents(item, nothing).columns == ["item_id", "rank", "doc_id", "score"]


def plain_resample(docs, target, percent, least_words, longest, buckets):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1)
                       for i in range(len(words) - n + 1)]
    source, wanted = (Counter(b for _, t in rows for b in features(t)[1]) for rows in (docs, target))
    s_all, t_all = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    rows = []
    for doc_id, text in docs:
        words, own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in own)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(words), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = len(able) * percent // 100
    return able, drawn, rows


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_draws_what_resembles_the_target(spark, longest):
    docs, target = odd_texts(), [(1, "pão café leite água " * 5), (2, None), (3, "日本 w1 w2")]
    out = resample(table(spark, docs), table(spark, target), percent=20, longest=longest, buckets=97).collect()
    able, drawn, rows = plain_resample(docs, target, 20, 20, longest, 97)
    assert in_order(tuple(r)[:5] for r in out) == in_order(rows)
    ranked = sorted((r for r in out if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, drawn + 1))
    assert [(r.doc_id, r.score) for r in ranked] == [(r[0], r[4]) for r in able[:drawn]]


def test_resampling_of_empty_tables(spark):
    nothing, one = table(spark, []), table(spark, [(1, "café " * 30)])
    assert resample(nothing, one).count() == 0
    assert resample(one, nothing, percent=100).first()["rank"] == 1


@pytest.mark.parametrize("common", [1 << 19, 3, 0])
def test_token_counts_equal_those_of_whole_texts(spark, monkeypatch, common):
    monkeypatch.setattr("cafebooks.llm.token_counts.COMMON", common)
    monkeypatch.setattr("cafebooks.llm.token_counts._STRETCH", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    docs = odd_texts() + [
        (1000, "it's 'sam \"'s we'll\n's  's <|endoftext|> a<|endoftext|>  <|endoftext|"), (1001, "tabs\t\t and   gaps \n\n\n end  "),
        (1002, "new letters ՘ᲊ\U000105c0 1՘ and 😀👩‍👩‍👧 é"), (1003, "　full width\x85")]
    out = token_counts(table(spark, docs), path).collect()
    expected = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in docs]
    assert in_order(out) == in_order(expected)


def test_token_counts_of_an_empty_table_and_of_other_tokenizers(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert token_counts(table(spark, []), os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    with pytest.raises(ValueError, match="not a plain byte-level"):
        token_counts(table(spark, []), os.path.join(folder, "word_bpe_49k.json"))
