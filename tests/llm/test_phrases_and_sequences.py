"""Periodic runs, packed sequences and collocations, held against plain versions on made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import collocations, packing, periodic

DOCS = "doc_id long, text string, lang string, runs string, length int"


def plain_runs(words, min_words, min_repeats):
    """All runs by trying every period at every place."""
    out = set()
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            if length >= max(min_words, min_repeats * period) and all(stretch[p:] != stretch[:-p] for p in range(1, period)):
                out.add((start, length, period))
            start = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    out = []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.randint(0, 3) for _ in range(rng.randint(1, 9))]
        out += (unit * rng.randint(1, 9))[: rng.randint(1, 60)]
    return out


def test_runs_equal_all_periods():
    rng = random.Random(5)
    for _ in range(400):
        words = repetitive(rng)
        for limits in ((24, 3), (4, 3), (1, 4)):
            assert [tuple(r) for r in periodic.find_runs(np.array(words, np.int64), *limits).tolist()] == plain_runs(words, *limits)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with odd ones among them, and extra columns named like results."""
    rng = random.Random(9)
    texts = [None, "", " \n", "a " * 23, "a\t" * 24, "<|endoftext|> a <|endoftext|>", " x  y\x1cz \r\n\r\n end ", "日本語 тест 🎉 naïve, ÉLAN.  Two   blanks"]
    texts += [" ".join(map(str, repetitive(rng))) for _ in range(60)] + [" ".join(str(rng.randint(0, 40)) for _ in range(2500))]
    rows = [(i, t, None if i % 5 == 1 else "en", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "a b", "de", "x", 1)], DOCS).repartition(3)


def test_runs_and_collapsed_texts(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = periodic.periodic_runs(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = plain_runs(words, 24, 3)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert (row.strongest is None) == (not runs)
        if runs:
            assert tuple(row.strongest) == min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]))
    assert periodic.periodic_runs(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size", [1, 8, 256])
def test_every_token_gets_one_place(size):
    rng = np.random.default_rng(size)
    for n in (0, 1, 7, 300):
        lengths = rng.integers(0, 3 * size + 1, n)
        places, sequences = packing.deal(lengths, size, 10)
        cells = Counter((s, o + i) for _, _, length, s, o in places.tolist() for i in range(length))
        tokens = Counter((d, a + i) for d, a, length, _, _ in places.tolist() for i in range(length))
        assert set(tokens) == {(d, i) for d, k in enumerate(lengths) for i in range(k)} and len(cells) == sum(tokens.values()) == lengths.sum()
        used = Counter(s for s, _ in cells)
        assert len(used) == sequences and all(u == size or u & (u - 1) == 0 for u in used.values())
        assert all(o < used[s] for s, o in cells)


def test_costs_are_even():
    lengths = np.random.default_rng(1).integers(1, 700, 20_000)
    places, sequences = packing.deal(lengths, 2048, 100)
    cost = np.bincount(places[:, 3], places[:, 2] * (100.0 + places[:, 2]), sequences)
    as_given = np.add.reduceat(lengths * (100.0 + lengths), np.flatnonzero(np.diff(np.cumsum(lengths) // 2048, prepend=-1)))
    assert cost[:-11].std() < as_given.std() / 3
    assert len(places) < len(lengths) + sequences


def test_packed_documents_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), path, end_id=1, size=64, window=5000).collect()
    plain, pieces = Tokenizer.from_file(path), {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        pieces.setdefault(row.doc_id, []).append((row.start, row.ids, row.doc_tokens))
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    for doc_id, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p[1] for p in sorted(pieces[doc_id])) == ids and {p[2] for p in pieces[doc_id]} == {len(ids) // 4}
    place = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, offset, length), (next_s, next_offset, _) in zip(place, place[1:]):
        assert next_offset == (offset + length if next_s == s else 0)
    assert packing.pack(docs, path).where("doc_id IS NULL").count() == 1
    assert packing.pack(docs.limit(0), path).collect() == []


def plain_collocations(rows, min_count, percent, top):
    f, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    held = Counter()
    for (lang, *words), a in found.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    held[(lang, *words[i:j])] = max(held[(lang, *words[i:j])], a)
    out = {}
    for (lang, *words), a in found.items():
        if held[(lang, *words)] and 100 * held[(lang, *words)] >= percent * a:
            continue
        cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
        left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
        out.setdefault(lang, []).append((-(2_000_000 * a // (left + right)), -a, " ".join(words).encode(), left, right))
    return sorted((lang, i, p.decode(), -a, left, right, total[lang], -score) for lang, best in out.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1))


@pytest.mark.parametrize("top", [2000, 5])
def test_collocations_equal_plain_counts(spark, docs, top):
    rng = random.Random(2)
    phrases = ["new york city hall", "new york", "The end", "à la carte", "a a a a a"]
    made = [(" ".join(rng.choice([*phrases, "x", "y,", "z.\n", "new", "w\t"]) for _ in range(200)), rng.choice(["en", "de", None])) for _ in range(30)]
    rows = docs.select("text", "lang").union(spark.createDataFrame(made, "text string, lang string"))
    want = plain_collocations([(r.text, r.lang or "und") for r in rows.collect()], 8, 80, top)
    got = collocations.collocations(rows, min_count=8, top=top).collect()
    assert sorted(map(tuple, got)) == want and len(want) > 10
    assert collocations.collocations(rows.limit(0)).collect() == []
