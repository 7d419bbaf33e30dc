"""Shared lines, periodic runs and phrases, each against a brute-force version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hyperplane.llm import periodic_runs, phrases, shared_lines
from hyperplane.llm.suffix_tree import SuffixTree

SPACE = " \t\n\r\x0b\x0c"
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, lost_key string, lost_places int, n_dropped int"


def table(spark, texts, languages=(None,)):
    """Texts with keys from 0 and columns whose names the operators also use; -1 stands for a missing key."""
    rows = [(k, t, languages[i % len(languages)], "x", 1, 2) for i, (k, t) in enumerate(texts)]
    return spark.createDataFrame([(None if k == -1 else k, *rest) for k, *rest in rows], SCHEMA)


# ---------------------------------------------------------------- shared lines

def without_shared_lines(texts):
    def norm(line):
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(set)
    for k, text in set(texts):
        for line in (text or "").split("\n"):
            holders[norm(line)].add((k, text or ""))
    found = []
    for k, text in texts:
        lines = (text or "").split("\n")
        left = [line for line in lines if len(norm(line)) < 20 or len(holders[norm(line)]) < 3
                or max(holders[norm(line)]) == (k, text or "")]
        found.append((k, None if text is None else "\n".join(left)))
    return found


def test_shared_lines(spark):
    rng = random.Random(5)
    lines = [f"{'ä' * n} Shared line number {n}" for n in range(8)] + ["short", "", " \t", "exactly twenty chars"]
    texts = [(n, "\n".join(rng.choice([str.upper, str.lower, "\t{}\r".format])(rng.choice(lines))
                           for _ in range(rng.randrange(12)))) for n in range(60)]
    texts += [(60, None), (61, ""), (62, "\n\n"), texts[7], texts[7], (-1, texts[3][1] + "\n" + lines[2])]
    # str.upper changes ä, which the operator must tell from A-Z.
    docs = table(spark, texts)
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in shared_lines.drop_shared_lines(docs).collect()]
    assert Counter(got) == Counter(without_shared_lines(texts))
    assert shared_lines.drop_shared_lines(docs).columns == docs.columns
    assert shared_lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_line_report_of_odd_documents(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = {k: (len((t or "").split("\n")), hashlib.sha256((t or "").encode()).hexdigest())
            for k, t in without_shared_lines(docs)}
    got = {r["doc_id"]: r for r in shared_lines.line_dedup_report(spark, odd_dir).collect()}
    assert len(got) == len(want)
    for k, text in docs:
        left = got[k]["n_lines"] - got[k]["n_dropped"]
        assert got[k]["kept_sha256"] == want[k][1] and got[k]["n_lines"] == len((text or "").split("\n"))
        assert left == want[k][0] or not left


# ---------------------------------------------------------------- periodic runs

def brute_runs(items, min_words, repeats):
    found = []
    for period in range(1, len(items) // repeats + 1):
        start = 0
        while start + period < len(items):
            end = start
            while end + period < len(items) and items[end] == items[end + period]:
                end += 1
            run = (start, end - start + period, period)
            inside = any(s <= start and start + run[1] <= s + n and period % p == 0 for s, n, p in found)
            if end > start and run[1] >= max(min_words, repeats * period) and not inside:
                found.append(run)
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_suffix_tree_sorts_and_compares():
    rng = random.Random(1)
    for _ in range(300):
        items = [rng.randrange(3) for _ in range(rng.randrange(1, 30))]
        tree = SuffixTree(np.array(items))
        assert tree.order[0] == len(items)
        assert [items[i:] for i in tree.order] == sorted(items[i:] for i in range(len(items) + 1))
        a, b = rng.randrange(len(items)), len(items)
        assert tree.common_prefix(np.array([a]), np.array([b])) == [0]


@pytest.mark.parametrize("min_words, repeats", [(2, 2), (6, 2), (24, 3), (10, 4)])
def test_runs_equal_brute_force(min_words, repeats):
    rng = random.Random(2)
    for _ in range(150):
        words = []
        while len(words) < 120:
            some = [rng.randrange(rng.choice([2, 4, 900])) for _ in range(rng.randrange(1, 15))]
            words += (some * 9)[:rng.randrange(1, 9 * len(some) + 1)]
        assert [tuple(r) for r in periodic_runs.find_runs(words, min_words, repeats)] == brute_runs(words, min_words, repeats)


def test_collapsed_documents(spark):
    long = " ".join(f"w{i % 9973}" for i in range(40_000))
    texts = [(0, None), (1, ""), (2, " \n "), (3, "a b c\n" * 20 + "end"), (3, "x  y"), (-1, "ha\x0b" * 30), (4, long)]
    got = periodic_runs.collapse_runs(table(spark, texts)).collect()
    assert sorted(r["collapsed"][:20] for r in got) == sorted(["", "", "", "a b c end", "x y", "ha", long[:20]])
    runs = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in got if r["n_words"] > 2}
    assert runs == {3: [(0, 60, 3)], None: [(0, 30, 1)], 4: [(0, 40_000, 9973)]}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(table(spark, texts[:4])).collect()}
    assert report[3]["exponent_milli"] == 20_000 and report[0]["start"] is None and report[0]["n_runs"] == 0
    assert periodic_runs.run_report(table(spark, texts).limit(0)).count() == 0


# ---------------------------------------------------------------- phrases

def brute_collocations(rows, top, min_count):
    counts, words = defaultdict(Counter), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            own = re.findall("[^ \t]+", piece)
            words[language] += len(own)
            for size in range(1, 6):
                counts[language].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    found = []
    for language, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (i, j) != (0, len(p)) and a >= f[p[i:j]]}
        scored = []
        for p in candidates.keys() - inside:
            score, cut = min((1000 * f[p] * words[language] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(language, i, p.decode(), -a, left, right, words[language], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


@pytest.mark.parametrize("kept", [phrases.PAIRS_KEPT, 8])
def test_collocations_equal_brute_force(spark, monkeypatch, kept):
    monkeypatch.setattr(phrases, "PAIRS_KEPT", kept)
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 1000)
    rng = random.Random(3)
    common = "the of New york CITY state a Ä 東京 b-c".split(" ")
    texts = [(n, rng.choice([" ", "\t", "  "]).join(
        rng.choice(["new york city", "a a a a a a", *common, ", ", ".\n", "x\r"]) for _ in range(rng.randrange(60))))
        for n in range(300)] + [(300, None), (301, ""), (-1, "new york " * 50)]
    docs = table(spark, texts, ("en", None, "de", "en"))
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    want = brute_collocations(rows, 25, 20)
    assert len(want) > 40
    assert sorted(map(tuple, phrases.collocations(docs, 25, min_count=20).collect())) == sorted(want)
    assert phrases.collocations(docs.limit(0)).count() == 0 and phrases.collocations(docs, min_count=10**6).count() == 0


def test_dense_and_sparse_tiles_count_alike(spark):
    rng = np.random.default_rng(4)
    ids = np.append(0, rng.integers(1, 1 << 62, 3000)).astype(np.uint64)
    known = phrases.KnownPhrases(spark.createDataFrame([(int(v), 9000 - n) for n, v in enumerate(ids[1:2500])], "id long, n long"))
    text = ids[np.minimum(rng.geometric(0.004, 400_000) - 1, 3000)]
    text = known.only(text)
    left, right, n = phrases.count_pairs(text, known)
    want = Counter((a, b) for a, b in zip(text[:-1].tolist(), text[1:].tolist()) if a and b)
    assert len(n) == len(want) and dict(zip(zip(left.tolist(), right.tolist()), n.tolist())) == want


def test_rare_phrases_of_frequent_parts_are_not_counted_one_by_one(spark):
    rng = np.random.default_rng(5)
    words = rng.integers(1, 1 << 62, 40).astype(np.uint64) | np.uint64(1)
    chains = [words[rng.integers(0, 40, 5000)] for _ in range(8)]
    for chain in chains:
        chain[100:700:3], chain[101:700:3], chain[102:700:3] = words[:3]
    known = phrases.KnownPhrases(spark.createDataFrame([(int(w), 1000) for w in words], "id long, n long"))
    stored = spark.createDataFrame([(chain.tobytes(),) for chain in chains], "chain binary").repartition(4)
    likely = phrases.likely_pairs(stored, 0, known, 200)
    every, counted = ([phrases.count_pairs(chain, known, some) for chain in chains] for some in (None, likely))
    assert sum(len(n) for *_, n in every) > 8 * 1000 and sum(len(n) for *_, n in counted) < 8 * 10
    totals = Counter()
    for left, right, n in counted:
        totals.update(dict(zip(zip(left.tolist(), right.tolist()), n.tolist())))
    want = Counter(pair for chain in chains for pair in zip(chain[:-1].tolist(), chain[1:].tolist()))
    assert {p: n for p, n in totals.items() if n >= 200} == {p: n for p, n in want.items() if n >= 200} != {}
