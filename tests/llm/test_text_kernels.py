"""Per-text kernels against public libraries, plain regular expressions and brute force."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from hyperplane.llm import bpe, packing, personal_data, pretokens, shingles, text_statistics
from hyperplane.llm.near_dedup import linked_pairs
from hyperplane.llm.perfect_hash import PerfectHash
from hyperplane.llm.token_shards import ShardReader, shard_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Scraps that are glued together at random to make up texts for the tests.
SCRAPS = ["the", "Tion", "é", "ß", "œ", "漢字", "12", "²", "½", "'", "'s", " ", "  ", "\n", "\t", "\xa0", "\u2003",
          "!", "...", "😀", "’ll", "\x1c", "_", "<|endoftext|>", "", "aaaaaaaaaaaaaaa"]


def texts(n: int, seed: int, scraps=SCRAPS, longest: int = 14) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(scraps, k=draw.randint(0, longest))) for _ in range(n)]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_equal_the_library():
    encoder, library = pretokens.library_encoder(path(packing.ID_FILE)), Tokenizer.from_file(path(packing.ID_FILE))
    library.encode_special_tokens = True
    for text in texts(3000, 1):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_bpe_equals_tiktoken_and_decodes():
    own = bpe.ByteBpe.from_file(path(bpe.RANK_FILE))
    encoder = pretokens.PretokenEncoder(own.encode, limit=50)
    with open(path(bpe.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in [*texts(3000, 2), "x" * 5000]:
        ids = encoder.ids(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_is_minimal_and_survives_storage(n):
    keys = [str(i).encode() for i in range(n)]
    index = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(map(index.slot, keys)) == list(range(n))


def test_shard_gives_back_documents_by_key():
    rows = [(None, [1, 2]), (-5, []), (7, [50256]), (7, [3]), (2**40, [70000, 1])]
    reader = ShardReader(shard_bytes((k, np.array(v, "<u4").tobytes()) for k, v in rows) + b"\n")
    found = sorted(((s, k, np.frombuffer(i, "<u4").tolist()) for k, s, i in reader.documents()), key=lambda r: (r[0], len(r[2])))
    assert [(k, v) for _, k, v in found] == rows
    assert reader.get(8) is None and np.frombuffer(reader.get(2**40), "<u4").tolist() == [70000, 1]
    assert list(ShardReader(shard_bytes(iter([])) + b"\n").documents()) == []


def test_cuts_cost_no_more_than_any_other_choice():
    draw = random.Random(3)
    for _ in range(200):
        at = np.array([0, *sorted(draw.sample(range(1, 30), 9))])
        if np.diff(at).max() > 8:
            continue
        penalty = np.array([draw.choice([0, 1, 5]) for _ in at])
        best = {0: 0}
        for i in range(1, len(at)):
            best[i] = min(best[j] + 8 - at[i] + at[j] + penalty[i] for j in range(i) if at[i] - at[j] <= 8)
        cuts = [0, *packing.best_cuts(at, penalty, 8)]
        assert best[9] == sum(8 - b + a + penalty[list(at).index(b)] for a, b in zip(cuts, cuts[1:]))


def test_pieces_cover_every_document_once(monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", 50)
    draw, ends = random.Random(4), np.arange(100) % 9 == 0
    docs = [(i, np.array(draw.choices(range(100), k=draw.randint(1, 60)), "<u4")) for i in range(100)]
    filled, seen = Counter(), Counter()
    for key, start, ids, total, sequence, offset in packing.pack_stream(iter(docs), ends, 16):
        own = np.frombuffer(ids, "<u4")
        assert total == len(docs[key][1]) and own.tolist() == docs[key][1][start:start + len(own)].tolist()
        assert offset == filled[sequence] and start == seen[key]
        filled[sequence] += len(own)
        seen[key] += len(own)
    assert max(filled.values()) <= 16 and all(seen[k] == len(v) for k, v in docs)


def test_personal_data_equals_plain_patterns():
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def plain(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
        yield from (("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                    if all(int(part) < 256 for part in m[0].split(".")))
        yield from (("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
                    if 16 <= len(digits(m)) <= 19 and luhn(digits(m)))
        yield from (("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15)

    for text in texts(20_000, 5, list("1234567890.+-- ()@aé_,"), 40):
        assert personal_data.find_personal_data(text) == list(plain(text))


def test_counts_equal_plain_patterns():
    for text in texts(2000, 6, ["a", "b", " ", " ", "\n", "\xa0", "#", "é", "\t"], 40):
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        assert text_statistics.count_text(text, text_statistics.line_words(text)) == (
            len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(inside))


def test_signatures_estimate_similarity():
    sets = [np.arange(a, a + 200, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for a in (0, 50, 5000)]
    signature = shingles.superminhash(sets, 1000)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.06 and (signature[0] == signature[2]).mean() < 0.01
    one = shingles.superminhash([np.array([9], np.uint64)], 64)[0]
    assert sorted(np.floor(one)) == list(range(64))


def test_links_connect_exactly_the_similar_sets():
    draw = random.Random(7)
    sets = [np.unique(np.array(draw.choices(range(14), k=draw.randint(1, 20)), np.uint64)) for _ in range(60)]

    def groups(pairs):
        name = list(range(len(sets)))
        for i, j in pairs:
            name = [name[i] if n == name[j] else n for n in name]
        return {frozenset(i for i, n in enumerate(name) if n == g) for g in name}

    similar = [(i, j) for i in range(60) for j in range(i)
               if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert groups(linked_pairs(sets, [0] * 60, 80)) == groups(similar)
    across = [(i, j) for i, j in similar if i % 2 != j % 2]
    assert groups(linked_pairs(sets, [i % 2 for i in range(60)], 80)) == groups(across)
