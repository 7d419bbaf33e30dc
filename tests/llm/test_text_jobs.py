"""The operators over a small table with missing, empty, repeated and very long texts."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from hyperplane.llm import (
    bpe, components, disclosure, exact_dedup, line_quality, near_dedup, packing, quality_model, sharding, token_shards,
    url_rules,
)
from tests.conftest import assert_same_rows, spark_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, shard int, node long"
# All texts here are made up for the tests.
PROSE = [f"Line {chr(97 + i)} tells of {chr(97 + i)}{chr(98 + i)} and then {i * 7} other things." for i in range(12)]
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(60_000))
TEXTS = [None, "", " \n ", "\n".join(PROSE), "\n".join(PROSE).upper(), "\n".join(PROSE), "one two", "one two", LONG,
         LONG + " end", "Mail ann@example.com or +1 (606) 555-7814 now"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 3 else "s", 1, "x", 2, 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "one two", None, "s", None, None, None, None)], SCHEMA)


def test_exact_copies_and_a_second_delivery(spark, docs, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    first = {r["doc_id"]: r for r in exact_dedup.deduplicate(docs, index).collect()}
    kept = {k for k, r in first.items() if r["kept"]}
    assert kept == {1, 2, 5, 7, 8, 9, 10} and first[3]["group_size"] == 3 and first[0]["keep_id"] == 1
    again = {r["doc_id"] for r in exact_dedup.deduplicate(docs, index).collect() if r["kept"]}
    assert again == kept
    later = spark.createDataFrame([(50, "ONE two"), (51, "new")], "doc_id long, text string")
    assert {r["doc_id"] for r in exact_dedup.deduplicate(later, index).collect() if r["kept"]} == {51}


@pytest.mark.parametrize("before, after", [(8, 3), (3, 8)])
def test_an_index_outlives_its_catalog(spark, tmp_path, before, after):
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('Text ', id) AS text")
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=before)
    assert exact_dedup.drop_exact_copies(docs, index).count() == 60
    spark.sql(f"DROP TABLE {index.name}")
    later = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=after)
    again = docs.selectExpr("doc_id + 100 AS doc_id", "upper(text) AS text")
    assert later.buckets == before and exact_dedup.drop_exact_copies(again, later).count() == 0


def test_rows_without_a_key_go_where_their_text_has_one(spark, tmp_path):
    # A column of the same name as one that the search uses.
    docs = spark.createDataFrame([(1, "a b", 7), (None, "A b", 8), (None, "other", 9)], "doc_id long, text string, digest int")
    kept = exact_dedup.drop_exact_copies(docs, exact_dedup.DigestIndex(spark, str(tmp_path / "index")))
    assert sorted(r["digest"] for r in kept.collect()) == [7, 9]


def test_near_duplicate_groups(docs):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {k for k, r in found.items() if r["kept"]} == {0, 1, 2, 3, 6, 8, 10}
    assert found[9]["component_id"] == 8 and found[None]["component_id"] == 6 and found[0]["n_shingles"] == 0


@pytest.mark.parametrize("block", [1 << 17, 300])
def test_near_duplicate_groups_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    draw = random.Random(3)
    texts = []
    for family in range(6):
        base = [f"f{family % 5}w{i}" for i in range(90)]  # the last family resembles the first
        for _ in range(6 + 30 * (family == 0)):
            words = list(base)
            for place in draw.sample(range(90), draw.choice([0, 1, 1, 2, 3, 4])):
                words[place] = f"x{draw.randrange(9)}"
            texts.append(" ".join(words))
    texts += ["", None, "short text", "Short TEXT"]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, name = list(map(shingles, texts)), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((name[i], name[j]))
                name = [low if n == high else n for n in name]
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == name
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert 10 < len(set(name)) < len(texts) - 20


def test_disclosing_terms_equal_comparing_all_pairs(spark):
    # Made-up people and addresses; most names keep to one address, some stray.
    draw = random.Random(11)
    names = ["".join(draw.choices("abcdefgh", k=7)) for _ in range(40)]
    texts = []
    for i in range(600):
        words = ["".join(draw.choices("klmnopqrst", k=4)) for _ in range(30)]
        if i % 3 == 0:
            person = draw.randrange(20)
            words[5] = f"p{person}@example.com"
            words[9:12] = [names[person], names[person if i % 2 else draw.randrange(40)].upper(), names[20 + person // 2]]
            if person < 4:
                words[20] = f"q{person}@example.org"  # found in the same documents as the first address
        elif i % 10 == 1:
            words[3] = names[draw.randrange(10)]
        texts.append(" ".join(words))
    held, where = {}, {}
    for i, text in enumerate(texts):
        for word in text.lower().split():
            if "@" in word:
                held.setdefault(word, set()).add(i)
            else:
                where.setdefault(word, set()).add(i)
    want = set()
    for found in held.values():
        for word, own in where.items():
            both, expected = len(found & own), len(found) * len(own) / len(texts)
            if both >= 3 and 2 * both >= len(own) and (
                    both * (1 + np.log(expected / both)) - expected <= np.log(1e-6)) and (
                    1 + np.log(both / len(own)) / np.log(len(texts) / len(found)) >= 0.8):
                want.add(word)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r["doc_id"]][s["start"]:s["end"]].lower()
           for r in disclosure.find_disclosures(docs).collect() for s in r["spans"] if s["kind"] == "term"}
    assert got == want and 5 < len(want) < 40


def test_tokens_survive_their_files(spark, docs, tmp_path):
    token_shards.write_shards(docs, str(tmp_path / "ids"), shards=3)
    rows = token_shards.document_offsets(token_shards.read_shards(spark, str(tmp_path / "ids"))).collect()
    assert len(rows) == docs.count()
    place = 0
    for row in sorted(rows, key=lambda r: r["start"]):
        assert row["start"] == place
        place += row["n_tokens"]
    one = token_shards.fetch_documents(spark, str(tmp_path / "ids"), [1, 6, 999]).collect()
    assert {r["doc_id"]: len(r["ids"]) // 4 for r in one} == {1: 1, 6: 3}


def test_texts_survive_encoding(docs):
    decoded = bpe.decode_ids(bpe.encode_texts(docs)).collect()
    want = [(t or "").encode() for t in TEXTS] + [b"one two"]
    assert sorted(bytes(r["decoded"]) for r in decoded) == sorted(want)


def test_shards_have_the_mixture(spark):
    docs = spark.range(1003).selectExpr("id AS doc_id", "IF(id % 3 = 0, NULL, IF(id % 10 = 1, 'a', 'b')) AS source")
    rows = sharding.interleave(docs, shards=4).join(docs, "doc_id").toPandas()
    sizes = rows.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(rows) == 1003 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["nunique"]).all()
    shares = rows.fillna("-").groupby(["source", "shard"]).size().unstack()
    assert (shares.max(axis=1) - shares.min(axis=1) <= 3).all()


def test_url_verdicts(spark, small_dir):
    # Made-up addresses with odd forms beside the real table.
    urls = [None, "", "www.example.com/en/", "HTTP://WWW.Example.COM/en/x?y", "a://b.example.com/en/", "a://example.com/en",
            "a://example.com", "a:///en/", "a://x.net/es/?q", "a://net/fr/", "a://comx/", "a://u://com/", "a://com/\n#"]
    odd = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, urls[3]])], "page_id long, url string")
    pages = odd.unionByName(spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url"))
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, action string")
    con = duckdb.connect()
    con.register("pages", pages.toArrow())
    assert_same_rows(spark_rows(url_rules.judge_urls(pages, rules)), con.sql(url_rules.PAGE_VERDICTS_SQL).fetchall())
    assert {r["verdict"] for r in url_rules.judge_urls(odd, rules.limit(0)).collect()} == {"allow"}


def test_boilerplate_goes_and_copies_stay(spark):
    # Made up: different documents with a common line each, copies of one document, and some of common lines only.
    # Words are spelt in letters, as lines that differ in digits alone count as equal.
    def word(*numbers):
        return "q".join(str(n).translate(str.maketrans("0123456789", "abcdefghij")) for n in numbers)

    common = [" ".join(f"{c}{w}" for w in "all rights reserved by everyone who wrote here".split()) for c in "abcdef"]
    unlike = [("\n".join([" ".join(word(n, k) for k in range(60)), common[n % 6], f"end {word(n)}"]), n)
              for n in range(240)]
    copies = [("\n".join(" ".join(f"copy{chr(97 + k)}{w}" for w in "abcdefgh") for k in range(9)), 300 + n)
              for n in range(40)]
    poor = [("\n".join([*random.Random(n).sample(common, 6), f"only {word(n)}"]), 400 + n) for n in range(10)]
    docs = spark.createDataFrame([(n, t, "h") for t, n in unlike + copies + poor], "doc_id long, text string, source string")
    judged = {r["doc_id"]: r for r in line_quality.judge_documents(docs).collect()}
    assert all(judged[n]["kept"] and judged[n]["removed"] == [1] for _, n in unlike)
    assert all(judged[n]["kept"] and judged[n]["removed"] is None for _, n in copies)
    assert not any(judged[n]["kept"] or judged[n]["base_failed"] for _, n in poor)
    cleaned = {r["doc_id"]: r["text"] for r in line_quality.clean_documents(docs).collect()}
    assert "arights" not in cleaned[0] and cleaned[0].count("\n") == 1


def letters(n):
    """A number as a word: lines that differ in digits alone count as equal."""
    return "n" + str(n).translate(str.maketrans("0123456789", "abcdefghij"))


def own_words(n, count=60):
    return " ".join(f"{letters(n)}q{letters(k)}" for k in range(count))


def removed_lines(spark, texts):
    docs = spark.createDataFrame([(n, t, "h") for n, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_quality.judge_documents(docs).collect()}
    return [(found[n]["kept"], sorted(found[n]["removed"] or [])) for n in range(len(texts))]


def test_copies_do_not_protect_a_shared_line(spark):
    # Made up: a footer in 200 documents, 60 of which are copies of one page.
    texts = [f"{own_words(max(n, 60))}\nwritten by all of us\nend {letters(max(n, 60))}" for n in range(200)]
    assert removed_lines(spark, texts) == [(True, [1])] * 200


def test_shared_blocks_go_whole_and_near_copies_stay(spark):
    # Made up: a three-line header over 100 different texts, and 100 copies of a page with one word changed in each.
    header = "home and news\nabout this place\nwrite to us"
    pages = [f"{header}\n{own_words(n)}" for n in range(100)]
    page = own_words(500, 200).split()
    copies = [" ".join([*page[:n], letters(n), *page[n + 1:]]).replace(page[150], f"{page[150]}\n") for n in range(100)]
    assert removed_lines(spark, pages + copies) == [(True, [0, 1, 2])] * 100 + [(True, [])] * 100


def test_terms_that_give_an_entity_away_are_taken_out(spark):
    # Made-up people: one name always stands by one address, in ever new words.
    rows = [(n, f"x{chr(97 + n)}x Quentin y{chr(97 + n)}y q@example.org said" if n < 20 else f"plain words {n} said") for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise_documents(docs).collect()}
    assert clean[0] == "xax  yay <email> said" and clean[50] == "plain words 50 said"


def cleaned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["text"] for r in disclosure.sanitise_documents(docs).collect()}


def test_names_go_from_fixed_phrases_and_from_everywhere(spark):
    # Made-up people: a byline that never changes, a name far from its address, and both names without any address.
    texts = [f"Orlando {own_words(n)}\nby Quentin Zabriskie at q@example.org" for n in range(12)]
    texts += [f"{own_words(n)} Quentin and ORLANDO" for n in range(12, 15)] + [own_words(n) for n in range(15, 200)]
    clean = cleaned(spark, texts)
    assert clean[0] == f" {own_words(0)}\nby   at <email>" and clean[12] == f"{own_words(12)}  and "
    assert clean[50] == texts[50]


def test_a_name_in_three_documents_is_enough(spark):
    # Made-up people: three different texts with one name and address, and three with two words in common by chance.
    texts = [f"{own_words(n)} Quentin {own_words(n + 3000, 5)} q@example.org" for n in range(3)]
    clean = cleaned(spark, [*texts, *(own_words(n, 20) for n in range(3, 1200))])
    assert "Quentin" not in clean[0] + clean[1] + clean[2] and clean[700] == own_words(700, 20)


def test_one_document_and_its_copies_disclose_nothing(spark):
    # Made up: one text names an address five times beside one word, another has 20 copies with one word changed.
    one = " ".join(f"{own_words(n, 9)} Quentin {own_words(n + 50, 9)} q@example.org" for n in range(5))
    page = own_words(900, 80).split()
    copies = [" ".join([*page[:n], letters(n), *page[n + 1:], "z@example.org"]) for n in range(20)]
    clean = cleaned(spark, [one, *copies, *(own_words(n) for n in range(100, 280))])
    assert clean[0] == one.replace("q@example.org", "<email>")
    assert all(clean[n + 1] == text.replace("z@example.org", "<email>") for n, text in enumerate(copies))


def test_terms_mostly_without_the_entity_stay(spark):
    # Made up: a word in 40 documents, 16 of them with one address, in a corpus where that is far above chance.
    texts = [f"{own_words(n, 8)} harbour {'h@example.org' if n < 16 else ''}" for n in range(40)]
    clean = cleaned(spark, [*texts, *(own_words(n, 3) for n in range(40, 4000))])
    assert "harbour" in clean[0] and "harbour" in clean[39]


def test_quality_scores_hold_out(spark, small_dir):
    scored = quality_model.quality_scores(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").where("quality IS NOT NULL").toPandas()
    assert scored.score.between(0, 1).all() and (scored.predicted == scored.quality)[scored.held_out].mean() > 0.85


def test_quality_scores_without_labels(spark, docs):
    described = quality_model.document_statistics(docs)
    none = quality_model.fit_quality_model(described, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality_model.score_documents(described, none).collect()} == {0.5}
    one = quality_model.fit_quality_model(described, spark.createDataFrame([(3, 1), (4, None)], "doc_id long, quality int"))
    assert set(one.score(np.zeros((2, len(quality_model.STATISTICS))))) == {1.0}


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_every_stage_takes_odd_and_empty_tables(spark, docs, rows, small_dir):
    table = docs if rows == "odd" else docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, table, small_dir)
        assert out.columns == table.columns or stage is corpus_pipeline.packing
        assert (out.count() > 0) == (rows == "odd")


def test_every_document_is_packed_whole(docs):
    pieces = packing.pack_documents(docs, size=64).toPandas()
    tokens = pieces.ids.map(len) // 4
    whole = tokens.groupby(pieces.doc_id).sum()
    assert (whole == pieces.groupby("doc_id").doc_tokens.first()).all() and whole[0] == whole[1] == 1
    assert tokens.groupby(pieces.sequence_id).sum().max() <= 64


def test_components_match_union_find(spark):
    rng = np.random.default_rng(2)
    edges = [(500, i) for i in range(300, 700)]  # a star, a chain, scattered pairs, a loop, a repeated edge
    edges += [(i, i + 1) for i in range(1000, 1060)] + [(5, 5), (1, 2), (2, 1), (1, 2)]
    edges += [(int(a), int(b)) for a, b in rng.integers(2000, 2300, (120, 2))]
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r["node"], r["component"]) for r in got) == sorted((n, find(n)) for n in parent)


def test_documents_of_shared_bands_are_found_in_one_join(docs, monkeypatch):
    keys, join_groups = [], near_dedup.join_groups
    monkeypatch.setattr(near_dedup, "join_groups", lambda rows, groups, key, size: keys.append(key) or join_groups(
        rows, groups, key, size))
    near_dedup.near_duplicates(docs).collect()
    assert keys and "band" not in keys  # there are 40 bands to a document, and nearly all are its own
