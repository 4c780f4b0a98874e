"""The corpus operators on small rows with NULLs, empty texts, repeats and clashing columns."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarflow.llm import fertility, kd_shards, line_dedup, linking, near_duplicates, packing, page_text, sketches, source_mix, url_rules
from cellarflow.llm.labelled_pages import labelled_pages
from cellarflow.llm.page_tree import read_page
from cellarflow.llm.vocabularies import load_ranks, token_ids, tokenizer_path

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ro") for b in ("ban", "del", "fir", "gos", "hut", "jim", "vex", "zor")]


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    near = _text(1).split()
    near[40] = "changed"
    texts = [_text(1), _text(2), " ".join(near), _text(1), None, "", "  ", "one two", _text(5, 9000), _text(2) + "\n" + _text(9)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i else None, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[1:2], "doc_id long, text string, lang string, source string, shard int, copy string")


def test_url_rules_take_the_longest_fitting_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    urls = {
        "http://a.example.net/en/1": "example.net/en/",
        "http://A.EXAMPLE.net/fr/1": "net/",
        "http://badexample.com/de/": None,
        "http://m.example.com/de/x?y": "example.com/de/",
        "x.org/fr/": None,
        "http://x.org/fr/#a": "org/fr/",
        "http://net": None,
        "": None,
        None: None,
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, verdict string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), rows_per_slice=3).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        assert row.rule == urls[row.url], row
        assert row.verdict == ("block" if row.rule in ("net/", "example.com/de/") else "allow")


def test_shards_are_near_equal_and_slots_gapless(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int")).alias("text"))
    sharded = kd_shards.kd_shards(many, {"length": F.length("text")}, shards=7).withColumn("size", kd_shards.document_size(F.col("text")))
    sizes = [r["s"] for r in sharded.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) < 0.04 * max(sizes)
    slots = kd_shards.number_rows(sharded, "shard", "doc_id", rows_per_block=50).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(len(r.s))) for r in slots.collect())
    odd = kd_shards.kd_shards(docs, {"lang": F.col("lang"), "length": F.length("text")}, shards=3)
    assert odd.count() == docs.count() and odd.columns.count("shard") == 1
    assert kd_shards.kd_shards(docs.limit(0), {"lang": F.col("lang")}, shards=3).count() == 0


def test_copies_of_a_text_share_a_shard_unless_they_fill_more(spark):
    # 300 texts with ten copies each, and one text whose copies fill two of eight shards.
    n = F.when(F.col("id") < 3000, F.col("id") % 300).otherwise(-1)
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lpad(n.cast("string"), 40, "x").alias("text"))
    sharded = kd_shards.kd_shards(many, {"length": F.length("text")}, shards=8, together=1.0)
    spread = {r.text.strip("x"): r.n for r in sharded.groupBy("text").agg(F.countDistinct("shard").alias("n")).collect()}
    assert 2 <= spread.pop("-1") <= 3 and set(spread.values()) == {1}
    sizes = [r["count"] for r in sharded.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 510 and min(sizes) >= 490


def test_mix_reaches_target_shares(spark, docs):
    many = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"), F.when(F.col("id") % 4 > 0, "big").alias("source"))
    found = {r.source: r["count"] for r in source_mix.mix_sources(many, {"big": 1.0, None: 1.0}).groupBy("source").count().collect()}
    assert abs(found["big"] - 4000) < 300 and abs(found[None] - 4000) < 300
    assert source_mix.mix_sources(docs).columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_fingerprints_follow_the_edited_text(spark, docs):
    rows = {r.doc_id: r for r in sketches.fingerprint_documents(docs.where("doc_id != 1")).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id != 1}
    ids = sorted(texts)
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        text, cut = texts[doc_id], len(texts[doc_id]) // 4
        assert rows[doc_id].edited_text == text[: len(text) - cut] + texts[following][:cut]
    assert rows[0].sketch == rows[3].sketch and rows[4].sketch == [] and rows[7].sketch
    assert abs(rows[8].near_edited - 0.977) < 0.02 and rows[8].near_next == 0


def test_every_token_is_packed_once(docs):
    encoding = load_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    pieces = packing.pack_documents(docs.where("doc_id != 1").coalesce(1), 256).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    lengths = []
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        lengths.append(sum(p.length for p in parts))
    assert max(lengths) <= 256
    assert sum(0 if n & (n - 1) == 0 else 256 - n for n in lengths) < 0.1 * sum(lengths)
    for row in docs.where("doc_id != 1").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in own), "<u4").tolist()
        assert ids == [*token_ids(encoding, row.text or ""), 1] and own[0].doc_tokens == len(ids)


def test_cuts_are_the_best_of_all():
    rng = random.Random(4)
    for _ in range(40):
        ends = np.cumsum([rng.randint(1, 8) for _ in range(rng.randint(1, 11))])
        costs = np.array([rng.choice([0, 2, 5]) for _ in ends])

        def price(cuts):
            return sum(10 - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(costs[list(ends).index(c)] for c in cuts)

        options = ([e for i, e in enumerate(ends[:-1]) if mask >> i & 1] + [ends[-1]] for mask in range(1 << (len(ends) - 1)))
        best = min(price(c) for c in options if all(b - a <= 10 for a, b in zip([0, *c], c)))
        assert price(packing.best_cuts(ends, costs, 10)) == best


def test_word_counts():
    assert fertility.word_counts("a b c a b c\nx\n\nx\n # é") == (10, 10, 1, 1, 6)
    assert fertility.word_counts("") == (0, 0, 0, 0, 0)


def test_fertility_keeps_text_and_rejects_noise(spark):
    rows = [(i, "en", _text(i, 200)) for i in range(40)] + [(90, "en", " ".join(f"%%{w}$$" for w in _text(3, 70).split())), (91, None, None)]
    kept = {r.doc_id: r.kept for r in fertility.judge_fertility(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert all(kept[i] for i in range(40)) and not kept[90] and not kept[91]


def test_near_duplicates_are_one_group(docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: found[i].group for i in found} == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}
    assert [i for i in sorted(found) if not found[i].kept] == [2, 3, 5]


def test_common_passages_weigh_less_than_own_text(spark):
    # Two short texts share a notice that is in all texts, and are alike in nothing else.
    notice = _text(0, 60)
    texts = [notice + " " + _text(i, 300) for i in range(1, 61)] + [notice + " " + _text(i, 5) for i in (61, 62)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).where("not kept").count() == 0


@pytest.mark.parametrize("repeats", [1, 200])
def test_a_large_group_of_near_copies_does_not_hide_itself(spark, repeats):
    original = _text(0, 120)
    texts = [(0, original)] * repeats
    for i in range(1, 200):
        words = original.split()
        words[i % 110 + 5] = f"changed{i}"
        texts.append((i, " ".join(words)))
    texts += [(i, _text(i)) for i in range(200, 240)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).distinct().collect()
    assert {r.doc_id: r.group for r in found} == {i: 0 if i < 200 else i for i in range(240)}


def test_shares_of_shingles_do_not_depend_on_partitions(spark):
    # The same six words are in every tenth text, so in at most one text of each partition.
    texts = [_text(i, 30) + (" all of these words are shared" if i % 10 == 0 else "") for i in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = {}
    for text in texts:
        for shingle in set(near_duplicates.word_shingles([text], 5)[0].view(np.int64).tolist()):
            expected[shingle] = expected.get(shingle, 0) + 1
    for parts in (1, 20):
        found = near_duplicates.common_shingles(docs.repartition(parts), 0.05)
        assert found == {shingle: n / 100 for shingle, n in expected.items() if n >= 5}
        assert len(found) == 2


def test_similar_lines_share_a_bucket():
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz "
    lines = ["".join(rng.choices(letters, k=79)) for _ in range(40_000)]
    # One other character in the middle changes 8 of 72 runs: a similarity of 64 / 80.
    changed = [line[:40] + "#" + line[41:] for line in lines]
    apart = (line_dedup.line_bands(lines) != line_dedup.line_bands(changed)).all(axis=1)
    assert apart.mean() < 0.0032


def test_repeated_lines_go(spark):
    line = _text(7, 40)
    rows = [(1, f"{line}\nfirst"), (2, f"own\n{line.upper()}\n\nfirst "), (3, line.replace(" ", "  ", 1) + " x"), (4, None), (None, line), (5, "")]
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: f"{line}\nfirst", 2: "own\n", 3: "", 4: None, None: line, 5: ""}


def test_line_similarity_equals_that_of_plain_sets():
    rng = random.Random(3)
    lines = ["", "a", "é" * 30, "abcdefgh", *(_text(i, rng.randint(1, 30)) for i in range(40))]
    pairs = [(a, b) for line in lines for a, b in [(line, line), (line, line[: len(line) // 2] + "x" + line[len(line) // 2 :]), (line, rng.choice(lines))]]
    runs = lambda line: {line[i : i + 8] for i in range(max(1, len(line) - 7))}
    expected = [len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for a, b in pairs]
    assert line_dedup.jaccard(*zip(*pairs)).tolist() == expected


ITEMS, SKETCH = "id long, bands array<long>, sketch binary", bytes(linking.SKETCH_BYTES)


def _linked(items, alike):
    sketches_of = lambda ids: items.select("id", "sketch").join(ids, "id")
    return linking.linked_groups(items.drop("sketch"), alike, sketches_of, linking.least_matches(0.8)).collect()


def test_links_between_followers_join_their_groups(spark):
    # All share their buckets, where 1 is compared with the others first; 5 and 6 are only like 2.
    items = spark.createDataFrame([(i, list(range(6)), SKETCH) for i in (1, 2, 5, 6)] + [(9, list(range(10, 16)), SKETCH)], ITEMS)
    alike = lambda pairs: pairs.where("(a = 1 and b = 2) or a = 2 or b = 2")
    found = {r.id: r.component for r in _linked(items, alike)}
    assert found == {1: 1, 2: 1, 5: 1, 6: 1}


def test_variants_meet_an_original_with_a_high_id(spark):
    draw = random.Random(4)
    # Each variant shares about half its buckets with the original, 5000, and is like nothing else.
    bands = [[b if draw.random() < 0.5 else 1000 * i + b for b in range(12)] for i in range(1, 1001)]
    sketches = [bytes(0 if draw.random() < 5 / 6 else draw.randrange(1, 256) for _ in SKETCH) for _ in bands]
    items = spark.createDataFrame([*zip(range(1000), bands, sketches), (5000, list(range(12)), SKETCH)], ITEMS)
    compared = spark.sparkContext.accumulator(0)

    def alike(pairs):
        def check(batches):
            for batch in batches:
                compared.add(len(batch))
                yield batch[batch["b"] == 5000]

        return pairs.mapInPandas(check, "a long, b long")

    found = {r.id: r.component for r in _linked(items, alike)}
    shared = {i for i, own in enumerate(bands) if set(own) & set(range(12))}
    assert found == dict.fromkeys([*shared, 5000], min(shared))
    assert compared.value < 50_000  # of 500,000 pairs


def test_the_only_link_in_a_large_bucket_is_found(spark):
    items = spark.createDataFrame([(i, [7, 1000 + i], SKETCH) for i in range(400)], ITEMS)
    found = _linked(items, lambda pairs: pairs.where("a = 151 and b = 277"))
    assert {(r.id, r.component) for r in found} == {(151, 151), (277, 151)}


def test_blocks_of_a_large_bucket_give_the_same_pairs(spark, monkeypatch):
    draw = random.Random(9)
    rows = [(1, i, i % 7, bytes(draw.randrange(2) for _ in range(48)), 90) for i in range(90)]
    # A third of the items share a second bucket, which reports their pairs no second time.
    again = [(2, *row[1:]) for row in rows[::3]]
    dealt = [(*row, [1, 2] if row[1] % 3 == 0 else [1]) for row in rows + again]
    members = spark.createDataFrame(dealt, "bucket long, id long, component long, sketch binary, n long, buckets array<long>")
    expected = sorted((a[1], b[1]) for a in rows for b in rows if a[1] < b[1] and a[2] != b[2] and sum(x == y for x, y in zip(a[3], b[3])) >= 28)
    for block in (4000, 20):
        monkeypatch.setattr(linking, "BLOCK", block)
        assert sorted((r.a, r.b) for r in linking.likely_pairs(members, 28, None).collect()) == expected
        few = linking.likely_pairs(members, 28, 2).collect()
        assert {(r.a, r.b) for r in few} < set(expected)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.id: r.component for r in linking.components(edges).collect()}
    assert found == {r.id: r.component for r in linking.groups_of(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("rest", ["<p>Text", "Text", "<svg><text>x</text></svg><div>Text</div>", "</head><p>Text", "<body>Text"])
def test_a_head_ends_where_the_body_begins(rest):
    page = read_page(f"<html><head><meta charset=utf-8>\n<title>T</title><style>p {{}}</style>{rest}")
    assert [text for _, text in page.runs] == ["Text"]


def test_main_text_of_unseen_pages(spark):
    right = total = 0
    for html in labelled_pages(60, seed=99):
        page = read_page(html)
        chances = page_text.block_chances(page, page_text.default_model())
        total += len(page.runs)
        right += sum((chances[block] > 0.5) == bool(page.blocks[block].label) for block, _ in page.runs)
    assert right / total > 0.9
    rows = [("<nav><a>Menu</a></nav><article><h1>A &amp; b</h1><p>Some  long text here, yes.<p>More of it.</article>", "x"), (None, "x"), ("", "x"), ("<p", "x")]
    found = [r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "html string, text string")).collect()]
    assert found[0] == "A & b Some long text here, yes. More of it." and found[1:3] == ["", ""]


# Pages written by hand for this test, each with its main text; none has a layout of the training pages' generator.
BY_HAND = [
    ('<nav><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></nav><main><p>Yes.</p></main>', "Yes."),
    ("<html><body><p>Just a text of a few words without any frame around it.</p></body></html>", "Just a text of a few words without any frame around it."),
    ("Only words here, no markup at all.", "Only words here, no markup at all."),
    (
        '<body><div><a href="/">Home</a> <a href="/n">News</a></div><div><p>The river rose overnight, and by morning the bridge was closed.</p>'
        "<p>No one was hurt.</p></div><div>Copyright 2020</div></body>",
        "The river rose overnight, and by morning the bridge was closed. No one was hurt.",
    ),
    (
        '<nav><a href="/">Home</a></nav><article><h1>Results</h1><p>The results of the vote are below.</p><table><tr><th>Name<th>Votes'
        "<tr><td>Smith<td>120</table><p>All rights reserved.</p></article><footer>Imprint</footer>",
        "Results The results of the vote are below. Name Votes Smith 120 All rights reserved.",
    ),
    (
        '<article><p>The main story is here, with a sentence or two.</p><div class="article-comments"><p>I do not agree with this.</p></div></article>'
        '<div class="content-widget"><h3>Most read</h3><ul><li><a href="/1">One thing</a></li></ul></div>',
        "The main story is here, with a sentence or two.",
    ),
    ("<header><h1>Site</h1></header><article><h2>Short</h2><p>Hi.</p></article><aside>Words of a sponsor</aside>", "Short Hi."),
]


@pytest.mark.parametrize("html, text", BY_HAND)
def test_main_text_of_pages_written_by_hand(html, text):
    assert page_text.main_text(read_page(html), page_text.default_model()) == text


def test_stray_end_tags_take_linear_time():
    started = time.process_time()
    page = read_page("<div>" * 20000 + "</section>" * 20000 + "Text")
    assert page.runs[0][1] == "Text" and time.process_time() - started < 5
