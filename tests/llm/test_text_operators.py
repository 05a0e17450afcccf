"""Corpus operators against brute force, exact round trips and held-out texts, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from decadal.llm import byte_bpe, fingerprints, html_text, near_duplicates, url_filter
from decadal.llm.components import connected_components
from decadal.llm.decontamination import mark_benchmark_passages
from decadal.llm.language_id import add_language, learn_profiles, ngrams
from decadal.llm.line_dedup import drop_repeated_lines
from decadal.llm.near_duplicates import may_be_alike, most_odd_bits, near_duplicate_groups, sketch
from decadal.llm.sharding import permuted, row_number_at, shard_rows
from decadal.llm.text_arrays import ALPHANUMERIC, words_of
from decadal.llm.toxicity import add_toxicity, learn_examples

WORDS = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_words_of_column_match_a_regular_expression():
    texts = ["Ab c", "", "c-d É1", "x", " \x00y", "日本 z"]
    words = words_of(pa.array(texts, pa.large_string()), ALPHANUMERIC)
    found = [words.joined(a, b).decode().split() for a, b in zip(words.first[:-1], words.first[1:])]
    assert found == [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t)) for t in texts]
    assert words.hashes[1] == words.hashes[2] and len(set(words.hashes.tolist())) == len(words.hashes) - 1


def test_repeated_lines_stay_in_the_largest_document(documents):
    common = "This line stands in many documents and is long enough"
    rows = [(i, f"own line {i}\n  {common.upper() if i % 2 else common}\t\nshort") for i in range(7)]
    rows += [(20, None), (21, ""), (22, prose(1, 9000)), (None, common)]
    found = {r.doc_id: r for r in drop_repeated_lines(documents(rows)).collect()}
    assert [found[i].n_dropped for i in range(7)] == [1] * 6 + [0]
    assert found[0].text == "own line 0\nshort" and found[6].text == rows[6][1]
    assert (found[20].text, found[20].n_lines, found[21].n_lines) == (None, 1, 1)
    assert found[22].text == rows[9][1] and found[None].text == common


def test_four_documents_are_too_few_for_a_common_line(documents):
    rows = [(i, "A line that only four documents hold, however long it may be") for i in range(4)]
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(documents(rows)).collect())


def test_shards_are_even_gapless_and_invertible(documents):
    rows = [(i * 3, "same" if i % 2 else None) for i in range(101)] + [(None, "x"), (0, "again")]
    found = shard_rows(documents(rows), shards=4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert row_number_at(r.shard, r.slot, len(rows), shards=4) == r.row_no
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {25, 26}


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_shuffle_is_a_permutation(size):
    assert sorted(permuted(np.arange(size), size)) == list(range(size))


def test_benchmark_passages_match_brute_force(spark, documents):
    item = prose(5, 14)
    rows = [
        (1, f"{prose(6, 30)} {item.replace("word", "WORD")} {prose(7, 5)}"),
        (2, f"{' '.join(item.split()[:9])} {prose(8, 20)}"),
        (3, "before Tiny, item after"),
        (4, None),
        (5, ""),
        (6, prose(9, 5000) + " " + item),
    ]
    items = [("a", item), ("b", "tiny item"), ("c", None), ("d", "..."), (None, "before tiny"), ("a", item)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in mark_benchmark_passages(documents(rows), bench).collect()}
    assert found == {1: (14, ["a"]), 2: (0, []), 3: (3, ["b"]), 4: (0, []), 5: (0, []), 6: (14, ["a"])}
    assert mark_benchmark_passages(documents(rows), bench.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0


def test_near_duplicates_match_brute_force(documents):
    base = prose(11, 300).split()
    rows = [(i, " ".join(base[: 300 - 4 * i] + prose(100 + i, 4 * i).split())) for i in range(12)]
    rows += [(50 + i, "exact copy of a short text") for i in range(5)]
    rows += [(70, None), (71, " \n "), (72, "one"), (73, "ONE"), (74, prose(12, 200))]
    sets = {}
    for i, text in rows:
        w = lower(text).split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: r for r in near_duplicate_groups(documents([*rows, (None, "one")])).collect()}
    assert {i: found[i].component_id for i in sets} == root
    assert all(found[i].n_shingles == len(sets[i]) and found[i].kept == (root[i] == i) for i in sets)
    assert found[None].kept and found[None].component_id is None


@pytest.mark.parametrize("limit", [4, 64])
def test_pairs_in_a_large_family_of_different_texts_are_found(documents, monkeypatch, limit):
    monkeypatch.setattr(near_duplicates, "NODE_LIMIT", limit)
    rows = []
    for i in range(400):
        # pairs have 180 of 220 words in common, other texts 150 of 250
        words = [f"all{k}" for k in range(150)] + [f"pair{i // 2}x{k}" for k in range(30)] + [f"own{i}x{k}" for k in range(20)]
        rows.append((i, " ".join(words)))
    found = near_duplicate_groups(documents(rows), width=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(400)}


def test_odd_bits_never_rule_out_a_pair_at_the_threshold():
    pick = np.random.default_rng(5)
    for shared, own in [(8, 1), (80, 10), (800, 100), (8_000, 1_000)]:
        for _ in range(20):
            hashes = pick.integers(0, 1 << 63, shared + 2 * own, dtype=np.uint64)
            one, other = sketch(hashes[: shared + own]), sketch(np.delete(hashes, slice(shared, shared + own)))
            assert may_be_alike(np.array([2 * (shared + own)]), one[None], other[None], 80)[0]
    assert most_odd_bits(np.array([18]), 80)[0] < 3


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


def test_tokens_round_trip_and_chunks_change_nothing(documents, ranks):
    bpe = byte_bpe.encoding(ranks)
    pick = random.Random(3)
    for _ in range(300):
        text = "".join(pick.choices(["a", "b'll", " ", "  ", "\n", "é", "12", "!", "x" * 30, "日本"], k=60))
        assert byte_bpe.encode(text, bpe, chunk=20, overlap=7) == bpe.encode_ordinary(text)
    rows = [(1, "A text, it's short.\n\n  End "), (2, None), (3, ""), (4, prose(4, 30_000))]
    tokens = byte_bpe.add_decoded_text(byte_bpe.add_token_ids(documents(rows), ranks), ranks)
    for r in tokens.collect():
        assert r.token_ids == bpe.encode_ordinary(r.text or "") and bytes(r.decoded).decode() == (r.text or "")
    checked = {r.doc_id: r for r in byte_bpe.add_checked_token_ids(documents(rows), ranks).collect()}
    for i, text in rows:
        ids = bpe.encode_ordinary(text or "")
        assert (checked[i].token_ids, checked[i].n_tokens, checked[i].decodes) == (ids, len(ids), True)


def test_ngrams_match_a_count_by_slices():
    texts = ["Ab, c!", "", None, "12 ...", "x", "a\0b", "é\u0301 日本  \n ab c", "ab " * 200_000]
    for some in [*([text] for text in texts), texts]:
        expected = Counter()
        for text in some:
            words = re.sub(r"[\s\d.,!\0]+", " ", (text or "").lower()).strip()
            spaced = f" {words} " if words else ""
            expected.update(spaced[i : i + n] for n in (1, 2, 3) for i in range(len(spaced) - n + 1))
        del expected[" "]
        grams, counts = ngrams(*some)
        points = [[g >> 42, g >> 21 & 0x1FFFFF, g & 0x1FFFFF] for g in grams.tolist()]
        assert {"".join(chr(p) for p in three if p): n for three, n in zip(points, counts.tolist())} == expected
        assert (np.diff(grams) > 0).all()


def test_language_of_held_out_texts(spark, documents):
    known = {"en": "the cat and the dog were here with those things that they thought", "de": "der hund und die katze waren nicht hier und das ist schön"}
    docs = spark.createDataFrame([(t, k) for k, t in known.items() for _ in range(3)] + [("x y", None)], "text string, lang string")
    profiles = learn_profiles(docs)
    found = {r.doc_id: r for r in add_language(documents([(1, "this is the thing"), (2, "das ist der hund"), (3, None), (4, "12 ...")]), profiles).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = learn_profiles(docs.limit(0))
    assert add_language(documents([(1, "text")]), nothing).first().lang_pred == "und"


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "Some words", None), (2, "12 - 3", None), (3, None, None), (4, "日本", None), (5, "", None)]
    found = known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(1, "und"), (4, "und")]


def test_toxicity_of_held_out_texts(spark, documents):
    rows = [(i, prose(i, 30) + (f" nastyword{i % 9} vile" if i % 4 == 0 else "")) for i in range(200)]
    docs = documents([*rows, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(150, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in add_toxicity(docs, learn_examples(docs, labels)).collect()}
    toxic, clean = range(120, 200, 4), [i for i in range(120, 200) if i % 4]
    assert all(found[i].predicted for i in toxic)
    # a word that went with the label by chance may mislead a few
    assert sum(found[i].predicted for i in clean) <= len(clean) / 10
    assert found[900].score == found[901].score < 0.3 and found[900].evidence == []
    assert all(found[e].doc_id % 4 == 0 for e in found[160].evidence[:3])


def test_fingerprints_of_equal_and_edited_texts(documents):
    texts = {i: " the ".join(prose(i, 120).split()) for i in range(6)}
    rows = [*texts.items(), (10, texts[0]), (11, None), (12, "..."), (13, "")]
    found = {r.doc_id: r for r in fingerprints.neighbour_fingerprints(documents(rows)).collect()}
    assert found[0].fingerprint == found[10].fingerprint != found[1].fingerprint
    assert found[11].fingerprint == "" == found[13].fingerprint != found[12].fingerprint
    assert found[5].near_next < 0.1 < found[5].near_edited < 1
    assert len(found) == len(rows)
    one, other = np.arange(10, dtype=np.uint32), np.arange(5, 10, dtype=np.uint32)
    assert fingerprints.likeness(one, other) == 0.5 and fingerprints.likeness(one, other, 0.8) == 0


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><p>Menu</p></nav>
    <article><h1>Head &amp; line</h1><div class="ad">Buy</div><p>First <b>bold</b>
    text.<p>Second, longer paragraph of the article.<br>It goes on.</p><div id="comments"><p>Nice!</p></div></article>
    <aside>More</aside><form><p>Sign up</p></form><footer>End</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\nFirst bold text.\nSecond, longer paragraph of the article. It goes on."
    assert html_text.main_text("<article><p>Cut off he") == "Cut off he" and html_text.main_text("<article><p>Cut</p><di") == "Cut"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> </p>") == ""


def test_sections_of_unequal_length_and_loose_text_stay():
    talk = [f"Line {i}." for i in range(8)]
    page = f"""<p>A loose line.</p><section><p>{prose(1, 900)}</p><p>{prose(2, 90)}</p></section>
    <section>{"".join(f"<p>{x}</p>" for x in talk)}</section>"""
    assert html_text.main_text(page).split("\n") == ["A loose line.", prose(1, 900), prose(2, 90), *talk]


def test_unmarked_menus_go_and_a_linked_title_stays():
    menu = "".join(f'<div><a href="/{i}">Part {i}</a> | <a href="/x{i}">More</a></div>' for i in range(4))
    text = [prose(i, 60) for i in range(9)]
    page = f"""<h1><a href="/t">Title</a></h1><article>{"".join(f"<p>{x}</p>" for x in text)}</article><div>Written in May</div><p>{text[0]}</p><p>End</p><p>of</p>{menu}"""
    found = html_text.main_text(page).split("\n")
    assert found == ["Title", *text, "Written in May", text[0], "End", "of"]


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><p class="notice">Buy<p>One</p><p>Two</p></article>', "One\nTwo"),
        ('<article><ul><li class="share">Send<li>One</ul><p>Two</p></article>', "One\nTwo"),
        ('<article><div><p class="notice">Buy</div>One</article><p>Two', "One\nTwo"),
        ('<table><tr><td class="ad">Buy<td>One<tr class="promo"><td>Buy</table><p>Two', "One\nTwo"),
        ('<div class="page with-sidebar"><h1>One</h1><article><p>Two</p></article><div class="sidebar">More</div></div>', "One\nTwo"),
        ('<article><h2 id="share-of-votes">One</h2><p>Two <span class="ad">Buy</span></p></article>', "One\nTwo"),
        ('<main><p>One<p>Two</p><div id="comments"><article>Nice</article></div></main>', "One\nTwo"),
        ('<article>One<p>Two</article><div id="comments"><article class="comment">Nice</article></div>', "One\nTwo"),
    ],
)
def test_only_marked_elements_are_left_out(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("name", ["post has-comments", "related-work", "with-sidebar", "share-price", "search-results"])
@pytest.mark.parametrize("tag", ["div", "section"])
def test_names_that_only_hold_a_mark_never_drop_text(name, tag):
    text = ["Title", *(prose(i, 40) for i in range(4)), "Short end."]
    page = f'<body><{tag} class="{name}"><h1>Title</h1>{"".join(f"<p>{x}</p>" for x in text[1:])}</{tag}><div class="comments"><p>{prose(9, 60)}</p></div>'
    assert html_text.main_text(page).split("\n") == text
    inside = f'<article><p>{text[1]}</p><p class="{name}">At 12.</p></article>'
    assert html_text.main_text(inside) == f"{text[1]}\nAt 12."


def test_menus_go_on_pages_without_regions():
    text = ["Title", *(prose(i, 20 + 40 * (i % 2)) for i in range(5)), "The end."]
    body = "".join(f"<p>{x}</p>" for x in text[1:])
    menu = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(12))
    page = f"""<div><a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a></div><ul>{menu}</ul><h1>Title</h1>{body}
    <div><a href="/t">Terms</a> | <a href="/p">Privacy</a></div><div class="my-share-row"><a href="/x">Send</a></div>"""
    assert html_text.main_text(page).split("\n") == text


@pytest.mark.parametrize(
    "page",
    ["<font>" * 80_000 + "<p>text</p>" * 40_000, "<a " * 300_000, "<a " * 300_000 + ">x", "<!-- " * 200_000, "<!-- " * 200_000 + ">", "<div class=ad>" * 70_000, "</p" * 300_000],
    ids=["open elements", "open tags", "one long tag", "open comments", "an open comment", "open marks", "open end tags"],
)
def test_broken_pages_end_within_seconds(page):
    begin = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - begin < 20


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    urls = [
        ("http://a.example.com/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/1", "www.example.com/en/", "allow"),
        ("https://X.COM/fr?x=http://b.net/es/", "com/", "allow"),
        ("http://b.net/es/1#t", "net/es/", "block"),
        ("http://b.net", None, None),
        ("no url", None, None),
        (None, None, None),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for i, (_, rule, verdict) in enumerate(urls):
        assert found[i].rule == rule and found[i].verdict in ({verdict} if verdict else {"allow", "block"})
    assert (found[2].host, found[2].path) == ("x.com", "/fr") and (found[5].host, found[6].path) == ("", "")


def test_empty_tables_give_empty_tables(spark, documents, ranks):
    none = documents([(1, "x")]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (
        drop_repeated_lines(none),
        shard_rows(none),
        mark_benchmark_passages(none, none.withColumnRenamed("doc_id", "item_id")),
        near_duplicate_groups(none),
        fingerprints.neighbour_fingerprints(none),
        byte_bpe.token_digests(none, ranks),
        add_toxicity(none, learn_examples(none, labels)),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        html_text.add_main_text(spark.createDataFrame([], "page_id long, html string")),
    ):
        assert found.collect() == []


def test_a_text_of_marks_alone_has_no_language(documents, spark):
    rows = [(i, prose(i, 50)) for i in range(8)]
    profiles = learn_profiles(documents(rows).selectExpr("doc_id", "text", "'xx' AS lang"))
    found = add_language(documents([(1, "\u2764\ufe0f"), (2, "\u0301 12"), (3, "word1 e\u0301")]), profiles).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "xx"}


def test_very_long_runs_are_encoded(ranks):
    bpe = byte_bpe.encoding(ranks)
    for text in ("a" + " " * 1_000_000 + "b c", "\n" * 600_000, "x y " + "z" * 400_000 + "!"):
        assert bpe.decode_bytes(byte_bpe.encode(text, bpe)).decode() == text
    text = "a" + " " * 300_000 + "b c\n" + "d" * 200_000 + " e"
    assert byte_bpe.encode(text, bpe) == bpe.encode_ordinary(text)


def test_copies_of_a_url_do_not_crowd_out_others(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TRAINING_URLS", 60)
    # made-up URLs: blocked ones are long and full of digits
    good = [f"http://a{i}.com/news" for i in range(40)]
    bad = [f"http://example.com/en/{i * 7919:012d}/{i:020d}?a=1&b=2&c=3" for i in range(40)]
    unknown = [("http://paper.org/news", "allow"), (f"http://paper.org/{12345:012d}/{678:020d}?a=1&b=2&c=3", "block")]
    rows = [*good, *bad, *[good[0]] * 500, *[bad[0]] * 500, *[url for url, _ in unknown]]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(rows)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages.withColumns({"host": F.lit(1), "label": F.lit("x")})).collect()}
    assert len(found) == len(rows)
    assert [found[len(rows) - 2 + i] for i in (0, 1)] == [verdict for _, verdict in unknown]


def test_crowded_nodes_are_compared_in_several_tasks(spark, documents, monkeypatch):
    crowded = []
    monkeypatch.setattr(near_duplicates, "_crowded_nodes", lambda *args, found=near_duplicates._crowded_nodes: crowded.append(found(*args)) or crowded[-1])
    draw = random.Random(6)
    # a family of texts that differ from one template in a word each, and others that are alike in pairs
    template = [f"t{i}" for i in range(300)]
    rows = [(i, " ".join(f"own{i}" if j == i % 290 else word for j, word in enumerate(template))) for i in range(700)]
    for i in range(700, 900, 2):
        words = [str(draw.randrange(10**6)) for _ in range(100)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-3]))]
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = {r.doc_id: r.component_id for r in near_duplicate_groups(documents(rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    assert found == {i: 0 if i < 700 else i - i % 2 for i, _ in rows}
    assert crowded[0].tasks.max() > 1


def test_copies_of_the_first_document_lead_every_task():
    crowded = near_duplicates.Crowded([(7, 3, 4), (-5, 1, 2)])
    nodes, ids = np.array([7, 7, 9, -5, 7]), np.array([3, 8, 3, 6, 9])
    rows, places = crowded.places(nodes, ids)
    assert rows.tolist() == [0, 0, 0, 0, 1, 2, 3, 4] and places[:4].tolist() == [0, 2, 4, 6]
    assert places[5] == -1 and all(places[i] % 2 == 1 for i in (4, 6, 7)) and places[6] < 4
