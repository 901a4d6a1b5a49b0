"""Operators on texts: laws, brute force and odd rows.  All texts are made up for the tests."""

import math
import os
import random
import re
import subprocess
import sys
import textwrap
import time
from collections import Counter, defaultdict
from html.parser import HTMLParser
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordmill.llm import benchmark_leaks, html_text, jobs, language, lattice, licences, near_duplicates, segmentations, toxicity

ODD = [(1, "hello  world 😀\n b"), (2, ""), (3, None), (4, "a"), (None, "a"), (4, "a"), (5, "x" * 3000), (6, " \t\n")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, 0) for row in ODD], "doc_id long, text string, score int")


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_samples_are_distinct_decode_to_the_text_and_repeat(spark, odd):
    rows = segmentations.encode_samples(odd, "doc_id", "text", k=3, check=True).collect()
    assert all(r.exact for r in rows)
    by_doc = defaultdict(set)
    for r in rows:
        by_doc[r.doc_id].add(tuple(r.ids))
    assert len(by_doc[1]) == len(by_doc[5]) == 3 and by_doc[2] == by_doc[3] == {()} and len(by_doc[4]) == 2
    again = segmentations.encode_samples(odd.repartition(3), "doc_id", "text", k=3, check=True).collect()
    drawn = [sorted((str(r.doc_id), r.sample, r.ids, round(r.log_prob, 6)) for r in run) for run in (rows, again)]
    assert drawn[0] == drawn[1]
    decoded = segmentations.decode(spark.createDataFrame([r for r in rows if r.doc_id == 1]), "ids", "back")
    assert {r.back for r in decoded.collect()} == {ODD[0][1]}


def test_inclusion_scores_make_sums_unbiased(spark):
    docs = spark.range(20_000).select("id", F.lit("then").alias("text"))
    rows = segmentations.encode_samples(docs, "id", "text", k=2)
    found = rows.groupBy("ids").agg(F.sum(F.exp("log_prob") / F.col("inclusion")).alias("s"), F.max(F.exp("log_prob")).alias("p")).collect()
    assert abs(sum(r.p for r in found) - 1) < 1e-3
    assert all(abs(r.s / 20_000 - r.p) < 0.01 for r in found)


def test_languages_are_told_apart_and_text_without_letters_is_undetermined(spark, odd):
    rng = random.Random(1)
    own = {"aa": "the of and thing", "bb": "der und nicht ist", "cc": "les des une pour"}
    rows = [(i, " ".join(rng.choices(own[l].split(), k=12)), l) for i, l in enumerate(list(own) * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 60"), "doc_id", "text", "lang")
    assert language.predict(df, "text", model).where("lang_pred != lang").count() == 0
    found = {r.doc_id: r for r in language.predict(odd, "text", model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {2, 3, 6} and found[3].score == 0
    nothing = language.fit(df.limit(0), "doc_id", "text", "lang")
    assert {r.lang_pred for r in language.predict(odd, "text", nothing).collect()} == {"und"}


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(2)
    bases = [words(rng, 150) for _ in range(6)]
    texts = [t.replace(" a", " b", i % 4) for t in bases for i in range(8)] + [None, "", " ", "ONE two", "one  two"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.find_groups(df, "doc_id", "text").collect()}
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    assert prints[-5:-2] == [0, 0, 0] and prints[-1] == prints[-2]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert near_duplicates.find_groups(odd, "doc_id", "text").count() == len(ODD)
    assert near_duplicates.find_groups(odd.limit(0), "doc_id", "text").count() == 0


def test_benchmark_passages_are_found_whole_and_with_a_changed_word(spark, odd):
    rng = random.Random(3)
    items = [(i, words(rng, 40)) for i in range(5)] + [(5, None), (6, ""), (7, "only three words")]
    changed = items[1][1].split()
    changed[20] = "other"
    half = " ".join(items[2][1].split()[:20])
    docs = [
        (1, words(rng, 300) + "\n" + items[0][1].upper() + ". " + words(rng, 50)),
        (2, words(rng, 9) + " " + " ".join(changed)),
        (3, half + " " + words(rng, 100)),
        (4, words(rng, 500)),
        (5, "with only three, words in it"),
        (6, None),
        (7, ""),
    ]
    df, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks.find_leaks(df, "doc_id", "text", bench, "item_id", "text").collect()}
    assert set(found) == {(1, 0), (2, 1), (5, 7)}
    assert found[1, 0] == 1 and math.isclose(found[2, 1], 31 / 36)
    assert benchmark_leaks.find_leaks(odd, "doc_id", "text", bench.limit(0), "item_id", "text").count() == 0


def test_licence_similarity_equals_the_plain_formula(spark, odd):
    def grams(text):
        w = re.findall(r"[^\W_]+", text.lower())
        return set(zip(w, w[1:]))

    lines = ["Released under the MIT License!", "released under the new MIT license", "Licensed under the Apache license version 2.0", "no notice", ""]
    df = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, "x")], "doc_id long, text string")
    found = {r.line: r for r in licences.find_notices(df, "doc_id", "text", licences.template_table(spark), least=0.6).collect()}
    for number, line in enumerate(lines, 1):
        best = max(2 * len(grams(line) & grams(t)) / max(1, len(grams(line)) + len(grams(t))) for _, t in licences.TEMPLATES)
        assert (number in found) == (best >= 0.6) and (number not in found or math.isclose(found[number].similarity, best))
    assert licences.find_notices(odd, "doc_id", "text", licences.template_table(spark)).count() == 0


def test_licence_notices_are_found_across_lines_and_inside_them(spark):
    # made up for the test: a licence file, a source file's header, and prose around notices
    permission = max((notice for name, notice in licences.TEMPLATES if name == "MIT"), key=len)
    apache = max((notice for name, notice in licences.TEMPLATES if name == "Apache-2.0"), key=len)
    ending = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    file = "\n\n".join(["MIT License", "Copyright (c) 2020 A. Nobody", textwrap.fill(permission, 78), textwrap.fill(ending, 78)])
    header = "/*\r\n" + textwrap.fill(apache, 50, initial_indent=" * ", subsequent_indent=" * ").replace("\n", "\r\n") + "\r\n */\r\nint main() { return 0; }"
    prose = "The code that we show here on these pages is released under the MIT License. All of the pictures and texts are licensed under CC BY-SA 4.0, as before."
    parted = "Some words first.\nThis work is licensed under a Creative Commons Attribution\n-NonCommercial 4.0 International License. More words."
    df = spark.createDataFrame(list(enumerate([file, header, prose, parted])), "doc_id long, text string")
    found = licences.find_notices(df, "doc_id", "text", licences.template_table(spark)).orderBy("doc_id", "line", "licence").collect()
    assert [(r.doc_id, r.line, r.licence, r.similarity) for r in found] == [
        (0, 5, "MIT", 1),
        (1, 2, "Apache-2.0", 1),
        (2, 1, "CC-BY-SA-4.0", 1),
        (2, 1, "MIT", 1),
        (3, 2, "CC-BY-NC-4.0", 1),
    ]
    assert found[0].notice == textwrap.fill(permission, 78) and found[3].notice == "released under the MIT License."


def test_headers_and_texts_of_common_licences_are_known(spark):
    # made up for the test: the licences' usual wording with invented holders
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    start = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    bsd = f"""{start}
1. {licences.BSD_CLAUSES.replace(". Redis", ".\n2. Redis")}
3. {licences.BSD_NAMES.replace("the copyright holder", "Nobody Inc.")}
{licences.BSD_DISCLAIMER}"""
    two = f"{start}\n* {licences.BSD_CLAUSES}\n{licences.BSD_DISCLAIMER}"
    texts = ["Copyright 2020 Nobody Inc. All rights reserved.", "Words.\nAll rights reserved.\nWords.", gpl, gpl.replace("version 3", "version 2"), start, bsd, two]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.find_notices(df, "doc_id", "text", licences.template_table(spark)).groupBy("doc_id").agg(F.collect_set("licence").alias("names"))
    reserved = ["LicenseRef-All-rights-reserved"]
    expected = [reserved, reserved, ["GPL-3.0"], ["GPL-2.0"], ["LicenseRef-BSD"], ["BSD-3-Clause"], ["BSD-2-Clause"]]
    assert [r.names for r in found.orderBy("doc_id").collect()] == expected


def test_toxicity_chain_learns_words_and_word_beginnings(spark, odd):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        rude, poor = i % 5 == 0, i % 3 == 0
        extra = ["rudest" + rng.choice("abc")] * rude + ["sloppy"] * poor
        rows.append((i, " ".join([words(rng, 20), *extra]), int(poor), int(rude)))
    df = spark.createDataFrame(rows, "doc_id long, text string, poor int, rude int")
    chain = toxicity.fit(df.where("doc_id < 400"), "doc_id", "text", ["poor", "rude"])
    scored = toxicity.predict(df.where("doc_id >= 400"), "text", chain)
    wrong = scored.where("(rude_score >= 0.5) != (rude = 1) or (poor_score >= 0.5) != (poor = 1)").count()
    assert wrong <= 4
    assert toxicity.predict(odd, "text", chain).count() == len(ODD)
    empty = toxicity.fit(df.limit(0), "doc_id", "text", ["poor", "rude"])
    assert toxicity.predict(odd, "text", empty).where("rude_score = 0").count() == len(ODD)


def test_page_text_without_menus_adverts_and_repeated_branches(spark):
    article = "<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>one\n two<br><p><b>x</b>y<!-- c --></article><footer>f</footer>"
    plain = "<body><script>var a='</p>';</script><div class=top>Welcome to our site</div><div class=text><p>Story {}</p></div></body>"
    pages = [(0, "http://a.net/", article), (1, None, None), (2, "http://a.net/", "")] + [(i, "http://b.net/", plain.format(i)) for i in range(3, 13)]
    df = spark.createDataFrame([(*p, "old") for p in pages], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in html_text.extract(df, "url", "html").collect()}
    assert got[0].text == "A & B\none two\nxy" and got[0].n_chars == 16
    assert got[1].text == got[2].text == "" and got[2].n_chars == 0
    assert all(got[i].text == f"Story {i}" for i in range(3, 13))


@pytest.mark.parametrize("wrapper", ["div class='content-sidebar-wrap'", "div class=no-sidebar", "div class='page has-header'", "form id=f", "div id=has-comments"])
def test_wrappers_of_the_main_text_are_not_noise(wrapper):
    end = f"</{wrapper.split()[0]}>"
    around = "<div class=header>Site</div><nav><article>Menu</article></nav>{}<div class=sidebar><article>Teaser</article></div><ol class=comment-list><li><article>Reply</article></ol><div class=footer>End</div>"
    for story in ("<article><h1>A</h1><p>b</p><div class=share>Share</div></article>", "<main><div class=no-sidebar><article><h1>A</h1><p>b</article></div></main>", "<div class=text><h1>A</h1><p>b</p></div>"):
        assert html_text.main_text(html_text.read_page(f"<body><{wrapper}>{around.format(story)}{end}</body>"), set()) == "A\nb"
    assert html_text.main_text(html_text.read_page("<body><div class=header>Site</div><article></article><div class=footer>End</div></body>"), set()) == ""
    assert html_text.main_text(html_text.read_page(f"<body><a>Skip</a><{wrapper}><p>A longer story{end}</body>"), set()) == "Skip\nA longer story"


def test_only_what_a_site_repeats_tells_noise_from_text(spark):
    # made-up site: neither the box within the articles nor the line above them declares what it is
    page = "<body><div class=x1>Our site</div><article><h1>Title {0}</h1><p>Story {0} goes on</p><div class=x2>Read more of us</div><div class=x3>Note {0}</div></article></body>"
    site = [(i, "http://a.net/", page.format(i)) for i in range(12)]
    copies = [(20 + i, "http://b.net/", page.format(0)) for i in range(12)]
    plain = [(40 + i, "http://c.net/", f"<body><div class=x1>Our site</div><div class=x4>Story {i}</div></body>") for i in range(12)]
    df = spark.createDataFrame([*site, *copies, *plain], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(df, "url", "html").collect()}
    for i in range(12):
        assert got[i] == f"Title {i}\nStory {i} goes on\nNote {i}"
        assert got[20 + i] == "Title 0\nStory 0 goes on\nRead more of us\nNote 0"  # copies show nothing of what a site repeats
        assert got[40 + i] == f"Story {i}"


@pytest.mark.parametrize("html", ["<div>x" * 20_000, "<div class=ad>" * 20_000, "<a \"" * 100_000, "<a href='" * 100_000 + ">", "<a " * 100_000, "<b>x</p" * 50_000])
def test_parsing_takes_time_in_proportion_to_the_page(html):
    begun = time.process_time()
    html_text.main_text(html_text.read_page(html), set())
    assert time.process_time() - begun < 2


def test_a_quote_left_open_does_not_put_its_tag_into_the_text():
    assert html_text.main_text(html_text.read_page('<p>one <a href="x>two</a> three</p>'), set()) == "one two three"
    heading = "<article><header class=entry-header><h1>Title</h1></header><div class='post-header'>By us</div><p>Text</p></article>"
    assert html_text.main_text(html_text.read_page(heading), set()) == "Title\nBy us\nText"


class ArticleParser(HTMLParser):
    """The text of each block within an article, by the standard library's parser."""

    def __init__(self):
        super().__init__()
        self.blocks, self.depth = [""], 0

    def handle_starttag(self, tag, attrs):
        self.depth += tag == "article"
        if tag not in html_text.INLINE or tag == "br":
            self.blocks.append("") if tag != "br" else self.handle_data(" ")

    def handle_endtag(self, tag):
        if tag not in html_text.INLINE:
            self.blocks.append("")
        self.depth -= tag == "article"

    def handle_data(self, data):
        if self.depth:
            self.blocks[-1] += data


def test_page_texts_equal_a_plain_parser(spark, sf01):
    pages = {r.page_id: r.text for r in jobs.page_texts(spark, sf01).collect()}
    for r in spark.read.parquet(f"{sf01}/pages.parquet").collect():
        parser = ArticleParser()
        parser.feed(r.html or "")
        assert pages[r.page_id] == "\n".join(" ".join(b.split()) for b in parser.blocks if b.strip())


def best_window(text, item):
    """The greatest Dice coefficient of five-word shingles over all windows of the item's length."""
    a, b = text.split(), item.split()
    size, own = min(len(a), len(b)), Counter(tuple(b[i : i + 5]) for i in range(max(len(b) - 4, 1)))
    best = 0
    for start in range(len(a) - size + 1):
        window = a[start : start + size]
        held = Counter(tuple(window[i : i + 5]) for i in range(max(size - 4, 1)))
        best = max(best, 2 * (held & own).total() / (held.total() + own.total()))
    return best


def test_leaks_equal_an_exact_search_over_all_windows(spark):
    rng = random.Random(9)
    items = [words(rng, rng.choice([3, 5, 12, 30, 60, 90])) for _ in range(40)]
    texts = []
    for i in range(400):
        passage = rng.choice(items).split()
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randrange(2)] = [words(rng, 1)] * rng.randrange(2)
        if i % 4 == 0:
            passage = passage[rng.randrange(1 + len(passage) // 4) :]  # a document shorter than the item
            texts.append(" ".join(passage))
        else:
            texts.append(" ".join([words(rng, rng.randrange(30)), *passage, words(rng, rng.randrange(30))]))
    texts += [None, "", words(rng, 4)]
    docs = spark.createDataFrame([*enumerate(texts), (None, items[3])], "doc_id long, text string")
    bank = spark.createDataFrame([*enumerate(items), (99, None), (98, "?")], "item_id long, text string")
    rows = benchmark_leaks.find_leaks(docs, "doc_id", "text", bank, "item_id", "text").collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in rows}
    assert got.pop((None, 3)) == 1
    want = {(d, i): s for d, text in enumerate(texts) for i, item in enumerate(items) if text and (s := best_window(text, item)) >= 0.8}
    assert set(got) <= set(want) and len(got) >= 0.98 * len(want)
    assert all(got[pair] <= want[pair] + 1e-9 for pair in got) and sum(abs(got[p] - want[p]) < 1e-9 for p in got) >= 0.95 * len(got)
    assert benchmark_leaks.find_leaks(docs.limit(0), "doc_id", "text", bank, "item_id", "text").isEmpty()
    assert benchmark_leaks.find_leaks(docs, "doc_id", "text", bank.limit(0), "item_id", "text").isEmpty()


def test_few_pairs_of_unlike_fingerprints_meet(spark):
    prints = spark.range(2000).select(F.col("id").alias("key"), F.lit(0).alias("start"), F.lit(9).alias("size"), F.lit(9).alias("held"), F.xxhash64("id").alias("fingerprint"))
    items = spark.range(2000, 2500).select(F.col("id").alias("item"), F.lit(9).alias("size"), F.xxhash64("id").alias("fingerprint"))
    assert benchmark_leaks._met(prints, items).count() < 0.05 * 2000 * 500
    found = {(r.key, r.item) for r in benchmark_leaks._within_radius(prints, items).collect()}
    near = prints.select("key", "fingerprint").join(items.select("item", F.col("fingerprint").alias("other")), F.expr("bit_count(fingerprint ^ other) <= 15"))
    assert found == {(r.key, r.item) for r in near.select("key", "item").collect()}


def test_a_long_text_encoded_in_parts_gives_the_same_samples(monkeypatch):
    monkeypatch.setattr(segmentations, "LONG_TEXT", 5_000)
    monkeypatch.setattr(segmentations, "LONG_PART", 20_000)
    vocabulary, trie = lattice.load(segmentations.default_model())
    text = words(random.Random(10), 10_000) + " 😀 end\n"
    batch = pa.RecordBatch.from_pydict({"key": [1], "draw": [99], "text": [text]})
    parts, whole = (list(f(vocabulary, trie, batch, 3, 0.5)) for f in (segmentations._encode_long, segmentations._encode_whole))
    for (a, _), (b, _) in zip(parts, whole, strict=True):
        assert a.column("ids").equals(b.column("ids")) and a.column("perturbed").equals(b.column("perturbed"))
        assert math.isclose(a.column("log_prob")[0].as_py(), b.column("log_prob")[0].as_py(), rel_tol=1e-9)
        assert segmentations.decode_lists(vocabulary, a.column("ids"))[0].as_py() == text
    alike = pa.RecordBatch.from_pydict({"key": [1], "draw": [99], "text": ["\x01" * 20_000]})  # has one segmentation only
    assert len(list(segmentations._encode(vocabulary, trie, alike, 3, 0.5))) == 1


MEMORY_OF_A_LONG_TEXT = """
import random, resource
import pyarrow as pa
from wordmill.llm import lattice, segmentations
vocabulary, trie = lattice.load(segmentations.default_model())
rng = random.Random(1)
known = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(50_000)]
text = " ".join(rng.choices(known, k=3_400_000))
batch = pa.RecordBatch.from_pydict({"key": [1], "draw": [1], "text": [text]})
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
assert len(list(segmentations._encode(vocabulary, trie, batch, 2, 0.5))) == 2
print(len(text), (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""


def test_a_text_of_20_mb_takes_less_than_500_mb():
    root = str(Path(__file__).parents[2])
    run = subprocess.run([sys.executable, "-c", MEMORY_OF_A_LONG_TEXT], env={**os.environ, "PYTHONPATH": root}, capture_output=True, text=True, check=True)
    size, megabytes = map(int, run.stdout.split())
    assert size > 20_000_000 and megabytes < 500
