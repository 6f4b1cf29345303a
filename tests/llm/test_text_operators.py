"""Text preparation against direct readings of its rules. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import textwrap
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from folio.llm import decontamination, interpolated_lm, jaccard_join, language_mixture, license_scan, license_templates, line_rules, page_blocks, quality_classifier, sequence_packing, site_style, url_filter
from folio.llm.tokens import default_vocabulary, encoder

LONG = " ".join(f"w{i % 700}" for i in range(5000))
TEXTS = [None, "", " \n\t", "one", "Tide tide\ntide tide\n\nTIDE tide", "a b c d e f g h i j k l m", "a b c d e f g h i j k l m", "Ebb, flow; ebb — flüssig!", "###", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", f"s{i % 2}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, source string, n_chars long")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_packing_places_every_token_once(docs):
    rows = sequence_packing.pack_documents(docs, length=64).collect()
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 64
    assert {r.doc_id for r in rows} == set(range(len(TEXTS))) and all(r.length == 1 for r in rows if r.doc_id < 2)
    assert sequence_packing.pack_documents(docs.limit(0)).count() == 0


def test_long_runs_get_the_ids_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "e" * 1_000_000, "x \t\n " * 30_000]
    exact = Tokenizer.from_file(default_vocabulary())
    for text in texts:
        assert encoder(default_vocabulary())(text).tolist() == exact.encode(text, add_special_tokens=False).ids
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tokens = {r.doc_id: r.n for r in sequence_packing.pack_documents(frame).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert tokens == {i: len(exact.encode(t, add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_best_fit_equals_a_search_of_all_bins():
    rng = random.Random(9)
    for _ in range(30):
        lengths = sorted((rng.randrange(1, 101) for _ in range(rng.randrange(200))), reverse=True)
        rooms = []
        for size in lengths:
            fitting = [room for room in rooms if room >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 100) - size)
        assert len(set(sequence_packing.best_fit(lengths, 100)[0])) == len(rooms)


def test_groups_share_their_part_filled_sequences(spark):
    frame = spark.createDataFrame([(i, "tide " * (i % 23)) for i in range(600)], "doc_id long, text string")
    rows = sequence_packing.pack_documents(frame, length=128, group_pieces=40).collect()
    together = sequence_packing.pack_documents(frame, length=128).collect()
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert sorted(r.doc_id for r in rows) == list(range(600)) and max(fill.values()) <= 128
    assert len(fill) <= len({r.sequence_id for r in together}) + 1


def test_benchmark_passages_are_found_and_cut(spark, docs):
    items = spark.createDataFrame([(1, "C d, E f"), (2, None), (3, "ebb flow"), (3, "ebb flow")], "item_id long, text string")
    found = {r.row.doc_id: r for r in decontamination.find_passages(docs, items, window=3).collect()}
    assert found[5].n_hit == 4 and found[5]["items"] == ["1"] and found[7].n_hit == 2 and found[0].n_words == 0
    split = decontamination.find_passages(docs, items, window=3, pass_chars=5)
    assert {r.row.doc_id: (r.n_hit, r["items"]) for r in split.collect()} == {k: (r.n_hit, r["items"]) for k, r in found.items()}
    cut = decontamination.remove_passages(docs, items, window=3)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()}[5] == "a b  g h i j k l m"
    assert decontamination.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5)])
def test_links_equal_those_of_all_pairs(spark, percent, width):
    rng = random.Random(3)
    texts = list(TEXTS)
    for _ in range(12):
        base = [f"v{rng.randrange(400)}" for _ in range(rng.choice((6, 30, 200)))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(400)}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if (w := words(t)) else set() for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(frame, percent, width).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))}


def test_links_across_band_edges_do_not_depend_on_partitions(spark):
    texts = []
    for size in (188, 520, 1025):  # the larger text of each pair begins a band of sizes
        words_of_pair = [f"n{size}x{i}" for i in range(size + 8)]
        texts += [" ".join(words_of_pair[: size + 2]), " ".join(words_of_pair[: size + 6])]
    frame = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), len(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(frame, 90, 3).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (5, one), (5, three), (None, three + " end"), (7, None), (7, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (None, two), (5, three), (7, None), (7, None)])


def test_bit_sketches_keep_every_linked_set():
    rng = np.random.default_rng(5)
    sets = []
    for size in [1, 2, 9, 60, 64, 65, 300, 1000, 1030]:
        base = rng.integers(0, 1 << 52, size, dtype=np.uint64)
        sets += [np.unique(np.concatenate([base[int(size * cut) :], rng.integers(0, 1 << 52, int(size * more), dtype=np.uint64)])) for cut, more in [(0, 0), (0.05, 0.04), (0.1, 0), (0, 0.2), (0.6, 0.6)]]
    sets = [s for s in sets if len(s)]
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    sketches = jaccard_join.bit_sketches(np.concatenate(sets), starts).to_pylist()
    for percent in (50, 80, 90):
        kept = jaccard_join.may_have_partner(np.diff(starts), sketches, percent)
        for i, a in enumerate(sets):
            linked = [j for j, b in enumerate(sets) if j != i and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))]
            assert kept[i] or not linked
    far = [rng.integers(0, 1 << 52, 500, dtype=np.uint64) for _ in range(20)]
    sketches = jaccard_join.bit_sketches(np.concatenate(far), np.arange(21) * 500).to_pylist()
    assert not jaccard_join.may_have_partner(np.full(20, 500), sketches, 80).any()


def test_base_score_counts_training_words(docs):
    import math

    got = {r.doc_id: r for r in interpolated_lm.score_texts(docs.withColumn("training", F.col("doc_id") != 5)).collect()}
    tokens = {i: [*words(t), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in tokens.items() if i != 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert got[i].score < 0


def test_repetition_counts(docs):
    got = {r.row.doc_id: r for r in line_rules.judge_lines(line_rules.text_profile(docs, "source")).collect()}
    for i, text in enumerate(TEXTS):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        again = {j for k in range(len(own) - 2) if windows[tuple(own[k : k + 3])] > 1 for j in range(k, k + 3)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(own), len(again), sum(map(len, own)))
    assert not got[9].kept and got[0].base_failed


def test_lines_of_many_documents_go(spark):
    rows = [(i, "same line here\n" + " ".join(f"u{i}x{k}" for k in range(60)), "h") for i in range(30)] + [(99, "\n".join(["same line here"] * 3) + "\nend " * 50, "h")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = line_rules.judge_lines(line_rules.text_profile(frame, "source"), max_documents=20)
    assert all(r.kept and len(r.removed) == 1 for r in judged.collect() if r.row.doc_id < 30)


def test_languages_of_kept_documents(spark, data_root, docs):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = language_mixture.fold_of(F.col("doc_id"), 5) == 0
    model = language_mixture.fit_languages(table.where(~held_out))
    found = language_mixture.identify_languages(table.where(held_out & F.col("lang").isNotNull()), model)
    assert found.select(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("double"))).first()[0] > 0.97
    strange = docs.sparkSession.createDataFrame([("щука и рак " * 9,), ("xqzj wvkq pfft gzzk " * 9,)], "text string")
    assert language_mixture.identify_languages(strange, model).where(F.col("fit") > corpus_pipeline.MIN_LANGUAGE_FIT).count() == 0
    assert found.where(F.col("fit") < corpus_pipeline.MIN_LANGUAGE_FIT).count() == 0
    odd = {r.row.doc_id: r.lang_pred for r in language_mixture.identify_languages(docs, model).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {0, 1, 2, 8}


def test_languages_do_not_depend_on_other_texts(spark):
    made = {"aa": "tide ebb flood ", "bb": "zoxo quvu wyx ", "cc": "krimp strand plons "}  # three languages of three words
    model = language_mixture.fit_languages(spark.createDataFrame([(w * 50, lang) for lang, w in made.items()], "text string, lang string"))
    texts = ["ebb", "Zoxo", "e", "", None, "tide ebb " * 9 + "quvu wyx " * 9 + "plons krimp " * 9, "щука " * 30, "flood"]
    together = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    apart = spark.createDataFrame(list(enumerate(texts))[::-1], "doc_id long, text string").repartition(8, "doc_id")
    one, other = ({r.row.doc_id: r for r in language_mixture.identify_languages(f, model).collect()} for f in (together, apart))
    for i, text in enumerate(texts):
        assert (one[i].lang_pred, one[i].languages) == (other[i].lang_pred, other[i].languages)
        assert one[i].score == pytest.approx(other[i].score) and one[i].fit == pytest.approx(other[i].fit)
        assert (one[i].lang_pred == "und") == (not text)
    assert [one[i].lang_pred for i in (0, 1, 7)] == ["aa", "bb", "aa"]
    assert len(one[5].languages) == 3 and one[5].fit > one[6].fit


def test_quality_of_kept_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    measured = quality_classifier.document_statistics(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(labels, "doc_id"))
    held_out = language_mixture.fold_of(F.col("row.doc_id"), 4) == 2
    model = quality_classifier.fit_quality(measured.where(~held_out).select("features", "row.label"))
    scored = quality_classifier.quality_scores(measured.where(held_out), model)
    assert scored.select(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("row.label")).cast("double"))).first()[0] > 0.97


def test_rules_decide_urls_first(spark):
    urls = ["http://A.com/x", "http://a.com", "https://b.example.com/en/1", "https://www.example.com/en/1?x#y", "no url", None, "http://c.net/es/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))
    got = {r.row.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.com", "/x", "com/") and got[1] == ("a.com", "", None) and got[2][2] == "example.com/en/"
    assert got[3] == ("www.example.com", "/en/1", "www.example.com/en/") and got[4] == got[5] == ("", "", None)


def test_looks_decide_where_no_rule_fits(spark):
    rng = random.Random(4)
    good, bad = ["tides", "harbour", "lighthouse"], ["casino", "jackpot", "xxx"]  # made up for the test

    def url(words, end):
        return f"http://w{rng.randrange(99)}.{end}/{rng.choice(words)}-{rng.choice(words)}/{rng.randrange(9999)}"

    rows = [url(good, "com") for _ in range(600)] + [url(bad, "net") for _ in range(600)] + [url(w, e) for w in (good, bad) for e in ("org", "com.org", "net.org") for _ in range(50)]
    judge = lambda urls: url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), (("com/", "allow"), ("net/", "block"))).where("rule is null").collect()
    got = [(r.verdict == "allow") == any(w in r.row.url for w in good) for r in judge(rows)]
    assert len(got) == 300 and sum(got) > 290
    plain = [url(good, "com") for _ in range(600)] + [url(good, "net") for _ in range(600)] + [url(good, "net.org") for _ in range(50)]
    assert {r.verdict for r in judge(plain)} == {"allow"}


def test_articles_and_plain_pages(spark):
    menu = "<div>Home Tides Contact</div>"
    rows = [(i, "http://a.example.org/", f"<body>{menu}<section>Tide {i} came\n in &amp; left<br>again") for i in range(6)]
    rows += [(10, None, "<nav>x</nav><article><h1>T</h1><p>One<p>Two<div class='comments'>no</div></article><footer>f"), (11, None, None), (12, None, "")]
    got = {r.row.page_id: r.text for r in site_style.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Tide 3 came in & left again" and got[10] == "T\nOne\nTwo" and got[11] == got[12] == ""


def test_site_text_in_articles_goes_and_teasers_do_not_hide_the_text(spark):
    long = "the tide came in over the flats and left again before noon"
    rows = [(i, "http://b.example.org/", f"<article><p>Story {i} of {long}</p><p>Write to us with your tides</p></article>") for i in range(6)]
    rows += [(i, f"http://c{i}.example.org/", f"<div>Story {i} of {long}</div><article>Next: ebb</article>") for i in (10, 11)]
    rows += [(20 + i, "http://d.example.org/", f"<article><p>{long}</p></article>") for i in range(6)]
    got = {r.row.page_id: r.text for r in site_style.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == f"Story 3 of {long}" and got[10].startswith("Story 10 of") and all(got[20 + i] == long for i in range(6))


def test_headings_that_articles_share_stay(spark):
    def page(i):
        return f"<article><h1>Tide {i}</h1><h2>Introduction</h2><h3>Aims</h3><p>Flat {i} fell dry</p><h2>References</h2></article><div><h3>Visit</h3><p>The harbour</p></div>"

    pages = spark.createDataFrame([(i, "http://e.example.org/", page(i)) for i in range(8)], "page_id long, url string, html string")
    got = {r.row.page_id: r.text for r in site_style.extract_text(pages).collect()}
    assert got == {i: f"Tide {i}\nIntroduction\nAims\nFlat {i} fell dry\nReferences" for i in range(8)}


def test_deeply_nested_pages_need_little_room():
    tracemalloc.start()
    blocks = page_blocks.read_blocks("<div>x" * 50_000 + "</section>" * 50_000)
    assert len(blocks) == 50_000 and tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


def test_class_names_do_not_hide_an_article():
    def texts(html):
        return [text for *_, text in page_blocks.read_blocks(html)]

    for name in ("layout with-sidebar", "no-sidebar", "search-results", "notice"):
        assert texts(f"<div class='{name}'><article>Tides</article></div>") == ["Tides"]
    assert texts("<div class='layout with-sidebar'><p>Tides</p><div class='sidebar'>Menu</div></div>") == ["Tides"]
    assert texts("<form id='page'><main>Tides</main><input></form>") == ["Tides"]
    assert texts("<div class='comments-area'><article>Nice</article></div><aside><article>Next</article></aside>") == []


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "tides"), ("a/b/y.txt", "Licensed under the Apache License, Version 2.0.\nmore"), ("z/x.txt", None), (None, "")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.row.path: (r.license, r.license_from) for r in found} == {
        "a/LICENSE": ("MIT", "notice"), "a/b/c/x.txt": ("MIT", "a"), "a/b/y.txt": ("Apache-2.0", "notice"), "z/x.txt": (None, None), None: (None, None),
    }


def test_a_licence_at_the_top_covers_all_below(spark):
    rows = [("COPYING.txt", license_templates._MIT), ("src/a.py", "import tides"), ("top.py", ""), ("src/a.py", "import tides"), ("licence_scan.py", "x")]
    files = spark.createDataFrame([(*r, "x", 1) for r in rows], "path string, text string, license string, file int")
    found = license_scan.scan_licenses(files).collect()
    assert sorted((r.row.path, r.license, r.license_from) for r in found) == sorted((p, "MIT", "notice" if p == "COPYING.txt" else "") for p, _ in rows)
    assert license_scan.scan_licenses(files.limit(0)).count() == 0


def _wrapped(notice, mark, width=70):
    return "".join(f"{mark} {line}\n" for line in ["Copyright (c) 2001 The Tide Makers", "", *textwrap.wrap(notice, width)])


def test_headers_wrapped_in_comments_are_recognised(spark):
    short = [(name, notice) for name, notice in license_templates.NOTICES if len(notice) > 80 and name not in ("Unlicense",)]
    rows = [(f"{i}/{m}.c", _wrapped(notice, mark) + "int tide = 1;\n", name) for i, (name, notice) in enumerate(short) for m, mark in enumerate(("#", " *", "//", "--"))]
    rows += [("s/1", "# SPDX-License-Identifier: MIT\nx = 1", "MIT"), ("s/2", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */", "(GPL-2.0-only OR MIT)")]
    rows += [("n/1", "The licence plate was lost.\nHe had permission to redistribute the plates, and said so.", None), ("n/2", "x." * 100_000 + "license" + " \n" * 300_000 + "." * 300_000, None)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string, expected string")).collect()
    assert [(r.row.path, r.license) for r in found if r.license != r.row.expected] == []


def test_similarity_equals_the_cosine_of_weighted_words(spark):
    def terms(text):
        found = re.findall(r"(?:[a-z0-9]|\.(?=[0-9]))+", text.lower())
        return Counter(found + [f"{a} {b}" for a, b in zip(found, found[1:])])

    known = [(name, terms(text)) for name, text in license_templates.NOTICES]
    df = Counter(t for _, counts in known for t in counts)

    def cosine(a, b):
        weight = {t: 1 + math.log((1 + len(known)) / (1 + df[t])) for t in a | b}
        size = math.sqrt(sum((n * weight[t]) ** 2 for t, n in a.items()) * sum((n * weight[t]) ** 2 for t, n in b.items()))
        return sum(n * b[t] * weight[t] ** 2 for t, n in a.items()) / size

    notices = ["Licensed under the Apache License, Version 2.0, by us", "Released under a license", "tides", _wrapped(license_templates._MIT, "#")]
    frame = spark.createDataFrame(list(enumerate(notices)) * 2, "key long, notice string")
    got = {r.key: r.similarity for r in license_scan.compare_notices(frame, 0.0).collect()}
    best = {i: max(cosine(terms(n), t) for _, t in known) for i, n in enumerate(notices)}
    assert all(got.get(i, 0.0) == pytest.approx(best[i], abs=1e-5) for i in best)
