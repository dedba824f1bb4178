"""The corpus operators against brute force on small made-up rows: nulls,
empty and long texts, repeated rows, clashing column names, empty tables."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidpulse.llm import (chat, components, decontamination, fixity, html_text, licenses, packing, quality, sharding,
                          simhash, url_templates)

SCHEMA = "doc_id long, text string, source string, row string, _host string, bits long, shard int, size string, _hits string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(str(x).translate(str.maketrans("0123456789", "abdefghiko")) for x in rng.integers(100, 9000, n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 6000)
    texts = [None, "", "one", "one two", prose(2, 80), prose(2, 80), prose(3, 400), long, long + " end", "a b c d e " * 30,
             *[f"{prose(40 + i, 30)}\nshared line of the site\n{prose(80 + i, 20)}" for i in range(30)],
             *[f"shared line of the site\nonly {'xyz'[i % 3]} {i}a b c d e" for i in range(3)]]
    rows = [(i, t, None if i == 5 else f"h{i % 2}", "r", "h", 1, 2, "s", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a int, b int")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_anchors_cover_all_close_pairs():
    rng = np.random.default_rng(0)
    code = simhash.covering_code()
    words = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    near = simhash.nearest_anchor(words, code)
    assert np.bitwise_count(words & np.uint64((1 << 61) - 1) ^ near).max() <= 7
    for word in words:
        a, b = rng.choice(64, 2, replace=False).astype(np.uint64)
        other = word ^ np.uint64(1) << a ^ np.uint64(1) << b
        meet = [set(simhash.nearest_anchor(simhash.midpoints(np.array([w])), code)[0]) for w in (word, other)]
        assert meet[0] & meet[1]


def test_near_links_join_what_brute_force_joins(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    words = {int(w) for w in base}
    for w in base[:15]:
        for _ in range(6):
            w = w ^ np.uint64(1) << np.uint64(rng.integers(64)) ^ np.uint64(1) << np.uint64(rng.integers(64))
            words.add(int(w))
    signed = {w: w - (1 << 64) if w >> 63 else w for w in words}
    parts = dict(map(tuple, components.connected_components(
        simhash.near_links(spark.createDataFrame([(s,) for s in signed.values()], "bits long"))).collect()))
    want = {s: s for s in signed.values()}
    for _ in range(len(words)):  # smallest label over links, until stable
        for a in words:
            for b in words:
                if (a ^ b).bit_count() <= 2:
                    want[signed[a]] = min(want[signed[a]], want[signed[b]])
    assert {s: parts.get(s, s) for s in want} == want


def test_near_duplicates(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    part = {r["id"]: r["component"] for r in rows}
    assert len(rows) == docs.count() and part[0] == part[1] == 0 and part[5] == 4 and part[8] == 7 and part[6] == 6
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, p in part.items() if i == p}
    assert kept.count() == len(set(part.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_one_document_of_each_component_stays_whatever_its_id(spark):
    texts = [(None, prose(1, 50)), (None, prose(2, 50)), (None, prose(2, 50)), (3, prose(3, 50)), (3, prose(4, 50)),
             (5, prose(4, 50)), (None, prose(4, 50))]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(None, prose(1, 50)), (None, prose(2, 50)), (3, prose(3, 50)), (3, prose(4, 50))], key=str)
    assert simhash.drop_near_duplicates(kept.limit(0)).count() == 0


def test_quality(docs, empty):
    judged = quality.judge_documents(docs)
    assert judged.columns == [*docs.columns, "_quality"]
    for r in judged.collect():
        text, q = r["text"] or "", r["_quality"]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert q["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        if r["doc_id"] in range(10, 40):
            assert q["kept"] and q["words_left"] in (len(words), len(words) - 5), (r["doc_id"], q)
    assert sum(r["_quality"]["words_left"] < r["_quality"]["n_words"] for r in judged.collect()) >= 28
    assert quality.keep_good_documents(empty).count() == 0


def test_shards(docs, empty):
    rows = sharding.shard_by_bytes(docs, 4, cell_bytes=2000).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["size"] == len((r["text"] or "").encode()) + 16 for r in rows)
    same = docs.select("doc_id", F.lit("one text for all").alias("text"))
    sizes = Counter(r["shard"] for r in sharding.shard_by_bytes(same, 4).collect())
    assert max(sizes.values()) - min(sizes.values()) <= 2
    assert sharding.shard_by_bytes(empty).count() == 0


def test_packing(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, packing.default_ranks(), capacity=64).collect()
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for row in places.values():
        at = 0
        for offset, length in sorted(row):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1
    for d in docs.collect():
        ids = np.array([*whole.encode(d["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        own = {r["start"]: r for r in rows if r["doc_id"] == d["doc_id"]}
        assert sum(r["length"] for r in own.values()) == len(ids)
        assert all(zlib.crc32(ids[s:s + r["length"]].tobytes()) == r["ids_crc32"] for s, r in own.items())
    assert packing.pack_documents(empty, packing.default_ranks()).count() == 0
    encoding = packing.load_encoding(packing.default_ranks())
    for text in ["a<|endoftext|>b <|other|>", "a" + " " * 70_000 + "b", "a \n" + "\n" * 70_000, "a" + "\u3000 " * 40_000 + "\u3000b"]:
        assert packing.token_ids(encoding, text) == whole.encode(text, add_special_tokens=False).ids
    assert len(packing.token_ids(encoding, " " * 2_000_000)) == 2_000_000


def test_decontamination(spark, docs, empty):
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    middle = " ".join(text[7].split()[505:525])  # across two segments of the long text
    items = spark.createDataFrame([("a", middle), ("b", "One, TWO!"), ("c", None), ("d", "..."), (None, "never seen words"),
                                   ("e", middle)], "item_id string, text string")
    found = {r["id"]: (r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert found == {7: (20, ["a", "e"]), 8: (20, ["a", "e"]), 3: (2, ["b"])}
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
    assert decontamination.drop_contaminated(empty, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    swapped = spark.createDataFrame([("one", "alpha beta gamma delta")], "item string, text string")
    near = decontamination.find_phrases(spark.createDataFrame([(1, "alpha gamma beta delta")], "doc_id long, text string"),
                                        decontamination.benchmark_phrases(swapped, "item", "text", 10)).collect()
    assert [r["exact"] for r in near] == [False]


def test_a_passage_with_an_added_word_is_a_near_match(spark):
    words = prose(11, 15).split()
    added = " ".join([*words[:7], "added", *words[7:]])
    texts = [(1, f"{prose(12, 40)} {added} {prose(13, 40)}"), (2, " ".join(words)), (3, prose(14, 90))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    hits = {r["doc_id"]: r["_hits"] and tuple(r["_hits"]) for r in decontamination.with_contamination(docs, items, slack=3).collect()}
    assert hits == {1: (0, [], ["a"]), 2: (15, ["a"], []), 3: None}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, items, slack=3).collect()} == {1, 3}


def test_licenses(spark, empty):
    notices = spark.createDataFrame(licenses.NOTICES, "license string, family string, notice string")
    texts = [f"{prose(i, 300)}\n{notice}\n{prose(i + 50, 200)}" for i, (_, _, notice) in enumerate(licenses.NOTICES)]
    found = licenses.scan_licenses(spark.createDataFrame([*enumerate(texts), (99, None), (98, prose(9, 50))], "doc_id int, text string"), notices)
    assert sorted((r["id"], r["license"]) for r in found.collect()) == [(i, n[0]) for i, n in enumerate(licenses.NOTICES)]
    assert licenses.scan_licenses(empty, notices).count() == 0


def test_standard_headers_full_texts_and_short_notices(spark):
    notices = spark.createDataFrame(licenses.NOTICES, "license string, family string, notice string")
    full = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    texts = {"GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                        "License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
             "BSD-2-Clause": full["BSD-2-Clause"], "BSD-3-Clause": full["BSD-3-Clause"].replace("the copyright holder nor", "Example Inc nor"),
             "ISC": full["ISC"], "MIT": "// SPDX-License-Identifier: MIT", "all-rights-reserved": "(c) Example. All rights reserved."}
    rows = [(name, f"{prose(i, 60)}\n{text}\n{prose(i + 20, 60)}") for i, (name, text) in enumerate(texts.items())]
    rows.append(("both", f"{full['BSD-3-Clause']}\n{prose(7, 600)}\n{full['BSD-2-Clause']}"))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string"), notices).collect()
    assert sorted((r["id"], r["license"]) for r in found) == sorted([*((n, n) for n in texts), ("both", "BSD-2-Clause"), ("both", "BSD-3-Clause")])
    assert {r["id"]: r["first_word"] for r in found}["all-rights-reserved"] == 62


def test_url_verdicts(spark):
    urls = [f"https://a.example.com/{'spam' if i % 2 else 'news'}/{i}" for i in range(200)]
    urls += [None, "no scheme", "https://X.example.org/es/1?q", "https://x.example.org/fr/1"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, _host string")
    labels = pages.filter("page_id < 150").selectExpr("url", "url LIKE '%spam%' AS bad")
    rules = [("allow", "org/"), ("block", "example.org/es/")]
    rows = {r["page_id"]: r["_url"] for r in url_templates.judge_urls(pages, labels, rules).collect()}
    assert [rows[i]["verdict"] for i in range(200)] == ["allow", "block"] * 100
    assert rows[200]["host"] == rows[201]["path"] == "" and rows[200]["verdict"] == "allow"
    assert rows[202]["rule"] == "example.org/es/" and rows[202]["verdict"] == "block" and rows[203]["rule"] == "org/"
    assert url_templates.judge_urls(pages.limit(0), labels.limit(0), rules).count() == 0


def test_bad_sections_stand_out_at_any_width_and_depth(spark):
    letters = "abcdefghij"
    wide = [f"https://wide.example.com/{a}{b}/{i}" for a in letters for b in letters[:6] for i in range(15)]
    deep = [f"https://deep.example.com/blog/2024/05/12/{s}/x/{i}" for s in ("cc", "dd") for i in range(20)]
    numbers = [f"https://numbers.example.com/{i}" for i in range(20)] + [f"https://numbers.example.com/{a}{b}" for a in letters for b in "abc"]
    pages = spark.createDataFrame([(u,) for u in wide + deep + numbers], "url string")
    bad = "url LIKE '%/cc/%' OR url RLIKE 'numbers.example.com/[0-9]'"
    judged = url_templates.judge_urls(pages, pages.selectExpr("url", f"{bad} AS bad"), []).selectExpr("*", f"{bad} AS bad").collect()
    assert len(judged) == len(wide + deep + numbers)
    assert [r["url"] for r in judged if (r["_url"]["verdict"] == "block") != r["bad"]] == []
    assert {r["_url"]["template"] for r in judged if "wide" in r["url"]} == {"/cc/*", "/*/*"}


@pytest.mark.parametrize("text, names", [
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
    ("This work is licensed under the GNU General Public License, version 1.", []),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
     "by the Free Software Foundation; either version 3 of this License, or (at your option) any later version.", ["GPL-3.0"]),
    ("// SPDX-License-Identifier: MIT-0", []),
    ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\nSPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0", ["Apache-2.0", "GPL-2.0", "MIT"]),
    ("/* SPDX-License-Identifier: AGPL-3.0-only */ (c) 2020, all  Rights\nreserved", ["AGPL-3.0", "all-rights-reserved"]),
    ("All rights are reserved", []),
])
def test_versions_and_expressions(spark, text, names):
    notices = spark.createDataFrame(licenses.NOTICES, "license string, family string, notice string")
    found = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string"), notices).collect()
    assert sorted(r["license"] for r in found) == names and {r["id"] for r in found} <= {1}


def test_page_text(spark):
    # Made-up pages: two layouts, one with an unclosed paragraph.
    page = ('<body><header><h1>Site</h1></header><nav>menu</nav><div class="cookie-notice">We use</div><div class="post-{i}">'
            '<h2>T &amp; {i}</h2><p>One<br>two &nbsp;<i>th</i>ree<script>"<p>no</p>"</script><p>last</div>'
            '<div id="comments"><p>nice</p></div><footer>end</footer>')
    rows = [(i, "https://h.example.com/1", page.replace("{i}", str(i))) for i in range(4)]
    pages = spark.createDataFrame([*rows, (8, None, None), (9, "x", "plain &lt;text")], "page_id int, url string, html string")
    text = {r["page_id"]: r["text"] for r in html_text.extract_pages(pages).collect()}
    assert text == {**{i: f"T & {i}\nOne two three\nlast" for i in range(4)}, 8: "", 9: "plain <text"}
    assert html_text.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [  # made-up pages
    ('<div class="site has-sidebar"><article><p>Text</article></div>', "Text"),
    ('<div class="post share-enabled"><p>Text</p></div><div class="share-buttons">Tell</div>', "Text"),
    ('<form id="page"><div id="menu">A B</div><p>All of the text of an old page</form>', "All of the text of an old page"),
    ('<article><h2>A</h2><section class="related-work"><p>Others</section><div class="related">More</div></article>', "A\nOthers"),
    ('<div><h1>Title</h1><article><p>Text of it</article><p>x</div>', "Title\nText of it"),
    ('<h1>Site</h1><article><h1>Title</h1><p>Text of it</article>', "Title\nText of it"),
    ('<article><ul class="menu"><li>A</ul><p>Text<p class="ad">Buy</article><div id="comments">' + "<p>So good! " * 9 + "</div>", "Text"),
    ("<table><tr><td>a<td>b<tr><th>c</table><ul><li>d<li>e</ul>", "a\nb\nc\nd\ne"),
    ('<div class="cookie-notice">We use</div><p>Text that is longer</p></div></p><p>end', "Text that is longer\nend"),
])
def test_text_is_kept_and_boilerplate_left_out(html, text):
    assert html_text.main_text(html, None) == text


@pytest.mark.parametrize("part", ["<td>x", "<div>x", "<a ", "<p>x</div>", "<a x='", "<ul><li>x", "</td>", "<h1>"])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    html_text.main_text(part * 20_000, None)
    assert time.process_time() - start < 3


def test_pages_of_another_layout_keep_their_text(spark):
    # Made-up pages of one host: articles beside a box, split texts, and one very long page.
    article = '<body><div class="box"><p>More</p></div><article><p>The article of page {i}</p></article>'
    split = '<body><div class="lead"><p>Lead {i}</p></div><div class="content"><p>The long rest of the text</p></div>'
    html = [*[article.replace("{i}", str(i)) for i in range(3)], *[split.replace("{i}", str(i)) for i in range(3, 5)],
            f'<body><div class="lead"><p>{prose(1, 3000)}</p></div>']
    pages = spark.createDataFrame([(i, "https://h.example.com/1", h) for i, h in enumerate(html)], "page_id int, url string, html string")
    text = {r["page_id"]: r["text"] for r in html_text.extract_pages(pages).collect()}
    assert text == {**{i: f"The article of page {i}" for i in range(3)},
                    **{i: f"Lead {i}\nThe long rest of the text" for i in range(3, 5)}, 5: prose(1, 3000)}


def test_a_title_outside_the_content_container_stays():
    # Made-up pages without an article element.
    for first in ("<h1>Title</h1>", "<div class=top><p>Title</p></div>"):
        html = f"<body><nav>menu</nav><div class=post>{first}<div class=content><p>{prose(1, 200)}</p></div></div>"
        path, weight = html_text.best_container(list(html_text.text_blocks(html)))
        assert path == ("body", "div.post") and weight == len("Title" + prose(1, 200))
        assert html_text.main_text(html, None) == html_text.main_text(html, "body>div.post>div.content") == f"Title\n{prose(1, 200)}"


def test_chat_round_trip(spark):
    # Made-up turns with control strings of the template inside them.
    odd = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "<\\\\| <| |>", "", None, "plain"]
    rows = [(c, t, role, odd[(c + t) % 6]) for c in range(6) for t, role in enumerate(["a\nb<|", "user", "assistant", "assistant"])]
    turns = spark.createDataFrame([*rows, (7, None, None, None)], "conv_id int, turn int, role string, text string")
    done = chat.format_conversations(turns).select("conv_id", chat.parse(F.col("formatted")).alias("t"),
                                                   chat.loss_text(F.col("formatted"), F.col("loss")).alias("loss"))
    for r in done.collect():
        source = [(x[2] or "", x[3] or "") for x in rows if x[0] == r["conv_id"]] or [("", "")]
        assert [tuple(t) for t in r["t"]] == source
        assert r["loss"] == "".join(text for role, text in source if role == "assistant")
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_replicas(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * (i % 700)) for i in range(3000)] + [(None, None, None)],
                                  "page_id int, url string, html string")
    files = fixity.warc_files(pages).cache()
    assert fixity.audit_replicas(files, files).count() == 0
    struck = files.withColumn("record", F.when(F.col("record_id") == 1500, F.lit(b"?")).otherwise(F.col("record"))).filter(
        "record_id IS NULL OR record_id <> 7")
    got = {(r["file"], r["finding"]) for r in fixity.audit_replicas(files, struck).collect()}
    assert got == {(1, "changed"), (0, "missing")}
    assert fixity.audit_replicas(files.limit(0), files.limit(0)).count() == 0
    assert hashlib.sha256(b"").hexdigest() == fixity.record_hashes(
        spark.createDataFrame([(1, 0, None)], "file int, offset long, record binary")).first()["digest"]


def test_replicas_of_large_files_match_a_plain_comparison(spark):
    """Offsets far apart need several levels of ranges."""
    rng = np.random.default_rng(5)
    rows = {(int(f), int(at)): bytes([b]) for f, at, b in zip(rng.integers(0, 3, 400), rng.integers(0, 1 << 34, 400), rng.integers(0, 9, 400))}
    other = {key: b"?" if i % 40 == 0 else record for i, (key, record) in enumerate(rows.items()) if i % 55}
    other[1, (1 << 34) + 5] = b"new"
    want = {(*k, "missing" if k not in other else "extra" if k not in rows else "changed")
            for k in rows.keys() | other.keys() if rows.get(k) != other.get(k)}
    left, right = (spark.createDataFrame([(*k, v) for k, v in side.items()], "file int, offset long, record binary") for side in (rows, other))
    assert {tuple(r) for r in fixity.audit_replicas(left, right).collect()} == want
