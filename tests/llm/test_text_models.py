import math
import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest

from textsift.llm.html_text import extract_pages, main_text
from textsift.llm.licenses import TEXTS, default_licenses, scan_licenses
from textsift.llm.pitman_yor import HOT, Group, Vocabulary, sample_parents, score_texts, seat_groups
from textsift.llm.quality import WordPairs, judge_documents
from textsift.llm.queries import toxic_documents
from textsift.llm.decontamination import benchmark_leaks, plain_words, shared_words, without_leaks


def sentence(rng, n, stems=("ka", "lo", "mi", "ten", "ra", "su")):
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_main_text_keeps_article_only():
    # Made-up page with the usual surroundings of an article.
    body = "Long paragraph of the article &amp; more. " * 5
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
    <header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <div id=wrap><div class="post"><h1>Head\n line</h1><p>{body}<p>Short.<br>Next <b>one</b></p><script>x("</p>")</script>
    <div class="ad">Buy</div><ul><li>first<li>second</ul><p>{body}</p></div></div>
    <section id="comments"><p>{body}</p></section><form><p>Name</p></form><footer>&copy; us</footer></body></html>"""
    text = " ".join(body.replace("&amp;", "&").split())
    assert main_text(page) == "\n".join(["Head line", text, "Short. Next one", "first", "second", text])
    assert main_text("") == main_text("<nav>menu</nav>") == ""
    assert main_text("just text & no tags") == "just text & no tags"


def test_main_text_keeps_all_sections_and_wrapped_articles():
    # Made-up pages without an article element, or with a wrapper named after the sidebar in it.
    long, short = "A long paragraph of the first section. " * 20, "The second section is much shorter. " * 6
    linked = f"<p><a href=/x>{short}</a></p>"
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
    sections = f"<section><p>{long}</p></section><section><p>{short}</p>{linked}</section><section><p>{short}</p></section>"
    text = "\n".join([long.strip(), *[short.strip()] * 3])
    assert main_text(f"<body>{menu}<div>{sections}</div></body>") == text
    for name in ("layout-with-sidebar", "content-sidebar-right"):
        side = f"<div class=sidebar><p>{short}</p></div>"
        assert main_text(f"<body><div class={name}><div>{sections}</div>{side}</div></body>") == text
        assert main_text(f"<body><div class={name}><main>{sections}</main>{side}</div></body>") == text
        assert main_text(f"<body><div class={name}><article>{sections}</article>{side}</div><p>End</p></body>") == text
    # Comments longer than the article stay out.
    assert main_text(f"<body><div><h1>Title</h1><p>{short}</p></div><div id=comments><p>{long}</p></div></body>") == f"Title\n{short.strip()}"


def test_main_text_inside_forms_and_beside_inline_adverts():
    # Made-up pages: one form around everything, ids with ordinary words, adverts within a line, and deep nesting.
    long = "A long paragraph about terms of notice and searching. " * 6
    text = long.strip()
    article = f"<h1>Title</h1><p>{long}</p><p>{long}</p>"
    assert main_text(f"<body><form><nav>Menu</nav><div>{article}</div><p><input><button>Go</button></p></form></body>") == f"Title\n{text}\n{text}"
    assert main_text(f"<body><div>{article}</div><form><p>Your name</p></form></body>") == f"Title\n{text}\n{text}"
    assert main_text("<body><form><p>User name</p><p>Password</p></form></body>") == ""
    named = f'<article><h2 id="notice-periods">Notice periods</h2><div id="search-algorithms"><p>{long}</p></div><div class="site-nav">Menu</div></article>'
    assert main_text(named) == f"Notice periods\n{text}"
    advert = '<span class="ad"><span>Buy</span> this now</span><i hidden><i>x</i> y</i>'
    assert main_text(f"<article><p>{long}{advert} More.</p></article>") == f"{text} More."
    n = 2000
    assert main_text("<body>" + "<div class=ad>" * n + "</div>" * n + "<div>" * n + f"<p>{long}</p>" * n) == "\n".join([text] * n)


def test_every_page_is_answered(spark):
    rows = [(1, "u", None, 5), (1, None, "<p>a é</p>", 5), (None, "u", "", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    assert sorted(map(str, extract_pages(pages).collect())) == sorted(
        ["Row(page_id=1, url='u', text='', n_chars=0)", "Row(page_id=1, url=None, text='a é', n_chars=3)", "Row(page_id=None, url='u', text='', n_chars=0)"]
    )


def test_licenses_survive_harmless_changes(spark, documents):
    mit = TEXTS[0][1]
    changed = "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace(",", " ,")
    pairs = [(1, changed), (2, mit + " Except on Mondays."), (3, "Words.\nThis work is licensed under the GNU General Public License, version 3."), (4, None), (5, "Licensed under CC BY-NC 4.0.\nReleased under the MIT Licence\nx"), (6, "")]
    rows = {r["doc_id"]: (r["license"], r["notices"]) for r in scan_licenses(documents(pairs), default_licenses(spark)).collect()}
    assert rows == {1: ("MIT", []), 2: (None, []), 3: (None, ["GPL-3.0"]), 4: (None, []), 5: (None, ["CC-BY-NC-4.0", "MIT"]), 6: (None, [])}


@pytest.mark.parametrize("line", ["Copyright (c) 2020 Somebody", "(c) 2020 Somebody", "© Somebody", "Copyright 2020, Somebody. All rights reserved."])
def test_licenses_are_known_at_any_line_width(spark, documents, line):
    known = [(licence, text) for licence, text in TEXTS if len(text) > 200]
    pairs, expected = [], {}
    for licence, text in known:
        for width in (61, 72, 81):
            expected[len(pairs)] = licence
            pairs.append((len(pairs), f"{line}\n\n" + "\n".join(textwrap.fill(part, width) for part in text.split("\n"))))
    assert {r["doc_id"]: r["license"] for r in scan_licenses(documents(pairs), default_licenses(spark)).collect()} == expected


def test_word_model_is_a_distribution_and_prefers_seen_order():
    rng = random.Random(1)
    text = [word for _ in range(2000) for word in rng.choice([[b"of", b"the", b"x%d" % rng.randrange(900)], [b"and", b"so"]])]
    empty = WordPairs([b"and", b"of", b"so", b"the"], np.empty(0, np.int64), np.empty(0, np.int64))
    model = WordPairs(sorted(empty.unit), *empty.count([text]))
    contexts = np.append(np.unique(model.codes // model.units), 0)  # the last one is unseen
    chances = model.probability(contexts[:, None] * model.units + np.arange(model.units))
    assert np.allclose(chances.sum(axis=1), 1)
    perplexity, spelling = model.surprise([[b"of", b"the"] * 50, [b"the", b"of"] * 50, [b"zzz"] * 100, []])
    assert perplexity[0] < perplexity[1] < perplexity[2]
    assert perplexity[3] == model.units == 517
    assert np.isnan(spelling).tolist() == [True, True, False, True]


def test_word_model_counts_every_word_and_byte():
    rng = random.Random(12)
    texts = [[rng.choice([b"the", b"a", b"of", b"cat", b"\xc3\xa9t\xc3\xa9", b"catalogue"]) for _ in range(rng.randint(0, 9))] for _ in range(50)]
    model = WordPairs([b"of", b"the"], np.empty(0, np.int64), np.empty(0, np.int64))
    expected = Counter()
    for words in texts:
        context = 512
        for word in words:
            units = [model.unit[word]] if word in model.unit else [*word[:-1], word[-1] + 256]
            for i, unit in enumerate(units):
                expected[context * model.units + unit] += 1
                context = unit if i == 0 or i == len(units) - 1 else model.units + 256 * word[i - 1] + word[i]
    assert dict(zip(*(part.tolist() for part in model.count(texts)))) == expected


def test_rare_words_are_told_apart(documents):
    rng = random.Random(11)
    # Made-up texts that differ only in how their rare words are spelled.
    text = lambda rare: " ".join(f"{rng.choice(['the', 'of', 'and'])} {rare()}" for _ in range(60))
    noise = lambda: "".join(rng.choice("qxzjvwkpyfg") for _ in range(9))
    pairs = [(i, text(lambda: sentence(rng, 1) + sentence(rng, 1) + sentence(rng, 1))) for i in range(200)] + [(500 + i, text(noise)) for i in range(3)]
    rows = judge_documents(documents(pairs)).collect()
    assert not any(r["base_failed"] for r in rows)
    assert all(r["kept"] == (r["doc_id"] < 500) for r in rows)


def test_bad_documents_are_rejected(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_documents(docs).filter("NOT base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    n = {(r["quality"], r["kept"]): r["count"] for r in judged}
    assert n[0, False] >= 0.9 * (n[0, False] + n[0, True])
    assert n[1, False] <= 0.01 * (n[1, False] + n[1, True])


def test_quality_measures_and_verdict(documents):
    rng = random.Random(2)
    good = [(i, sentence(rng, 120)) for i in range(60)]
    noise = " ".join("".join(rng.choice("qxzjvwkpyfg#%") for _ in range(6)) for _ in range(120))
    odd = [(100, None), (101, "few words"), (102, "a b c d e " * 20), (103, noise), (104, "x y\nx y\n \n \n# é|\x85z\n")]
    rows = {r["doc_id"]: r for r in judge_documents(documents(good + odd)).collect()}
    assert all(rows[i]["kept"] for i, _ in good)
    assert not any(rows[i]["kept"] for i, _ in odd) and not rows[103]["base_failed"]
    r = rows[104]
    assert [r[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [6, 9, 2, 1, 0]
    assert rows[102]["n_repeat_words"] == 100 and rows[100]["n_words"] == 0


def test_documents_alone_or_beside_many_copies_are_kept(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 120), f"l{i}") for i in range(20)]  # each alone in its language
    rows += [(100 + i, sentence(rng, 120), "many") for i in range(20)] + [(200 + i, rows[0][1], "many") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    assert all(r["kept"] for r in judge_documents(docs).collect() if r["doc_id"] < 200)
    assert judge_documents(docs.limit(0)).count() == 0


def test_language_model_scores(documents):
    rng = random.Random(3)
    tongues = [[f"{sentence(rng, 1)}{k}" for _ in range(20)] for k in range(4)]  # a text keeps to one tongue
    pairs = [(i, " ".join(rng.choice(tongues[i % 4]) if rng.random() < 0.9 else sentence(rng, 1) for _ in range(60))) for i in range(80)]
    pairs += [(90, None), (91, "Entirely unheard of"), (None, "ka lo"), (3, "ka")]
    docs = documents(pairs).selectExpr("*", "coalesce(doc_id % 5 <> 1, true) as seen")
    rows = sorted(map(tuple, score_texts(docs, "seen").collect()), key=str)
    tokens = [(i, [*(t or "").lower().split(), None]) for i, t in pairs]
    counts = Counter(w for i, ws in tokens if i is None or i % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    base = lambda ws: sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws)
    expected = sorted(((i, len(ws), sum(counts[w] > 0 for w in ws), n, base(ws)) for i, ws in tokens), key=str)
    assert [r[:4] for r in rows] == [e[:4] for e in expected]
    assert all(math.isclose(r[4], e[4], rel_tol=1e-9) for r, e in zip(rows, expected))
    held = [r for r in rows if r[0] is not None and r[0] % 5 == 1 and r[0] < 90]
    assert sum(r[5] for r in held) > sum(r[4] for r in held)
    assert all(r[5] == r[4] == 0 for r in score_texts(docs.withColumn("seen", docs["doc_id"] < 0), "seen").collect())


def test_words_after_each_context_share_all_probability(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(3 * HOT)]
    texts = [" ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(200)) for _ in range(100)]
    counts = Counter(w.encode() for t in texts for w in t.split()) + Counter({b"\n": len(texts)})
    frequent = counts.most_common(2 * HOT)
    vocabulary = Vocabulary(*map(list, zip(*frequent)))
    customers = np.append(len(texts), vocabulary.counts[1 : HOT + 1]).astype(float)
    customers[vocabulary.places[b"\n"]] = 0
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "text_key long, text string, in_training boolean")
    groups = seat_groups(docs, vocabulary, 3).cache()
    others = len(counts) - len(frequent) + 1
    sweep, before, parent = sample_parents(groups, len(frequent), others, customers)[-1]
    assert math.isclose(parent.chance[0] * others + parent.chance[1:].sum(), 1)
    seen, spare = Counter(), {}
    for row in groups.collect():
        group = Group(row["pairs"])
        taken = group.sit(before, sweep)
        share = parent.fallback(group.inside(parent.hot_tables, taken), group.inside(parent.hot_customers, group.counts))
        spare |= dict(zip(group.ids.tolist(), share.tolist()))
        for context, p in zip(group.context.tolist(), group.chances(taken, parent) - share[group.restaurant] * parent.chance[group.dish]):
            seen[context] += p
    assert len(spare) == len(counts)  # every word and the start of a text, but not the end
    assert all(math.isclose(seen[context] + spare[context], 1) for context in spare)


def test_language_model_knows_which_word_came_before(documents):
    rng = random.Random(10)
    # Pairs that always stand together, of more words than the model treats as hot.
    pairs = [(f"a{k}", f"b{k}") for k in range(HOT)]
    texts = [(i, " ".join(" ".join(rng.choice(pairs)) for _ in range(100))) for i in range(100)]
    texts += [(1000 + k, " ".join(pairs[k])) for k in range(HOT)] + [(5000 + k, f"a{k} b{(k + 1) % HOT}") for k in range(HOT)] + [(1000, "a0 b0")]
    rows = score_texts(documents(texts).selectExpr("*", "doc_id < 1000 as seen"), "seen").collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert len(rows) == len(texts) and len({r["score"] for r in rows if r["doc_id"] == 1000}) == 1
    assert sum(score[1000 + k] > score[5000 + (k - 1) % HOT] + 1 for k in range(HOT)) > 0.9 * HOT


def test_toxic_texts_are_found_in_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxic_documents(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 and 0 <= r["score"] <= 1 for r in rows)
    # Some texts are labelled toxic without a toxic word in them.
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in rows) >= 0.9 * len(rows)


def test_shared_words_is_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        chosen = shared_words(a, b)
        rest = iter(b)
        assert chosen.bit_count() == best[-1][-1]
        assert all(a[i] in rest for i in range(len(a)) if chosen >> i & 1)


def test_reworded_benchmark_items_are_found(spark, documents):
    rng = random.Random(5)
    items = [(i, sentence(rng, rng.randint(15, 50))) for i in range(40)]
    benchmark = spark.createDataFrame(items + [(98, None), (99, "")], "item_id long, text string")
    pairs, expected = [], set()
    for i in range(120):
        text = sentence(rng, rng.randint(40, 200))
        if i % 3 == 0:
            item, words = rng.choice([(k, t.split()) for k, t in items])
            words = [w for w in words]
            if i % 2:  # one word in eight replaced
                for at in range(3, len(words), 8):
                    words[at] = "changed"
            text += " " + " ".join(words).upper() + ", " + sentence(rng, 30)
            expected.add((i, item))
        elif i % 3 == 1:  # a short quotation is no leak
            text += " " + " ".join(rng.choice(items)[1].split()[:6])
        pairs.append((i, text))
    docs = documents(pairs + [(500, None), (501, "")])
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == expected
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in pairs} - {i for i, _ in expected} | {500, 501}
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0 == benchmark_leaks(docs.limit(0), benchmark).count()


def test_a_leak_takes_no_other_row_along(spark, documents):
    rng = random.Random(6)
    item = sentence(rng, 30)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = [sentence(rng, 60) for _ in range(4)]
    pairs = [(None, item), (None, clean[0]), (None, clean[1]), (3, item + " more"), (3, clean[2]), (4, clean[3])]
    kept = without_leaks(documents(pairs), benchmark).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted((str(i), t) for i, t in pairs if item not in t)


def test_short_repeated_and_templated_items_are_found(spark, documents):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    some = lambda n: " ".join(rng.sample(words, n))
    items = [(i, some(5 + i % 8)) for i in range(60)]
    items += [(100 + i, "which of these is the largest of them all") for i in range(5)]
    items += [(200 + i, f"the sum of {a} and {b} is") for i, (a, b) in enumerate((a, b) for a in ("one", "two", "six") for b in ("ten", "four", "five"))]
    items += [(300 + i, some(40)) for i in range(20)]  # makes the words around the short items benchmark words too
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([(i, f"{some(20 + i % 9)} {text} {some(25)}") for i, text in items])
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect() if r["shared"] == 1}
    same = {(i, j) for i, a in items for j, b in items if a == b}
    assert same <= found
    assert all(i == j or (i, j) in same for i, j in found)
    alike = spark.createDataFrame([(1, "a b c"), (2, "b c a"), (3, "c a b")], "item_id long, text string")
    assert {r["item_id"] for r in benchmark_leaks(documents([(1, "x c a b y")]), alike).collect() if r["shared"] == 1} == {3}


def test_reworded_short_items_are_found(spark, documents):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(400)]
    items = [(i, rng.sample(words, 6 + i % 8)) for i in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    reworded = [(i, " ".join([*rng.sample(words, 20 + i % 9), *item[:2], "changed", *item[3:], *rng.sample(words, 25)])) for i, item in items]
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(documents(reworded), benchmark).collect()}
    assert len(found & {(i, i) for i, _ in items}) >= 57
