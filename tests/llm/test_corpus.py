"""Quality, shards, pages, URLs and the pipeline on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from reelstats.llm.html_text import extract_main_text
from reelstats.llm.quality import _discounts, fit_quality_model, with_quality
from reelstats.llm.sharding import interleaved_shards
from reelstats.llm.url_reputation import UrlRule, judge_urls


def test_quality_tells_held_out_sentences_from_noise(spark):
    draw = random.Random(1)
    vocabulary = "the river runs past old stone houses and quiet gardens where people meet to talk about rain".split()
    good = [" ".join(draw.choices(vocabulary, k=60)) for _ in range(400)]
    noise = ["".join(draw.choices("#%&XQZ09 ", k=300)) for _ in range(100)]
    rows = [(i, t, "en") for i, t in enumerate(good + noise)] + [(900, None, "en"), (901, "", None), (902, good[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("sums", F.lit(7))
    trusted = spark.range(200).select(F.col("id").alias("doc_id"))
    one, several = (fit_quality_model(docs, trusted, shard_rows=n) for n in (1 << 20, 300))
    assert len(one.shards) == 1 < len(several.shards)
    scores = []
    for model in (one, several):
        found = {r.doc_id: r for r in with_quality(docs, model).collect()}
        assert len(found) == len(rows) and {r.sums for r in found.values()} == {7}
        assert sum(found[i].accepted for i in range(200, 400)) >= 195
        assert not any(found[i].accepted for i in range(400, 500))
        assert found[900].accepted and found[901].accepted and found[902].accepted
        scores.append([found[i].perplexity for i in range(500)])
    assert max(abs(a - b) / a for a, b in zip(*scores)) < 1e-5


def test_perplexity_equals_a_plain_kneser_ney_model(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices("aab cé", k=draw.randrange(1, 60))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    learnt = {r[0] for r in docs.where("pmod(xxhash64(doc_id), 4) > 0").select("doc_id").collect()}

    padded = [b"\n" * 4 + t.encode() for t in texts]
    counts = {5: Counter(t[k : k + 5] for i, t in enumerate(padded) if i in learnt for k in range(len(t) - 4))}
    for n in (4, 3, 2, 1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    taken, total, free = {}, Counter(), Counter()
    for n, seen in counts.items():
        sizes = Counter(seen.values())
        taken[n] = _discounts(*(sizes[k] for k in (1, 2, 3, 4)))
        for gram, count in seen.items():
            total[n, gram[:-1]] += count
            free[n, gram[:-1]] += taken[n][min(count, 3)]

    def p(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        n, context = len(gram), gram[:-1]
        if not total[n, context]:
            return p(gram[1:])
        count = counts[n][gram]
        return (count - taken[n][min(count, 3)] + free[n, context] * p(gram[1:])) / total[n, context]

    want = [math.exp(-sum(math.log(p(t[k : k + 5])) for k in range(len(t) - 4)) / (len(t) - 4)) for t in padded]
    for shard_rows in (1 << 20, 50):
        model = fit_quality_model(docs, docs.select("doc_id"), shard_rows=shard_rows, prior_bytes=0)
        found = dict(with_quality(docs, model).select("doc_id", "perplexity").collect())
        assert max(abs(found[i] / w - 1) for i, w in enumerate(want)) < 1e-5


def test_quality_finds_a_few_bad_words_and_repetition_in_long_texts(spark):
    draw = random.Random(2)
    vocabulary = "the river runs past old stone houses and quiet gardens where people meet to talk about rain".split()
    often = [8] + [1] * (len(vocabulary) - 1)
    good = [" ".join(draw.choices(vocabulary, often, k=600)) for _ in range(300)]
    insulted = [t[:1500] + " you zjoxqk fzwub " + t[1500:] for t in good[200:250]]  # invented insults
    repeating = [t[:1500] + " the" * 60 + t[1500:] for t in good[250:]]
    rows = [(i, t, "en") for i, t in enumerate(good + insulted + repeating)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.range(200).select(F.col("id").alias("doc_id"))
    for shard_rows in (1 << 20, 300):
        model = fit_quality_model(docs, trusted, shard_rows=shard_rows)
        accepted = {r.doc_id: r.accepted for r in with_quality(docs, model).collect()}
        assert sum(accepted[i] for i in range(200, 300)) >= 90
        assert not any(accepted[i] for i in range(300, 400))


def test_quality_limits_of_a_language_with_a_small_share_of_texts(spark):
    few = F.col("doc_id") < 200
    docs = spark.range(180_000).withColumnRenamed("id", "doc_id").select(
        "doc_id",
        F.when(few, F.md5(F.col("doc_id").cast("string"))).otherwise("rain on old stone houses").alias("text"),
        F.when(few, "de").otherwise("en").alias("lang"),
    )
    model = fit_quality_model(docs, docs.select("doc_id"))
    new = spark.range(1000, 1100).select(F.md5(F.col("id").cast("string")).alias("text"), F.explode(F.array(F.lit("de"), F.lit("xx"))).alias("lang"))
    accepted = Counter(r.lang for r in with_quality(new, model).where("accepted").collect())
    assert accepted["de"] >= 90 and accepted["xx"] == 0


def test_quality_without_trusted_texts_accepts_everything(spark):
    docs = spark.createDataFrame([(1, "abc", "en")], "doc_id long, text string, lang string")
    assert with_quality(docs, fit_quality_model(docs, docs.select("doc_id").limit(0))).first().accepted


def test_shards_are_even_gapless_and_mixed(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", "x") for i in range(1003)] + [(None, None, "x")] * 3
    df = spark.createDataFrame(rows, "id long, source string, slot string")
    got = interleaved_shards(df, "id", "source", 7).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for k in sizes:
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sizes[k]))
    mixed, totals = Counter((r.shard, r.source) for r in got), Counter(r.source for r in got)
    assert all(abs(mixed[k, s] - n / 7) < 2 for s, n in totals.items() for k in sizes)
    assert interleaved_shards(df.limit(0), "id", "source", 7).count() == 0


def test_main_text_of_pages(spark):
    def page(i, extra=""):
        return (f'<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li>Home</li></ul></nav>'
                f'<div class="box">Read our other stories</div><article><h1>Story {i}</h1><p>Same&nbsp;first &amp; line<br>here.'
                f'<p>Own words {i}.</p>{extra}<div>Follow us</div></article><div class="comments"><p>First!</p></div>'
                f"<footer>&copy; site</footer></body></html>")

    rows = [(i, "http://a.example/x", page(i)) for i in range(30)]
    rows += [(100, "http://b.example/", page(100, "<div>Only here</div>")), (101, None, None), (102, "", ""),
             (103, "http://a.example/", "<p>cut <b>off</b> &am<di"), (104, "x", "<main><p>m</main><p>n")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(df).collect()}
    for i in range(30):
        assert got[i] == f"Story {i}\nSame first & line here.\nOwn words {i}."
    assert got[100].endswith("Own words 100.\nOnly here\nFollow us")  # no template known for this host
    assert [got[i] for i in (101, 102, 103, 104)] == ["", "", "cut off &am", "m"]


def test_main_text_of_pages_without_article_elements(spark):
    menu = "<div><a>Start page</a> <a>All our stories</a> <a>Write to us</a></div>"
    copied = "<div><p>The old bridge was closed on Monday.</p><p>Nobody knows yet when it will open again.</p></div>"
    rows = [(i, "http://a.example/x", f"<body>{menu}<div><h2>Summary</h2><p>Words {i}.</p></div></body>") for i in range(20)]
    rows += [(i, "http://a.example/x", f"<body>{menu}<div><p>Only {i}.</p></div></body>") for i in range(20, 50)]
    rows += [(i, "http://a.example/x", f"<body>{menu}<h1>Day {i}</h1>{copied}</body>") for i in range(50, 62)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(df).collect()}
    assert all(got[i] == f"Summary\nWords {i}." for i in range(20))
    assert all(got[i] == f"Only {i}." for i in range(20, 50))
    bridge = "The old bridge was closed on Monday.\nNobody knows yet when it will open again."
    assert all(got[i] == f"Day {i}\n{bridge}" for i in range(50, 62))


def test_main_text_keeps_what_near_copies_of_an_article_share(spark):
    body = "<div><p>The old bridge was closed on Monday.</p></div><section>Nobody knows yet when it will open again.</section>"
    rows = [(i, "http://a.example/x", f"<article><h1>Day {i}</h1>{body}</article>") for i in range(10)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in extract_main_text(df).collect():
        assert r.main_text == f"Day {r.page_id}\nThe old bridge was closed on Monday.\nNobody knows yet when it will open again."


LAYOUTS = [
    '<div class="content-sidebar-wrap"><article>{}</article></div>',
    '<div class="layout no-sidebar"><article>{}</article></div>',
    '<div class="post has-comments"><article>{}</article></div>',
    '<article class="post no-sidebar">{}</article>',
    '<div class="no-sidebar"><div>{}</div></div>',
    '<main class="has-comments">{}</main>',
    '<div class="no-sidebar"><article>{}</article></div><div class="related"><article>More</article></div>',
    '<article>{}<span class="share">Send it</span></article>',
    '<article><span class="share">Send it</span>{}</article>',
]


def test_main_text_survives_the_names_of_layouts(spark):
    text = "<p>The old bridge was closed on Monday.</p>"
    rows = [(i, f"http://{i}.example/", layout.format(text)) for i, layout in enumerate(LAYOUTS)]
    lists = "".join(f'<article class="has-comments"><p>Entry {i} of the list</p></article>' for i in range(9))
    rows.append((100, "http://list.example/", lists))
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(len(LAYOUTS))] == ["The old bridge was closed on Monday."] * len(LAYOUTS)
    assert got[100].count("\n") == 8


def test_template_inside_articles_is_found_by_counting(spark):
    """A menu and a notice without telling names stand inside the articles, at places that change."""
    draw = random.Random(3)
    menu = "<ul><li>Start page</li><li>All our stories</li></ul>"
    notice = "<section><p>We changed our terms.</p></section>"
    rows, blocks = [], {}
    for i in range(40):
        own = [f"<div><p>Paragraph {i} {k} about the bridge, the river and the town.</p></div>" for k in range(3)]
        once = ["<div><p>Shared by few.</p></div>"] if i < 9 else []
        blocks[i] = draw.sample([menu, notice, *own, *once], 5 + len(once))
        rows.append((i, "http://a.example/x", f"<article>{''.join(blocks[i])}</article>", "x", i))
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string, _host int")

    counts = Counter(block for page in blocks.values() for block in page)
    for least in (10, 5, 1000):
        found = extract_main_text(df, min_articles=least)
        assert found.columns == [*df.columns, "main_text"]
        for r in found.collect():
            kept = [b for b in blocks[r.page_id] if counts[b] < least]
            words = re.sub(r"(<[^>]*>)+", "\n", "".join(kept)).strip()
            assert r.main_text == words and (r.host, r._host) == ("x", r.page_id)


def test_main_text_of_a_very_long_page(spark):
    body = "".join(f'<p class="share">x</p><p>Line {i}</p>' for i in range(60_000))
    df = spark.createDataFrame([("http://a.example/", f"<article>{body}</article>")] * 2, "url string, html string")
    assert [r.main_text for r in extract_main_text(df).collect()] == ["\n".join(f"Line {i}" for i in range(60_000))] * 2
    assert extract_main_text(df.limit(0)).count() == 0


def test_url_verdicts(spark):
    rules = [UrlRule("org", "/", "allow"), UrlRule("bad.org", "/x/", "block")]
    rows = [(i, f"http://spam.example.com/{i}") for i in range(60)] + [(i, f"http://Fine.example.net/{i}?q#f") for i in range(60, 120)]
    rows += [(200, "https://a.bad.org/x/1"), (201, "https://notbad.org/x/1"), (202, None), (203, "no scheme"), (204, "http://bad.org")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "page_id long, good int")
    got = {r.page_id: r for r in judge_urls(pages, outcomes, rules).collect()}
    assert len(got) == len(rows)
    assert {got[i].verdict for i in range(60)} == {"block"} and {got[i].verdict for i in range(60, 120)} == {"allow"}
    assert (got[70].host, got[70].path) == ("fine.example.net", "/70")
    assert [(got[i].rule, got[i].verdict) for i in (200, 201)] == [("bad.org/x/", "block"), ("org/", "allow")]
    assert [(got[i].host, got[i].path, got[i].rule) for i in (202, 203, 204)] == [("", "", None), ("", "", None), ("bad.org", "", None)]


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    done = corpus_pipeline.encode(spark, docs, data_dir)
    assert done.count() == before and done.where("not decodes").count() == 0


def test_repeated_passages_stay_in_their_first_holder_only(spark, sf0001):
    """After the stage no two documents share 13 words in a row, and no 13 words are lost that one had."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, sf0001)

    def runs(rows):
        found = {}
        for r in rows:
            words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
            for i in range(len(words) - 12):
                found.setdefault(tuple(words[i : i + 13]), set()).add(r.doc_id)
        return found

    before, after = runs(docs.collect()), runs(left.collect())
    repeated = {run for run, holders in before.items() if len(holders) > 1}
    assert repeated and not any(len(holders) > 1 for holders in after.values())
    whole = {r.doc_id for r in docs.join(left.select("doc_id", F.col("text").alias("kept")), "doc_id").where("text = kept").collect()}
    firsts = {run for run in repeated if min(before[run]) in whole}
    assert firsts and all(after[run] == {min(before[run])} for run in firsts)
