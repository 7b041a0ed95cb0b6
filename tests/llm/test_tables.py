"""Operators on vectors, URLs, pages, archives and shards against brute force or a round trip."""

import base64
import gzip
import hashlib
import random
import time

import numpy as np
from pyspark.sql import functions as F

from feedyard.llm import archives, main_text, nearest, sharding, url_rules


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 40)).astype(np.float32)
    vectors[100:400] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 40), (5040, [float("nan")] * 40), (5060, [None] * 40), (5080, [1.0]), (None, [1.0] * 40), rows[20]]
    got = nearest.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    exact = vectors.astype(float)
    right = 0
    assert set(found) == set(range(0, 3000, 20))
    for q, near in found.items():
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        right += len({i for i, _ in near} & set(order))
        assert all(abs(s - scores[i]) < 1e-9 for i, s in near) and len(near) == 20
    assert right >= 0.99 * 20 * len(found)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(none, F.col("vec_id") % 20 == 0).count() == 0


def test_vectors_with_one_id_are_all_searched(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.1]), (1, [0.9, 0.1]), (2, [0.7, 0.0]), (2, [0.7, 0.0])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(1, 1, 0.9), (2, 2, 0.7), (3, 2, 0.7), (4, 1, 0.5)]


def test_urls_get_the_longest_rule(spark):
    urls = {
        "https://example.org/es/1": ("example.org/es/", "block"),
        "https://www.Example.ORG/en/17?x#y": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://a.com/de/": ("com/de/", "block"),
        "http://a.com/fr/x": ("com/fr/", "allow"),
        "http://a.com?/de/": (None, "allow"),
        "http://org": (None, "allow"),
        "no scheme.com/de/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, rest string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    assert got == urls
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.filter(F.xxhash64("key") % 7 == 0)
    cascade = url_rules.build_cascade(listed, keys)
    assert len(cascade.levels) > 1
    wrong = keys.filter(cascade.contains(F.col("key")) != (F.xxhash64("key") % 7 == 0))
    assert wrong.count() == 0


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    article = "<h1>Title &amp; more</h1><p>First  paragraph\nwith <b>bold</b> words and more of them.<p>Short.<p>Last &eacute;nd of the text, long enough."
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/a'>Home</a></nav><div class='ad'>Buy this now, it is cheap</div>"
        f"<article>{article}<script>var x='</p>'</script></article><aside>Other stories</aside><div id=comments><p>I liked this a lot, thank you</div>"
        "<form>Sign up</form><footer>&copy; 2026</footer></body></html>"
    )
    expect = "Title & more\nFirst paragraph with bold words and more of them.\nShort.\nLast énd of the text, long enough."
    rows = [(page, expect), (page.replace("article>", "div>"), expect), (None, ""), ("", ""), ("<p>only", "only"), ("<div>" * 2000 + "deep", "deep")]
    got = main_text.with_main_text(spark.createDataFrame(rows, "html string, expect string")).collect()
    assert [r["text"] for r in got] == [r["expect"] for r in got]


def test_main_text_survives_names_and_forms_around_it():
    first, second = "The first paragraph is long enough to matter here.", "The second one goes on for about as long as that."
    text = f"<p>{first}</p><p>{second}</p>"
    rest = "<div class='sidebar'>Short aside</div>"
    pages = {
        "layout name": f"<body><div class='content with-sidebar'><div>{text}</div>{rest}</div></body>",
        "layout name around an article": f"<body><div class='has-sidebar'><article>{text}</article>{rest}</div>{'<p>More of the page.</p>' * 40}</body>",
        "layout name around main": f"<body><div id='no-comments'><main>{text}</main></div>{rest}</body>",
        "named paragraphs": "<body>" + "".join(f"<div class='elementor-widget-text'><p>{p}</p></div>" for p in (first, second, first, second)) + "</body>",
        "form around the page": f"<body><form action='/'><div>{text}</div>{rest}<select><option>1</select></form></body>",
        "open head before body": f"<html><head><title>t</title><meta charset=utf-8><body><div>{text}</div>{rest}</body></html>",
        "open head without body": f"<head><title>t</title><link rel=x href=y><div>{text}</div>{rest}",
        "open head before text": f"<head><title>t</title>\n{first}<br>{second}",
        "many comments": f"<body><div>{text}</div><div id=comments>{'<div class=comment><p>I liked this one.</p></div>' * 12}</div></body>",
    }
    expect = dict.fromkeys(pages, f"{first}\n{second}")
    expect["named paragraphs"] = "\n".join([first, second] * 2)
    expect["open head before text"] = f"{first} {second}"
    assert {k: main_text.main_text(p) for k, p in pages.items()} == expect


def test_main_text_of_short_articles():
    article = "<p>One short sentence.</p>"
    comments = f"<div id=comments>{'<div class=comment><p>I have a lot to say about this, and more.</p></div>' * 12}</div>"
    notice = "<div class='cookie-notice'><p>We use cookies for a great many things, all of them good for you.</p></div>"
    form = "<form><label>Your name and address and all that</label><p>By signing up you accept our terms.</p></form>"
    advert = "<div class='ad'><p>Buy one of these, or two, while they are still there to be bought.</p></div>"
    for rest in (comments, notice, form, advert):
        for page in (f"<article>{article}{rest}</article>", f"<article>{article}</article>{rest}", f"<div>{article}</div>{rest}", f"<main>{rest}{article}</main>"):
            assert main_text.main_text(f"<body>{page}</body>") == "One short sentence.", page
        assert main_text.main_text(f"<body>{rest}</body>") == "" or rest is form
    answers = "<ol class='comment-list'><li><article><p>A reader's answer, longer than the article.</p></article></ol>"
    assert main_text.main_text(f"<article>{article}</article>{answers}") == "One short sentence."
    assert main_text.main_text(f"<div><article>{article}</article><article><p>Another one.</article></div>{advert}") == "One short sentence.\nAnother one."


def test_time_grows_with_depth_not_its_square():
    def seconds(depth):
        page = "<p><button>" + "<div><i>" * depth + "text" + "</b></i></div>" * depth
        begin = time.process_time()
        assert main_text.main_text("<p>" + page) in ("text", "")
        return time.process_time() - begin

    seconds(500)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)


def arc(version: int, records: list[tuple[str, int | None, bytes]]) -> bytes:
    fields = "URL IP-address Archive-date Content-type " + ("" if version == 1 else "Result-code Checksum Location Offset Filename ") + "Archive-length"
    intro = f"{version} 0 test\n{fields}\n".encode()
    out = [f"filedesc://x.arc 0.0.0.0 20260102030405 text/plain {len(intro)}\n".encode() + intro]
    for url, number, payload in records:
        head = b"HTTP/1.1 200 OK\r\n" + (b"" if number is None else f"{archives.NUMBER_HEADER}: {number}\r\n".encode())
        body = head + f"Content-Length: {len(payload)}\r\n\r\n".encode() + payload
        middle = "" if version == 1 else "200 - - 7 x.arc "
        out.append(f"{url} 192.0.2.1 20260102030405 text/html {middle}{len(body)}\n".encode() + body)
    return b"\n".join(out) + b"\n"


def test_archives_survive_conversion(spark, scratch_dir):
    rng = random.Random(1)
    payloads = [b"", b"a", "é\r\n\r\nWARC/1.1\r\n".encode(), bytes(rng.randrange(256) for _ in range(5000)), b"x" * 300_000]
    records = [(f"http://e.example/{i} b", i if i % 9 else None, payloads[i % 5]) for i in range(1, 60)]
    files = [("one.arc", arc(1, records[:20])), ("two.arc.gz", gzip.compress(arc(2, records[20:]))), ("bad.arc", b"no archive"), ("none.arc", None)]
    # an archive that was delivered twice, and a payload of records without numbers only
    files += [files[0], ("three.arc", arc(1, [("http://e.example/z", None, b"zz")] * 2))]
    records += [*records[:20], *[("http://e.example/z", None, b"zz")] * 2]
    payloads.append(b"zz")
    table = spark.createDataFrame([(n, c and bytearray(c)) for n, c in files], "archive_name string, content binary")
    got = archives.convert_archives(table, scratch_dir + "/warc").collect()
    assert len(got) == len(records)
    digest = {p: base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads}
    for p in payloads:
        same = [r for r in got if r["payload_digest"] == digest[p]]
        numbers = [n for _, n, q in records if q == p]
        least = min((n for n in numbers if n is not None), default=None)
        assert sorted(str(r["number"]) for r in same) == sorted(map(str, numbers))
        assert [r["number"] for r in same if r["record_type"] == "response"] == [least]
        assert {r["refers_to"] for r in same if r["record_type"] == "revisit"} <= {least}
        assert {r["payload_bytes"] for r in same} == {len(p)}
    stored = archives.read_warc(spark.read.format("binaryFile").load(scratch_dir + "/warc/*.gz")).filter("payload IS NOT NULL")
    assert {bytes(r["payload"]) for r in stored.collect()} == set(payloads)


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(8)
    rows = [(i if i % 50 else None, "ä" * rng.choice([0, 5, 300, 900]), rng.choice(["en", None, "de"]), rng.choice("aaab"), 1) for i in range(4000)]
    rows += [(7, "same", "en", "a", 1)] * 2000 + [(8, None, "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    got = sharding.shard_documents(docs).toPandas()
    assert len(got) == len(rows) and got["size"].sum() == sum(len((r[1] or "").encode()) + 16 for r in rows)
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and sizes.max() - sizes.min() < 0.1 * sizes.mean()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_documents(docs.limit(0)).count() == 0
    assert sharding.shard_documents(docs.limit(3)).count() == 3
