"""Pages, licences, token records and packed sequences on small made-up rows."""

import array
import glob
import os
import textwrap
import zlib

import numpy as np
from tokenizers import Tokenizer

from tallyframe.llm import ordering, packing
from tallyframe.llm.html import main_text, main_texts
from tallyframe.llm.licenses import HEADERS, LEADS, SHORT, full_texts, licences
from tallyframe.llm.tokens import Encoder

TEXTS = ["a  b", "  x", " \n y", "it's <|endoftext|> don't 's", "tab\tx\n\n\nq ", " ", "x² ½ Ⅷ", "日本 語", "\x1cx y", "end ",
         "plain words, and more of them. " * 300, None, ""]


def test_encoder_gives_the_tokenizers_ids():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for special in (True, False):
        known.encode_special_tokens = not special
        encode = Encoder(special=special)
        for text in [*TEXTS, "<|endoftext|>", "a <|endoftext|><|endoftext|>  b c<|endoftext|>"]:
            ids = known.encode(text or "", add_special_tokens=False).ids
            assert encode(text) == encode(text) == array.array("I", ids).tobytes()


def test_packing_places_every_piece_once(spark):
    docs = spark.createDataFrame([(i % 40, TEXTS[i % len(TEXTS)]) for i in range(60)], "doc_id long, text string")
    rows = packing.packed_documents(docs, room=64).toPandas()
    encode, want = Encoder(special=True), []
    for r in docs.collect():
        ids = encode(r.text) + b"\x02\0\0\0"
        n = len(ids) // 4
        starts = [0, *range((n - 1) % 64 + 1, n, 64)]
        want += [(r.doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(rows[names].itertuples(index=False, name=None)) == sorted(want)
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert list(group["offset"]) == [0, *np.cumsum(group["length"])[:-1]] and group["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= packing.lower_bound(rows["length"].to_numpy(), 64) + 2
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_exchange_between_partitions_saves_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION", 40)
    found = spark.range(2000).selectExpr("id as doc_id", "cast(1 + pmod(hash(id), 700) as long) as length")
    rows = packing.pack(found).toPandas()
    assert len(rows) == 2000 and rows.groupby("sequence_id")["length"].sum().max() <= 1024
    assert rows["sequence_id"].nunique() <= packing.lower_bound(rows["length"].to_numpy(), 1024) * 1.02 + 1


def test_training_order_round_trip(spark, scratch, monkeypatch):
    for n in (1, 2, 5, 1000):
        assert sorted(ordering.permuted(np.arange(n), n, 9)) == list(range(n))
    monkeypatch.setattr(ordering, "SHARD", 7)
    texts = [TEXTS[i % len(TEXTS)] for i in range(30)] + ["one long text of many words, " * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.repartition(3, "doc_id").sortWithinPartitions("doc_id")
    places = ordering.write_training_order(docs, f"{scratch}/order", 4).toPandas().sort_values("slot")
    assert list(places["slot"]) == list(range(len(places))) and (places["shard"] == places["slot"] // 7).all()
    found = {}
    for row in places.itertuples():
        (file,) = glob.glob(f"{scratch}/order/shard={row.shard}/part-*")
        with open(file, "rb") as f:
            f.seek(row.position)
            record = f.read(ordering.STRIDE)
        assert len(record) == ordering.STRIDE and record.endswith(b"\n")
        found[row.slot] = record[:-1]
    encode, end = Encoder(), np.array([ordering.END], "<u2").tobytes()
    want = []
    for part in docs.rdd.glom().collect():
        ids = b"".join(np.frombuffer(encode(r.text), "<u4").astype("<u2").tobytes() + end for r in part)
        ids += end * (-len(ids) // 2 % ordering.LENGTH)
        want += [ids[i:i + 2 * ordering.LENGTH] for i in range(0, len(ids), 2 * ordering.LENGTH)]
    assert [found[s] for s in ordering.permuted(np.arange(len(want)), len(want), 4)] == want
    assert set(places["doc_ids"].explode()) == set(range(31))
    long = places["slot"][[30 in ids for ids in places["doc_ids"]]].to_numpy()
    assert len(long) > 20 and (np.diff(long) > 1).any()  # a long text is spread over the order
    assert ordering.write_training_order(docs.limit(0), f"{scratch}/none", 4).isEmpty()
    assert not glob.glob(f"{scratch}/none/shard=*")


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><div id="header"><a href=/>Home</a></div>
<div class="cookie-notice">We use cookies on this site to make it better for you and for everyone.</div>
<div class="content"><h2>Short title</h2><p>First   paragraph that is <b>rather</b> long &amp; says things about the world.
<p>Tiny.<p>The second one continues the article with many words in it.</div>
<div class=sidebar><p>Popular posts that you may like to read on our site today and tomorrow.</p></div>
<div id="comments"><p>I think this article is wrong for many reasons, said a reader of it.</p></div></body></html>"""


def test_main_text(spark):
    text = ("Short title First paragraph that is rather long & says things about the world. Tiny. "
            "The second one continues the article with many words in it.")
    assert main_text(PAGE) == text
    assert main_text("<nav>Menu</nav><article><h1>A</h1>b<br>c<aside>ad</aside></article><footer>f</footer>") == "A b c"
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", "")],
                                  "page_id long, url string, html string")
    assert sorted(r.n_chars for r in main_texts(pages).collect()) == [0, 0, len(text), len(text)]


def paragraph(word, size=300):
    return f"<p>{(word + ' ') * (size // (len(word) + 1))}</p>"


def found_words(page):
    return list(dict.fromkeys(main_text(page).split()))


def test_layout_wrappers_named_after_a_sidebar_keep_the_article():
    side = f'<div class="sidebar">{paragraph("popular")}</div><div id="comments">{paragraph("reader", 900)}</div>'
    for inner in ("<div>{}</div>", "<main>{}</main>", "<article>{}</article>"):
        text = inner.format("<h1>Title</h1>" + paragraph("story", 600))
        for name in ("content-sidebar-wrap", "has-sidebar", "header share"):
            assert found_words(f'<body>Skip<div class="{name}">{text}{side}</div></body>')[-2:] == ["Title", "story"]
    page = f'<div class="has-sidebar">{paragraph("story")}{paragraph("more")}</div>'
    assert found_words(page) == ["story", "more"]
    comments = f'<div id="comments"><article class="comment">{paragraph("reader", 3000)}</article></div>'
    assert found_words(f"<h1>Title</h1>{paragraph('story')}{comments}") == ["Title", "story"]
    assert found_words('<div class="ad">Buy this now, it is cheap and good for you.</div><article>Short one.</article>') == [
        "Short", "one."]


def test_all_parts_of_an_interrupted_article_are_kept():
    links = "".join(f'<p><a href="/{i}">another story {i}</a></p>' for i in range(6))
    assert found_words(paragraph("first") * 2 + links + paragraph("second", 500)) == ["first", "second"]
    advert = '<div class="advert">Buy this now</div>'
    assert found_words(paragraph("first") + advert + "<p>The end.</p>") == ["first", "The", "end."]


def test_article_tags_are_hints():
    cards = "".join(f"<article><h3>Card {i}</h3><p>Teaser.</p></article>" for i in range(4))
    assert "story" in found_words(f"<div>{paragraph('story', 2000)}</div><div><p>x</p></div>{cards}")
    page = f"<p>Posted by us</p><article><p>By</p><p>me</p><p>now</p><p>a</p>{paragraph('story', 900)}</article><p>Imprint</p>"
    assert found_words(page) == ["By", "me", "now", "a", "story"]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "some words"),
             ("a/b/y.txt", "intro\nLicensed under the Apache License, Version 2.0.\nbody text"),
             ("a/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
             ("a/d/e/z.txt", None), ("q/none.txt", "just text"), (None, "text"), ("a/d/e/z.txt", None)]
    table = spark.createDataFrame([(*f, 1.0) for f in files], "path string, text string, license double")
    got = sorted((r.path or "", r.license, r.license_from) for r in licences(table).collect())
    assert got == sorted([("", None, None), ("a/LICENSE", "MIT", "own"), ("a/b/c/x.txt", "MIT", "a"),
                          ("a/b/y.txt", "Apache-2.0", "own"), ("a/d/COPYING", "GPL-3.0-only", "own"),
                          ("a/d/e/z.txt", "GPL-3.0-only", "a/d"), ("a/d/e/z.txt", "GPL-3.0-only", "a/d"),
                          ("q/none.txt", None, None)])
    assert licences(table.limit(0)).count() == 0


def test_full_licences_and_wrapped_headers_are_named(spark):
    texts = full_texts()
    headers = HEADERS + [(name, texts[name]) for name in SHORT]
    assert all(any(lead in text.lower() for lead in LEADS) for _, text in headers)
    rows = [(f"{name}/LICENSE", "Copyright (c) 2020 A. Person. All rights reserved.\n\n" + text, name)
            for name, text in texts.items()]
    rows += [(f"{name}/a/x.txt", "some words", name) for name in texts]
    rows += [("opening/LICENSE", "MIT License\n\nCopyright (c) 2020\n\n" + texts["MIT"].split("\n\n")[1], "MIT")]
    body = "\n".join(f"value{i} = compute(other{i}, {i})" for i in range(60))
    for i, (name, text) in enumerate(headers):
        for width in (50, 76):
            head = "\n".join(f" * {line}" for line in textwrap.wrap(text, width))
            rows.append((f"source/{i}-{width}.c", f"/*\n * All rights reserved.\n *\n{head}\n */\n{body}", name))
    rows.append(("source/none.c", "You need a driving license to redistribute these parts.\n" + body, None))
    got = {r.path: r.license for r in licences(spark.createDataFrame([r[:2] for r in rows], "path string, text string")).collect()}
    assert got == {path: name for path, _, name in rows}
