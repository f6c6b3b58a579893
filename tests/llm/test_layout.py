"""Packing, token files, shards, URLs and page texts."""

import itertools
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.llm import packing, pages, shards, token_files, urls
from payguard.llm.tokenize import WordEncoder, tokenizer_path
from payguard.session import checkpoint_dir
from tests.llm.rows import documents, held, prose


@pytest.mark.parametrize("literal", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_ids(name, literal):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = literal
    words = WordEncoder(tokenizer_path(name), remembered=50, literal=literal)
    texts = ["", " ", " a b ", "a\n\nb  c", "don't I'LL 's", "<|endoftext|> x", "é ́b", "\x1c a\xa0 b\x85", "ΑΣ İ ß",
             "😀 1,234.50 --- |", prose(1, 300), "x" * 2000]
    for text in texts:
        assert words.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(spark):
    docs = documents(spark)
    words = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    pieces = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=2, length=64, windows=8, slack=2).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append((p.start, bytes(p.ids), p.doc_tokens))
        of_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in held(docs).items():
        parts = sorted(of_doc[doc_id])
        ids = np.frombuffer(b"".join(ids for _, ids, _ in parts), "<u4")
        assert ids.tolist() == [*words.encode(text).tolist(), 2] and {n for _, _, n in parts} == {len(ids)}
    for parts in of_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    full = sum(p.length for p in pieces) / (64 * len(of_sequence))
    assert full > 0.9
    assert packing.pack(docs.limit(0), tokenizer_path("word_bpe_49k.json"), end_id=2).count() == 0


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(1).integers(1, 900, 400).tolist()
    found = packing.near_equal_windows(sizes, 40)
    sums = [sum(sizes[i] for i in own) for own in found]
    assert sorted(i for own in found for i in own) == [*range(400)] and max(sums) - min(sums) < 0.02 * max(sums)


def test_token_files_give_the_documents_back(spark):
    docs = documents(spark)
    path = tokenizer_path("byte_bpe_50k.json")
    files = token_files.write(docs, checkpoint_dir(spark), path, end_id=0, length=16)
    words, start = WordEncoder(path), 0
    found = {r.doc_id: r for r in token_files.read(spark, files).collect()}
    for doc_id, text in sorted(held(docs).items()):
        ids = [*words.encode(text).tolist(), 0]
        r = found[doc_id]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    empty = token_files.write(docs.limit(0), checkpoint_dir(spark), path, end_id=0)
    assert token_files.read(spark, empty).count() == 0


def test_shards_are_near_equal_and_keep_equal_texts_together(spark):
    rows = [(i, prose(i % 700, 40)) for i in range(900)] + [(i, "one large group " * 20) for i in range(900, 1000)]
    found = shards.assign(spark.createDataFrame(rows + [(None, None)], "doc_id long, text string"), 5).collect()
    texts = {i: t or "" for i, t in [*rows, (None, None)]}
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert len(found) == 1001 and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert set(sizes) == {*range(5)} and max(sizes.values()) < 1.1 * sum(sizes.values()) / 5
    assert shards.assign(documents(spark).limit(0), 5).count() == 0


def test_longest_url_rule_decides(spark):
    rules = urls.rule_table(spark, [("allow", "com/"), ("block", "a.com/x/"), ("allow", "a.com/x/"), ("block", "b.a.com/x/y")])
    given = ["http://A.com/x/1?q", "http://b.a.com/x/yz#f", "http://b.a.com/X/", "http://ba.com", "http://ba.com/?x", None,
             "no url", "HTTP://q.org://a.com/x/", "http://xa.com/x/"]
    docs = spark.createDataFrame([*enumerate(given)], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge(docs, rules).collect()}
    assert got == {
        0: ("a.com", "/x/1", "a.com/x/", "block"), 1: ("b.a.com", "/x/yz", "b.a.com/x/y", "block"),
        2: ("b.a.com", "/X/", "com/", "allow"), 3: ("ba.com", "", None, "allow"), 4: ("ba.com", "/", "com/", "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("q.org:", "//a.com/x/", None, "allow"),
        8: ("xa.com", "/x/", "com/", "allow")}
    assert urls.judge(docs, rules.limit(0)).filter("rule is not null").count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header><p>The site</p></header><nav><li><a href='/'>"
            "Home</a></li></nav><article><h1>A &amp; B</h1><p><b>First\n  one.<br><p>Second &lt;p&gt;</p><script>var p='</p>'"
            "</script><aside>Read more</aside></article><div class='comments'><p>I liked this a lot, thank you all.</p></div>"
            "<form><p>Sign up</p></form><footer>End</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>"), (5, "<div>" * 3000)], "page_id long, html string")
    got = dict(map(tuple, rows.select("page_id", pages.main_text(F.col("html"))).collect()))
    assert got == {1: "A & B\n\nFirst one.\n\nSecond <p>", 2: "", 3: "", 4: "", 5: ""}


def test_text_after_a_script_with_a_comparison_stays():
    article = "<article><p>A lamp stood by the river all winter, and nobody knew who lit it.</p></article>"
    for script in ("<script>for(i=0;i<n;i++)f(i)</script>", "<SCRIPT>a='<!--'</SCRIPT >", "<style>a:after{content:'<b'}</style>"):
        for page in (f"<body>{script}{article}", f"<head>{script}</head><body>{article}"):
            assert [text for _, text in pages.read_page(page).blocks] == [article[12:-14]]


def test_a_head_without_end_tag_ends_where_the_text_begins():
    page = "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><p>First.<p>Second."
    assert [text for _, text in pages.read_page(page).blocks] == ["First.", "Second."]


ARTICLE = "<article><p>He saw {}the grey river and the old stone bridge in winter.</p><p>Then he went home.</p></article>"


@pytest.mark.parametrize("markup", [
    "<b title=it's>all</b> ", "<button class=x>Press ", '<a href="x" ">', "<i title='a>b'>", '<i title="never closed>',
    "<!-- a > b -->", "<svg><text>drawn</text></svg>", "< b and a<3 "])
def test_untidy_markup_leaves_the_article_whole(markup):
    blocks = [text for _, text in pages.read_page(ARTICLE.format(markup)).blocks]
    assert blocks[-1] == "Then he went home." and blocks[0].startswith("He saw")
    if "button" not in markup:
        assert blocks[0].endswith("the grey river and the old stone bridge in winter.")
        assert '"' not in blocks[0] and "drawn" not in blocks[0]


@pytest.mark.parametrize("markup", ["<a b", '<a b="', "<div>", "<div></p>", "<button>", "<li><ul>", "<!--", "<p x=' >"])
def test_long_pages_of_unclosed_markup_take_seconds(markup):
    start = time.perf_counter()
    pages.read_page(markup * (1_000_000 // len(markup)) + ">")
    pages.read_page(markup * (1_000_000 // len(markup)))
    assert time.perf_counter() - start < 20


def test_page_probabilities_are_those_of_all_labellings():
    model = pages.PageModel(pages.labelled_pages())
    page = pages.read_page("<nav><a>Menu</a></nav><article><h1>Stone</h1><p>" + "The old bridge. " * 9 + "</p></article>")
    sums, nodes = np.zeros((len(page.nodes), 3)), page.nodes
    for states in itertools.product(range(3), repeat=len(nodes)):
        weight = (1.0, 0.01, 0.01)[states[0]]
        for node, state in zip(nodes, states):
            for feature in pages._features(node):
                weight *= model.fits.get(feature, (1, 1, 1))[state]
            if node.parent >= 0:
                weight *= model.follows[states[node.parent]][state]
        for at, state in enumerate(states):
            sums[at, state] += weight
    assert np.allclose(sums / sums.sum(axis=1, keepdims=True), model.marginals(page))


def test_formulas_stay_in_their_block():
    page = ("<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>"
            "<annotation encoding='application/x-tex'>x=2</annotation></semantics></math> holds.</p>")
    assert [text for _, text in pages.read_page(page).blocks] == ["So x=2 holds."]


def test_page_model_finds_labels_of_pages_it_did_not_see():
    known = pages.labelled_pages()
    right = total = 0
    for at, page in enumerate(known):
        found = pages.PageModel(known[:at] + known[at + 1:]).marginals(page)
        states = []
        for node in page.nodes:
            states.append(node.label or (states[node.parent] if states else "frame"))
        for node, _ in page.blocks:
            right += (found[node][pages.MAIN] > 0.5) == (states[node] == "main")
            total += 1
    assert right / total > 0.85
