"""Extraction, filters, languages and tokens.  All texts, pages and personal data are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest

from graphtables.llm import byte_pairs, language_id, main_text, personal_data, url_filter

PAGE = ("<html><body class='with-sidebar'><div>My site</div><nav><a>Home</a></nav><div><h1>{0}</h1><p>one &amp; {0}<br>two"
        "<p>Same</p><div class='comments'><p>I agree</div><form>Name</form></div><aside>More</aside><div>Legal line</div>")


def test_main_text(spark):
    rows = [(1, "http://a.example/1", PAGE.format("First")), (2, "http://a.example/2", PAGE.format("Second")),
            (3, None, None), (4, "http://b.example/", "<article>only<script>x='<p>'</script> text"), (5, "x", "")]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "First\n\none & First two\n\nSame", 2: "Second\n\none & Second two\n\nSame", 3: "", 4: "only text", 5: ""}


def test_forms_and_named_article_parts_may_hold_text(spark):
    form = "<form id='page'><div>My site</div><div><h1>{0}</h1><p>About {0}</p></div><form>Your name</form></form>"
    article = ("<article><header class='entry-header'><h1>{0}</h1></header><p>About {0}</p><div class='notice'>{0} was corrected</div>"
               "<div class='share'>Share this</div><div class='related'><a>More on {0}</a></div><div class='comments'>{0}? No!</div></article>")
    titles = ["First", "Second", "Third", "Fourth", "Fifth", "Sixth"]
    rows = [(k, f"http://{host}.example/{k}", page.format(title)) for k, (host, page, title) in enumerate(
        [("a", form, t) for t in titles] + [("b", article, t) for t in titles] + [("c", form, "Only"), ("d", article, "Only")])]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[k] for k in range(6)] == [f"{t}\n\nAbout {t}" for t in titles]
    assert [got[k] for k in range(6, 12)] == [f"{t}\n\nAbout {t}\n\n{t} was corrected" for t in titles]
    assert "Only\n\nAbout Only" in got[12] and got[13].startswith("Only\n\nAbout Only\n\nOnly was corrected")


def test_url_rules_and_trees(spark):
    urls = ["https://WWW.Example.com/en/1?q=1", "http://example.com/en/", "http://b.net/es/1", "http://b.net/de/1", "x.com/en/", None, "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labelled = spark.createDataFrame([(f"http://site{k}.example.org/de/{k}", 0) for k in range(30)]
                                     + [(f"http://buy-cheap-{k}.example.org/de/{k}", 1) for k in range(30)], "url string, unwanted int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.url_verdicts(pages, labelled, url_filter.CRAWL_RULES).collect()}
    assert got == {0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 1: ("example.com", "/en/", "example.com/en/", "block"),
                   2: ("b.net", "/es/1", "net/es/", "block"), 3: ("b.net", "/de/1", None, "allow"), 4: ("", "", None, "block"),
                   5: ("", "", None, "block"), 6: ("a.com", "", None, "allow")}


def test_certain_spans_match_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    draw = random.Random(3)
    for _ in range(4000):
        text = "".join(draw.choices(draw.choice(["ab1.@-", "0123. -", "+12 ().-", "+1a@. 4%"]), k=40))
        got = personal_data.certain_spans(text)
        assert got["email"] == [m.span() for m in re.finditer(plain["email"], text)]
        assert got["ip"] == [m.span() for m in re.finditer(plain["ip"], text) if all(int(p) < 256 for p in m[0].split("."))]
        assert got["phone"] == [m.span() for m in re.finditer(plain["phone"], text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_personal_data(spark):
    rows = [(1, "mail a@b.example or call +1 (555) 010-0199, card 4111 1111 1111 1111"), (2, None), (3, "9" * 6000), (4, "host 10.0.0.1")]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1].spans == "email:5:16,card:49:68,phone:25:42" and got[4].spans == "ip:5:13" and got[2].spans == got[3].spans == ""


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.default_vocabulary()


def test_byte_pairs_equal_the_tokenizers_library(spark, vocabulary):
    from tokenizers import Tokenizer

    other, draw = Tokenizer.from_file(vocabulary), random.Random(1)
    texts = ["", "a" * 5000, " " * 900, "x<|endoftext|> y", "naïve 日本語 🙂\u0085\x1c"] + [
        "".join(draw.choices("aAbtheion \n\t's123²é🙂", k=60)) for _ in range(400)]
    codec = byte_pairs.BytePairCodec(byte_pairs.read_vocabulary(vocabulary), max_pieces=50)
    for text in texts:
        ids = other.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids and codec.decode(np.array(ids, dtype=np.int64)) == text
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id bigint, text string")
    encoded = byte_pairs.encode_documents(docs, vocabulary)
    assert encoded.where("intact").count() == len(texts) + 1
    assert {r.doc_id: r.text for r in byte_pairs.decode_documents(encoded, vocabulary).collect()} == dict(enumerate(texts)) | {None: ""}


def test_segmentations_are_summed():
    chances = {"▁a": (.1, .2), "a": (.2, .1), "ab": (.1, .3), "b": (.3, .1), "▁ab": (.2, .1), "▁": (.1, .1)}
    model = language_id.Unigrams(list(chances), np.array(list(chances.values())))

    def total(letters, language):
        return 1.0 if not letters else sum(
            chances.get(letters[:k], (language_id.UNKNOWN,) * 2 if k == 1 else (0, 0))[language] * total(letters[k:], language)
            for k in range(1, len(letters) + 1))

    words = ["a", "abba", "bcab", "aabb"]
    want = [[total("▁" + word, language) for language in (0, 1)] for word in words]
    assert np.allclose(np.exp(model.words(words)), want)


def test_rare_languages_are_learned_beside_many_copies(spark):
    rows = [(f"the house {'x' * (k % 40)} {'y' * (k // 40)}", "en") for k in range(800)] + [("la maison", "fr")] * 500 + [("das haus", "de")]
    chances = language_id.learn(spark.createDataFrame(rows, "text string, lang string"), ["the", "das", "la"], fit_docs=20)
    assert list(chances.columns) == ["de", "en", "fr"]


def test_languages(spark, mid_dir, vocabulary):
    got = language_id.document_languages(spark, mid_dir)
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "lang")
    right, total = got.join(docs, "doc_id").where("held_out").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right >= 0.98 * total > 0
    odd = spark.createDataFrame([(1, None), (2, "12 ²!"), (3, "a" * 3000)], "doc_id bigint, text string")
    chances = language_id.learn(spark.createDataFrame([("the house", "en"), ("das haus", "de")], "text string, lang string"), ["the", "das"])
    assert [r.lang_pred == "und" for r in language_id.identify(odd, chances).orderBy("doc_id").collect()] == [True, True, False]
    assert language_id.with_known_language(odd, chances, least_score=0.0).count() == 3


def test_deep_pages_and_long_tables():
    """Thousands of nested elements or table rows; the pages are made up for the test."""
    def extracted(page, other):
        return main_text.text_of(main_text.content_root(main_text.parse(page), [main_text.parse(other)]))

    def deep(story):
        return f"<nav>Menu</nav>{'<div>' * 5000}{story}{'</div>' * 5000}<footer>Foot</footer>"

    def table(word, rows):
        cells = "".join(f"<tr><td>{word}{i}</td></tr>" for i in range(rows))
        return f"<nav>Menu</nav><article><table>{cells}</table></article><footer>Foot</footer>"

    assert extracted(deep("Story one"), deep("Story two")) == "Story one"
    assert extracted(table("a", 10000), table("b", 9000)) == "\n\n".join(f"a{i}" for i in range(10000))


def test_long_lists_are_aligned_like_short_ones():
    """A page that lacks the first row of the template's list; rows and stories are made up."""
    def page(story, rows):
        return f"<ul>{''.join(f'<li>Shop {i}</li>' for i in rows)}</ul><div><p>{story}</p></div>"

    for n in (30, 300):
        short, full = page("Story one", range(1, n)), page("Story two", range(n))
        assert main_text.text_of(main_text.content_root(main_text.parse(short), [main_text.parse(full)])) == "Story one", n


def test_personal_data_is_learned_from_every_proposal(spark, monkeypatch):
    """More made-up keys than fit into a sample of usual size."""
    fitted = []

    class Counting(personal_data.GBTClassifier):
        def fit(self, rows):
            fitted.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counting)
    texts = [" ".join(f"{'token=' if i % 3 else ''}a{doc}x{i:05}bcdefgh" for i in range(1000)) for doc in range(30)]
    proposals = sum(len(personal_data.proposals(text)) for text in texts)
    personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert proposals > 25_000 and fitted[0] > 0.78 * proposals


def test_scored_words_take_bounded_memory():
    """The words are made up: numbers written in letters."""
    model = language_id.Unigrams(["a"], np.array([[0.5]]))
    for start in range(0, 300_000, 20_000):
        model.texts([" ".join(str(n).translate(str.maketrans("0123456789", "abcdefghij")) for n in range(start, start + 20_000))])
    assert len(model.known) < 270_000
