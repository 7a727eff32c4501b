"""Pages: extraction and archives. Models: accuracy on texts they have not seen."""

import io
import random
import zipfile

import numpy as np
from pyspark.sql import functions as F
import pytest

from sparkcare.llm import toxicity
from sparkcare.llm.html_extraction import main_text
from sparkcare.llm.language_id import learn_languages
from sparkcare.llm.toxicity import FeatureSets, fit_weights, learn_toxicity, word_features
from sparkcare.llm.web_archive import ZipMembers, mark_revisits, package, read_packages, write_packages
from sparkcare.session import work_dir


LONG = " ".join(["A long line."] * 9)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav>Menu</nav><article><h1>Title</h1><p>One <b>b</b>old\n word.<p>Two.<div class='ad'>Buy</div><p>3</article><footer>f</footer>",
     "Title\nOne bold word.\nTwo.\n3"),
    ("<header>Site</header><div><a href='/'>Home</a></div><div id=text><p>Text of the page.</p><p>End.</p></div>"
     "<section class='reader comments'>First!</section>", "Text of the page.\nEnd."),
    ("<article><script>if (a<b) {}</script><p>Cut off &amp; br", "Cut off & br"),
    ("<article><p>A</p></article><aside>x</aside><article><p>B</p></article>", "A\nB"),
    ("<article><div style='overflow:hidden'>A</div><p class=hidden-print>B</p><p hidden>C<p style='color:red; display: none'>D</p></article>",
     "A\nB"),
    ("<article><p class=notice>Note<p>A<ul><li class=share>Share<li>B</ul><ul><li class=share>Share</ul>C</article>"
     "<article><table><tr><td class=ad>Buy<td>D</table></article>", "A\nB\nC\nD"),
    ("<div class='content no-sidebar'><p>Text of the page.</p></div>", "Text of the page."),
    ("<div>Best news in town</div><div><p>" + LONG + "<p>Short.<p>" + LONG + "<p>End.</div>"
     "<div><div>Made with care</div></div>", "\n".join([LONG, "Short.", LONG, "End."])),
    ("<div><h1><a href=/1>Title</a></h1></div><div><div><p>" + LONG + "<ul><li><a href=/2>A</a><li><a href=/3>B</a><li><a href=/4>C</a>"
     "<li><a href=/5>D</a></ul><p>" + LONG + "<p><a href=/6>Source</a></div></div>", "\n".join(["Title", LONG, "A", "B", "C", "D", LONG, "Source"])),
    ("<article><p>A</p><ul class=comments><li><article>First!</article></ul><aside><article>Ad</article></aside></article>", "A"),
    ("<aside><article>Ad</article></aside><p>" + LONG, LONG), ("<form><article><p>A</p></article></form>", "A"),
    ("<a name=top><p>" + LONG + "<p>" + LONG, LONG + "\n" + LONG), ("<p><a href=/x>Top</p><p>" + LONG, "Top\n" + LONG),
    ("<svg /><article><svg width=1/>A<svg><text>no</text></svg></article>", "A"), ("<article></article><p>" + LONG, LONG),
    ("<article><div class=ad-slot>Buy</div>A<div id=comments-area>First!</div></article>", "A"),
    ("<article><ul><li class=ad>" + "<div>" * 600 + "Buy<li>A</ul></article>", "A"),
    ("<article><div class=ad><div>Buy</div><p>now</div>A<span class=ad>Buy <span>now</span></span> B</article>", "A\nB"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_archives_round_trip(spark):
    long = "<p>ü</p>" * 300
    rows = [(1, "http://a", long), (2, None, long), (9, "http://c", long), (3, "http://d", "short"), (4, "u", "short"), (5, "e", None),
            (None, "n", "x")]
    path = work_dir(spark, "archive-test")
    write_packages(mark_revisits(spark.createDataFrame(rows, "page_id bigint, url string, html string")), path, page_bytes=3000)
    found = {r.page_id: r for r in read_packages(spark.read.parquet(path)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), 3: ("response", None), 4: ("response", None),
        5: ("response", None), None: ("response", None)}
    assert found[1].payload_bytes == len(long.encode()) and bytes(found[9].payload).decode() == long
    assert found[2].url is None and found[5].payload_bytes == 0


def test_zip_directories():
    data = package([("1", b"first"), ("2", b"second")])
    assert zipfile.ZipFile(io.BytesIO(data)).testzip() is None
    assert bytes(ZipMembers(memoryview(data)).read("archive/data.warc", 5, 6)) == b"second"
    with pytest.raises(ValueError):
        ZipMembers(memoryview(b"no archive"))


def test_languages_by_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ver", "ung", "ein"]}  # invented languages
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(text(lang), lang) for lang in parts for _ in range(60)]
    model = learn_languages(spark.createDataFrame(rows + [(None, "aa"), ("x", None)], "text string, lang string"))
    unseen = [(text(lang), lang) for lang in parts for _ in range(20)] + [(None, "und"), ("12 !", "und"), ("", "und")]
    found = spark.createDataFrame(unseen, "text string, lang string").select("lang", model.predict("text").alias("p")).collect()
    assert all(r.p.lang == r.lang and 0 <= r.p.score <= 1 for r in found)


def test_a_rare_language_is_learnt(spark):
    common = spark.range(100_000).selectExpr("concat('kalo mitu ', id) as text", "'aa' as lang")  # invented languages
    rare = spark.createDataFrame([("schverung einver", "bb")], "text string, lang string")
    assert learn_languages(common.union(rare)).languages == ["aa", "bb"]


def labelled(spark, rows):
    """Documents and their labels from pairs of text and label."""
    table = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows)], "doc_id bigint, text string, toxic int")
    return table.select("doc_id", "text", F.lit("clash").alias("key")), table.select("doc_id", "toxic", F.lit("clash").alias("text"))


def test_toxicity_by_held_out_texts(spark):
    rng = random.Random(4)
    text = lambda bad: " ".join(rng.choices([f"word{i}" for i in range(50)], k=20) + ["grumblefoo"] * bad)  # an invented insult
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)] + [(None, 1), ("x", None)]
    model = learn_toxicity(*labelled(spark, rows))
    unseen = spark.createDataFrame([(text(i % 2), i % 2) for i in range(40)] + [(None, 0), ("", 0)], "text string, y int")
    assert all((r.s >= 0.3) == bool(r.y) for r in unseen.select("y", model.score("text").alias("s")).collect())


def test_copies_of_a_text_are_learnt_from_once(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(toxicity, "fit_weights", lambda texts, labels, before, after: fitted.append(labels.tolist()) or ({}, 0.0))
    copies = [("copied words", 1)] * 300 + [("copied words", 0)] * 100
    tables = labelled(spark, copies + [(f"other words {i}", 0) for i in range(20)])
    learn_toxicity(*tables)
    learn_toxicity(*tables, training_texts=7)
    assert sorted(fitted[0]) == [0] * 20 + [0.75] and len(fitted[1]) == 7


def test_swapped_terms_lower_the_weight_of_a_group():
    features = lambda *words: np.array(sorted(f for w in words for f in word_features(w)), np.int64)
    rows = [features("women", "bad") for _ in range(30)] + [features("women", "fine")] * 5 + [features("men", "fine")] * 60
    labels = np.array([1] * 30 + [0] * 65)
    sets = lambda texts: FeatureSets(np.concatenate(texts), np.array([len(t) for t in texts]))
    swapped = sets([features("women", "bad")] * 30), sets([features("men", "bad")] * 30)
    group = lambda swap: sum(abs(fit_weights(sets(rows), labels, *swapped, swap_penalty=swap)[0].get(f, 0)) for f in word_features("women"))
    assert group(5.0) < 0.5 * group(0.0)


def test_nothing_labelled_gives_one_low_score(spark):
    model = learn_toxicity(*labelled(spark, [("some words", None), (None, 1)]))
    assert [r.s < 0.3 for r in spark.createDataFrame([("any",), (None,)], "text string").select(model.score("text").alias("s")).collect()] == [True] * 2


def test_marks_without_a_letter_have_no_language(spark):
    model = learn_languages(spark.createDataFrame([("kalo mitu", "aa")], "text string, lang string"))  # an invented language
    found = spark.createDataFrame([("\u0301",), ("5 \u0301!",), ("k\u0301",)], "text string").select(model.predict("text").alias("p")).collect()
    assert [r.p.lang for r in found] == ["und", "und", "aa"]
