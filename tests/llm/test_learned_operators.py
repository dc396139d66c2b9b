"""Classifiers by their accuracy on held-out made-up texts; pages and leaks by planted cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitchline.llm import language_id, quality_votes, toxicity
from pitchline.llm.decontamination import leaks
from pitchline.llm.html_content import main_text, page_texts


def prose(draw: random.Random, letters: str, n: int) -> list[str]:
    return ["".join(draw.choice(letters) for _ in range(draw.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents in two alphabets; every fourth has invented insults, every third is full of marks."""
    draw, rows = random.Random(11), []
    for i in range(600):
        words = prose(draw, "abcdefgh" if i % 2 else "nopqrstu", draw.randint(20, 80))
        if i % 4 < 2 and i % 8 < 4:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(("vilezz", "rottezz", "grimezz")))
        if i % 3 == 0:
            words = [w + "***" for w in words]
        rows.append((i, " ".join(words), "ab" if i % 2 else "no", int(i % 4 < 2 and i % 8 < 4), int(i % 3 > 0)))
    rows += [(600, None, None, None, None), (601, "", None, None, None), (602, "12 34", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, good int")


def scored(corpus, fit, apply, column, label):
    model = fit(corpus, corpus.where("doc_id % 3 != 1").selectExpr("doc_id", f"{label} AS label"))
    found = apply(corpus, model).withColumnRenamed("score", "chance")
    rows = found.join(corpus, "doc_id").collect()
    assert len(rows) == 603 and all(0 <= r.chance <= 1 for r in rows)
    return [(r[column], r[label]) for r in rows if r.doc_id % 3 == 1 and r[label] is not None], rows


def test_toxic_texts_are_told_from_ordinary_ones(corpus):
    held, _ = scored(corpus, toxicity.fit, toxicity.toxicity, "chance", "toxic")
    assert sum((s >= toxicity.TOXIC) == y for s, y in held) > 0.95 * len(held)


@pytest.mark.parametrize("toxic, seed", [(8, 1), (8, 2), (8, 3), (8, 4), (3, 5), (2, 6), (1, 7)])
def test_few_toxic_examples_leave_clean_texts_alone(spark, toxic, seed):
    """Made-up documents of which few have invented insults, wherever these fall."""
    draw = random.Random(seed)
    words = prose(draw, "abcdefghnopqrstu", 900)
    rows, bad = [], set(draw.sample(range(400), toxic))
    for i in range(400):
        text = draw.choices(words, k=draw.randint(30, 200))
        if i in bad:
            text[10:10] = draw.choices(("vilezz", "rottezz", "grimezz", "nastezz"), k=6)
        rows.append((i, " ".join(text), int(i in bad)))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(corpus, corpus.selectExpr("doc_id", "toxic AS label"))
    kept = {r.doc_id for r in toxicity.without_toxic(corpus, model).collect()}
    assert len(set(range(400)) - bad - kept) <= 4
    if toxic == 8:
        assert len(bad & kept) <= 2


def test_words_before_are_counted_without_a_ceiling(spark):
    texts = [(i, " ".join(f"w{i}x{j} the" for j in range(100)) + " few") for i in range(50)]
    words = np.sort(toxicity.word_hashes(b"the few")[0])
    counts = toxicity._continuations(spark.createDataFrame(texts, "doc_id long, text string"), words)
    the, few = (counts[words == toxicity.word_hashes(w)[0]][0] for w in (b"the", b"few"))
    assert 4000 < the < 6000 and few == 1


def test_marked_up_junk_is_told_from_prose(corpus):
    model = quality_votes.fit(corpus, corpus.where("doc_id % 5 != 0").selectExpr("doc_id", "good AS label"))
    rows = quality_votes.quality(corpus, model).join(corpus.where("doc_id % 5 = 0 AND good IS NOT NULL"), "doc_id").collect()
    assert sum((r.score >= quality_votes.GOOD) == r.good for r in rows) > 0.95 * len(rows)


def test_languages_are_recognised(corpus):
    held, rows = scored(corpus, language_id.fit, language_id.languages, "lang_pred", "lang")
    assert sum(a == b for a, b in held) > 0.98 * len(held)
    assert {r.lang_pred for r in rows if r.doc_id >= 600} == {"und"}


def test_without_labels_nothing_is_rejected(corpus):
    none = corpus.where("false").selectExpr("doc_id", "toxic AS label")
    assert toxicity.fit(corpus, none) is None and quality_votes.fit(corpus, none) is None
    assert toxicity.without_toxic(corpus, None).count() == 603
    assert language_id.languages(corpus, None).where("lang_pred != 'und'").count() == 0
    assert quality_votes.quality(corpus.where("false"), None).count() == 0


ITEM = "Today Anna buys 12 kg of apples for her shop. Later Anna gives 5 apples to Peter and keeps the rest at home."


@pytest.mark.parametrize(
    "text, changed",
    [
        (f"some words before it {ITEM} and some words after it", 0),
        (ITEM.replace("Anna", "Maria").replace("12", "40").replace("Peter", "Oscar"), 3),
        (ITEM.replace("Later Anna", "Later Maria"), 1),
        (ITEM.lower(), 0),
        (" ".join(ITEM.split()[:7]), None),
        ("quite another text about rivers and the hills near the sea that nobody has ever asked about", None),
        (None, None),
        ("", None),
    ],
)
def test_leaks_are_found_with_other_names_and_numbers(spark, text, changed):
    items = spark.createDataFrame([(7, ITEM, 1), (8, None, 1), (9, "short", 1)], "item_id long, text string, doc_id int")
    documents = spark.createDataFrame([(1, text, 5), (2, "nothing here", 5)], "doc_id long, text string, item_id int")
    found = [(r.doc_id, r.item_id, r.changed_slots) for r in leaks(documents, items).collect()]
    assert found == ([] if changed is None else [(1, 7, changed)])


SUMS = "Add 12 34 56 78 90 11 and 13 17 19 23 29 31"


@pytest.mark.parametrize(
    "item, text, found",
    [
        ("Tom has 3 apples and 5 pears in the old basket", "Tom has 4 apples and 4 pears in the old basket", True),
        ("There are 2 cats and 2 dogs in the old house", "There are 3 cats and 5 dogs in the old house", True),
        (
            "first Anna met Peter at home then Anna saw Peter at work",
            "first Maria met Oscar at home then Oscar saw Maria at work",
            False,
        ),
        (SUMS, f"so {SUMS} it says", True),
        (
            "The train from New York to Boston takes four hours and costs 30 dollars on a working day",
            "The train from Paris to San Sebastian takes four hours and costs 45 dollars on a working day",
            True,
        ),
        (
            "a long walk by the river leads to the old mill where nobody lives today",
            "a long walk by the river leads slowly to the old mill where nobody lives today",
            True,
        ),
        ("What is the capital of France?", "They ask: what is the capital of France? Nobody knows.", True),
        ("What is the capital of France?", "What is the capital of the north?", False),
        ("Die Äpfel und Birnen liegen im Korb auf dem Tisch", "die äpfel und birnen liegen im korb auf dem tisch", True),
    ],
)
def test_copies_are_found_whatever_their_slots(spark, item, text, found):
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert leaks(documents, items).count() == found


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><a href=/>Home</a></nav><div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>First <b>bo</b>ld
 text that is long enough to count as dense.<p>Ok.</p><div class="comments"><p>Reader says hello there</p></div>
<form>Name<input></form><p>Last&nbsp;one<br>here.</article><aside>More</aside><script>var a="</p>";</script><footer>(c)</footer>"""


def test_article_is_taken_whole_and_without_surroundings(spark):
    want = "Head & line First bold text that is long enough to count as dense. Ok. Last one here."
    assert main_text(PAGE) == want
    rows = [(1, "u", PAGE, 0), (2, None, None, 0), (3, "v", "<div><p>plain words on a page</div>", 0), (4, "w", "<nav>x", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = {r.page_id: (r.text, r.n_chars) for r in page_texts(pages).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("plain words on a page", 21), 4: ("", 0)}


STORY = "A story that is long enough to count as dense text on this page."


@pytest.mark.parametrize(
    "page",
    [
        f'<body><div class="layout has-sidebar"><article><p>{STORY}</p></article></div>',
        f'<body><article class="post comments-open"><p>{STORY}</p></article>',
        f'<body><div class="banner"><p>Buy</p><div id="overlay"><main class="hidden"><p>{STORY}</p></main></div></div>',
        f'<body><form><div class="ad">Buy</div><main><p>{STORY}</p></main></form>',
        f'<body><p class="notice">Closed today<p>{STORY}</p>',
        f'<body><div><p class="notice">Closed today</div>{STORY}',
        f'<body><ul><li class="ad">Buy<li>{STORY}</ul>',
        f'<body><ul><li class="ad">Buy<ul><li>More</ul></ul><p>{STORY}',
        f'<body><div class="ad"><p>{STORY} {STORY}</p></div><article>{STORY}</article>',
        f'<body><article><p>{STORY}</p><div class="comments"><article><p>{STORY}</p></article></div></article>',
    ],
)
def test_marks_leave_out_only_what_surrounds_the_article(page):
    assert main_text(page) == STORY


@pytest.mark.parametrize(
    "inside, want",
    [
        ('<div class="ad-slot">Buy now</div><ol class="comment-list"><li>First!</ol>', ""),
        ('<div class="adSlot">Buy now</div><div id="user_comments"><p>I say</div>', ""),
        ('<div class="article-header"><h2>Part two</h2></div><p id="search">Look for it.</p>', " Part two Look for it."),
        ('<h3 id="comments">On comments</h3><p class="load upload-menus">Adverbs.</p>', " On comments Adverbs."),
    ],
)
def test_parts_of_names_mark_adverts_and_comments(inside, want):
    for page in (f"<body><article><p>{STORY}</p>{inside}</article>", f"<body><div><p>{STORY}</p>{inside}</div>"):
        assert main_text(page) == STORY + want


@pytest.mark.parametrize(
    "page",
    [
        f"<body><div><a href=/>Home</a> <a href=/b>News</a></div><div><h1>A day</h1><p>{STORY}<p>{STORY}<p>The end.</div>",
        f"<body><h1>A day</h1><div><p>{STORY}</p><p>{STORY}</p><p>The end.</p></div><div><p>About us</p></div>",
        f'<body><div class="content-sidebar-wrap"><h1>A day</h1><p>{STORY}<p>{STORY}<p>The end.</p><div class="sidebar">x</div></div>',
        f"<body><form><h1>A day</h1><p>{STORY}<p>{STORY}<p>The end.</p></form>",
        f'<body><div><h1>A day</h1><p>{STORY}<p>{STORY}<p>The end.</div><div class="comments"><p>{STORY * 9}</div>',
    ],
)
def test_a_page_without_a_marked_up_article_keeps_its_short_blocks(page):
    assert main_text(page) == f"A day {STORY} {STORY} The end."
