"""Language, benchmark leaks, licences and main texts on small inputs made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import jobs, language_id
from eventide.llm.decontaminate import GAP, MATCH, MISMATCH, alignment_score, find_leaks
from eventide.llm.language_id import identify, train
from eventide.llm.licences import KNOWN_LICENCES, TEXTS, find_licences, known_licences
from eventide.llm.main_text import extract_main_text, main_text
from tests.llm.conftest import frame, words


def test_held_out_accuracy(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    found = jobs.document_languages(spark, sf001).where("held_out").join(langs, "doc_id").where("lang is not null")
    n, right, low, high = found.agg(
        F.count(F.lit(1)), F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")
    ).first()
    assert n > 150 and right >= 0.98
    assert 0 <= low <= high <= 1


def test_languages_of_odd_texts(spark, odd_docs, odd_rows, no_docs):
    samples = [(i, w * 20, lang) for i in range(40) for w, lang in (("the house and the garden ", "en"), ("das haus und der garten ", "de"))]
    labelled = spark.createDataFrame(samples + [(99, None, "en"), (98, "x", None)], "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(odd_docs, train(labelled)).collect()}
    assert set(found) == {i for i, _ in odd_rows} - {None}
    for i, t in odd_rows:
        if i is not None:
            assert (found[i][0] == "und") == (not any(c.isalpha() for c in t or ""))
    assert identify(no_docs, train(labelled)).count() == 0
    unlabelled = train(labelled.where("lang is null"))
    assert {r["lang_pred"] for r in identify(odd_docs, unlabelled).collect()} == {"und"}


def plain_alignment(a, b):
    h = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (MATCH if a[i - 1] == b[j - 1] else MISMATCH), h[i - 1, j] + GAP, h[i, j - 1] + GAP)
    return h.max() / (MATCH * len(a))


def test_alignment_score():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 25))
        assert alignment_score(a, b) == plain_alignment(a, b)


def test_leaks(spark, odd_docs, no_docs):
    rng = random.Random(5)
    items = {i: "été " + words(rng, 30) + " garçon à Noël" for i in range(6)} | {6: None, 7: "two words"}
    edited = items[1].split()
    edited[5:6], edited[15], edited[22:23] = ["put", "in"], "changed", []
    rows = [
        (1, f"{words(rng, 300)} {items[0].upper()}! {words(rng, 500)}"),
        (2, words(rng, 40) + "\n" + ", ".join(edited)),
        (3, " ".join(items[2].split()[:10]) + " " + words(rng, 90)),  # a third of an item is no copy
        (4, words(rng, 400)), (5, None), (6, ""), (7, f"{items[3]} {words(rng, 5)} {items[4]}"), (8, items[0]), (8, items[0]),
    ]
    tests = spark.createDataFrame([(i, t, "x") for i, t in items.items()] + [(None, "a b c d", "x")], "item_id bigint, text string, run string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(frame(spark, rows), tests).collect()}
    assert set(found) == {(1, 0), (2, 1), (7, 3), (7, 4), (8, 0)}
    assert found[1, 0] == 1 and 0.7 < found[2, 1] < 1
    assert find_leaks(no_docs, tests).count() == 0
    assert find_leaks(odd_docs, tests.limit(0)).count() == 0


def test_leaks_with_words_replaced_throughout(spark):
    rng = random.Random(6)
    items = {i: words(rng, 30) for i in range(2)}
    rows = [(9, f"{words(rng, 50)} {items[1]}")]  # a full copy beside the edited ones
    for i, every in ((0, 5), (1, 6)):
        edited = items[i].split()
        edited[every - 1 :: every] = ["changed"] * (30 // every)
        rows.append((i, f"{words(rng, 200)} {' '.join(edited)} {words(rng, 200)}"))
    tests = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(frame(spark, rows), tests).collect()}
    assert set(found) == {(0, 0), (1, 1), (9, 1)}
    assert found[9, 1] == 1 and 0.65 < found[0, 0] < found[1, 1] < 0.85


def test_licences(spark, odd_docs, odd_rows, no_docs):
    known = known_licences(spark)
    mit = next(t for i, t in KNOWN_LICENCES if i == "MIT")
    rows = [
        (1, "MIT Licence\n\nCopyright (c) 2020 Somebody\n\n" + mit.replace(". ", ".\n").upper()),
        (2, "A text.\n  * licensed under the Apache Licence, v2.0\nMore text."),
        (3, "A text about the MIT License and others."),
        (4, "Intro\n\n" + mit + "\n\nReleased under CC0 1.0"),
    ]
    found = {r["doc_id"]: (r["licences"], r["scopes"]) for r in find_licences(frame(spark, rows), known).collect()}
    assert found == {
        1: (["MIT"], ["paragraph", "text"]), 2: (["Apache-2.0"], ["line"]), 3: ([], []), 4: (["CC0-1.0", "MIT"], ["line", "paragraph"]),
    }
    odd = find_licences(odd_docs, known).collect()
    assert len(odd) == len(odd_rows) - 1 and not any(r["licences"] for r in odd)
    assert find_licences(no_docs, known).count() == 0


def test_complete_licences_in_longer_documents(spark):
    mit = next(t for i, t in KNOWN_LICENCES if i == "MIT").replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    assert mit.count("\n\n") == 2
    stored = {path.stem: path.read_text() for path in TEXTS.glob("*.txt")}
    rows = [
        (1, f"About this\n\nMIT License\n\nCopyright (c) 2020 Somebody\n\n{mit}\n\nMore."), (2, mit[:-20]), (3, stored["GPL-3.0-only"][:20_000]),
        (4, f"{mit[:300]}\n\n{mit} {mit}"), (5, "Intro\n" + stored["Apache-2.0"].split("APPENDIX")[0] + "Outro"),
    ]
    names = dict(enumerate(sorted(stored), 10))
    rows += [(i, stored[name]) for i, name in names.items()]
    found = {r["doc_id"]: r["licences"] for r in find_licences(frame(spark, rows), known_licences(spark)).collect()}
    assert {i: found[i] for i in range(1, 6)} == {1: ["MIT"], 2: [], 3: [], 4: ["MIT"], 5: ["Apache-2.0"]}
    assert all(name in found[i] for i, name in names.items())


LONG = "A sentence of the article that is long enough to stand out from what surrounds it."
AD = '<div class="ad">Buy now</div>'
PAGES = [
    (f"<nav><a>Home</a></nav><article><h1>Title</h1><p>{LONG}</p><p>Short.</p></article><footer>Foot</footer>", f"Title\n{LONG}\nShort."),
    (f'<div class="menu"><a>Home</a></div><div><p>{LONG}<p>Caf&eacute; &lt;b&gt;\n  x</div><div id="comments"><p>{LONG}</p></div>', f"{LONG}\nCafé <b> x"),
    (f'<body class="has-sidebar"><script>if (a < b) "</p>"</script><main>{LONG}<aside>Aside</aside> on<br>and on</main>', f"{LONG}\non and on"),
    (f"<div><a>One</a></div><div><a>Two</a></div><div><a>Three</a></div><div><a>Four</a></div><p>{LONG}</p><p>End.</p>", f"{LONG}\nEnd."),
    (f"<article><header><h1>Title</h1></header><p>{LONG}</p><form><input><button>Go</button></form></article>", f"Title\n{LONG}"),
    (f'<!-- <p>{LONG}</p> --><p title="a > b">Only this</p>', "Only this"),
    (f"<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div><aside>Aside</aside><article>A teaser.</article>", f"Title\n{LONG}\n{LONG}"),
    (f"<article><p>{LONG}</p>{'<p><a>Link</a></p>' * 4}<p>End.</p></article>", f"{LONG}\n" + "Link\n" * 4 + "End."),
    (f"<div><h1>Title</h1>{AD}<p>{LONG}</p>{AD}<p>Short.</p>{AD}<p>{LONG}</p>{AD}<p>End.</p></div><footer>Foot</footer>", f"Title\n{LONG}\nShort.\n{LONG}\nEnd."),
    (f"<body><p>{LONG}</p>{AD}<p>Short.</p>{AD}<p>End.</p></body>", f"{LONG}\nShort.\nEnd."),
    (f"<div>Site name</div><nav>Home</nav><div><div>{LONG}</div>{AD}<div>Short.</div></div>", f"{LONG}\nShort."),
    ("<nav>Home</nav><article><a>Only a link</a></article>", "Only a link"),
    ("no markup", "no markup"), ("", ""), (None, ""), ("<p></p><br>", ""), ("<nav>Home", ""), ("a < b > c", "a < b > c"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_extract_main_text(spark):
    long_page = "<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>"
    pages = [(i, None, h, "x") for i, (h, _) in enumerate(PAGES)] + [(99, "u", long_page, "x"), (99, "u", long_page, "x")]
    found = extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string, text string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in found)
    assert texts == {i: t for i, (_, t) in enumerate(PAGES)} | {99: "\n".join([LONG] * 20_000)}


def test_languages_are_found_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 1 << 14)
    texts = pa.array(["word and letter " * 500] * 1000 + [None, ""])
    list(language_id.feature_blocks(texts[:2]))  # fills the table of letters
    tracemalloc.start()
    try:
        starts = [(first, len(offsets) - 1) for first, _, offsets in language_id.feature_blocks(texts)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [first for first, _ in starts[1:]] + [len(texts)] == [first + n for first, n in starts]
    assert peak < 3_000_000  # of 8 million characters
