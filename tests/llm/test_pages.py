"""Test main-text extraction and language identification. All pages and URLs are synthetic."""

import numpy as np
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from wattloom.llm.extraction import MainTextExtractor
from wattloom.llm.html_blocks import page_blocks
from wattloom.llm.language import LanguageModel, identify_languages
from wattloom.llm.lstm import BidirectionalLstm
from wattloom.llm.page_layouts import MAIN_CONTENT_MARKER, SyntheticPageGenerator

ENGLISH = "The river rose through the night, and by morning the whole village had gathered on the hill to watch."
GERMAN = "Der Fluss stieg in der Nacht, und am Morgen hatte sich das ganze Dorf auf dem Hügel versammelt."
NAV_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
ARTICLE_HTML = f"<h1>High water</h1><p>{ENGLISH} {ENGLISH}<p>Nobody was hurt.<h2>What next</h2><p>{ENGLISH} {GERMAN}"
ARTICLE_TEXT = f"High water\n\n{ENGLISH} {ENGLISH}\n\nNobody was hurt.\n\nWhat next\n\n{ENGLISH} {GERMAN}"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string").repartition(3)
    )


@pytest.fixture(scope="module")
def extractor(spark) -> MainTextExtractor:
    return MainTextExtractor.fit(create_pages_df(spark, []))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a\n <b>b</b>c<br>d<p>e &amp;amp; &#x41;&#66;&nbsp;&copy",
            ["a bc d", "e &amp; AB ©"],
        ),
        (
            '<script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>x --><title>t</title>a',
            ["a"],
        ),
        (
            '<div title="a > b">1 < 2</div>rest<p hidden>x</p><p style="display: none">y',
            ["1 < 2", "rest"],
        ),
        ("</div></p><![odd]><ul><li>a<li>b</ul><p>cut <a hre", ["a", "b", "cut"]),
        (f"&#{'9' * 5_000};", ["�"]),
        ('<script src=/js/>"<script>"</script>a<script src="x"/>b<svg/>c', ["abc"]),
        (
            "a<svg><svg></svg><svg/><text>x</text></svg>b<template><template></template>y",
            ["ab"],
        ),
    ],
    ids=[
        "inline",
        "never shown",
        "attributes",
        "broken",
        "overlong reference",
        "last slash",
        "nested",
    ],
)
def test_splits_visible_text_into_blocks(html, blocks):
    assert [block.text for block in page_blocks(html)] == blocks


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalLstm(
        [array.astype(float) for array in BidirectionalLstm.untrained(4, 3).weights]
    )
    inputs = rng.normal(size=(8, 4))
    offsets = np.array([0, 2, 2, 7, 8])
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0, 1])

    def loss(weights) -> float:
        return (
            -np.nansum(
                np.log(
                    np.abs(
                        1
                        - labels
                        - BidirectionalLstm(weights).probabilities(inputs, offsets)
                    )
                )
            )
            / 8
        )

    for i, gradient in enumerate(network.gradients(inputs, offsets, labels)):
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_weights = [
            array + delta if j == i else array
            for j, array in enumerate(network.weights)
        ]
        assert loss(perturbed_weights) - loss(network.weights) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize(
    "html",
    [
        f'<header>The Daily{NAV_HTML}</header><div id="cookieBanner">We use cookies to improve this site.</div>'
        f"<main><article>{ARTICLE_HTML}<form><label>Your mail</label></form></article>"
        f'<section id="comments"><p>{GERMAN}</section></main><aside><p>{ENGLISH}</aside><footer>Imprint</footer>',
        f'<div class="nav">{NAV_HTML}</div><div class="post">{ARTICLE_HTML}<div class="ad">Buy boots now.</div></div>'
        f'<div class="comments"><div class="comment"><p>{ENGLISH}</div></div><div class="footer">Imprint</div>',
        f"<div>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_HTML}</div><div>&copy; The Daily</div>",
        f'<nav>{NAV_HTML}</nav><article>{ARTICLE_HTML}<section id="comments"><article><p>{GERMAN}</article></section></article>',
    ],
    ids=["semantic", "classes", "anonymous", "comments within"],
)
def test_extracts_article_from_handwritten_layouts(extractor, html):
    assert extractor.extract([f"<html><body>{html}"]) == [ARTICLE_TEXT]


def test_classifies_blocks_of_held_out_pages_accurately(extractor):
    generator = SyntheticPageGenerator(f"{ENGLISH} {GERMAN}".split(), seed=1)
    labelled_pages = [generator.page() for _ in range(300)]
    predicted = [
        set(text.split("\n\n"))
        for text in extractor.extract(
            [page.replace(MAIN_CONTENT_MARKER, "") for page in labelled_pages]
        )
    ]
    block_texts = [
        [block.text for block in page_blocks(page)] for page in labelled_pages
    ]
    expected = [
        {
            text.replace(MAIN_CONTENT_MARKER, "")
            for text in page
            if MAIN_CONTENT_MARKER in text
        }
        for page in block_texts
    ]
    assert sum(len(a & b) for a, b in zip(predicted, expected)) > 0.97 * sum(
        len(a | b) for a, b in zip(predicted, expected)
    )


def test_handles_empty_duplicate_long_and_deeply_nested_pages(spark, extractor):
    long_html = (
        f"<body><nav>{NAV_HTML}</nav><article>{f'<p>{ENGLISH}' * 25_000}</article>"
    )
    nested_html = f"<body>{'<div>' * 20_000}<article>{ARTICLE_HTML}"
    pages_df = create_pages_df(
        spark,
        [
            (1, None, None),
            (1, None, None),
            (2, "", ""),
            (3, None, long_html),
            (None, None, nested_html),
        ],
    )
    actual = collect_sorted_rows(
        pages_df.select("page_id", extractor.main_text("html").alias("text"))
    )
    assert actual == [
        (1, ""),
        (1, ""),
        (2, ""),
        (3, "\n\n".join([ENGLISH] * 25_000)),
        (None, ARTICLE_TEXT),
    ]
    assert create_pages_df(spark, []).select(extractor.main_text("html")).isEmpty()


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (1, ENGLISH * 200, None, "en"),
        (2, GERMAN * 200, None, "DE"),
        (3, None, None, "en"),
        (4, "unlabelled"),
    ]
    return LanguageModel.fit(create_documents_df(spark, rows))


def test_language_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model
):
    cases = [
        (
            "https://shop.example.de/a",
            f'<html lang="de"><nav>{GERMAN * 3}</nav><p>{ENGLISH}',
            "en",
        ),
        (None, "<html xml:lang='DE-at'>", "de"),
        (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        ("HTTP://user@WWW.Dorf.example.org:80/empty", None, "de"),
        ("https://new.fluss.co.uk/", "", "de"),
        ("https://unseen.example.at/", "", "de"),
        ("not an address", "", "en"),
        ("https://town.example.org/", "川の水は夜のうちに増えました。" * 5, "und"),
        (
            "https://town.example.org/",
            f"<p>{ENGLISH * 9_000}<p>{GERMAN * 20_000}",
            "de",
        ),
    ]
    background_pages = [("https://dorf.example.org/", GERMAN)] * 12 + [
        ("https://old.fluss.co.uk/", GERMAN)
    ] * 9
    background_pages += [
        ("https://town.example.org/", ENGLISH),
        ("https://river.co.uk/", ENGLISH),
    ] * 30
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)] + [
        (None, *page) for page in background_pages
    ]
    actual = collect_sorted_rows(
        identify_languages(create_pages_df(spark, rows), model),
        "page_id",
        "lang",
        "confidence",
    )
    assert len(actual) == len(rows) and all(
        1 / 3 < confidence <= 1 for *_, confidence in actual
    )
    assert [lang for _, lang, _ in actual[: len(cases)]] == [lang for *_, lang in cases]


def test_page_is_excluded_from_its_own_host_prior(spark, model):
    rows = [(1, "https://only.example.org/", "er"), (2, None, "er")]
    (_, with_host), (_, without_host) = collect_sorted_rows(
        identify_languages(create_pages_df(spark, rows), model), "page_id", "confidence"
    )
    assert with_host == pytest.approx(without_host)


def test_empty_input_returns_no_rows_and_untrained_model_returns_undetermined(
    spark, model
):
    assert identify_languages(create_pages_df(spark, []), model).isEmpty()
    untrained_model = LanguageModel.fit(create_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(
            create_pages_df(spark, [(1, None, ENGLISH)]), untrained_model
        ),
        "lang",
    ) == [("und",)]
