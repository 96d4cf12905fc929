"""Tests for language identification: accuracy on held-out documents, and each signal on synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import struct

from tests.landing import values
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, prose, with_conflicting_columns
from voltyard.llm import language_id
from voltyard.llm.addresses import (
    extract_registered_domain,
    extract_host,
    extract_public_suffix,
)
from voltyard.llm.language_id import LanguageIdentifier, TextModel
from voltyard.llm.queries import languages, read_table
from voltyard.llm.training import held_out

SYLLABLES = {"de": "sch ung ei ber tz ü".split(), "fr": "eau qu oi é ment aux".split()}
PAGE_SCHEMA = "page_id long, url string, html string"
DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(7)
    rows = [
        (lang, prose(rng, 300, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    rows += [(None, "x"), ("de", None)]
    return LanguageIdentifier(
        TextModel.fit(make_df(spark, "lang string, text string", rows))
    )


def make_page(text, declared_lang=None):
    return f"<html{f' lang={declared_lang}' if declared_lang else ''}><p>{text}"


def test_accuracy_on_held_out_documents_and_pages(spark, medium_corpus):
    predictions = languages(spark, medium_corpus).toPandas()
    labels = (
        read_table(spark, medium_corpus, "documents")
        .where(held_out())
        .select("doc_id", "lang")
        .toPandas()
    )
    joined = predictions.merge(labels, on="doc_id")
    pages = predictions.dropna(subset="page_id")
    assert (
        len(joined) == len(labels)
        and len(pages) == read_table(spark, medium_corpus, "pages").count()
    )
    assert (joined.lang_x == joined.lang_y).mean() >= 0.98
    assert (pages.text_lang == pages.declared).mean() >= 0.98


@pytest.mark.parametrize(
    "max_broadcast_rows", [1_000, 0], ids=["broadcast", "too many hosts to broadcast"]
)
def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, identifier, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(language_id, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(8)
    host_langs = {
        "de.shop.com": "de",
        "fr.shop.com": "fr",
        "www.revue.com": "fr",
        "eins.de": "de",
        "un.fr": "fr",
    }
    host_langs["www.blatt.com"] = "de"
    pages = [
        (f"http://{host}/", make_page(prose(rng, 40, SYLLABLES[lang]), lang))
        for host, lang in host_langs.items()
    ] * 20
    cases = [
        ("http://de.shop.com/cart", make_page("2026"), "de"),
        ("http://fr.shop.com/cart", make_page("2026"), "fr"),
        ("http://new.revue.com/", None, "fr"),
        ("http://deux.fr/", "", "fr"),
        ("http://zwei.de/", "", "de"),
        (None, make_page("2026", "FR-ca"), "fr"),
        ("http://eins.de/", make_page(prose(rng, 40, SYLLABLES["fr"]), "de"), "fr"),
        (
            "http://eins.de/",
            f"<nav>{prose(rng, 400, SYLLABLES['de'])}</nav>{prose(rng, 40, SYLLABLES['fr'])}",
            "fr",
        ),
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, *row[:2]) for page_id, row in enumerate(cases + pages)],
    )
    result = identifier.fuse(
        identifier.page_evidence(
            with_conflicting_columns(pages_df, "host", "lang", "votes", "found")
        )
    ).toPandas()
    result = result.sort_values("page_id")[: len(cases)]
    assert list(result.lang) == [lang for *_, lang in cases]
    assert list(result.text_lang) == [None] * 6 + ["fr"] * 2
    assert result.confidence.between(0.7, 1).all()


def test_uninformative_declared_language_is_downweighted(spark, identifier):
    rng = random.Random(9)
    pages = [
        make_page(prose(rng, 40, syllables), "fr") for syllables in SYLLABLES.values()
    ] * 100
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, None, html)
            for page_id, html in enumerate([make_page("", "fr"), *pages])
        ],
    )
    result = identifier.fuse(identifier.page_evidence(pages_df)).where("page_id = 0")
    assert values(result, "confidence") == [pytest.approx(0.5, abs=0.02)]


def test_prior_uses_hierarchical_leave_one_out_smoothing(spark, identifier):
    schema = "host string, declared string, likelihoods array<double>"
    result = identifier.fuse(
        make_df(
            spark,
            schema,
            [("a.b.c", None, [-900.0, 0.0]), ("a.b.c", None, [0.0, -1e-9])],
        )
    )
    prior = 2.5 / 4
    for _ in language_id.LEVELS:
        prior = (1 + 5 * prior) / (1 + 5)
    assert values(result, "lang", "confidence") == [
        ("fr", pytest.approx(prior)),
        ("fr", 1.0),
    ]


def test_posteriors_match_reference_implementation(spark, identifier):
    rng = random.Random(11)
    hosts = ["a.one.de", "b.one.de", "a.two.de", "a.one.fr"]
    rows = [
        (n, rng.choice(hosts), rng.choice([None, "de", "fr", "xx"]), rng.uniform(-3, 3))
        for n in range(60)
    ]
    rows = [
        (n, host, declared, [min(log_ratio, 0.0), min(-log_ratio, 0.0)])
        for n, host, declared, log_ratio in rows
    ]
    text_probs = np.exp([row[3] for row in rows])
    text_probs /= text_probs.sum(axis=1, keepdims=True)
    schema = "page_id long, host string, declared string, likelihoods array<double>"
    for actual in identifier.fuse(make_df(spark, schema, rows)).collect():
        other_rows = [row for row in rows if row[0] != actual.page_id]
        prior = (text_probs.sum(axis=0) + 1) / (len(rows) + 2)
        for suffix in (actual.host[-2:], actual.host[2:], actual.host):
            suffix_counts = text_probs[
                [n for n, host, _, _ in other_rows if host.endswith(suffix)]
            ].sum(axis=0)
            prior = (suffix_counts + 5 * prior) / (suffix_counts.sum() + 5)
        if actual.declared:
            same_declared = text_probs[
                [n for n, _, declared, _ in other_rows if declared == actual.declared]
            ].sum(axis=0)
            any_declared = text_probs[
                [n for n, _, declared, _ in other_rows if declared]
            ].sum(axis=0)
            prior *= (
                same_declared
                + 5 * np.where(np.array(["de", "fr"]) == actual.declared, 0.8, 0.1)
            ) / (any_declared + 5)
        joint = prior * text_probs[actual.page_id]
        assert actual.lang == ["de", "fr"][joint.argmax()]
        assert actual.confidence == pytest.approx(joint.max() / joint.sum())


def test_per_host_priors_with_hundreds_of_languages(spark):
    lang_codes = tuple(f"l{i:03}" for i in range(300))
    large_identifier = LanguageIdentifier(
        TextModel(lang_codes, np.zeros((len(lang_codes), 1)))
    )
    text_rows = [
        (
            f"host{lang_idx}.org",
            None,
            [0.0 if n == lang_idx else -900.0 for n in range(300)],
        )
        for lang_idx in (0, 150, 299)
    ]
    no_text_rows = [(host, None, [0.0] * 300) for host, _, _ in text_rows]
    result = large_identifier.fuse(
        make_df(
            spark,
            "host string, declared string, likelihoods array<double>",
            text_rows * 9 + no_text_rows,
        )
    )
    assert values(result.where("text_lang IS NULL"), "lang", by=["host"]) == [
        "l000",
        "l150",
        "l299",
    ]


def test_ties_resolve_to_first_language_and_max_languages_is_enforced(
    spark, identifier
):
    evidence = identifier.document_evidence(
        make_df(spark, DOCUMENT_SCHEMA, [(1, "2026", "web")] * 2)
    )
    assert values(identifier.fuse(evidence), "lang", "confidence") == [("de", 0.5)] * 2
    with pytest.raises(ValueError, match="max_languages"):
        TextModel.fit(
            make_df(spark, "lang string, text string", [("de", "a"), ("fr", "b")]),
            max_languages=1,
        )


def test_edge_case_documents_are_classified_on_full_text(spark, identifier):
    rng = random.Random(10)
    mostly_french = prose(rng, 5_000, SYLLABLES["de"]) + prose(
        rng, 50_000, SYLLABLES["fr"]
    )
    rows = [(1, text, None) for text in EDGE_CASE_TEXTS] + [
        (None, mostly_french, "Web")
    ]
    result = identifier.fuse(
        identifier.document_evidence(make_df(spark, DOCUMENT_SCHEMA, rows))
    ).collect()
    assert len(result) == len(rows) and all(
        0.5 <= row.confidence <= 1 for row in result
    )
    assert [row.lang for row in result if row.doc_id is None] == ["fr"]


def test_empty_tables(spark):
    untrained = LanguageIdentifier(
        TextModel.fit(make_df(spark, "lang string, text string", []))
    )
    assert (
        untrained.fuse(
            untrained.page_evidence(make_df(spark, PAGE_SCHEMA, []))
        ).collect()
        == []
    )
    evidence = untrained.document_evidence(
        make_df(spark, DOCUMENT_SCHEMA, [(1, "a", "b")])
    )
    assert values(untrained.fuse(evidence), "lang") == ["und"]


def test_extracts_host_domain_and_suffix_from_url(spark):
    expected = {
        "HTTPS://me:pw@WWW.Shop.co.uk.:8080/a?b=c.de": (
            "www.shop.co.uk",
            "shop.co.uk",
            "co.uk",
        ),
        "blog.example.de#x.fr": ("blog.example.de", "example.de", "de"),
        "//localhost:80": ("localhost", "localhost", "localhost"),
        None: ("", "", ""),
    }
    hosts_df = make_df(spark, "url string", zip(expected)).withColumn(
        "host", extract_host("url")
    )
    assert (
        dict(
            hosts_df.select(
                "url",
                struct(
                    "host",
                    extract_registered_domain("host"),
                    extract_public_suffix("host"),
                ),
            ).collect()
        )
        == expected
    )
