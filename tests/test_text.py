"""Tests for sentence segmentation, search and persisted indexes."""

import random
from math import log

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, get_physical_plan, sorted_rows, run_sql
from tests.odd_tables import write_tables
from winnowry.functions.text import sentence_end_pattern
from winnowry.jobs import retrieval
from winnowry.jobs.deliveries import DeliveryIndex
from winnowry.operators import search, sentences, tfidf
from winnowry.operators.index import build_index
from winnowry.operators.sentences import Analyzer
from winnowry.operators.vocabulary import corpus_summary
from winnowry.plans import text, text_sql
from winnowry.plans.books import load_book_analyzer, rename_to_book_columns
from winnowry.sources.corpus import as_documents
from winnowry.sources.tables import read_table

SAMPLE_TEXT = "Война и мир. Мир, мир! И? Кто-то ждёт café 12."

ANALYSES = (
    sentences.document_sentences,
    sentences.corpus_sentences,
    sentences.document_terms,
)


def make_documents_df(spark, *texts: str):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture
def sample_sentences(spark):
    return sentences.corpus_sentences(
        make_documents_df(spark, SAMPLE_TEXT), Analyzer(["и"])
    )


@pytest.fixture
def odd_books(spark, odd_dir):
    return as_documents(read_table(spark, odd_dir, "books"))


def test_sentences_are_numbered_after_empty_ones_are_dropped(sample_sentences):
    assert sorted_rows(sample_sentences, "sent_id", "tokens") == [
        (0, ["война", "мир"]),
        (1, ["мир", "мир"]),
        (2, ["кто", "то", "ждёт", "caf"]),
    ]


def test_search_terms_are_not_normalized(sample_sentences):
    index = build_index(sample_sentences)
    expected = {
        "мир война": [0],
        "мир мир": [0, 1],
        "Мир": [],
        "и": [],
        "ми": [],
        "": [],
    }
    for terms, expected_ids in expected.items():
        hits = search.search_all_terms(index, terms.split()).collect()
        assert [row.sent_id for row in hits] == expected_ids


def test_corpus_search_without_terms_returns_no_rows(spark):
    assert search.search_with_scores(
        make_documents_df(spark, SAMPLE_TEXT), Analyzer(), []
    ).isEmpty()


@pytest.mark.parametrize("smooth, rare, common", [(True, 1.5, 1), (False, 3, 1.5)])
def test_smoothed_and_unsmoothed_idf(sample_sentences, smooth, rare, common):
    scores = tfidf.tfidf_lookup(tfidf.tfidf(sample_sentences, smooth), sent_ids=[0])
    expected = {"война": log(rare) / 2, "мир": log(common) / 2}
    assert dict(sorted_rows(scores, "term", "tfidf")) == pytest.approx(expected)


def test_segmentation_does_not_split_on_initials_abbreviations_or_numbers(spark):
    expected = [
        "В 1812 Г. Кутузов и М. И. Платов шли 3.5 дня, т. е. Долго.",
        "«Правда?!»",
        "— Да… или нет.",
        "(Это друг.)",
        "Снег (2 см.)",
        "Подпись \N{DESERET CAPITAL LETTER BEE}. Конец",
    ]
    actual = sentences.segment_sentences(
        make_documents_df(spark, " \r\n\xa0".join(expected) + "\n")
    )
    assert sorted_rows(actual, "pos", "sentence") == list(enumerate(expected))


def test_analyzer_accepts_custom_letter_and_sentence_end_patterns(spark):
    analyzer = Analyzer(letters=r"\p{L}", sentence_end=sentence_end_pattern(["mme"]))
    actual = sentences.document_sentences(
        make_documents_df(spark, "Mme. Zoé rit. Ça va"), analyzer
    )
    assert sorted_rows(actual, "sent_no", "tokens") == [
        (0, ["mme", "zoé", "rit"]),
        (1, ["ça", "va"]),
    ]


@pytest.mark.parametrize("passage_chars", [1, 13])
def test_results_are_independent_of_passage_size(odd_books, passage_chars):
    for split in sentences.split_sentences, sentences.segment_sentences:
        assert sorted_rows(
            split(odd_books, passage_chars=passage_chars)
        ) == sorted_rows(split(odd_books))
    unchunked = Analyzer(["и"], passage_chars=10**6)
    chunked = Analyzer(["и"], passage_chars=passage_chars)
    for analyze in ANALYSES:
        assert sorted_rows(analyze(odd_books, chunked)) == sorted_rows(
            analyze(odd_books, unchunked)
        )


def test_random_text_segmentation_matches_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *'...?!…»")«(—   \r\n\xa0\x85\x1c',
        *"Я я г Гг стр ул É 7 🙂".split(),
        "\N{BOM}",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(2000)
    ]
    rows = [(book_id, None, None, body) for book_id, body in enumerate(texts)]
    data_dir = write_tables(tmp_path, {"books": rows, "stop_words": [(0, "я")]})
    books = as_documents(read_table(spark, data_dir, "books"))
    analyzer = Analyzer(["я"], sentence_end=sentence_end_pattern(), passage_chars=3)
    for result, sql in [
        (sentences.split_sentences(books, passage_chars=3), text_sql.SPLIT_SENTENCES),
        (
            sentences.segment_sentences(books, passage_chars=3),
            text_sql.SEGMENT_SENTENCES,
        ),
        (
            tfidf.tfidf(sentences.corpus_sentences(books, analyzer)),
            text_sql.SEGMENTED_TFIDF_SCORES,
        ),
    ]:
        assert_same_table(
            rename_to_book_columns(result).toArrow(), run_sql(sql, data_dir)
        )


def test_joined_stop_list_matches_inline_stop_list(spark, odd_books):
    words = spark.createDataFrame([("и",), ("мир",), ("мир",), (None,)], "word string")
    inline, joined = (Analyzer().with_stop_list(words, limit) for limit in (10, 1))
    assert inline.stop_table is None and not joined.stop_words
    for analyze in ANALYSES:
        expected = analyze(odd_books, inline)
        assert sorted_rows(
            analyze(odd_books, joined), *expected.columns
        ) == sorted_rows(expected)


@pytest.mark.parametrize("passage_chars", [3, 2048])
def test_corpus_search_scores_match_full_tfidf(odd_books, passage_chars):
    analyzer = Analyzer(["и", "глава"], passage_chars=passage_chars)
    all_scores = tfidf.tfidf(sentences.corpus_sentences(odd_books, analyzer))
    for terms in ["школа"], ["мир", "война"], ["глава"], ["Мир"], ["ми"]:
        scores = tfidf.tfidf_lookup(all_scores, terms=terms)
        hits = scores.groupBy("sent_id").count().filter(F.col("count") == len(terms))
        actual = search.search_with_scores(odd_books, analyzer, terms).select(
            scores.columns
        )
        assert_same_table(
            actual.toArrow(), scores.join(hits, "sent_id", "semi").toArrow()
        )


def test_corpus_summary_scans_input_once(odd_books):
    assert (
        get_physical_plan(corpus_summary(odd_books, Analyzer(["и"]))).count("FileScan")
        == 1
    )


def test_results_match_across_inline_stop_word_limit(spark, odd_books):
    results = []
    for n_stop_words in 2000, 2001:
        words = spark.range(n_stop_words).selectExpr(
            "if(id = 0, 'и', if(id = 1, 'ок', id || '')) AS word"
        )
        analyzer = Analyzer().with_stop_list(words)
        hits = search.search_with_scores(odd_books, analyzer, ["мир"])
        results.append(
            (sorted_rows(corpus_summary(odd_books, analyzer)), sorted_rows(hits))
        )
    assert analyzer.stop_table is not None and results[0] == results[1]


def test_ranked_search_with_term_count_above_pushdown_limit(spark, medium_dir):
    terms = read_table(spark, medium_dir, "search_requests").select(F.explode("terms"))
    assert terms.distinct().count() > search.PUSHED_TERMS
    ranked = text.ranked_search(spark, medium_dir).toArrow()
    assert_same_table(ranked, run_sql(text_sql.RANKED_SEARCH, medium_dir))


def test_reindexing_text_files_replaces_index(spark, tmp_path):
    books_dir = tmp_path / "books"
    stop_list_path = tmp_path / "stop.txt"
    index_dir = str(tmp_path / "index")
    books_dir.mkdir()
    stop_list_path.write_bytes(" и \r\n\r\n".encode())
    (books_dir / "7.txt").write_bytes(SAMPLE_TEXT.encode())
    report = retrieval.index_books(
        spark, str(books_dir), index_dir, str(stop_list_path)
    )
    assert (report.n_sentences, report.n_terms) == (3, 6)

    (books_dir / "7.txt").write_bytes("Школа. Мир и война".encode())
    retrieval.index_books(spark, str(books_dir), index_dir, str(stop_list_path))
    hits = retrieval.search_index(spark, index_dir, ["война мир", "ждёт"])
    assert sorted_rows(hits) == [("война мир", 1, 7, 1)]


@pytest.mark.parametrize(
    "batches",
    [
        [(8, 12, 2**62), (5, 7, 13), (8, 5), (-3, 9, 10, 11)],
        [(5, 7, 13, 11), None, (7,)],
    ],
)
def test_index_upsert_is_independent_of_batching(spark, odd_dir, tmp_path, batches):
    documents = as_documents(
        read_table(spark, odd_dir, "books"), "file_name", "received_at"
    )
    analyzer = load_book_analyzer(spark, odd_dir)
    for batch_index, doc_ids in enumerate(batches):
        index = DeliveryIndex(spark, str(tmp_path))
        index.merge(
            documents.filter(F.col("doc_id").isin(*doc_ids)) if doc_ids else documents,
            analyzer,
        )
        if batch_index == 1:
            index.compact()
    expected = run_sql(text_sql.BOOK_INDEX_UPSERT, odd_dir)
    assert_same_table(rename_to_book_columns(index.postings()).toArrow(), expected)
