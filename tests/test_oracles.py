"""Each query against a DuckDB statement of its answer over the same tables."""

import pytest

from tally.plans import classifier, corpus_queries as cq
from conftest import duck, odd_dir, same_bag, sf_dir, sig_rows

CASES = [
    (cq.tokenize_word, cq.TOKENIZE_WORD_SQL),
    (cq.tokenize_alpha, cq.TOKENIZE_ALPHA_SQL),
    (cq.clean_string, cq.CLEAN_STRING_SQL),
    (cq.label_filter, cq.LABEL_FILTER_SQL),
    (cq.prepare_corpus, cq.PREPARE_CORPUS_SQL),
    (cq.bag_of_words, cq.BAG_OF_WORDS_SQL),
    (cq.class_frequencies, cq.CLASS_FREQUENCIES_SQL),
    (cq.token_stream, cq.TOKEN_STREAM_SQL),
    (cq.assign_ids, cq.ASSIGN_IDS_SQL),
    (cq.vocabulary_size, cq.VOCABULARY_SIZE_SQL),
    (cq.corpus_profile, cq.CORPUS_PROFILE_SQL),
    (cq.review_quality_check, cq.REVIEW_QUALITY_CHECK_SQL),
    (cq.review_dedup, cq.REVIEW_DEDUP_SQL),
    (cq.duplicate_texts, cq.DUPLICATE_TEXTS_SQL),
    (cq.review_variant_load, cq.REVIEW_VARIANT_LOAD_SQL),
    (cq.materialize_table, cq.PREPARE_CORPUS_SQL),
    (classifier.nb_likelihoods, classifier.NB_LIKELIHOODS_SQL),
    (classifier.nb_priors, classifier.NB_PRIORS_SQL),
    (classifier.nb_model, classifier.NB_MODEL_SQL),
    (classifier.nb_token_likelihoods, classifier.NB_TOKEN_LIKELIHOODS_SQL),
    (classifier.nb_doc_likelihoods, classifier.NB_DOC_LIKELIHOODS_SQL),
    (classifier.nb_predict_linear, classifier.NB_PREDICT_LINEAR_SQL),
    (classifier.nb_predict_swapped, classifier.NB_PREDICT_SWAPPED_SQL),
    (classifier.nb_predict_log, classifier.NB_PREDICT_LOG_SQL),
    (classifier.nb_accuracy, classifier.NB_ACCURACY_SQL),
    (classifier.confusion_counts, classifier.CONFUSION_COUNTS_SQL),
    (classifier.underflow_report, classifier.UNDERFLOW_REPORT_SQL),
    (classifier.business_sentiment, classifier.BUSINESS_SENTIMENT_SQL),
    (classifier.top_class_words, classifier.TOP_CLASS_WORDS_SQL),
    (classifier.kfold_accuracy, classifier.KFOLD_ACCURACY_SQL),
    (classifier.rule_disagreement, classifier.RULE_DISAGREEMENT_SQL),
    (classifier.class_report, classifier.CLASS_REPORT_SQL),
    (classifier.rule_accuracy_by_length, classifier.RULE_ACCURACY_BY_LENGTH_SQL),
]


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, folder, query, sql):
    got = sig_rows([tuple(r) for r in query(spark, folder).collect()])
    want = sig_rows(duck(folder).execute(sql).fetchall())
    if query is classifier.top_class_words:
        # Scores equal to ten digits may still order differently in the last
        # bit between engines, so compare the ranked words without the rank.
        got = [(r[0], r[2], r[3]) for r in got]
        want = [(r[0], r[2], r[3]) for r in want]
    assert len(got) == len(want)
    assert same_bag(got, want)
