"""Reference SQL (DuckDB) for the reports whose result SQL can state.

Each statement reads the input tables as views named after them and
returns the same columns as the report of the same name.
"""

from __future__ import annotations

from textmood.functions.text import CLEAN_TEXT_SQL, clean_text_sql
from textmood.operators.corpus import (
    CLEANED_COLLISIONS_SQL,
    CSV_INGEST_SQL,
    DATASET_INGEST_STATS_SQL,
    PREVIEW_SQL,
    PREPARE_CORPUS_SQL,
    QUARANTINE_INVALID_POSTS_SQL,
)
from textmood.operators.expansion import LEXICON_EXPANSION_JOB_SQL
from textmood.operators.features import (
    CLASSIFICATION_METRICS_SQL,
    CLASSIFIER_JOB_SQL,
    DOCUMENT_KEYWORDS_SQL,
    CONFUSION_MATRIX_SQL,
    DISCRIMINATIVE_TERMS_SQL,
    INCREMENTAL_MODEL_UPDATE_SQL,
    MODEL_LEXICON_DISAGREEMENT_SQL,
    NB_PROBABILITY_SQL,
    SCORE_POSTS_WITH_MODEL_SQL,
    ROC_CURVE_SQL,
    TFIDF_WEIGHTS_SQL,
    LABEL_ENCODING_SQL,
    RUN_SUMMARY_SQL,
    NB_MODEL_SQL,
    NB_PREDICT_SQL,
    ROC_AUC_SQL,
    TFIDF_VOCABULARY_SQL,
    TRAIN_TEST_SPLIT_SQL,
    TRAINING_GATE_SQL,
    TRAINING_SET_SQL,
)
from textmood.operators.posts import (
    AUTHOR_SENTIMENT_PROFILE_SQL,
    DAILY_SENTIMENT_TREND_SQL,
    LANGUAGE_SENTIMENT_SQL,
    LATE_ARRIVAL_REPORT_SQL,
    LATEST_POST_VERSIONS_SQL,
    NEGATIVE_SPIKE_ALERTS_SQL,
    SCORED_POSTS_UPSERT_SQL,
    TOPIC_SENTIMENT_SQL,
)
from textmood.operators.reports import (
    SCORE_POINT_BINS_SQL,
    SCORE_POINTS_SQL,
    LEXICON_HITS_SQL,
    REUPLOAD_SENTIMENT_DRIFT_SQL,
    SENTIMENT_BATCH_JOB_SQL,
    SENTIMENT_COUNTS_SQL,
    SENTIMENT_DISTRIBUTION_SQL,
    SENTIMENT_SHARES_SQL,
    TEXTS_BY_LABEL_SQL,
)
from textmood.operators.sentiment import LEXICON_VALIDATION_SQL, SCORE_SENTIMENT_SQL
from textmood.operators.trends import DAILY_SENTIMENT_REVISIONS_SQL, EMERGING_WORDS_SQL
from textmood.operators.words import (
    FORMAT_TEXT_SQL,
    LABEL_COLLOCATIONS_SQL,
    LABEL_TERM_WEIGHTS_SQL,
    LEMMATIZE_SQL,
    TOP_WORDS_BY_LABEL_SQL,
    TOP_WORDS_BY_TOPIC_SQL,
    TOP_WORDS_SQL,
    UNKNOWN_FREQUENT_WORDS_SQL,
    WORD_FREQUENCIES_SQL,
)
from textmood.plans.runs import CONVERSATIONS_SENTIMENT_SQL, DOCUMENTS_ENTRY_SQL
from textmood.plans.withdrawal import BATCH_WITHDRAWAL_JOB_SQL
from textmood.streaming.scoring import (
    STREAMING_LABEL_COUNTS_SQL,
    STREAMING_SCORING_SINK_SQL,
    WINDOWED_SENTIMENT_STREAM_SQL,
)

# The summary reads the shares statement as its first part.
_RUN_SUMMARY = RUN_SUMMARY_SQL.replace("{shares}", SENTIMENT_SHARES_SQL)

QUERIES = {
    "prepare_corpus": PREPARE_CORPUS_SQL,
    "dataset_ingest_stats": DATASET_INGEST_STATS_SQL,
    "quarantine_invalid_posts": QUARANTINE_INVALID_POSTS_SQL,
    "latest_post_versions": LATEST_POST_VERSIONS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "preview": PREVIEW_SQL,
    "cleaned_collisions": CLEANED_COLLISIONS_SQL,
    "score_sentiment": SCORE_SENTIMENT_SQL,
    "sentiment_counts": SENTIMENT_COUNTS_SQL,
    "score_points": SCORE_POINTS_SQL,
    "score_point_bins": SCORE_POINT_BINS_SQL,
    "texts_by_label": TEXTS_BY_LABEL_SQL,
    "training_set": TRAINING_SET_SQL,
    "training_gate": TRAINING_GATE_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "sentiment_shares": SENTIMENT_SHARES_SQL,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
    "lexicon_validation": LEXICON_VALIDATION_SQL,
    "topic_sentiment": TOPIC_SENTIMENT_SQL,
    "daily_sentiment_trend": DAILY_SENTIMENT_TREND_SQL,
    "author_sentiment_profile": AUTHOR_SENTIMENT_PROFILE_SQL,
    "language_sentiment": LANGUAGE_SENTIMENT_SQL,
    "negative_spike_alerts": NEGATIVE_SPIKE_ALERTS_SQL,
    "scored_posts_upsert": SCORED_POSTS_UPSERT_SQL,
    "tfidf_vocabulary": TFIDF_VOCABULARY_SQL,
    "nb_model": NB_MODEL_SQL,
    "nb_predict": NB_PREDICT_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "roc_auc": ROC_AUC_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "label_encoding": LABEL_ENCODING_SQL,
    "format_text": FORMAT_TEXT_SQL,
    "documents_entry": DOCUMENTS_ENTRY_SQL,
    "conversations_sentiment": CONVERSATIONS_SENTIMENT_SQL,
    "csv_ingest": CSV_INGEST_SQL,
    "sentiment_batch_job": SENTIMENT_BATCH_JOB_SQL,
    "run_summary": _RUN_SUMMARY,
    "report_roundtrip": _RUN_SUMMARY,
    "full_analysis_job": _RUN_SUMMARY,
    "incremental_model_update": INCREMENTAL_MODEL_UPDATE_SQL,
    "lemmatize": LEMMATIZE_SQL,
    "word_frequencies": WORD_FREQUENCIES_SQL,
    "top_words": TOP_WORDS_SQL,
    "word_report_job": TOP_WORDS_SQL,
    "top_words_by_label": TOP_WORDS_BY_LABEL_SQL,
    "top_words_by_topic": TOP_WORDS_BY_TOPIC_SQL,
    "unknown_frequent_words": UNKNOWN_FREQUENT_WORDS_SQL,
    "label_term_weights": LABEL_TERM_WEIGHTS_SQL,
    "streaming_scoring_sink": STREAMING_SCORING_SINK_SQL,
    "streaming_label_counts": STREAMING_LABEL_COUNTS_SQL,
    "windowed_sentiment_stream": WINDOWED_SENTIMENT_STREAM_SQL,
    "model_lexicon_disagreement": MODEL_LEXICON_DISAGREEMENT_SQL,
    "discriminative_terms": DISCRIMINATIVE_TERMS_SQL,
    "tfidf_weights": TFIDF_WEIGHTS_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "nb_probability": NB_PROBABILITY_SQL,
    "score_posts_with_model": SCORE_POSTS_WITH_MODEL_SQL.replace("{clean}", clean_text_sql("c.body")).replace(
        "{current}", LATEST_POST_VERSIONS_SQL
    ),
    "lexicon_hits": LEXICON_HITS_SQL,
    "classifier_job": CLASSIFIER_JOB_SQL,
    "model_roundtrip": NB_PREDICT_SQL,
    "document_keywords": DOCUMENT_KEYWORDS_SQL,
    "label_collocations": LABEL_COLLOCATIONS_SQL,
    "reupload_sentiment_drift": REUPLOAD_SENTIMENT_DRIFT_SQL,
    "daily_sentiment_revisions": DAILY_SENTIMENT_REVISIONS_SQL,
    "batch_withdrawal_job": BATCH_WITHDRAWAL_JOB_SQL,
    "emerging_words": EMERGING_WORDS_SQL,
    "lexicon_expansion_job": LEXICON_EXPANSION_JOB_SQL,
}
