"""DataFrame operators: corpus, scoring, reports, words, features, model, metrics, posts."""
