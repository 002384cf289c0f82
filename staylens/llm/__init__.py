"""Operators for preparing language-model training data: scoring, filtering, deduplication,
decontamination, tokenising and chat formatting, each over Spark DataFrames."""
