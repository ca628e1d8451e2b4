"""Preparation of text corpora for language-model training: filtering, de-duplication,
personal data, tokenising and packing."""
