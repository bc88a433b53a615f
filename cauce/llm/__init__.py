"""Preparation of text corpora for language-model training: extraction, rules, de-duplication, tokens and packing."""
