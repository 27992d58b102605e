"""Preparing text corpora for language-model training.

Token counts, near-duplicate removal, quality scoring, personal data, source
mixing, language identification, repeated passages, vector search, document
fingerprints and byte-pair encoding.  Nothing else in the library imports this
subpackage.
"""
