"""vellum: Spark jobs for large harvests of scientific-article records.

Ingest gzipped article XML into a typed article table, profile the corpus,
build TF-IDF features, find similar articles with MinHash and exact
set-similarity joins, and cluster articles and points with k-means.
"""

__version__ = "0.1.0"
