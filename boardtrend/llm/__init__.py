"""Preparation of text corpora for model training, as Spark jobs over whole tables."""
