"""Operators that prepare text, page and embedding corpora for model training."""
