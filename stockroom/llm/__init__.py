"""Operators that prepare text corpora for training language models, and the jobs that apply them to tables."""
