"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames; ``corpus_pipeline`` at the top of
the repository chains several of them over the ``documents`` table.
"""
