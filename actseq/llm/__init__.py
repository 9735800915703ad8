"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; ``queries.py`` applies them
to the tables of a folder, and ``corpus_pipeline.py`` chains five of them. Nothing
outside this package imports it.
"""
