"""Corpus preparation for language-model training, run as Spark jobs.

Each module holds one operator with its general interface; ``jobs`` applies
the operators to the tables ``documents``, ``pages``, ``benchmark`` and
``labels`` of a folder.
"""
