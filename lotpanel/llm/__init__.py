"""Corpus preparation for language-model training, as Spark jobs over ``documents``.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""
