"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and further columns) or embeddings, and a query function
``(spark, tables_dir)`` that applies it to a stored table. Operators read
only the columns they name, so further columns never clash with their own.
"""
