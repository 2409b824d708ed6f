"""Text preprocessing for language-model training: filter, deduplicate, mix, shard and tokenize.

A document table has an integer ``doc_id`` column and a ``text`` column. Operators that return
documents preserve all other columns, overwriting only those that share a name with an output.
"""
