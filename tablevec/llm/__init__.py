"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Extra
columns may have any name, but are overwritten if they collide with an output column. Texts are
never truncated, and an empty input produces an empty result with the usual schema.
"""
