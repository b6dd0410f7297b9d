"""Preparation of text corpora for training language models.

Each module holds one operator on Spark DataFrames and the job that applies it
to a table.  ``documents`` has doc_id, text, lang, source and n_chars; every
operator names the columns it reads and passes other columns through.
"""
