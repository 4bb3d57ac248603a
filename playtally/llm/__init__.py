"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Each operator reads only the columns listed in
its docstring, so extra columns never affect it, regardless of their names.
"""
