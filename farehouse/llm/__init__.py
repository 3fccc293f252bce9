"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, an operator reads `doc_id` and `text` and ignores all other columns, so
they cannot collide with its internal column names. Null text is treated as empty, IDs may be null
or duplicated, texts are processed in full, and empty input produces empty output.
"""
