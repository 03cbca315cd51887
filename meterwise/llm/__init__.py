"""Operators that prepare web text for training language models.

Each module holds one operator over tables such as ``documents`` (doc_id, text,
lang, source, n_chars), ``pages`` (page_id, url, html) or ``conversations``
(conv_id, turn, role, text). Nothing outside this subpackage imports it.
"""
