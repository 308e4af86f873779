"""Operators that prepare a text corpus for training language models.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Extra columns never
affect them, regardless of name. An added column overwrites any existing column of the same name.
"""
