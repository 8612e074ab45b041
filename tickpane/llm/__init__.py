"""Operators that prepare a text corpus for training language models.

Operators take a *documents* DataFrame with a ``text`` column. Those that compare documents also require
an integer ``doc_id``. Added columns replace existing columns of the same name; all others are preserved.
The rest of the library does not depend on this package.
"""
