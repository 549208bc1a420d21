"""Operators that turn a raw text corpus into training data for language models.

They read ``doc_id`` and ``text`` (or ``vec_id``, ``embedding`` and ``label``). Unless documented
otherwise, an operator returns every input row with its output columns added. Input columns with the
same name are overwritten, and all others pass through. See ``README.md`` for an overview.
"""
