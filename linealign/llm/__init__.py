"""Preparing text for language-model training: filtering, de-duplication, tokenising and packing.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (other columns
are allowed and ignored, unless the operator says that it keeps them).
"""
