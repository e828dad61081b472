"""Composed jobs: tagged corpus, ALTO export and patching, label merging."""
