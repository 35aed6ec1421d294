"""Operators that prepare text for training language models; see ``jobs`` for whole-table runs."""
