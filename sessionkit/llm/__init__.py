"""Operators that prepare text, chat and embedding data for language-model training."""
