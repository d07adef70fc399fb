"""Operators that prepare text, pages, dialogues and vectors for training language models."""
