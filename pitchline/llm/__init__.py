"""Operators that turn a table of web documents into training data for language models."""
