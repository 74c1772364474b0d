"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator treats null text as empty, preserves duplicate rows,
returns empty output for empty input, and overwrites input columns that share an output's name.
"""
