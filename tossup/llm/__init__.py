"""Operators that turn a raw text corpus into training data. Nothing else in tossup imports them."""
