"""Operators that turn web pages, documents and chats into language-model training data.

Nothing else in the library depends on this subpackage.
"""
