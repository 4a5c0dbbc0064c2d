"""Operators that prepare web-scale text for language-model training.

Each module holds one operator over a table of documents (or conversations); ``queries``
applies them to the tables of a folder.
"""
