"""Preparing text corpora for language-model training.

Each module holds one operator over a documents, pages or conversations table and the job that
applies it to a whole landed table. Nothing else in the library depends on this subpackage.
"""
