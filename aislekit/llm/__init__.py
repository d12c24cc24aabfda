"""Preparation of training corpora: language, near-duplicates, leaks, secrets, packing and file formats.

Nothing else in the library imports this subpackage.
"""
