"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of texts: quality rules,
pseudo-likelihood scores, main-text extraction, line de-duplication, token
counts, sequence packing, benchmark decontamination, near-duplicate
detection, licence scans and a quality classifier. ``queries`` applies them to
the tables of one folder.
"""
