"""Preparation of training data for language models.

Web archives, token counts, quality and toxicity filters, near-duplicate groups, secret
scans, vector search, source mixing and packing, each as a transformation of whole tables.
The rest of the library does not depend on this package.
"""
