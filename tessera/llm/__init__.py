"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (doc_id, text, ...): token counts, quality
and toxicity models, sequence packing, chat formatting, license notices, removal of repeated
passages, near-duplicate grouping, benchmark decontamination and host-level quality rules.
``queries`` applies them to tables stored in a folder.
"""
