"""Preparing text for language-model training.

Toxicity scoring, near-duplicate and repeated-text removal, benchmark
decontamination, licence lookup, main-text extraction, quality rules,
language-model scoring, sequence packing and a searchable token store.
"""
