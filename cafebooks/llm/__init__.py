"""Preparing text corpora for training language models: de-duplication,
decontamination, scoring, extraction, mixing and sharding of documents."""
