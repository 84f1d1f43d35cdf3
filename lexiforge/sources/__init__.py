"""Corpus sources and lexicon sinks."""
