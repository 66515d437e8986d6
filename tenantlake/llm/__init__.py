"""Preparing text corpora for language-model training: cleaning, deduplication, mixing and tokenizing.

Every operator takes a DataFrame with a text (or vector, or page) column and
plain arguments, and returns a DataFrame.  Columns it does not know pass
through or are ignored, whatever their names.
"""
