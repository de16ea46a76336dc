"""Operators for preparing language-model training text.

Scoring, de-duplication, decontamination, sharding, packing and materialising
of document tables.  Each module holds one operator with a general interface
and the ready-made job over a data folder that applies it.  Nothing outside
this sub-package depends on it.
"""
