"""Text operators for preparing training corpora: deduplication, filtering,
decontamination, mixing and chat formatting over Spark DataFrames.

``documents`` frames have a ``doc_id`` and a ``text`` column; every other
column is carried along unless an operator says otherwise.  A result column
replaces an input column of the same name.
"""
