"""Operators that prepare text corpora for training language models.

All operators follow the same conventions. Null text is treated as empty, and an empty table gives
an empty result. Columns not passed to an operator are never read, regardless of name. Text metric
operators return one row per input row: the ``carry`` columns, then the output columns, which
replace carried columns of the same name. Filter operators return the input columns unchanged.
"""
