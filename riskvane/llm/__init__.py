"""Operators that prepare a text corpus for language-model training.

Document operators follow two conventions. They preserve the input columns and append their own,
replacing any input column of the same name. Ids may be null or duplicated.
"""
