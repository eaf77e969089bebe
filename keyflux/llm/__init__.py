"""Operations for preparing text corpora for language-model training.

Every module holds one operation with its own interface and, at its end, the
job that applies it to the ``documents`` or ``pages`` table of a folder.
Nothing outside this package imports it.
"""
