"""Operations for preparing language-model training text.

Each module holds one operator, working on a ``documents`` frame with at
least ``doc_id`` (bigint) and ``text`` (string), and the ready-made query
``(spark, base_dir)`` that applies it to a stored ``documents`` table.
Operators read the columns they name and return columns of their own, so
other columns of the input may have any name.
"""
