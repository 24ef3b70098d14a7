"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

* Deduplication: ``simhash`` for whole documents and ``repeats`` for passages.
* Filters: ``language``, ``quality``, ``licenses``, ``urls`` and ``decontamination``.
* Output: ``sharding``, ``packing`` and ``token_files``.
* ``queries``: runs each of the above with production settings on a directory of tables.

Unless its docstring says otherwise, every operator handles edge cases in the same way:

* Null text is treated as an empty string, and long text is never truncated.
* Every row is a separate document, even if the row or its id is duplicated or the id is null.
* Empty input produces empty output.
* Extra columns pass through, unless the operator adds a column with the same name, which overwrites them.
"""
