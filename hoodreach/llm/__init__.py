"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``; ``queries``
applies them to stored tables. Unless an operator documents otherwise:

- Every input row is a document and gets its own result, even if its id is null or duplicated.
- A null text is treated as empty, and empty input produces an empty result.
- "Earlier" means a smaller ``doc_id``. Null ids sort first, and different texts that share an id are
  ordered by their hash. Rows with the same id and text tie: neither is earlier.
- Other columns are ignored, or passed through by the operators that return documents, regardless of
  their names.
- Texts of any length are processed without truncation, and each must fit in the memory of one task.

Nothing else in the library depends on this package.
"""
