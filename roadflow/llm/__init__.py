"""Text corpus preprocessing for language model training. The rest of the library does not depend on it.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise:

- Each input row produces one output row, including duplicates and null ids. Empty input gives empty output.
- Null text is treated as empty. Each text is processed in full and only needs to fit in a task's memory.
- Other columns pass through regardless of name, unless a result column of the same name overwrites them.
"""
