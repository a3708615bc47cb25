"""LLM training data preparation: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame with columns `doc_id` (an integer) and `text`. Unless noted otherwise:

- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Each input row gets its own result, and null ids sort last.
- Other columns are ignored regardless of name; operators that return documents preserve them.
- Empty input produces empty output.
"""
