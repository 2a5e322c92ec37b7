"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication, privacy and mixing.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as empty, and empty input produces empty output. Text is never truncated.
- A document is identified by ``doc_key``, a composite key of its nullable id and its text. Rows with the same key are
  the same document. Each function states whether it returns one result per row or per document.
- Extra columns are ignored regardless of name. Functions that return documents pass them through.
"""
