"""Text corpus preparation for language model training: filtering, deduplication, scoring and encoding.

Every operator takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``, and returns
the same rows with result columns added. Unless an operator documents otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- A null ``doc_id`` sorts last.
- Rows with the same id and text are treated as one document and all receive the same result.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
- An empty input produces an empty result with the usual output schema.
"""

from tillstar.workers import register_module_by_value

register_module_by_value(__name__)
