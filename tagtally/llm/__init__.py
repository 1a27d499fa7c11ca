"""Text corpus preparation for LLM training. The rest of the library does not depend on it.

Documents are rows with ``doc_id`` and ``text`` columns; web pages have ``page_id``, ``url`` and
``html``. Operators that annotate rows return only the id and their computed columns. Operators
that filter or transform rows preserve every input column, regardless of its name.
"""
