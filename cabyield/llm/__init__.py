"""Text preprocessing for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and long text is not truncated;
- empty input produces empty output;
- extra columns pass through, and an output column replaces an input column of the same name;
- intermediate results are checkpointed to shared storage, so losing an executor only reruns its tasks.
"""
