"""Corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* all input rows and columns are returned, plus the operator's columns, which replace any of the same name;
* null text is treated as an empty string;
* null ids, duplicate ids and duplicate rows get no special handling, so each row has its own result;
* an empty input produces an empty output.
"""
