"""Text corpus preparation for language-model training: filter, deduplicate, tokenize, pack, shard.

Documents are rows with an integer `doc_id` and a `text`. All operators share these conventions:

- Operators that add columns preserve all input rows and all other columns. An input column with
  the same name as an output column is overwritten.
- Operators that report on documents by id ignore other columns and return one result per id. Rows
  with a null id are dropped because the output could not reference them. Rows that share an id are
  treated as one document; if their texts differ, the lexicographically greatest text is used.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to `spark.checkpoint.dir`. All randomness is derived from a seed
  and the data, so retried tasks produce the same rows.
"""
