"""Jobs that prepare a text corpus for training a language model.

Most modules start with a job that reads its input table from a directory and returns a result for
every row. The operators that follow take DataFrames with standard column names: `doc_id`, `text`,
`lang` and `source` for documents, `page_id`, `url` and `html` for pages, `item_id` and `text` for
benchmark items, and `vec_id` and `embedding` for vectors.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Extra columns pass through. An input column with the same name as an output column is overwritten.
- Duplicate rows, and rows with a null or duplicate id, are processed as separate rows.
- Empty input produces an empty result with the usual schema.
"""
