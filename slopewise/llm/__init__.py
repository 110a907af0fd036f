"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Unless an
operator documents otherwise, the following rules apply:

* Texts are never truncated, regardless of length. Null text is treated as an empty string.
* Empty input produces an empty result with the usual schema.
* Rows with a null or duplicate ``doc_id`` are processed like any other. Where order matters, documents are sorted
  by ascending id with nulls last, and ties are broken by a hash of the text.
* Other columns are never read, so their names and null values have no effect. Reports omit them, and
  functions that filter or transform documents pass them through.
"""
