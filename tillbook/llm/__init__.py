"""Text corpus preparation for language model training.

Filtering       `toxicity`, `language`, `quality`
Deduplication   `jaccard`, `embedding_dedup`, `fingerprints`
Assembly        `mixing`, `preferences`
Tokenization    `bpe`, `token_files`

`queries` applies them to a folder of tables. Nothing else in the library depends on this package.
"""
