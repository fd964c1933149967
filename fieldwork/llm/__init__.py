"""Jobs that turn a raw text crawl into training data for language models.

Each module holds one operator with a general interface over DataFrames; ``jobs``
binds every operator to the standard tables (documents, pages, embeddings, benchmark).
"""
