"""Operators that prepare text, vectors and chats for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``embeddings``, ``labels`` and
``conversations`` of one folder.
"""
