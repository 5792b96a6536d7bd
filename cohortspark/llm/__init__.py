"""Operators that prepare documents, pages, chats and embeddings for language-model training."""
