"""Operations for preparing training text at scale: filtering, deduplication,
scanning, mixing, tokenising and packing of documents, pages and embeddings."""
