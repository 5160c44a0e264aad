"""Operations on text corpora: filtering, deduplication, mixing and encoding of training data."""
