"""Operations of a training-data pipeline: cleaning, deduplication, screening, scoring and packing of texts."""
