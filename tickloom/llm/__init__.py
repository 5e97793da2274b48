"""Text corpus preparation for language-model training: extraction, scoring, cleaning, search and tokenization."""
