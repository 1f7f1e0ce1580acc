"""Models trained on job postings."""
