"""Near-duplicate detection by Jaccard similarity of word shingles, using a MinHash LSH forest."""
