"""Text scoring with a bit-level context-mixing model and a word unigram baseline."""
