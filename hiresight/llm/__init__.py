"""Preparing text corpora for language-model training: near-duplicate and repeated-passage
removal, cleaning, quality scoring, licence recognition, web-page text, vector search,
source mixing, tokenised files and sequence packing."""
