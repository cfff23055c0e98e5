"""Social text mining on posts about four banks.

Markers are stripped, hashtags counted, posts tagged with the banks they name,
text cleaned into tokens, terms weighted by smoothed TF-IDF, posts clustered by
k-means, and a topic model and a word-embedding model fitted per bank cohort.
"""
