"""Language detection: a labelled line corpus to a saved character n-gram classifier.

Lines are labelled by their folder, cleaned, sampled to an equal quota per
language by key hash, split 80/20, turned into character 1-3-grams hashed into
65,536 buckets with IDF weights fitted on training lines, and classified by an
L1-regularised multinomial logistic regression tuned on a validation part.
"""
