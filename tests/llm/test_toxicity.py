import numpy as np

from tidewater.llm import toxicity


def test_corpus_counts_are_exact_and_cover_all_words(spark):
    """Each made-up document puts another word before the same one."""
    docs = spark.range(1_000).selectExpr("concat('w', id % 700, ' same') text")
    vocabulary = np.sort(np.concatenate(toxicity.hashed(toxicity.hasher(), ["same w1"])))
    counts, kinds, words = toxicity.continuation_counts(docs, vocabulary)
    assert sorted(counts) == [0, 700] and (kinds, words) == (700, 1)
