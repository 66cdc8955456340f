"""vigil: classify and profile incident records with Spark.

The library cleans raw incident exports, encodes and scales a fixed 16-slot
feature vector, fits and applies a multinomial logistic regression, and
computes the summaries an analyst charts (counts, top-k, pivots,
correlations, box statistics, densities, histograms) as distributed
DataFrame jobs.  Streaming variants keep the same results current as files
arrive.
"""

__version__ = "0.1.0"
