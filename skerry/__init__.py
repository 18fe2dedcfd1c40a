"""skerry: Spark-native jobs for a social engagement warehouse, movie-rating
analytics with a TF-IDF rating model, and corpus word counts.

Subpackages:

* ``sources``   - readers and writers for tables, CSV exports, text files and the event topic
* ``functions`` - column expressions (time buckets, timestamp parsing, tokenising, formatting)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - runnable jobs that read a folder of tables and return a DataFrame
* ``streaming`` - Structured Streaming ingest and incremental fact maintenance
"""

__version__ = "0.1.0"
