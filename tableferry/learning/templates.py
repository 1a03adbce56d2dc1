"""Group log messages by mining their templates, without hand-written patterns.

A template's fixed words occur in all of its messages, while names and numbers occur in few. Words
that are much less frequent than a message's median word are therefore treated as variables
(based on Nagappan and Vouk, "Abstracting Log Lines to Log Event Types", 2010).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.skew import lookup_join
from tableferry.scratch import materialize

# Minimum document frequency of a fixed word, as a fraction of the median for the words in its message.
FIXED_WORD_THRESHOLD = 0.4


def assign_templates(logs_df: DataFrame) -> DataFrame:
    """Add ``template`` (the message's fixed words) and its hash, ``template_id``, to log entries.

    Word frequencies are counted over distinct messages, so repeated messages do not skew the result.
    """
    logs_df = materialize(logs_df)
    messages = logs_df.select("message").distinct()
    exploded_words = F.posexplode(F.split("message", r"\s+")).alias("at", "word")
    words = messages.select(F.md5("message").alias("digest"), exploded_words)
    frequencies = words.groupBy("word").agg(
        F.count_distinct("digest").alias("messages")
    )
    words_by_message = (
        lookup_join(words, frequencies, ["word"])
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", "word", "messages"))).alias(
                "words"
            )
        )
    )
    median_frequency = F.get(
        F.sort_array("words.messages"), F.floor((F.size("words") - 1) / 2).cast("int")
    )
    with_median_df = words_by_message.select(
        "digest", "words", F.explode(F.array(median_frequency)).alias("median")
    )
    fixed_words = F.filter(
        "words",
        lambda word: word["messages"]
        >= F.greatest(FIXED_WORD_THRESHOLD * F.col("median"), F.lit(2)),
    )
    templates = with_median_df.select(
        "digest", F.array_join(fixed_words["word"], " ").alias("template")
    )
    joined_df = lookup_join(
        logs_df.withColumn("digest", F.md5("message")), templates, ["digest"]
    )
    return joined_df.select(
        *logs_df.columns, "template", F.xxhash64("template").alias("template_id")
    )
