"""Look up rare words that do not fit in a task's bounded in-memory vocabulary.

The vocabulary grows with the corpus, so tasks hold only the most frequent words and emit each text's remaining words.
These are joined against the full vocabulary table, so no word is dropped and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from chartverse.llm.frames import settle
from chartverse.operators.keyed import lookup_join


def look_up_rare_words(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Replace each row's array of ``rare`` words with an ``answers`` array of lookup results, preserving order.

    ``lookup_df`` has one ``answer`` per ``word``, and unmatched words yield null. Each aggregation group holds only
    one row's words, and the join can split a skewed key such as a word that occurs in most rows.
    """
    df = _with_row_id(df)
    rare_words = df.select("row_id", posexplode("rare").alias("place", "word"))
    results = (
        lookup_join(rare_words, lookup_df, ["word"])
        .groupBy("row_id")
        .agg(
            sort_array(collect_list(struct("place", "answer")))["answer"].alias(
                "answers"
            )
        )
    )
    return _join_lookup_results(df, results)


def collect_rare_word_rows(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Like ``look_up_rare_words``, but ``answers`` holds the full matching rows of ``lookup_df``, in arbitrary order.

    Matches are materialised before aggregation so that the shuffle files of the two steps are never on disk together.
    """
    df = _with_row_id(df)
    rare_words = df.select("row_id", explode("rare").alias("word"))
    matches = settle(
        lookup_join(rare_words, lookup_df, ["word"], "inner"), "rare-words"
    )
    return _join_lookup_results(
        df,
        matches.groupBy("row_id").agg(
            collect_list(struct(*lookup_df.columns)).alias("answers")
        ),
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    return settle(df.withColumn("row_id", monotonically_increasing_id()), "open-rows")


def _join_lookup_results(df: DataFrame, results: DataFrame) -> DataFrame:
    joined = df.drop("rare").join(results, "row_id", "left").drop("row_id")
    return joined.withColumn("answers", coalesce("answers", array()))
