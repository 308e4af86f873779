"""Suggest a ledger account from the text of an item name.

Each text feature of a name votes for the accounts of the mapped names that contain it. Features
specific to one account outweigh those spread across many. The model is only a table of counts, so
a mapped name's own label can be subtracted from it: every suggestion is then a leave-one-out
prediction, which both measures accuracy and flags suspect mappings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize
from tillbook.operators.cleaning import drop_empty_amounts
from tillbook.operators.mapping import ITEMS, current_codes

GRAM_LENGTH = 4
# Added to the number of names containing a feature, to avoid overconfidence in rare features.
SMOOTHING = 2


def suggest_accounts(sales: DataFrame, item_map: DataFrame) -> DataFrame:
    """Return ``known_account, suggested_account, confidence`` for each sold or mapped item name.

    A name that shares no feature with a mapped name gets the most common account, at confidence 0.
    """
    sold_items = drop_empty_amounts(sales).select("item_name").distinct().dropna()
    items = materialize(
        union_by_name(sold_items, current_codes(item_map, ITEMS))
        .groupBy("item_name")
        .agg(F.max("gl_account").alias("known_account"))
    )
    top_account = F.min(F.struct(-F.col("score"), "account"))["account"]
    predictions = (
        _score_accounts(items)
        .groupBy("item_name")
        .agg(
            top_account.alias("account"),
            (F.max("score") / (F.sum("score") + 0.1)).alias("share"),
        )
    )
    suggested = F.coalesce("account", _leave_one_out_majority_account(items))
    confidence = F.when(
        suggested.isNotNull(), F.round(F.coalesce("share", F.lit(0.0)), 6)
    )
    return items.join(predictions, "item_name", "left").select(
        "item_name",
        "known_account",
        suggested.alias("suggested_account"),
        confidence.alias("confidence"),
    )


def held_out_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row of leave-one-out accuracy and confidence metrics for the mapped names."""
    is_correct = F.col("suggested_account") == F.col("known_account")
    return suggestions.agg(
        F.count(is_correct).alias("held_out_names"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
        F.avg(F.when(is_correct, F.col("confidence"))).alias("confidence_when_right"),
        F.avg(F.when(~is_correct, F.col("confidence"))).alias("confidence_when_wrong"),
    )


def _extract_features(name: Column) -> Column:
    """Extract vowel-stripped words and character n-grams.

    Removing non-initial vowels matches ``Wash`` with ``Wsh``, and n-grams tolerate typos.
    """

    def char_ngrams(word: Column) -> Column:
        padded = F.concat(F.lit("<"), word, F.lit(">"))
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(padded) - GRAM_LENGTH + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.substr(padded, start, F.lit(GRAM_LENGTH))
        )

    def strip_vowels(word: Column) -> Column:
        return F.concat(F.lit("#"), F.regexp_replace(word, "(?<!^)[aeiou]", ""))

    words = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_union(
        F.transform(words, strip_vowels), F.flatten(F.transform(words, char_ngrams))
    )


def _score_accounts(items: DataFrame) -> DataFrame:
    """Sum the leave-one-out feature votes per item name and account."""
    features = items.withColumn(
        "fragment", F.explode(_extract_features(F.col("item_name")))
    )
    account_count = F.struct(
        F.col("known_account").alias("account"), F.col("count").alias("support")
    )
    model = materialize(
        features.filter(F.col("known_account").isNotNull())
        .groupBy("fragment", "known_account")
        .count()
        .groupBy("fragment")
        .agg(
            F.sum("count").alias("seen"),
            F.collect_list(account_count).alias("by_account"),
        )
    )
    support = F.col("support") - F.col("account").eqNullSafe(
        F.col("known_account")
    ).cast("int")
    feature_count = F.col("seen") - F.col("known_account").isNotNull().cast("int")
    return (
        lookup_join(features, model, ["fragment"], "inner", spread_by=["item_name"])
        .select("item_name", "known_account", "seen", F.inline("by_account"))
        .filter(support > 0)
        .groupBy("item_name", "account")
        .agg(
            F.round(F.sum(F.pow(support / (feature_count + SMOOTHING), 2)), 9).alias(
                "score"
            )
        )
    )


def _leave_one_out_majority_account(items: DataFrame) -> Column:
    """Return the most common account among mapped names, excluding the current row."""
    counts = items.dropna().groupBy("known_account").count()
    top_accounts = counts.orderBy(F.desc("count"), "known_account").take(2)
    candidates = []
    for account, count in top_accounts:
        support = count - F.col("known_account").eqNullSafe(account).cast("int")
        candidates.append(
            F.when(support > 0, F.struct(-support, F.lit(account).alias("account")))
        )
    return F.array_min(F.array(*candidates))["account"] if top_accounts else F.lit(None)
