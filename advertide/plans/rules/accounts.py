"""Simulated and actual delivery metrics for each account's rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.entities import extract_rule_ids
from advertide.operators.messages import drop_nulls, parse_records
from advertide.operators.rule_texts import (
    matching_rules,
    extract_post_traits,
    parse_rule_conditions,
)
from advertide.operators.scoring import with_advert_flag
from advertide.operators.sizing import prepare_lookup_table
from advertide.plans.rules.upkeep import parse_desired_rules
from advertide.sources.tables import read_posts, read_records, read_table
from advertide.workspace import staged


def compute_rule_reach(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's posts, distinct authors and posts matching no other rule of its account."""
    conditions = staged(
        parse_rule_conditions(rules.select("rule_id", "account_id", "rule_text"))
    )
    author_trait_counts = staged(
        extract_post_traits(posts, conditions)
        .groupBy("traits", "author_id")
        .agg(F.count("*").alias("n"))
    )
    matches = matching_rules(
        author_trait_counts.select("traits").distinct(), conditions
    )
    is_sole_match = F.count("*").over(Window.partitionBy("traits", "account_id")) == 1
    match_lookup = prepare_lookup_table(matches.withColumn("is_sole", is_sole_match))
    by_rule = author_trait_counts.join(match_lookup, "traits").groupBy("rule_id")
    counts = by_rule.agg(
        F.sum("n").alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        F.sum(F.when(F.col("is_sole"), F.col("n"))).alias("sole_posts"),
    )
    return (
        rules.select("rule_id", "account_id").join(counts, "rule_id", "left").fillna(0)
    )


def compute_rule_change_impact(
    posts: DataFrame, committed_rules: DataFrame, rule_lines: DataFrame
) -> DataFrame:
    """Count the posts each account would keep, gain and lose by committing its rule file."""
    columns = ("account_id", "rule_text")
    current_rules = committed_rules.select(*columns, F.lit(False).alias("is_wanted"))
    rules = current_rules.union(
        parse_desired_rules(rule_lines).select(*columns, F.lit(True))
    )
    conditions = staged(parse_rule_conditions(rules))
    trait_counts = (
        extract_post_traits(posts, conditions)
        .groupBy("traits")
        .agg(F.count("*").alias("n"))
    )
    by_traits_and_account = matching_rules(trait_counts, conditions).groupBy(
        "traits", "n", "account_id"
    )
    match_flags = by_traits_and_account.agg(
        F.bool_or(~F.col("is_wanted")).alias("before"),
        F.bool_or("is_wanted").alias("after"),
    )
    change_predicates = {
        "kept_posts": match_flags.before & match_flags.after,
        "gained_posts": ~match_flags.before,
        "lost_posts": ~match_flags.after,
    }
    counts = match_flags.groupBy("account_id").agg(
        *(
            F.sum(F.when(predicate, match_flags.n)).alias(name)
            for name, predicate in change_predicates.items()
        )
    )
    return (
        rules.select("account_id")
        .distinct()
        .join(counts, "account_id", "left")
        .fillna(0)
    )


def count_messages_per_rule(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Count messages and likely adverts for each rule id that is committed or found in a payload."""
    messages = with_advert_flag(
        drop_nulls(parse_records(records, "text", "matching_rules"), "text")
    )
    message_rule_ids = messages.select(
        "is_high", extract_rule_ids(messages.matching_rules).alias("ids")
    )
    by_rule = message_rule_ids.withColumn("rule_id", F.explode("ids")).groupBy(
        "rule_id"
    )
    counts = by_rule.agg(
        F.count("*").alias("messages"),
        F.count_if("is_high").alias("high_messages"),
        F.count_if(F.size("ids") == 1).alias("sole_messages"),
    )
    known_rules = rules.select(
        F.col("rule_id").cast("string"), "account_id", "rule_tag"
    )
    rule_stats = known_rules.join(counts, "rule_id", "full").fillna(0, counts.columns)
    return rule_stats.withColumn(
        "high_share", F.try_divide("high_messages", "messages")
    )


@job
def account_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every committed rule to the whole archive and measure what it would deliver.

    A rule with few ``sole_posts`` adds little coverage beyond its account's other rules. Malformed
    rules match nothing.
    """
    return compute_rule_reach(
        read_posts(spark, data_dir), read_table(spark, data_dir, "committed_rules")
    )


@job
def rule_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many posts each account would gain and lose by committing its rule file.

    Both rule sets are applied to the archive in one pass. This is a dry run; no rules are modified.
    """
    committed_rules = read_table(spark, data_dir, "committed_rules")
    rule_lines = read_table(spark, data_dir, "rule_lines")
    return compute_rule_change_impact(
        read_posts(spark, data_dir), committed_rules, rule_lines
    )


@job
def rule_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each rule delivered to the topic, to identify idle and deleted rules.

    An idle rule has no messages. A deleted rule is still referenced by payloads but has no account.
    """
    rules = read_table(spark, data_dir, "committed_rules")
    return count_messages_per_rule(read_records(spark, data_dir), rules)
